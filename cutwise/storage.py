"""Numbered releases of stored tables: readers always see the latest complete one.

Plain Parquet cannot replace a table that someone is reading. A release is therefore
written into a new folder next to the earlier ones, and an empty marker file beside it,
created last, makes it the current one. A writer stopped on the way leaves no marker, so
readers stay with the release before. Earlier releases stay until the storage expires them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"release-(\d+)(\.complete)?$")


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return fs.exists(jpath)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, in binary order; none if it does not exist."""
    fs, jpath = _file_system(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted((s.getPath().getName() for s in fs.listStatus(jpath)), key=lambda name: name.encode())


@dataclass(frozen=True)
class Releases:
    """The releases of one set of tables that belong together, under ``root``."""

    spark: SparkSession
    root: str

    def _numbers(self) -> tuple[int, int]:
        """The latest complete release and the latest one begun; 0 where there is none."""
        found = [m for m in map(_NAME.match, child_names(self.spark, self.root)) if m]
        begun = max((int(m[1]) for m in found), default=0)
        return max((int(m[1]) for m in found if m[2]), default=0), begun

    def latest(self) -> int:
        return self._numbers()[0]

    def path(self, number: int, table: str) -> str:
        return f"{self.root}/release-{number:06d}/{table}"

    def read(self, table: str, number: int | None = None) -> DataFrame:
        """A table of the latest complete release, or of the release named."""
        number = number or self.latest()
        if not number:
            raise FileNotFoundError(f"nothing has been released under {self.root}")
        return self.spark.read.parquet(self.path(number, table))

    def begin(self) -> int:
        """The number of a new release, whose tables can now be written to ``path``."""
        return self._numbers()[1] + 1

    def complete(self, number: int) -> None:
        """Make a release whose tables are all written the current one."""
        fs, marker = _file_system(self.spark, f"{self.root}/release-{number:06d}.complete")
        fs.create(marker, False).close()
