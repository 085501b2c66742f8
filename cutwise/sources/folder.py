"""Reading a folder of plain Parquet cut files whose columns and types differ from file to file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutwise.functions.cleaning import BUSINESS_COLUMNS
from cutwise.sources.raw import conform_file
from cutwise.storage import child_names


def cut_names(spark: SparkSession, folder: str) -> list[str]:
    """The Parquet files of a folder in the binary order of their names."""
    return [name for name in child_names(spark, folder) if name.endswith(".parquet")]


def scan_folder(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """The named files as one table: ``source_file``, ``row_no`` and the eight business columns as text.

    Files with the same stored columns and types are read in one scan. ``row_no`` is a
    row's position in its file, however many tasks read it.
    """
    groups: dict[str, list[str]] = {}
    for name in names:
        groups.setdefault(spark.read.parquet(f"{folder}/{name}").schema.json(), []).append(f"{folder}/{name}")
    parts = []
    for paths in groups.values():
        rows = spark.read.parquet(*paths)
        lineage = [F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.row_index").alias("row_no")]
        parts.append(rows.select("*", *lineage).transform(conform_file, "source_file", "row_no"))
    none = spark.createDataFrame([], ", ".join(f"{c} string" for c in BUSINESS_COLUMNS))
    return reduce(DataFrame.unionByName, parts) if parts else none.select(
        F.lit("").alias("source_file"), F.lit(0).cast("bigint").alias("row_no"), "*")
