"""The stored tables of a loader: raw archive, version history and ledger.

Nothing stored is ever overwritten. Each load writes into folders of its own:

``raw/load_month=YYYY-MM/raw_id=<load>/``
    the rows of the file, as delivered, with lineage.
``history/step_id=<load>/part=opened|closed|kept/``
    the versions that the load opened and those it closed. Now and then a load also
    stores the versions it ``kept``, so that the open set need not be put together from
    all earlier steps; it does so once more rows have changed than are live, which keeps
    all of the storage in proportion to the changes.

The ledger lists the loads that count, one row per file, and is written anew after each
load as a release of its own. Readers trust only the latest complete release. A load that
stopped on the way is therefore invisible, and going back to an earlier state, or putting
a repaired history in place of another, is one more release over the same stored files.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cutwise.sources.tables import (
    HISTORY_COLUMNS,
    LEDGER_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
    SEQUENCE_COLUMNS,
    STORED_HISTORY_SCHEMA,
)
from cutwise.storage import Releases, path_exists

# Hashes make up most of the stored history, and only an entropy coder makes them smaller.
COMPRESSION = "zstd"
# How many files a task may write side by side; Spark sorts the rows of a task that needs more.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

VERSION_COLUMNS = (*HISTORY_COLUMNS, *SEQUENCE_COLUMNS)

# What a ledger row says about its file.
LOADED = "loaded"  # archived and, where the loader keeps history, applied
WITHDRAWN = "withdrawn"  # its effect on the history has been taken back
REPLACED = "replaced"  # a resend took its place in the history


@dataclass(frozen=True)
class Load:
    """One archived file: a ledger row as the loader handles it, times in epoch microseconds."""

    filename: str
    delivery_id: int
    processed_us: int
    load_seq: int
    row_count: int
    raw_id: str
    status: str = LOADED
    step_id: str | None = None
    opened: int = 0
    closed: int = 0
    live: int = 0
    full: bool = False

    @property
    def batch_id(self) -> str:
        """Derived from the file, so that a rerun gives the same id."""
        return hashlib.md5(f"{self.filename}|{self.delivery_id}".encode()).hexdigest()


def new_load_id(delivery_id: int) -> str:
    """A folder name that no other load has, not even of the same delivery."""
    return f"{delivery_id}-{uuid.uuid4().hex[:12]}"


def applied(loads: list[Load]) -> list[Load]:
    """The loads that changed the history, in load order."""
    return sorted((x for x in loads if x.step_id and x.status == LOADED), key=lambda x: x.load_seq)


def _since_full(steps: list[Load]) -> list[Load]:
    """The last step that stored the whole open set (or the first one), and all after it."""
    start = max((i for i, x in enumerate(steps) if x.full), default=0)
    return steps[start:]


def with_live_counts(loads: list[Load]) -> list[Load]:
    """The loads in order, each with the number of transactions live after it."""
    done, live = [], 0
    for x in sorted(loads, key=lambda x: x.load_seq):
        live += x.opened - x.closed if x.status == LOADED else 0
        done.append(replace(x, live=live))
    return done


def store_full_next(loads: list[Load]) -> bool:
    """Whether more rows changed since the open set was last stored than are live."""
    steps = applied(loads)
    changed = sum(x.opened + x.closed for x in _since_full(steps)[1:])
    return bool(steps) and changed > steps[-1].live


@dataclass(frozen=True)
class Warehouse:
    """The stored tables under ``root`` (shared storage on a cluster)."""

    spark: SparkSession
    root: str

    @property
    def ledger_releases(self) -> Releases:
        return Releases(self.spark, f"{self.root}/ledger")

    def ledger(self) -> DataFrame:
        """One row per archived file."""
        releases = self.ledger_releases
        number = releases.latest()
        if not number:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(releases.path(number, "files"))

    def loads(self) -> list[Load]:
        """The ledger on the driver: one small row per loaded file, in load order."""
        names = [f.name for f in fields(Load)]
        rows = self.ledger().withColumn("processed_us", F.unix_micros("processed_at")).select(*names).collect()
        return sorted((Load(**r.asDict()) for r in rows), key=lambda x: x.load_seq)

    def write_ledger(self, loads: list[Load]) -> None:
        """Make these loads the ones that count."""
        names = [f.name for f in LEDGER_SCHEMA.fields]
        rows = self.spark.createDataFrame(
            [tuple(getattr(x, "processed_us" if n == "processed_at" else n) for n in names) for x in loads],
            ", ".join(f"{f.name} {'bigint' if f.name == 'processed_at' else f.dataType.simpleString()}" for f in LEDGER_SCHEMA),
        )
        releases = self.ledger_releases
        number = releases.begin()
        (
            rows.withColumn("processed_at", F.timestamp_micros("processed_at"))
            .coalesce(1).write.parquet(releases.path(number, "files"))
        )
        releases.complete(number)

    def raw_of(self, loads: list[Load]) -> DataFrame:
        """The archived rows of some loads."""
        path = f"{self.root}/raw"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], RAW_SCHEMA).select(*RAW_COLUMNS)
        stored = self.spark.read.schema(RAW_SCHEMA).parquet(path)
        return stored.where(F.col("raw_id").isin([x.raw_id for x in loads])).select(*RAW_COLUMNS)

    def raw(self) -> DataFrame:
        """All rows of the raw archive, those of withdrawn and replaced files included."""
        return self.raw_of(self.loads())

    def step_part(self, steps: list[Load], *parts: str) -> DataFrame:
        """Versions that the given steps opened, closed or kept."""
        path = f"{self.root}/history"
        if not steps or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], STORED_HISTORY_SCHEMA).select(*VERSION_COLUMNS)
        stored = self.spark.read.schema(STORED_HISTORY_SCHEMA).parquet(path)
        wanted = F.col("step_id").isin([x.step_id for x in steps]) & F.col("part").isin(*parts)
        return stored.where(wanted).select(*VERSION_COLUMNS)

    def open_versions(self, loads: list[Load]) -> DataFrame:
        """The versions open after the given loads."""
        base, later = _since_full(applied(loads))[:1], _since_full(applied(loads))[1:]
        begun = self.step_part(base, "opened", "kept")
        if not later:
            return begun
        begun = begun.unionByName(self.step_part(later, "opened"))
        ended = self.step_part(later, "closed").select(
            F.col("transaction_id").alias("_id"), F.col("opened_seq").alias("_seq"))
        # An id has one open version at a time, so a later one that ended shows that this one did too.
        # Unlike an equality, the comparison leaves the rows partitioned by id alone.
        return begun.join(ended, (F.col("transaction_id") == F.col("_id")) & (F.col("opened_seq") <= F.col("_seq")), "left_anti")

    def versions(self, loads: list[Load] | None = None) -> DataFrame:
        """All versions with the loads that opened and closed them."""
        loads = self.loads() if loads is None else loads
        return self.step_part(applied(loads), "closed").unionByName(self.open_versions(loads))

    def history(self) -> DataFrame:
        return self.versions().select(*HISTORY_COLUMNS)

    def write_raw(self, rows: DataFrame) -> dict[str, int]:
        """Append rows with ``raw_id`` to the archive; count them, and those that a client column fills.

        A task mostly holds rows of a few deliveries. It keeps a file open for each of them, as
        sorting the rows by delivery first could spill them all to disk.
        """
        counted = Observation()
        has_client = F.trim("id_cliente") != ""
        conf = rows.sparkSession.conf
        before = conf.get(OPEN_FILES, "0")
        conf.set(OPEN_FILES, "32")
        try:
            (
                rows.select(*RAW_COLUMNS, "raw_id")
                .observe(counted, F.count(F.lit(1)).alias("rows"), F.count_if(has_client).alias("with_client"))
                .write.mode("append").option("compression", COMPRESSION).partitionBy("load_month", "raw_id").parquet(f"{self.root}/raw")
            )
        finally:
            conf.set(OPEN_FILES, before)
        return counted.get

    def write_history(self, rows: DataFrame) -> dict[str, int]:
        """Append versions with ``step_id`` and ``part``; count those opened and closed."""
        def is_part(name: str) -> Column:
            return F.count_if(F.col("part") == name).alias(name)

        counted = Observation()
        (
            rows.select(*VERSION_COLUMNS, "step_id", "part")
            .observe(counted, is_part("opened"), is_part("closed"))
            .write.mode("append").option("compression", COMPRESSION).partitionBy("step_id", "part").parquet(f"{self.root}/history")
        )
        return counted.get
