"""The change-tracking model over a set of deliveries, as lazily built DataFrames.

``CutModel`` wires the operators together once so that every published table,
audit and lookup derives from the same plans:

    cut_files ─► deliveries ─► taken / applied batches (small)
    cut_rows ──► raw ─► cleaned ─► staged
                          └────► tracked ─► numbered ─┬► history (versions)
                                                      └► changes (per batch)
    history ─► current, tombstones, labelled history, ...

Nothing is computed until an action runs on one of the DataFrames.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutwise.operators import scd2, staging
from cutwise.sources import deliveries as dl
from cutwise.sources.raw import raw_rows
from cutwise.sources.tables import CUT_FILES, CUT_ROWS, HISTORY_COLUMNS, read_table

CURRENT_COLUMNS = (
    "transaction_id",
    "id_cliente",
    "movement_date",
    "product",
    "amount",
    "description",
    "fund",
    "type",
    "commercial_name",
    "valid_from",
    "last_updated_at",
)


def live_rows(versions: DataFrame) -> DataFrame:
    """Project open versions to the published current-state columns."""
    return versions.withColumn("last_updated_at", F.col("valid_from")).select(*CURRENT_COLUMNS)


class CutModel:
    """All derived tables of one set of deliveries (``cut_files``) and their rows (``cut_rows``).

    ``versions`` may be supplied (for instance read back from the stored
    history an incremental load wrote); otherwise they are replayed from the rows.
    ``deliveries`` may restrict the taken deliveries (for instance to the first few).
    """

    def __init__(
        self,
        cut_files: DataFrame,
        cut_rows: DataFrame,
        versions: DataFrame | None = None,
        deliveries: dl.Deliveries | None = None,
    ):
        self.cut_files = cut_files
        self.cut_rows = cut_rows
        if versions is not None:
            self.__dict__["versions"] = versions
        if deliveries is not None:
            self.__dict__["deliveries"] = deliveries

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> CutModel:
        return cls(read_table(spark, tables_dir, CUT_FILES), read_table(spark, tables_dir, CUT_ROWS))

    @cached_property
    def deliveries(self) -> dl.Deliveries:
        return dl.plan_deliveries(self.cut_files, self.cut_rows)

    @cached_property
    def taken(self) -> DataFrame:
        """Taken deliveries."""
        return self.deliveries.taken

    @cached_property
    def raw(self) -> DataFrame:
        return raw_rows(self.cut_rows, self.deliveries)

    @cached_property
    def cleaned(self) -> DataFrame:
        return staging.clean_rows(self.raw)

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage(self.raw)

    @cached_property
    def tracked(self) -> DataFrame:
        """One staged row per applied batch and transaction id, with ``batch_no``."""
        return scd2.track_rows(self.cleaned.where("has_client"), self.batches)

    @cached_property
    def batches(self) -> DataFrame:
        """Applied batches, numbered."""
        return dl.applied_batches(self.deliveries)

    @cached_property
    def numbered(self) -> DataFrame:
        return scd2.number_staged(self.tracked)

    @cached_property
    def versions(self) -> DataFrame:
        """Every version, with the loads that opened and closed it."""
        return scd2.replay(self.numbered, self.batches)

    @cached_property
    def history(self) -> DataFrame:
        """Every version with its validity."""
        return self.versions.select(*HISTORY_COLUMNS)

    @cached_property
    def changes(self) -> DataFrame:
        return scd2.transitions(self.numbered, self.batches)

    @cached_property
    def current(self) -> DataFrame:
        return live_rows(self.history.where(F.col("valid_to").isNull()))

    @cached_property
    def deletions(self) -> DataFrame:
        return scd2.tombstones(self.versions, self.taken)

    @cached_property
    def labelled(self) -> DataFrame:
        return scd2.label_by_transaction(self.versions, self.taken)

    @cached_property
    def labelled_by_client(self) -> DataFrame:
        return scd2.label_by_client(self.versions)
