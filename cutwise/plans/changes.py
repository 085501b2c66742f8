"""What changed, when and for whom: per-cut change analysis on top of the history.

Inputs are the per-batch transitions (``scd2.transitions``: one row per
transaction staged in, or open just before, each applied batch) and the
version history. Everything is a keyed aggregation or a join with the small
batch table; per-client counts aggregate map-side, so the omnibus client is
pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutwise.functions.cleaning import KEY_COLUMNS, cleaned_columns, has_client
from cutwise.operators.staging import latest_per_transaction, stage
from cutwise.sources.raw import conformed_columns


def cut_changes(changes: DataFrame) -> DataFrame:
    """Every transaction at every applied cut: new, corrected, deleted or unchanged."""
    return changes.select("delivery_id", "transaction_id", "change", "returned")


def client_change_summary(changes: DataFrame) -> DataFrame:
    """New, corrected and deleted transactions per client and applied cut (unchanged not counted)."""
    counts = changes.where(F.col("change") != "unchanged").groupBy("delivery_id", "id_cliente").agg(
        F.count_if(F.col("change") == "new").alias("new_count"),
        F.count_if(F.col("change") == "corrected").alias("corrected_count"),
        F.count_if(F.col("change") == "deleted").alias("deleted_count"),
    )
    return counts.select(
        "delivery_id",
        "id_cliente",
        *[F.col(c).cast("bigint").alias(c) for c in ("new_count", "corrected_count", "deleted_count")],
    )


def correction_details(changes: DataFrame) -> DataFrame:
    """For every correction: the old and new amount, their difference, and which values changed."""
    corrected = changes.where(F.col("change") == "corrected")
    return corrected.select(
        "delivery_id",
        "transaction_id",
        "id_cliente",
        F.col("prev_amount").alias("old_amount"),
        F.col("amount").alias("new_amount"),
        (F.col("amount") - F.col("prev_amount")).cast("decimal(19,2)").alias("amount_delta"),
        (~F.col("amount").eqNullSafe(F.col("prev_amount"))).alias("amount_changed"),
        (~F.col("description").eqNullSafe(F.col("prev_description"))).alias("description_changed"),
        (~F.col("commercial_name").eqNullSafe(F.col("prev_commercial_name"))).alias("merchant_changed"),
    )


def transaction_lifecycle(versions: DataFrame, deletions: DataFrame) -> DataFrame:
    """Per transaction: first seen, versions, corrections, deletions, whether live, last change.

    A version is a correction when the load that opened it closed the previous
    one; deletions are the tombstones. The window and the aggregation share
    the shuffle on ``transaction_id``.
    """
    order = Window.partitionBy("transaction_id").orderBy("opened_seq")
    marked = versions.withColumn(
        "_corrects", F.coalesce(F.lag("closed_seq").over(order) == F.col("opened_seq"), F.lit(False))
    )
    per_id = marked.groupBy("transaction_id").agg(
        F.min_by("id_cliente", "valid_from").alias("id_cliente"),
        F.min("valid_from").alias("first_seen"),
        F.count(F.lit(1)).alias("version_count"),
        F.count_if("_corrects").alias("correction_count"),
        F.max(F.col("valid_to").isNull()).alias("is_live"),
        F.max(F.greatest("valid_from", "valid_to")).alias("last_change"),
    )
    deleted = deletions.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("deletion_count"))
    return per_id.join(deleted, "transaction_id", "left").select(
        "transaction_id",
        "id_cliente",
        "first_seen",
        F.col("version_count").cast("bigint").alias("version_count"),
        F.coalesce(F.col("deletion_count"), F.lit(0)).cast("bigint").alias("deletion_count"),
        F.col("correction_count").cast("bigint").alias("correction_count"),
        "is_live",
        "last_change",
    )


def cut_load_summary(taken: DataFrame, raw: DataFrame, staged: DataFrame, changes: DataFrame) -> DataFrame:
    """Per taken delivery: rows received, kept after each cleaning step, and changes by kind."""
    received = raw.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(has_client("id_cliente")).alias("with_client"),
    )
    kept = staged.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    kinds = changes.groupBy("delivery_id").agg(
        *[
            F.count_if(F.col("change") == kind).alias(f"{kind}_count")
            for kind in ("new", "corrected", "deleted", "unchanged")
        ]
    )
    out = taken.select("delivery_id", F.col("file_name").alias("source_file"))
    # Each part has at most one row per delivery, the size of the file listing.
    for part in (received, kept, kinds):
        out = out.join(F.broadcast(part), "delivery_id", "left")
    counts = ("raw_rows", "with_client", "staged_rows", "new_count", "corrected_count", "deleted_count", "unchanged_count")
    return out.select(
        "delivery_id",
        "source_file",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        (F.coalesce(F.col("staged_rows"), F.lit(0)) > 0).alias("applied"),
    )


def backdated_new_transactions(changes: DataFrame, batches: DataFrame, days: int = 3) -> DataFrame:
    """First appearances, after the first applied cut, of movements dated more than ``days`` before the cut."""
    cuts = batches.select("delivery_id", "cut_date", "batch_no")
    late = (
        changes.where((F.col("change") == "new") & ~F.col("returned") & F.col("movement_date").isNotNull())
        .join(cuts.drop("batch_no"), "delivery_id")
        .where((F.col("batch_no") > 1) & (F.col("movement_date") < F.date_sub("cut_date", days)))
    )
    return late.select(
        "delivery_id",
        "transaction_id",
        "id_cliente",
        "movement_date",
        "cut_date",
        F.datediff("cut_date", "movement_date").cast("int").alias("lag_days"),
    )


def latest_applied_delivery(batches: DataFrame) -> int | None:
    """The delivery id of the last applied batch (latest load time, then greater file name)."""
    row = batches.orderBy(F.col("batch_no").desc()).select("delivery_id").first()
    return None if row is None else row["delivery_id"]


def stage_alone(cut_rows: DataFrame, cut_files: DataFrame, delivery_id: int) -> DataFrame:
    """One delivery staged on its own, taken or not: one row per transaction id."""
    rows = cut_rows.where(F.col("delivery_id") == F.lit(delivery_id))
    listed = F.broadcast(cut_files.where(F.col("delivery_id") == F.lit(delivery_id)).select(
        "delivery_id", F.col("file_name").alias("source_file"), F.col("delivered_at").alias("loaded_at"), "columns"
    ))
    raw = rows.join(listed, "delivery_id").select(
        "delivery_id", "row_no", *conformed_columns(), "source_file", "loaded_at"
    )
    return latest_per_transaction(stage(raw))


def compare_two_cuts(cut_rows: DataFrame, cut_files: DataFrame, old_id: int, new_id: int) -> DataFrame:
    """Classify each transaction of two deliveries as added, removed, changed or same."""
    old = stage_alone(cut_rows, cut_files, old_id).select("transaction_id", F.col("row_hash").alias("old_hash"))
    new = stage_alone(cut_rows, cut_files, new_id).select("transaction_id", F.col("row_hash").alias("new_hash"))
    both = old.join(new, "transaction_id", "full_outer")
    status = (
        F.when(F.col("old_hash").isNull(), F.lit("added"))
        .when(F.col("new_hash").isNull(), F.lit("removed"))
        .when(F.col("old_hash") != F.col("new_hash"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select("transaction_id", status.alias("status"), "old_hash", "new_hash")


def layer_row_counts(raw: DataFrame, versions: DataFrame, client: str) -> DataFrame:
    """One client's rows in raw (untrimmed match), staging, versions and labelled history, and current's size.

    The raw rows are read once for the first two, and the versions once for the others.
    """
    own = F.col("id_cliente") == F.lit(client)
    received = raw.select("delivery_id", own.alias("_raw"), *cleaned_columns()).agg(
        F.count_if("_raw").alias("raw"), F.count_distinct(F.when(own, F.struct("delivery_id", *KEY_COLUMNS))).alias("staging"))
    followed_by = F.lead("opened_seq").over(Window.partitionBy("transaction_id").orderBy("opened_seq"))
    deleted = F.col("closed_seq").isNotNull() & ~F.col("closed_seq").eqNullSafe(followed_by)
    stored = versions.withColumn("_deleted", deleted).agg(
        F.count_if(own).alias("snapshot"), (F.count_if(own) + F.count_if(own & F.col("_deleted"))).alias("history"),
        F.count_if(F.col("valid_to").isNull()).alias("current"))

    def as_rows(counts: DataFrame) -> DataFrame:
        return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("layer"), F.col(c).alias("row_count")) for c in counts.columns])))

    return as_rows(received).unionByName(as_rows(stored))


def partial_extract_alerts(changes: DataFrame, batches: DataFrame, max_deleted_share: float = 0.2) -> DataFrame:
    """Flag applied cuts that look like partial extracts rather than real deletions.

    A full extract that omits many clients deletes all their transactions. Per
    applied cut: transactions live before it, how many it deleted, clients
    live before it and how many of them it omitted entirely. A cut is suspect
    when the deleted share or the omitted-client share exceeds
    ``max_deleted_share``. Per-client flags are aggregated map-side first, so
    the omnibus client costs one row per task.
    """
    per_client = changes.groupBy("delivery_id", "id_cliente").agg(
        F.max((F.col("change") != "new").cast("int")).alias("_before"),
        F.max((F.col("change") != "deleted").cast("int")).alias("_now"),
        F.count_if(F.col("change") != "new").alias("_live_before"),
        F.count_if(F.col("change") == "deleted").alias("_deleted"),
    )
    per_cut = per_client.groupBy("delivery_id").agg(
        F.sum("_live_before").cast("bigint").alias("live_before"),
        F.sum("_deleted").cast("bigint").alias("deleted_count"),
        F.sum("_before").cast("bigint").alias("clients_before"),
        F.count_if((F.col("_before") == 1) & (F.col("_now") == 0)).cast("bigint").alias("clients_omitted"),
    )
    deleted_share = F.when(F.col("live_before") > 0, F.col("deleted_count") / F.col("live_before")).otherwise(F.lit(0.0))
    omitted_share = F.when(F.col("clients_before") > 0, F.col("clients_omitted") / F.col("clients_before")).otherwise(
        F.lit(0.0)
    )
    return (
        per_cut.join(F.broadcast(batches.select("delivery_id", F.col("file_name").alias("source_file"), "batch_no")), "delivery_id")
        .select(
            "delivery_id",
            "source_file",
            "live_before",
            "deleted_count",
            deleted_share.alias("deleted_share"),
            "clients_before",
            "clients_omitted",
            omitted_share.alias("omitted_client_share"),
            ((deleted_share > max_deleted_share) | (omitted_share > max_deleted_share)).alias("suspected_partial"),
        )
        .orderBy("batch_no")
    )
