"""Which delivered files the loader takes, in which order, and as which batches.

A delivery is one file landing in the folder. The loader takes deliveries in
arrival order (``delivered_at``, then ``file_name``) and skips any whose file
name it has already loaded, whatever its content. A taken delivery becomes a
batch whose load time is its ``delivered_at``. Batches that stage at least one
row are *applied* to the version history and numbered 1, 2, ... in load order.

All tables here have one row per delivery at most. The decisions are computed
once and written as a small table under the shared checkpoint folder. Its size
on disk is known to the planner, which broadcasts it to the row tables as long
as it is small enough.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutwise.functions.cleaning import has_client
from cutwise.session import new_work_dir

@dataclass(frozen=True)
class Deliveries:
    """The file listing and the loader's decisions about it.

    ``listing``: every delivery (``delivery_id, file_name, cut_date, delivered_at,
    columns``) with ``taken`` and ``taken_delivery_id`` (the taken delivery of its
    file name). ``taken``: one row per taken delivery with ``loaded_at`` and
    ``load_seq`` (1-based arrival order).
    """

    listing: DataFrame
    taken: DataFrame


def plan_deliveries(cut_files: DataFrame, cut_rows: DataFrame | None = None) -> Deliveries:
    """Decide which deliveries the loader takes, in which order, and which are applied.

    One small job: windows over the file listing, plus (when ``cut_rows`` is
    given) a two-column, map-side aggregation of the rows per delivery to
    learn which deliveries stage anything. ``taken`` then also carries
    ``batch_no`` (NULL for a delivery with no valid rows).
    """
    by_name = Window.partitionBy("file_name").orderBy("delivered_at", "delivery_id")
    # The listing has one row per delivered file, so its global order is a small sort.
    arrival = Window.orderBy("delivered_at", "file_name", "delivery_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    listing = cut_files.select("delivery_id", "file_name", "cut_date", "delivered_at", "columns")
    if cut_rows is not None:
        counts = delivery_client_counts(cut_rows).select("delivery_id", "with_client")
        listing = listing.join(counts, "delivery_id", "left")
    else:
        listing = listing.withColumn("with_client", F.lit(None).cast("bigint"))
    taken = F.col("delivery_id") == F.col("taken_delivery_id")
    applied = taken & (F.coalesce(F.col("with_client"), F.lit(0)) > 0)
    decided = (
        listing.withColumn("taken_delivery_id", F.first("delivery_id").over(by_name))
        .withColumn("taken", taken)
        .withColumn("load_seq", F.sum(F.col("taken").cast("int")).over(arrival).cast("int"))
        .withColumn("_applied", applied)
        .withColumn("batch_no", F.sum(F.col("_applied").cast("int")).over(arrival).cast("int"))
        .withColumn("batch_no", F.when(F.col("_applied"), F.col("batch_no")))
        .drop("_applied", "with_client")
    )
    spark = cut_files.sparkSession
    path = new_work_dir(spark, "deliveries")
    decided.coalesce(1).write.parquet(path)
    stored = spark.read.schema(decided.schema).parquet(path)
    taken_rows = stored.where("taken").select(
        "delivery_id",
        "file_name",
        "cut_date",
        "columns",
        F.col("delivered_at").alias("loaded_at"),
        "load_seq",
        "batch_no",
    )
    return Deliveries(listing=stored.drop("load_seq", "batch_no"), taken=taken_rows)


def delivery_client_counts(cut_rows: DataFrame) -> DataFrame:
    """Per delivery: raw row count and rows with a client (``raw_rows``, ``with_client``).

    Reads two columns and aggregates map-side, so it costs a narrow scan.
    """
    return cut_rows.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(has_client("id_cliente")).alias("with_client"),
    )


def applied_batches(deliveries: Deliveries) -> DataFrame:
    """Taken deliveries that stage at least one row, numbered 1, 2, ... in load order.

    A delivery stages a row exactly when one of its rows has a client id, since
    every such row survives cleaning and deduplication keeps one row per key.
    Needs deliveries planned with their rows. Columns: ``delivery_id,
    file_name, cut_date, loaded_at, load_seq, batch_no``.
    """
    return deliveries.taken.where(F.col("batch_no").isNotNull()).select(
        "delivery_id", "file_name", "cut_date", "loaded_at", "load_seq", "batch_no"
    )
