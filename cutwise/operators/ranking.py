"""Dense 1-based positions in a global order, without gathering a group in one task.

``row_number()`` over a window with only a group key puts the whole group in
one task; a group here can be an entire day's state. Instead the rows are
range-partitioned on the full order (which splits even one huge group across
many partitions), numbered inside each partition, and shifted by the sizes of
the partitions before them, which form a table of one row per partition and
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutwise.session import checkpoint_dir

# Offsets tables beyond this many rows are joined without a broadcast hint.
MAX_BROADCAST_OFFSETS = 1_000_000


def positions(df: DataFrame, group_cols: list[str], order_cols: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``position``: 1-based rank by ``order_cols`` within each group.

    ``order_cols`` must order the rows of a group totally (no ties). The
    range-partitioned keys are checkpointed (to ``spark.checkpoint.dir``) so
    that the partition each row fell into is fixed before it is used twice.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *group_cols, *order_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    in_part = Window.partitionBy("_part", *group_cols).orderBy(*order_cols)
    local = ranged.withColumn("_local", F.row_number().over(in_part))
    sizes = ranged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_size"))
    by_group = Window.partitionBy(*group_cols) if group_cols else Window
    before = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", *group_cols, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    if offsets.count() <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    return (
        local.join(offsets, ["_part", *group_cols])
        .withColumn("position", (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
