"""Published tables and the summaries analysts read from them.

All functions take and return DataFrames. Aggregations run two-phase (partial
aggregation before the shuffle), so a hot product, fund or client costs one
row per map task in the shuffle, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutwise.functions.cleaning import INFLOW, OUTFLOW
from cutwise.plans.model import live_rows

SUM_TYPE = "decimal(28,2)"
AMOUNT_TYPE = "decimal(18,2)"


def current_transactions(history: DataFrame) -> DataFrame:
    """The live state: the open version of every transaction."""
    return live_rows(history.where(F.col("valid_to").isNull()))


def state_as_of(history: DataFrame, at: Column) -> DataFrame:
    """The live state as it stood at ``at``; validity intervals are half-open."""
    live = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return live_rows(history.where(live))


def rounded_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to cents, from the exact quotient.

    Works on integer cents so no intermediate rounding can move the result:
    ``sign(c) * ((2|c| + n) div 2n)``. NULL when ``count`` is 0.
    """
    cents = (total * 100).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = F.abs(cents) * 2 + n
    denominator = n * 2
    # numerator - (numerator % denominator) is a multiple of the denominator: the division is exact.
    whole = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    signed = F.when(cents < 0, -whole).otherwise(whole)
    return F.when(count > 0, (signed / 100).cast(AMOUNT_TYPE))


def insights_by_product(current: DataFrame) -> DataFrame:
    """Count, total and average amount of live transactions per product, fund and direction.

    NULL is a group value; the count includes NULL amounts, the total and the
    average do not; outflows keep their sign. Largest total first, NULL first.
    """
    grouped = current.groupBy("product", "fund", "type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast(SUM_TYPE).alias("total_amount"),
        F.count("amount").alias("_amounts"),
    )
    return grouped.select(
        "product",
        "fund",
        "type",
        "transaction_count",
        "total_amount",
        rounded_mean(F.col("total_amount"), F.col("_amounts")).alias("avg_amount"),
    ).orderBy(F.col("total_amount").desc_nulls_first())


def event_counts(labelled: DataFrame) -> DataFrame:
    """Events per loaded cut and label, ordered by file then label."""
    return (
        labelled.groupBy("delivery_id", "source_file", "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy("source_file", "event_type")
    )


def volume_by_product_fund(by_product: DataFrame) -> DataFrame:
    """Live transaction counts per product and fund, both directions together."""
    return (
        by_product.groupBy("product", "fund")
        .agg(F.sum("transaction_count").cast("bigint").alias("transaction_count"))
        .orderBy(F.col("product").asc_nulls_last(), F.col("fund").asc_nulls_last())
    )


NO_FUND = "(no fund)"


def pivot_product_fund(volume: DataFrame) -> DataFrame:
    """Product by fund matrix of live transaction counts; empty cells are 0.

    One column per fund, products sorted with NULL last. The NULL fund's column is
    ``(no fund)``; a fund of that name, or named like the product column, gets ``fund: ``
    before its name. The fund list comes from the aggregated volume.
    """
    taken = {NO_FUND, "product"}
    funds = [r["fund"] for r in volume.select("fund").distinct().collect()]
    names = {f: NO_FUND if f is None else f"fund: {f}" if f in taken else f for f in funds}
    cells = [
        F.sum(F.when(F.col("fund").eqNullSafe(F.lit(fund)), F.col("transaction_count")).otherwise(0)).alias(name)
        for fund, name in sorted(names.items(), key=lambda item: item[1])
    ]
    wide = volume.groupBy("product").agg(*cells) if cells else volume.select("product")
    return wide.orderBy(F.col("product").asc_nulls_last())


def signed_amount() -> Column:
    """What a transaction adds to a balance: inflows count up, outflows down, anything else and NULL amounts nothing."""
    amount = F.when(F.col("type") == INFLOW, F.col("amount")).when(F.col("type") == OUTFLOW, -F.col("amount"))
    return F.coalesce(amount, F.lit(0)).cast(AMOUNT_TYPE)


def net_flow(current: DataFrame) -> DataFrame:
    """Inflows, outflows and net flow per movement date and product.

    Rows without a movement date are skipped. A row whose branch takes a NULL
    amount adds nothing, so a sum is NULL only when every row of the group does.
    """
    amount = F.col("amount").cast(AMOUNT_TYPE)
    zero = F.lit(0).cast(AMOUNT_TYPE)
    is_in = F.col("type") == F.lit(INFLOW)
    is_out = F.col("type") == F.lit(OUTFLOW)
    return (
        current.where(F.col("movement_date").isNotNull())
        .groupBy("movement_date", "product")
        .agg(
            F.sum(F.when(is_in, amount).otherwise(zero)).cast(SUM_TYPE).alias("total_entradas"),
            F.sum(F.when(is_out, amount).otherwise(zero)).cast(SUM_TYPE).alias("total_salidas"),
            F.sum(F.when(is_in, amount).when(is_out, -amount).otherwise(zero))
            .cast(SUM_TYPE)
            .alias("net_flow"),
        )
        .orderBy(F.col("movement_date").asc_nulls_last(), F.col("product").asc_nulls_last())
    )


def net_flow_head(flow: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` net-flow rows in date then product order (a top-k, not a cap)."""
    return flow.orderBy(
        F.col("movement_date").asc_nulls_last(), F.col("product").asc_nulls_last()
    ).limit(n)


def net_flow_series(flow: DataFrame) -> DataFrame:
    """Each product's net flow as a numbered series in date order, one sort for all products.

    The window is per product, so one product's series is one task: a series
    has one point per movement date, which bounds it by the calendar.
    """
    by_date = Window.partitionBy("product").orderBy("movement_date")
    return flow.select(
        "product",
        F.row_number().over(by_date).cast("int").alias("point"),
        "movement_date",
        "net_flow",
    ).orderBy(F.col("product").asc_nulls_first(), "point")


def distinct_products(flow: DataFrame) -> DataFrame:
    """Products present in the net-flow series, NULL first, then binary order."""
    return flow.select("product").distinct().orderBy(F.col("product").asc_nulls_first())


def total_transaction_count(by_product: DataFrame) -> DataFrame:
    """Sum of the product summary's counts; equals the number of live transactions."""
    return by_product.agg(
        F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("bigint").alias("transaction_count")
    )


def current_by_date(current: DataFrame) -> DataFrame:
    """All live transactions in movement-date order, NULL dates last."""
    return current.orderBy(F.col("movement_date").asc_nulls_last())
