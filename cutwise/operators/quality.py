"""Data-quality checks over staging, current state and history.

A check returns its violations; a report aggregates each table once (all of
its checks in a single pass) and gives each check a status: ``pass`` when it
found nothing, otherwise its severity. ``error`` fails the run, ``warn`` only
reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ERROR = "error"
WARN = "warn"

# (table, column, severity) of the not-null checks.
NOT_NULL_CHECKS = (
    ("staging", "id_cliente", ERROR),
    ("staging", "amount", WARN),
    ("staging", "row_hash", ERROR),
    ("current", "id_cliente", ERROR),
    ("history", "id_cliente", ERROR),
)

# (table, column, accepted values, severity) of the accepted-values checks.
ACCEPTED_VALUE_CHECKS = (
    ("staging", "type", ("entrada", "salida"), WARN),
    ("history", "event_type", ("new", "corrected", "deleted"), ERROR),
)


class QualityCheckFailed(RuntimeError):
    """Raised after all checks ran when at least one error-level check failed."""


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """The five not-null checks with their violation counts, one aggregation per table."""
    parts = []
    for table in ("staging", "current", "history"):
        checks = [(c, s) for t, c, s in NOT_NULL_CHECKS if t == table]
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c, _ in checks]
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.lit(s).alias("severity"),
                    F.col(c).cast("bigint").alias("failures"),
                )
                for c, s in checks
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL values outside each accepted list, and the rows holding them."""
    parts = []
    for table, column, accepted, severity in ACCEPTED_VALUE_CHECKS:
        bad = tables[table].where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        per_value = bad.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
        parts.append(
            per_value.agg(
                F.count(F.lit(1)).alias("failures"),
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("bad_rows"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(severity).alias("severity"),
                "failures",
                "bad_rows",
            )
        )
    return parts[0].unionByName(parts[1])


def check_zero_amount(staged: DataFrame) -> DataFrame:
    """Staged rows with a direction but a zero amount, across all batches (a warning)."""
    return staged.where(F.col("type").isNotNull() & (F.col("amount") == 0)).select(
        "delivery_id", "row_no", "id_cliente", "amount", "type"
    )


def check_unique(current: DataFrame) -> DataFrame:
    """Transaction ids with more than one live version."""
    return (
        current.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def snapshot_integrity(history: DataFrame) -> DataFrame:
    """Broken validity per transaction: several open versions, overlaps, empty intervals.

    Intervals are half-open and a NULL end is unbounded, so an empty interval
    overlaps nothing. With versions ordered by start, a version overlaps an earlier
    one when the running maximum of earlier ends passes its start, and a later one
    when a later start falls before its end. One window pass and one aggregation,
    both keyed by id.
    """
    far = F.lit("9999-12-31 23:59:59").cast("timestamp")
    end = F.coalesce(F.col("valid_to"), far)
    order = Window.partitionBy("transaction_id").orderBy("valid_from")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(1, Window.unboundedFollowing)
    filled = end > F.col("valid_from")
    flagged = history.select(
        "transaction_id",
        F.col("valid_to").isNull().alias("_open"),
        (
            filled
            & (
                F.coalesce(F.max(F.when(filled, end)).over(earlier) > F.col("valid_from"), F.lit(False))
                | F.coalesce(F.min(F.when(filled, F.col("valid_from"))).over(later) < end, F.lit(False))
            )
        ).alias("_overlap"),
        (F.col("valid_to") <= F.col("valid_from")).alias("_empty"),
    )
    per_id = flagged.groupBy("transaction_id").agg(
        F.count_if("_open").alias("several_open"),
        F.count_if("_overlap").alias("overlap"),
        F.count_if(F.coalesce(F.col("_empty"), F.lit(False))).alias("empty_interval"),
    )
    problems = per_id.select(
        "transaction_id",
        F.inline(
            F.array(
                F.struct(F.lit("several_open").alias("problem"), F.col("several_open").alias("rows")),
                F.struct(F.lit("overlap").alias("problem"), F.col("overlap").alias("rows")),
                F.struct(F.lit("empty_interval").alias("problem"), F.col("empty_interval").alias("rows")),
            )
        ),
    )
    keep = F.when(F.col("problem") == "several_open", F.col("rows") > 1).otherwise(F.col("rows") > 0)
    return problems.where(keep).select("transaction_id", "problem", F.col("rows").cast("bigint").alias("rows"))


def quality_report(staged: DataFrame, current: DataFrame, history: DataFrame) -> DataFrame:
    """All eight checks with a status each: ``pass``, or the check's severity. Each table is read once."""
    tables = {"staging": staged, "current": current, "history": history}
    parts = []
    for table, rows in tables.items():
        checks = [(f"{table}_{c}_not_null", s, F.count_if(F.col(c).isNull())) for t, c, s in NOT_NULL_CHECKS if t == table]
        # Values outside the list are counted once each.
        checks += [
            (f"{table}_{c}_accepted", s, F.count_distinct(F.when(~F.col(c).isin(*accepted), F.col(c))))
            for t, c, accepted, s in ACCEPTED_VALUE_CHECKS if t == table
        ]
        if table == "staging":
            zero = F.col("type").isNotNull() & (F.col("amount") == 0)
            checks.append(("staging_amount_not_zero_when_typed", WARN, F.count_if(zero)))
        counts = rows.agg(*[count.alias(name) for name, _, count in checks])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), F.col(name).cast("bigint").alias("failures"))
            for name, severity, _ in checks]))))
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return reduce(DataFrame.unionByName, parts).withColumn("status", status)


def raise_on_errors(report_rows: list) -> None:
    """Fail after all checks ran when any check has status ``error``."""
    failed = [r["check_name"] for r in report_rows if r["status"] == ERROR]
    if failed:
        raise QualityCheckFailed("error-level checks failed: " + ", ".join(failed))
