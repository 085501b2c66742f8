"""Conforming delivered rows to the raw archive's layout.

The raw archive keeps every row of every taken delivery exactly as delivered:
the eight business columns as text, untouched, plus lineage. A business column
the file did not carry is NULL, and columns the archive does not know are
dropped, so files whose layout drifts still land in one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutwise.functions.cleaning import BUSINESS_COLUMNS
from cutwise.sources.deliveries import Deliveries


def load_month(ts: Column | str) -> Column:
    """The load month of a timestamp as ``YYYY-MM`` in the session time zone (UTC)."""
    return F.date_format(ts, "yyyy-MM")


def conformed_columns(columns: Column | str = "columns") -> list[Column]:
    """The eight business columns as text; one the file did not list is NULL.

    ``columns`` holds the names the file physically had; names match case-sensitively.
    """
    listed = F.col(columns) if isinstance(columns, str) else columns
    return [
        F.when(F.array_contains(listed, name), F.col(name).cast("string")).alias(name)
        for name in BUSINESS_COLUMNS
    ]


def with_listed_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``row_no`` and the eight business columns of one delivery; one that its file did not list is NULL."""
    return rows.select("row_no", *[
        (F.col(name).cast("string") if name in columns else F.lit(None).cast("string")).alias(name)
        for name in BUSINESS_COLUMNS
    ])


def conform_file(df: DataFrame, *lineage: str) -> DataFrame:
    """Conform a file read with its own schema to ``lineage`` and the eight business columns.

    Missing columns become NULL text and extra columns are dropped. Floating
    point values go through a wide decimal first, so that ``12345678.5`` is
    written as plain digits rather than in scientific notation.
    """
    present = dict(df.dtypes)
    out = []
    for name in BUSINESS_COLUMNS:
        if name not in present:
            out.append(F.lit(None).cast("string").alias(name))
        elif present[name] in ("double", "float"):
            # Plain digits for finite values; NaN and infinities stay unparseable text.
            as_decimal = F.col(name).try_cast("decimal(38,18)")
            plain = F.regexp_replace(
                F.regexp_replace(as_decimal.cast("string"), r"0+\z", ""), r"\.\z", ""
            )
            out.append(F.when(as_decimal.isNotNull(), plain).otherwise(F.col(name).cast("string")).alias(name))
        else:
            out.append(F.col(name).cast("string").alias(name))
    return df.select(*lineage, *out)


def _has(name: str) -> str:
    return f"_has_{name}"


def delivery_layout(files: DataFrame, columns: Column | str = "columns") -> DataFrame:
    """Per delivery: one flag per business column telling whether the file carried it."""
    listed = F.col(columns) if isinstance(columns, str) else columns
    return files.select("*", *[F.array_contains(listed, name).alias(_has(name)) for name in BUSINESS_COLUMNS])


def raw_rows(cut_rows: DataFrame, deliveries: Deliveries) -> DataFrame:
    """Every row of every taken delivery, conformed, with lineage.

    Rows of skipped redeliveries are absent; rows without a client and repeated
    rows are kept. Everything constant per delivery (lineage, load month, which
    columns the file had) is computed once in the small delivery table, which
    is broadcast, so the per-row work is a map-side join and a projection.
    """
    per_delivery = delivery_layout(
        deliveries.taken.select(
            "delivery_id",
            F.col("file_name").alias("source_file"),
            "loaded_at",
            load_month("loaded_at").alias("load_month"),
            "columns",
        )
    ).drop("columns")
    return cut_rows.join(per_delivery, "delivery_id").select(
        "delivery_id",
        "row_no",
        *[F.when(F.col(_has(name)), F.col(name)).alias(name) for name in BUSINESS_COLUMNS],
        "source_file",
        "loaded_at",
        "load_month",
    )


def delivery_rows(cut_rows: DataFrame, cut_files: DataFrame, delivery_id: int) -> DataFrame:
    """The rows of one delivery, taken or not, conformed to the business columns.

    The delivery id is a literal, so the filter reaches the Parquet scan.
    """
    listed = cut_files.where(F.col("delivery_id") == F.lit(delivery_id)).select("delivery_id", "columns")
    return (
        cut_rows.where(F.col("delivery_id") == F.lit(delivery_id))
        .join(F.broadcast(listed), "delivery_id")
        .select("row_no", *conformed_columns())
    )
