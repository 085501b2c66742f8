"""Audits of deliveries and of the cleaning rules.

These answer "what did we receive and what did the rules make of it": file
profiles, schema drift, redeliveries, parse audits per distinct raw text,
quarantined and superseded rows. All are aggregations or map-side joins with
the (bounded) file listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutwise.functions import cleaning as C
from cutwise.operators.staging import CLEAN_COLUMNS
from cutwise.sources.deliveries import Deliveries


def profile_cuts(cut_files: DataFrame, cut_rows: DataFrame, deliveries: Deliveries, exact: bool = True) -> DataFrame:
    """Per delivered file: column count, row count and distinct raw client ids (NULL is one value).

    ``exact=False`` estimates the distinct count with HyperLogLog++ (relative
    standard deviation 1%), which needs no shuffle of the client values.
    """
    null_seen = F.max(F.col("id_cliente").isNull().cast("int"))
    if exact:
        name, distinct, out_type = "distinct_clients", F.count_distinct("id_cliente"), "bigint"
    else:
        name, distinct, out_type = "distinct_clients_est", F.approx_count_distinct("id_cliente", 0.01), "double"
    per_file = cut_rows.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("row_count"), (distinct + null_seen).alias(name)
    )
    files = cut_files.select("delivery_id", "file_name", F.size("columns").cast("int").alias("column_count"))
    out = files.join(per_file, "delivery_id", "left").select(
        "delivery_id",
        "file_name",
        "column_count",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.col(name), F.lit(0)).cast(out_type).alias(name),
    )
    return out if exact else out.select("delivery_id", "row_count", name)


def schema_drift_report(cut_files: DataFrame) -> DataFrame:
    """Per file: expected columns it lacks, columns it adds, and whether its order differs."""
    expected = F.array(*[F.lit(c) for c in C.BUSINESS_COLUMNS])
    cols = F.col("columns")
    missing = F.filter(expected, lambda x: ~F.array_contains(cols, x))
    extra = F.filter(cols, lambda x: ~F.array_contains(expected, x))
    had_in_file_order = F.filter(cols, lambda x: F.array_contains(expected, x))
    had_in_expected_order = F.filter(expected, lambda x: F.array_contains(cols, x))
    return cut_files.select(
        "delivery_id",
        "file_name",
        missing.alias("missing"),
        extra.alias("extra"),
        (had_in_file_order != had_in_expected_order).alias("reordered"),
    )


def skipped_deliveries(cut_rows: DataFrame, deliveries: Deliveries) -> DataFrame:
    """Deliveries skipped because their file name was already taken, and whether content differed.

    Content is compared as multisets of the eight business texts (row order
    ignored, NULL equal to NULL): per distinct row text, the counts on both
    sides must match. The comparison is one aggregation keyed by the text, so
    it needs no pairing of rows.
    """
    pairs = deliveries.listing.where(~F.col("taken")).select(
        "delivery_id", "file_name", "delivered_at", "taken_delivery_id"
    )
    # Each row votes +1 for the skipped side and -1 for the taken side of its pair.
    sides = pairs.select(
        F.col("delivery_id").alias("_pair"), F.col("delivery_id").alias("_side"), F.lit(1).alias("_sign")
    ).unionByName(
        pairs.select(
            F.col("delivery_id").alias("_pair"),
            F.col("taken_delivery_id").alias("_side"),
            F.lit(-1).alias("_sign"),
        )
    )
    rows = cut_rows.join(sides, F.col("delivery_id") == F.col("_side"))
    balance = rows.groupBy("_pair", *C.BUSINESS_COLUMNS).agg(F.sum("_sign").alias("_balance"))
    differs = (
        balance.where(F.col("_balance") != 0)
        .groupBy("_pair")
        .agg(F.lit(True).alias("content_differs"))
    )
    return pairs.join(differs, F.col("delivery_id") == F.col("_pair"), "left").select(
        "delivery_id",
        "file_name",
        "delivered_at",
        "taken_delivery_id",
        F.coalesce(F.col("content_differs"), F.lit(False)).alias("content_differs"),
    )


def date_parse_audit(raw: DataFrame) -> DataFrame:
    """Each distinct raw date text (NULL included), its parse and how often it occurs."""
    return raw.groupBy(F.col("date").alias("raw_date")).agg(F.count(F.lit(1)).alias("row_count")).select(
        "raw_date", C.parse_movement_date("raw_date").alias("movement_date"), "row_count"
    )


def amount_parse_audit(raw: DataFrame) -> DataFrame:
    """Each distinct raw amount text (NULL included), its parse and how often it occurs."""
    return raw.groupBy(F.col("amount").alias("raw_amount")).agg(F.count(F.lit(1)).alias("row_count")).select(
        "raw_amount", C.parse_amount("raw_amount").alias("amount"), "row_count"
    )


LABEL_RULES = {
    "product": C.blank_to_null,
    "fund": C.normalize_fund,
    "type": C.normalize_type,
    "commercial_name": C.normalize_commercial_name,
}


def label_normalization_audit(raw: DataFrame) -> DataFrame:
    """Every distinct raw spelling of product, fund, type and merchant with its cleaned value.

    The four columns are unpivoted into (column_name, raw_value) and counted in
    one aggregation; each group then gets the cleaning rule of its column.
    """
    long = raw.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value"))
                    for name in LABEL_RULES
                ]
            )
        )
    )
    counted = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))
    clean = None
    for name, rule in LABEL_RULES.items():
        branch = rule(F.col("raw_value"))
        clean = F.when(F.col("column_name") == name, branch) if clean is None else clean.when(
            F.col("column_name") == name, branch
        )
    return counted.select("column_name", "raw_value", clean.alias("clean_value"), "row_count")


REJECTED_COLUMNS = (
    "delivery_id",
    "row_no",
    "source_file",
    *C.BUSINESS_COLUMNS,
    "reason",
)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be tracked because their client id is NULL or only spaces."""
    return raw.where(~C.has_client("id_cliente")).withColumn(
        "reason", F.lit("missing_client")
    ).select(*REJECTED_COLUMNS)


def clean_cut_rows(cleaned: DataFrame) -> DataFrame:
    """Every raw row with the cleaning rules applied, nothing dropped."""
    return cleaned.select("delivery_id", "row_no", *CLEAN_COLUMNS, "has_client")


def superseded_duplicates(cleaned: DataFrame) -> DataFrame:
    """Rows dropped because a later row of the same delivery has the same transaction key.

    Rows are put together by the key's own columns, once: a key has few rows in a delivery.
    """
    of_key = Window.partitionBy("delivery_id", *C.KEY_COLUMNS)
    rows = cleaned.where("has_client").select(
        "delivery_id", "row_no", *C.KEY_COLUMNS, *C.VALUE_COLUMNS,
    ).withColumn("_kept", F.max(F.struct("row_no", *C.VALUE_COLUMNS)).over(of_key))
    same = F.lit(True)
    for c in C.VALUE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_kept.{c}"))
    return rows.where(F.col("row_no") != F.col("_kept.row_no")).select(
        "delivery_id", "row_no", F.col("_kept.row_no").alias("kept_row_no"), same.alias("same_values"))


def key_collisions(staged: DataFrame) -> DataFrame:
    """Staged rows of one delivery sharing a transaction id although their keys differ."""
    return (
        staged.groupBy("delivery_id", "transaction_id")
        .agg(F.count(F.lit(1)).alias("staged_rows"), F.max("row_no").alias("kept_row_no"))
        .where(F.col("staged_rows") >= 2)
    )


def pending_cuts(cut_files: DataFrame, ledger_cutoff, run_time) -> DataFrame:
    """Files a run at ``run_time`` would load: in the folder, not in the ledger, by file name.

    The ledger holds every file name delivered before ``ledger_cutoff``; the
    folder holds, per file name, the latest delivery before ``run_time``.
    Content is never compared. ``run_order`` is binary file-name order.
    """
    ledger = cut_files.where(F.col("delivered_at") < ledger_cutoff).select("file_name").distinct()
    latest = Window.partitionBy("file_name").orderBy(F.col("delivered_at").desc(), F.col("delivery_id").desc())
    folder = (
        cut_files.where(F.col("delivered_at") < run_time)
        .withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
    )
    pending = folder.join(ledger, "file_name", "left_anti")
    by_name = Window.orderBy("file_name")
    return pending.select(
        "file_name",
        "delivery_id",
        "delivered_at",
        F.row_number().over(by_name).cast("int").alias("run_order"),
    )


def candidate_keys() -> list[tuple[str, ...]]:
    """The identifying columns, and every key that lacks one of them or has one value column more."""
    key = C.KEY_COLUMNS
    return [key, *[tuple(c for c in key if c != left_out) for left_out in key], *[(*key, added) for added in C.VALUE_COLUMNS]]


def identity_key_audit(cleaned: DataFrame, batches: DataFrame) -> DataFrame:
    """How each candidate key would do: rows it merges within a cut, and keys that the next cut lacks.

    A key that is too narrow merges different transactions; one that is too wide turns
    corrections into deletions. Rows equal in all columns count once. Most rows come again in
    the next cut, so equal ones are first put together, with the numbers of their cuts. One
    aggregation over grouping sets then serves all keys. A key's group holds no rows, only the
    different sets of cuts in which its rows occur.
    """
    spark = cleaned.sparkSession
    last = batches.agg(F.max("batch_no")).first()[0] or 0
    rows = (
        cleaned.where("has_client").join(batches.select("delivery_id", "batch_no"), "delivery_id")
        .groupBy(*CLEAN_COLUMNS).agg(F.array_sort(F.collect_set("batch_no")).alias("in_cuts"))
    )
    sets = candidate_keys()
    # grouping_id has a bit for each column, the first one highest, set where the column is left out.
    ids = [sum(1 << (len(CLEAN_COLUMNS) - 1 - i) for i, c in enumerate(CLEAN_COLUMNS) if c not in key) for key in sets]
    keys = rows.groupingSets([[F.col(c) for c in key] for key in sets], *[F.col(c) for c in CLEAN_COLUMNS]).agg(
        F.grouping_id().alias("key_id"), F.sum(F.size("in_cuts")).alias("rows"),
        F.array_distinct(F.flatten(F.collect_set("in_cuts"))).alias("cuts"))
    lacking = F.array_except(F.transform("cuts", lambda no: no + 1), "cuts")
    found = keys.groupBy("key_id").agg(
        F.sum(F.col("rows") - F.size("cuts")).alias("merged"), F.sum(F.size(F.filter(lacking, lambda no: no <= last))).alias("lost"))
    names = spark.createDataFrame([(i, ",".join(key)) for i, key in zip(ids, sets)], "key_id bigint, key_columns string")
    return names.join(found, "key_id", "left").select(
        "key_columns", F.coalesce("merged", F.lit(0)).cast("bigint").alias("merged_rows"),
        F.coalesce("lost", F.lit(0)).cast("bigint").alias("lost_keys"))
