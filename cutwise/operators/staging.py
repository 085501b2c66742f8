"""Cleaning, typing and deduplicating raw rows into staged transactions.

The source has no transaction id: a transaction is identified by the hash of
its cleaned key (client, movement date, product, fund, direction), and a
correction is detected by the hash of its cleaned values (amount,
description, merchant). Within one delivery the same key can appear several
times; the last row of the file (highest ``row_no``) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutwise.functions.cleaning import KEY_COLUMNS, cleaned_columns, row_hash, transaction_id

CLEAN_COLUMNS = (
    "id_cliente",
    "movement_date",
    "product",
    "amount",
    "description",
    "fund",
    "type",
    "commercial_name",
)

STAGED_COLUMNS = (
    "transaction_id",
    *CLEAN_COLUMNS,
    "source_file",
    "delivery_id",
    "loaded_at",
    "row_no",
    "row_hash",
)


def clean_rows(raw: DataFrame) -> DataFrame:
    """Apply the cleaning rules to every raw row, dropping and deduplicating nothing.

    Keeps the lineage columns and adds ``has_client``.
    """
    return raw.select(
        "delivery_id",
        "row_no",
        *cleaned_columns(),
        "source_file",
        "loaded_at",
    ).withColumn("has_client", F.col("id_cliente").isNotNull())


def last_row_per(df: DataFrame, *group: str) -> DataFrame:
    """Keep the row with the highest ``row_no`` of each group; NULL group values compare equal.

    The rows are dealt out by group before they are ranked. Ranked at once, every task would
    first sort all it reads, which takes memory in proportion to a whole file and drops little,
    as few rows share a group.
    """
    last_first = Window.partitionBy(*group).orderBy(F.col("row_no").desc())
    return (
        df.repartition(*group).withColumn("_rank", F.row_number().over(last_first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def with_hashes(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("transaction_id", transaction_id()).withColumn("row_hash", row_hash())


def stage(raw: DataFrame) -> DataFrame:
    """Staged transactions: rows with a client, one per delivery and key, with both hashes."""
    kept = clean_rows(raw).where("has_client")
    return with_hashes(last_row_per(kept, "delivery_id", *KEY_COLUMNS)).select(*STAGED_COLUMNS)


def tracked_rows(raw: DataFrame) -> DataFrame:
    """The staged row that counts for each transaction id of a single delivery.

    Two staged rows of one delivery can share a transaction id when their keys
    differ only in ways the hash cannot see; the higher ``row_no`` counts. The
    row with the highest ``row_no`` of an id is also the highest of its own key,
    so a single deduplication on the id gives the same rows as staging first.
    """
    kept = with_hashes(clean_rows(raw).where("has_client"))
    return last_row_per(kept, "transaction_id").select(*STAGED_COLUMNS)


def latest_per_transaction(staged: DataFrame) -> DataFrame:
    """Reduce staged rows to one per delivery and transaction id, the highest ``row_no``."""
    return last_row_per(staged, "delivery_id", "transaction_id")
