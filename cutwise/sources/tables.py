"""Reading the input tables and the schemas of everything this library writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUT_FILES = "cut_files"
CUT_ROWS = "cut_rows"
LOOKUP_REQUESTS = "lookup_requests"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


RAW_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("id_cliente", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("fund", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("commercial_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("delivery_id", T.LongType()),
        # Partition columns of the raw archive; typed here so that values like 007 stay text.
        T.StructField("load_month", T.StringType()),
        T.StructField("raw_id", T.StringType()),
    ]
)

RAW_COLUMNS = (
    "delivery_id",
    "row_no",
    "id_cliente",
    "date",
    "product",
    "amount",
    "description",
    "fund",
    "type",
    "commercial_name",
    "source_file",
    "loaded_at",
    "load_month",
)

HISTORY_COLUMNS = (
    "transaction_id",
    "id_cliente",
    "movement_date",
    "product",
    "amount",
    "description",
    "fund",
    "type",
    "commercial_name",
    "row_hash",
    "source_file",
    "delivery_id",
    "valid_from",
    "valid_to",
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("id_cliente", T.StringType()),
        T.StructField("movement_date", T.DateType()),
        T.StructField("product", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("description", T.StringType()),
        T.StructField("fund", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("commercial_name", T.StringType()),
        T.StructField("row_hash", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)

# Which load opened and which one closed a version; load times may coincide, these do not.
SEQUENCE_COLUMNS = ("opened_seq", "closed_seq")

STORED_HISTORY_SCHEMA = T.StructType(
    [
        *HISTORY_SCHEMA.fields,
        T.StructField("opened_seq", T.IntegerType()),
        T.StructField("closed_seq", T.IntegerType()),
        # Partition columns of the stored history.
        T.StructField("step_id", T.StringType()),
        T.StructField("part", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("load_seq", T.IntegerType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("raw_id", T.StringType()),
        T.StructField("step_id", T.StringType()),
        T.StructField("opened", T.LongType()),
        T.StructField("closed", T.LongType()),
        T.StructField("live", T.LongType()),
        T.StructField("full", T.BooleanType()),
    ]
)
