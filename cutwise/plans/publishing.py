"""Publishing tables from a stored warehouse at a fixed place, and serving reads from them.

The published tables of one run belong together and are replaced together: readers see
the earlier ones until all new ones are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutwise.operators import quality, scd2, staging
from cutwise.plans import marts
from cutwise.plans.lookups import DEFAULT_LIMIT, DEFAULT_OFFSET
from cutwise.plans.model import CURRENT_COLUMNS, live_rows
from cutwise.plans.warehouse import COMPRESSION, LOADED, REPLACED, Load, Warehouse
from cutwise.storage import Releases

LISTING_SCHEMA = (
    "transaction_id string, id_cliente string, movement_date date, product string, amount decimal(18,2), description string, "
    "fund string, type string, commercial_name string, valid_from timestamp, last_updated_at timestamp, rank bigint, part int"
)


def published(warehouse: Warehouse) -> Releases:
    """The summary tables: ``current``, ``history``, ``by_product`` and ``by_change``."""
    return Releases(warehouse.spark, f"{warehouse.root}/published")


def _files(warehouse: Warehouse, loads: list[Load]) -> DataFrame:
    return warehouse.spark.createDataFrame(
        [(x.load_seq, x.filename, x.delivery_id) for x in loads], "load_seq int, file_name string, delivery_id bigint")


def replace_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Replace the published tables by ones of the stored history; return them, read back."""
    loads = [x for x in warehouse.loads() if x.status == LOADED]
    versions = warehouse.versions(loads)
    releases = published(warehouse)
    number = releases.begin()

    def store(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(releases.path(number, name))
        return releases.read(name, number)

    history = store("history", scd2.label_by_transaction(versions, _files(warehouse, loads)))
    current = store("current", live_rows(warehouse.open_versions(loads)))
    by_product = store("by_product", marts.insights_by_product(current))
    by_change = store("by_change", marts.event_counts(history))
    releases.complete(number)
    return {"current": current, "history": history, "by_product": by_product, "by_change": by_change}


def publish_marts(warehouse: Warehouse) -> dict[str, int]:
    """Replace the published tables, then run all quality checks; return the tables' row counts.

    A failed check of level error raises after all ran; the new tables stay published.
    """
    tables = replace_marts(warehouse)
    staged = staging.stage(warehouse.raw_of([x for x in warehouse.loads() if x.status == LOADED]))
    quality.raise_on_errors(quality.quality_report(staged, tables["current"], tables["history"]).collect())
    sizes = [t.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("rows")) for name, t in tables.items()]
    return {r["name"]: r["rows"] for r in reduce(DataFrame.unionByName, sizes).collect()}


def client_index(warehouse: Warehouse) -> Releases:
    """The live transactions in listing order: ``transactions``, ``parts``, ``clients`` and ``files``."""
    return Releases(warehouse.spark, f"{warehouse.root}/client_index")


def publish_client_index(warehouse: Warehouse) -> DataFrame:
    """Replace the stored listing and its index by client; return the index.

    The live transactions are dealt to tasks by ranges of (client, id) and sorted, so every
    stored part is a stretch of the listing, and a large client spans several parts.
    ``parts`` says where in the listing each part begins. A row's position is the number
    of rows in the parts before its own plus its place in that part.
    """
    releases = client_index(warehouse)
    number = releases.begin()
    spark = warehouse.spark
    order = ["id_cliente", "transaction_id"]
    live = live_rows(warehouse.open_versions(warehouse.loads()))
    rank_bits = F.lit((1 << 33) - 1)  # the id made below holds the task above these bits and the row's rank under them
    (
        live.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .select("*", (F.col("_id").bitwiseAND(rank_bits) + 1).alias("rank"), F.shiftright("_id", 33).cast("int").alias("part"))
        .drop("_id").write.option("compression", COMPRESSION).partitionBy("part").parquet(releases.path(number, "transactions"))
    )
    listed = _listed(releases, number)
    sizes = listed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    sizes.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"), "rows").write.parquet(
        releases.path(number, "parts"))
    spans = listed.groupBy("id_cliente", "part").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
    spans.join(releases.read("parts", number), "part").groupBy("id_cliente").agg(
        F.sum(F.col("last") - F.col("first") + 1).alias("transaction_count"),
        F.min(F.col("rows_before") + F.col("first")).alias("first_position"),
        F.max(F.col("rows_before") + F.col("last")).alias("last_position"),
    ).sort("id_cliente").write.parquet(releases.path(number, "clients"))
    ledger = warehouse.ledger().where(F.col("status") != REPLACED)
    ledger.select("filename", "batch_id", "processed_at", "row_count").write.parquet(releases.path(number, "files"))
    releases.complete(number)
    return releases.read("clients", number)


def publish_statements(warehouse: Warehouse) -> DataFrame:
    """Replace the stored account statements, one line for each live transaction with a date; return them.

    A balance runs through all of a client's lines, and one client may hold a large share of
    them. The lines are therefore dealt out by ranges of (client, date, id) and summed
    within each range; what a client's earlier ranges and months add up to is a small
    table of its own, joined back.
    """
    releases = Releases(warehouse.spark, f"{warehouse.root}/statements")
    number = releases.begin()
    partitions = int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
    (
        live_rows(warehouse.open_versions(warehouse.loads())).where(F.col("movement_date").isNotNull())
        .select("transaction_id", "id_cliente", F.trunc("movement_date", "month").alias("month"), "movement_date",
                marts.signed_amount().alias("movement"))
        .repartitionByRange(partitions, "id_cliente", "movement_date", "transaction_id")
        .withColumn("stretch", F.spark_partition_id()).write.option("compression", COMPRESSION).parquet(releases.path(number, "lines"))
    )
    lines = releases.read("lines", number)

    piece = ["id_cliente", "month", "stretch"]
    before = Window.partitionBy("id_cliente").orderBy("month", "stretch").rowsBetween(Window.unboundedPreceding, -1)
    in_month = Window.partitionBy("id_cliente", "month").orderBy("stretch")
    starts = (
        lines.groupBy(*piece).agg(F.count(F.lit(1)).alias("_lines"), F.sum("movement").alias("_total"))
        .withColumn("_balance", F.coalesce(F.sum("_total").over(before), F.lit(0)))
        .select(*piece, "_balance", F.first("_balance").over(in_month).cast(marts.SUM_TYPE).alias("opening_balance"),
                F.coalesce(F.sum("_lines").over(in_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_lines_before"))
    )
    so_far = Window.partitionBy(*piece).orderBy("movement_date", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    (
        lines.withColumn("_line", F.row_number().over(so_far)).withColumn("_sum", F.sum("movement").over(so_far))
        .join(starts, piece)
        .select("transaction_id", "id_cliente", "month", (F.col("_lines_before") + F.col("_line")).alias("line_no"), "movement_date",
                "movement", "opening_balance", (F.col("_balance") + F.col("_sum")).cast(marts.SUM_TYPE).alias("balance"))
        .write.option("compression", COMPRESSION).parquet(releases.path(number, "statements"))
    )
    releases.complete(number)
    return releases.read("statements", number)


def _listed(releases: Releases, number: int) -> DataFrame:
    """The stored listing; its schema is given, so that an empty one can be read too."""
    path = releases.path(number, "transactions")
    return releases.spark.read.schema(LISTING_SCHEMA).parquet(path)


def read_positions(releases: Releases, first: int, last: int) -> DataFrame:
    """Rows ``first`` to ``last`` of the listing, read from the parts that hold them alone."""
    number = releases.latest()
    parts = releases.read("parts", number)
    hit = parts.where((F.col("rows_before") < last) & (F.col("rows_before") + F.col("rows") >= first))
    span = hit.agg(F.coalesce(F.min("part"), F.lit(0)).alias("from"), F.coalesce(F.max("part"), F.lit(-1)).alias("to")).first()
    position = F.col("rows_before") + F.col("rank")
    return (
        _listed(releases, number).where(F.col("part").between(span["from"], span["to"])).join(parts, "part")
        .where(position.between(first, last)).select(position.alias("position"), *CURRENT_COLUMNS).orderBy("position")
    )


def read_page(releases: Releases, limit: int = DEFAULT_LIMIT, offset: int = DEFAULT_OFFSET) -> DataFrame:
    """One page of the listing, from the published tables alone."""
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must be non-negative")
    return read_positions(releases, offset + 1, offset + limit)


def read_client(releases: Releases, client: str) -> DataFrame:
    """All live transactions of one client, from the published tables alone."""
    span = releases.read("clients").where(F.col("id_cliente") == client).first()
    found = read_positions(releases, span["first_position"], span["last_position"]) if span else read_positions(releases, 1, 0)
    return found.drop("position")
