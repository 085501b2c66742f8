"""Loading with a guard: cuts that would overturn much of the live state wait until someone releases them.

A partial extract looks like a full one in which most transactions were deleted. The
guard measures each cut against the open versions as it is applied, so a normal cut costs
nothing extra. The rows of a held cut are stored under ``held/hold_id=<hold>/``, apart from the
raw archive, and ``holds`` has one row for each with the counts that held it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutwise.functions.cleaning import BUSINESS_COLUMNS
from cutwise.plans.ingest import apply_load, arrivals
from cutwise.plans.warehouse import Warehouse, new_load_id
from cutwise.sources.raw import with_listed_columns
from cutwise.storage import path_exists

HOLD_SCHEMA = "delivery_id bigint, file_name string, delivered_us bigint, closing bigint, open_before bigint, hold_id string"
HELD_ROW_SCHEMA = ", ".join(["row_no bigint", *[f"`{c}` string" for c in BUSINESS_COLUMNS], "hold_id string"])


def holds(warehouse: Warehouse) -> DataFrame:
    """Every delivery that was ever held: how many versions it would have closed, of how many open ones."""
    path = f"{warehouse.root}/holds"
    if not path_exists(warehouse.spark, path):
        return warehouse.spark.createDataFrame([], HOLD_SCHEMA)
    return warehouse.spark.read.schema(HOLD_SCHEMA).parquet(path)


def held_rows(warehouse: Warehouse, hold_id: str) -> DataFrame:
    """The rows of a held delivery, as delivered."""
    stored = warehouse.spark.read.schema(HELD_ROW_SCHEMA).parquet(f"{warehouse.root}/held")
    return stored.where(F.col("hold_id") == hold_id).drop("hold_id")


def _hold(warehouse: Warehouse, delivery: dict, rows: DataFrame, closing: int, open_before: int) -> None:
    """Store a delivery's rows, then its entry among the holds; without the entry, the delivery is judged again."""
    hold_id = new_load_id(delivery["delivery_id"])
    (
        rows.select("row_no", *BUSINESS_COLUMNS, F.lit(hold_id).alias("hold_id"))
        .write.mode("append").partitionBy("hold_id").parquet(f"{warehouse.root}/held")
    )
    entry = (delivery["delivery_id"], delivery["file_name"], delivery["delivered_us"], closing, open_before, hold_id)
    warehouse.spark.createDataFrame([entry], HOLD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{warehouse.root}/holds")


def guarded_ingest(warehouse: Warehouse, cut_files: DataFrame, cut_rows: DataFrame, percent: float = 33,
                   released: tuple[int, ...] = ()) -> list[int]:
    """Load pending deliveries in arrival order, holding those that close over ``percent`` percent of the open versions.

    Deliveries in ``released`` are never held. A held one changes neither history nor ledger, and
    a later delivery of its file name is judged afresh. Each delivery has one turn: a later run does
    not judge a held one again (see ``release``). Returns the deliveries held by this run.
    """
    loads = warehouse.loads()
    judged = {r["delivery_id"] for r in holds(warehouse).select("delivery_id").collect()}
    held = []
    for d in arrivals(cut_files):
        if d["delivery_id"] in judged or any(x.filename == d["file_name"] for x in loads):
            continue
        rows = with_listed_columns(cut_rows.where(F.col("delivery_id") == F.lit(d["delivery_id"])), d["columns"])
        refused = []

        def accept(closing: int, open_before: int) -> bool:
            too_many = d["delivery_id"] not in released and 100 * closing > percent * open_before
            if too_many:
                refused.append((closing, open_before))
            return not too_many

        loads = apply_load(warehouse, loads, rows, d["file_name"], d["delivery_id"], d["delivered_us"], accept=accept)
        if refused:
            _hold(warehouse, d, rows, *refused[0])
            held.append(d["delivery_id"])
    return held


def release(warehouse: Warehouse, delivery_id: int, released_us: int) -> None:
    """Apply a held delivery after all, on top of what has been loaded since, from the rows kept for it.

    ``released_us`` becomes its load time, in epoch microseconds. A delivery that is not held, or whose
    file name has been loaded in the meantime, raises ``ValueError``.
    """
    hold = holds(warehouse).where(F.col("delivery_id") == F.lit(delivery_id)).first()
    loads = warehouse.loads()
    if hold is None or any(x.filename == hold["file_name"] for x in loads):
        raise ValueError(f"delivery {delivery_id} is not waiting for a release")
    if loads and released_us < loads[-1].processed_us:
        raise ValueError("a release cannot precede the last load")
    apply_load(warehouse, loads, held_rows(warehouse, hold["hold_id"]), hold["file_name"], delivery_id, released_us)
