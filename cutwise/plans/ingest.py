"""Loading cuts into a stored warehouse: one by one as they arrive, or all at once as a backfill.

A delivery whose file name is in the ledger is skipped. Every other one goes through the
same steps: append its rows to the raw archive, stage them, apply them to the open
versions, and write the ledger last. A run stopped at any point leaves no ledger row for a
partly applied delivery, so the next run takes it again from the start and ends in the
same state as an uninterrupted one. Each load costs one cut and the live set, not the history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutwise.functions.cleaning import BUSINESS_COLUMNS
from cutwise.operators import scd2, staging
from cutwise.plans.model import CutModel
from cutwise.plans.warehouse import Load, Warehouse, applied, new_load_id, store_full_next, with_live_counts
from cutwise.sources.deliveries import Deliveries, plan_deliveries
from cutwise.sources.raw import load_month, with_listed_columns

__all__ = [
    "Load", "Warehouse", "apply_load", "archive", "arrivals", "ingest_deliveries", "replay_into", "step_event_counts",
]


def _load_time(load: Load):
    """The load time as a Spark literal, carried as epoch microseconds."""
    return F.timestamp_micros(F.lit(load.processed_us))


def archive(warehouse: Warehouse, loads: list[Load], rows: DataFrame, filename: str, delivery_id: int,
            loaded_us: int) -> tuple[Load, bool]:
    """Append a delivery's rows (``row_no`` and the eight text columns) to the raw archive.

    Returns its ledger row, not yet written, and whether any row has a client, that is,
    whether there is something to apply.
    """
    raw_id = new_load_id(delivery_id)
    load = Load(
        filename, delivery_id, loaded_us, load_seq=max((x.load_seq for x in loads), default=0) + 1, row_count=0,
        raw_id=raw_id, live=loads[-1].live if loads else 0,
    )
    counts = warehouse.write_raw(
        rows.select(
            "row_no", *BUSINESS_COLUMNS,
            F.lit(filename).alias("source_file"),
            F.lit(delivery_id).cast("bigint").alias("delivery_id"),
            _load_time(load).alias("loaded_at"),
            load_month(_load_time(load)).alias("load_month"),
            F.lit(raw_id).alias("raw_id"),
        )
    )
    return replace(load, row_count=counts["rows"]), counts["with_client"] > 0


def apply_load(warehouse: Warehouse, loads: list[Load], rows: DataFrame, filename: str, delivery_id: int, loaded_us: int,
               after_step: Callable[[list[Load]], None] | None = None,
               accept: Callable[[int, int], bool] | None = None) -> list[Load]:
    """Load one delivery on top of ``loads`` and return the ledger with it.

    ``after_step`` runs between the history step and the ledger, for results that must
    not be lost either. A delivery without valid rows changes nothing but the ledger.
    ``accept`` is asked before the ledger is written, with the number of versions closed and of
    those open before; if it declines, ``loads`` is returned, and nobody reads what was written.
    """
    load, has_rows = archive(warehouse, loads, rows, filename, delivery_id, loaded_us)
    if has_rows:
        full = store_full_next(loads)
        cut = staging.tracked_rows(warehouse.raw_of([load]))
        step = scd2.apply_cut(warehouse.open_versions(loads), cut, _load_time(load), load.load_seq, keep=full)
        changed = warehouse.write_history(step.withColumn("step_id", F.lit(load.raw_id)))
        if accept and not accept(changed["closed"], load.live):
            return loads
        live = load.live + changed["opened"] - changed["closed"]
        load = replace(load, step_id=load.raw_id, opened=changed["opened"], closed=changed["closed"], live=live, full=full)
        if after_step:
            after_step([*loads, load])
    warehouse.write_ledger([*loads, load])
    return [*loads, load]


def arrivals(cut_files: DataFrame) -> list[dict]:
    """The file listing on the driver, in arrival order: one small row per delivery."""
    return [r.asDict() for r in cut_files.select(
        "delivery_id", "file_name", "columns", "delivered_at", F.unix_micros("delivered_at").alias("delivered_us"),
    ).orderBy("delivered_at", "file_name").collect()]


def untaken(loads: list[Load], listing: Iterable[dict]) -> list[dict]:
    """The first delivery of each file name that the ledger lacks."""
    names = {x.filename for x in loads}
    taken = []
    for d in listing:
        if d["file_name"] not in names:
            names.add(d["file_name"])
            taken.append(d)
    return taken


def ingest_deliveries(warehouse: Warehouse, cut_files: DataFrame, cut_rows: DataFrame, max_load_seq: int | None = None) -> list[int]:
    """Load every pending delivery in arrival order, one batch at a time.

    An exception stops the run at that batch; the next run resumes there.
    ``max_load_seq`` stops after that many taken deliveries. Returns the
    delivery ids loaded by this run.
    """
    loads = warehouse.loads()
    done = []
    for d in untaken(loads, arrivals(cut_files)):
        if max_load_seq is not None and loads and loads[-1].load_seq >= max_load_seq:
            break
        rows = with_listed_columns(cut_rows.where(F.col("delivery_id") == F.lit(d["delivery_id"])), d["columns"])
        loads = apply_load(warehouse, loads, rows, d["file_name"], d["delivery_id"], d["delivered_us"])
        done.append(d["delivery_id"])
    return done


def step_event_counts(warehouse: Warehouse, loads: list[Load]) -> DataFrame:
    """Events of the last load, labelled per transaction, from what its step wrote.

    A version opened by the step is ``corrected`` when the id had one before, closed by
    this step or an earlier one; otherwise it is ``new``. A version closed without a
    successor is a deletion.
    """
    step = loads[-1]
    opened = warehouse.step_part([step], "opened").select("transaction_id")
    closed = warehouse.step_part([step], "closed").select("transaction_id")
    seen = warehouse.step_part(applied(loads), "closed").select("transaction_id").distinct().withColumn("_seen", F.lit(True))
    labelled_open = opened.join(seen, "transaction_id", "left").select(
        F.when(F.col("_seen"), F.lit("corrected")).otherwise(F.lit("new")).alias("event_type")
    )
    deleted = closed.join(opened, "transaction_id", "left_anti").select(F.lit("deleted").alias("event_type"))
    return (
        labelled_open.unionByName(deleted)
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(
            F.lit(step.delivery_id).cast("bigint").alias("delivery_id"),
            F.lit(step.filename).alias("source_file"),
            "event_type",
            "event_count",
        )
    )


def write_versions(warehouse: Warehouse, versions: DataFrame, loads: list[Load], run: str) -> list[Load]:
    """Store a whole history as if its loads had written it step by step; return them with their steps.

    Each version is stored with the load that opened it, and again with the one that
    closed it. The last load also stores the open versions that it kept, so that reading them
    takes no join. Every task writes what it holds of each step, so the rows are not shuffled again.
    """
    last = max((x.load_seq for x in loads), default=0)
    columns = [F.col(c) for c in versions.columns if c not in ("valid_to", "closed_seq")]
    no_end = [F.lit(None).cast("timestamp").alias("valid_to"), F.lit(None).cast("int").alias("closed_seq")]
    opened = F.struct(*columns, *no_end, F.col("opened_seq").alias("_seq"), F.lit("opened").alias("part"))
    closed = F.when(
        F.col("closed_seq").isNotNull(),
        F.struct(*columns, "valid_to", "closed_seq", F.col("closed_seq").alias("_seq"), F.lit("closed").alias("part")),
    )
    kept = F.when(
        F.col("closed_seq").isNull() & (F.col("opened_seq") != last),
        F.struct(*columns, *no_end, F.lit(last).alias("_seq"), F.lit("kept").alias("part")),
    )
    rows = versions.select(F.inline(F.filter(F.array(opened, closed, kept), lambda v: v.isNotNull())))
    steps = rows.withColumn("step_id", F.concat(F.col("_seq").cast("string"), F.lit(f"-{run}")))
    warehouse.write_history(steps)
    named = [replace(x, step_id=f"{x.load_seq}-{run}", full=x.load_seq == last) for x in loads]
    counts = {
        r["load_seq"]: r for r in warehouse.step_part(named, "opened", "closed")
        .groupBy(F.coalesce("closed_seq", "opened_seq").alias("load_seq"))
        .agg(F.count_if(F.col("closed_seq").isNull()).alias("opened"), F.count("closed_seq").alias("closed")).collect()
    }
    none = {"opened": 0, "closed": 0}
    return [replace(x, **{k: (counts.get(x.load_seq) or none)[k] for k in none}) for x in named]


def archive_all(warehouse: Warehouse, model: CutModel, run: str) -> list[Load]:
    """Append all taken deliveries of the model to the raw archive; return their ledger rows, not yet written.

    Every task writes the rows it reads straight to their deliveries' folders, without a shuffle.
    """
    token = F.concat(F.col("delivery_id").cast("string"), F.lit(f"-{run}"))
    warehouse.write_raw(model.raw.withColumn("raw_id", token))
    taken = model.taken.select("file_name", "delivery_id", F.unix_micros("loaded_at").alias("us"), "load_seq").collect()
    loads = [
        Load(r["file_name"], r["delivery_id"], r["us"], r["load_seq"], 0, f"{r['delivery_id']}-{run}") for r in taken
    ]
    rows = {r["delivery_id"]: r["count"] for r in warehouse.raw_of(loads).groupBy("delivery_id").count().collect()}
    return sorted((replace(x, row_count=rows.get(x.delivery_id, 0)) for x in loads), key=lambda x: x.load_seq)


def first_taken(cut_files: DataFrame, cut_rows: DataFrame, max_load_seq: int | None = None) -> CutModel:
    """The model of the deliveries that a loader takes, or of the first of them."""
    deliveries = plan_deliveries(cut_files, cut_rows)
    if max_load_seq is not None:
        deliveries = Deliveries(deliveries.listing, deliveries.taken.where(F.col("load_seq") <= max_load_seq))
    return CutModel(cut_files, cut_rows, deliveries=deliveries)


def replay_into(warehouse: Warehouse, cut_files: DataFrame, cut_rows: DataFrame, max_load_seq: int | None = None) -> None:
    """Backfill: write raw, history and ledger for all deliveries in one pass.

    The history is computed set-wise (``scd2.replay``) and stored in the layout that an
    incremental load leaves.
    """
    if warehouse.loads():
        raise ValueError("a backfill writes into an empty warehouse")
    model = first_taken(cut_files, cut_rows, max_load_seq)
    run = new_load_id(0)
    loads = archive_all(warehouse, model, run)
    steps = {r["load_seq"] for r in model.batches.select("load_seq").collect()}
    written = {x.load_seq: x for x in write_versions(warehouse, model.versions, [x for x in loads if x.load_seq in steps], run)}
    warehouse.write_ledger(with_live_counts([written.get(x.load_seq, x) for x in loads]))


def load_raw_only(warehouse: Warehouse, cut_files: DataFrame, cut_rows: DataFrame) -> None:
    """Archive every delivery that the ledger lacks, without building history; a rerun appends nothing."""
    known = warehouse.loads()
    pending = untaken(known, arrivals(cut_files))
    if not pending:
        return
    listed = cut_files.where(F.col("delivery_id").isin([d["delivery_id"] for d in pending]))
    fresh = archive_all(warehouse, CutModel(listed, cut_rows, deliveries=plan_deliveries(listed)), new_load_id(0))
    last = max((x.load_seq for x in known), default=0)
    warehouse.write_ledger([*known, *[replace(x, load_seq=x.load_seq + last) for x in fresh]])
