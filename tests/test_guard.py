"""Holding back cuts that would overturn much of the live state, and releasing them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cutwise.plans import guard
from cutwise.plans import reference_sql as sql
from cutwise.plans.warehouse import Warehouse
from cutwise.session import new_work_dir, use_utc
from cutwise.sources.tables import CUT_FILES, CUT_ROWS, read_table
from tests import oracle, scenario


def _judge_one_by_one(tables: str, percent: float) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """Applied and held deliveries, the latter with their counts, by keeping the live state in a dictionary."""
    _, listing = oracle.duckdb_rows(tables, "SELECT delivery_id, file_name FROM cut_files ORDER BY delivered_at, file_name")
    staged: dict[int, dict[str, str]] = {}
    for delivery, transaction, row_hash in oracle.duckdb_rows(tables, sql.STAGED_BY_DELIVERY_SQL)[1]:
        staged.setdefault(delivery, {})[transaction] = row_hash
    live, names, applied, held = {}, set(), [], {}
    for delivery, name in listing:
        if name in names:
            continue
        cut = staged.get(delivery)
        closing = sum(cut.get(t) != h for t, h in live.items()) if cut else 0
        if 100 * closing > percent * len(live):
            held[delivery] = (closing, len(live))
            continue
        names.add(name)
        applied.append(delivery)
        live = cut or live
    return applied, held


def test_guarded_loading_equals_judging_one_by_one(spark, tiny):
    use_utc(spark)
    percent = 10
    applied, held = _judge_one_by_one(tiny, percent)
    assert held
    warehouse = Warehouse(spark, new_work_dir(spark, "guarded"))
    tables = read_table(spark, tiny, CUT_FILES), read_table(spark, tiny, CUT_ROWS)
    assert guard.guarded_ingest(warehouse, *tables, percent=percent) == list(held)
    assert {r["delivery_id"]: (r["closing"], r["open_before"]) for r in guard.holds(warehouse).collect()} == held
    assert [x.delivery_id for x in warehouse.loads()] == applied
    assert oracle.diff(warehouse.history(), tiny, sql.history_of_deliveries(applied)) is None


def test_held_cut_waits_for_its_release(spark):
    """The second cut changes or drops two of four transactions; the third is measured against the first."""
    use_utc(spark)
    tables = scenario.cut_files(spark), scenario.cut_rows(spark)
    warehouse = Warehouse(spark, new_work_dir(spark, "guarded"))
    second = scenario.delivery_id(2)
    held = guard.guarded_ingest(warehouse, *tables, percent=33)
    assert held[0] == second
    state = warehouse.loads()
    assert guard.guarded_ingest(warehouse, *tables, percent=33) == [] and warehouse.loads() == state  # each has one turn
    assert warehouse.raw().where(F.col("delivery_id") == second).isEmpty()

    later = dt.datetime(2026, 10, 5, tzinfo=scenario.UTC)
    guard.release(warehouse, second, int(later.timestamp()) * 1_000_000)
    assert warehouse.loads()[-1].delivery_id == second
    assert warehouse.raw().where(F.col("delivery_id") == second).count() == len(scenario.CUTS[1])
    assert warehouse.history().where("valid_to IS NULL").count() == len(scenario.CUTS[1])
    with pytest.raises(ValueError):
        guard.release(warehouse, second, int(later.timestamp()) * 1_000_000)


def test_released_cuts_are_never_held(spark):
    use_utc(spark)
    tables = scenario.cut_files(spark), scenario.cut_rows(spark)
    warehouse = Warehouse(spark, new_work_dir(spark, "guarded"))
    everything = tuple(scenario.delivery_id(n) for n in (1, 2, 3))
    assert guard.guarded_ingest(warehouse, *tables, percent=0, released=everything) == []
    assert len(warehouse.loads()) == 3 and guard.holds(warehouse).isEmpty()
