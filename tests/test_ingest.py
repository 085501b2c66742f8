"""The stored, incremental loader: same history as the replay, idempotent, restartable."""

from __future__ import annotations

import uuid

import pytest

from cutwise.plans.ingest import Warehouse, ingest_deliveries, replay_into
from cutwise.plans.model import CutModel
from cutwise.sources.tables import HISTORY_COLUMNS
from tests import scenario


def _warehouse(spark) -> Warehouse:
    return Warehouse(spark, f"{spark.sparkContext.getCheckpointDir()}/ingest-test-{uuid.uuid4().hex[:8]}")


def _rows(df):
    return sorted(tuple(r) for r in df.select(*HISTORY_COLUMNS).collect())


@pytest.fixture(scope="module")
def inputs(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return scenario.cut_files(spark), scenario.cut_rows(spark)


@pytest.fixture(scope="module")
def replayed(inputs):
    return _rows(CutModel(*inputs).history)


def test_incremental_equals_replay_and_rerun_is_a_no_op(spark, inputs, replayed):
    w = _warehouse(spark)
    assert len(ingest_deliveries(w, *inputs)) == 3
    assert _rows(w.history()) == replayed
    assert ingest_deliveries(w, *inputs) == []
    assert _rows(w.history()) == replayed
    assert w.ledger().count() == 3


def test_stop_before_a_ledger_write_then_restart(spark, inputs, replayed, monkeypatch):
    w = _warehouse(spark)
    calls = {"n": 0}
    original = Warehouse.write_ledger

    def failing(self, rows):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped before the ledger row of the second delivery")
        return original(self, rows)

    monkeypatch.setattr(Warehouse, "write_ledger", failing)
    with pytest.raises(RuntimeError):
        ingest_deliveries(w, *inputs)
    monkeypatch.setattr(Warehouse, "write_ledger", original)
    assert w.ledger().count() == 1
    assert ingest_deliveries(w, *inputs) == [102, 103]
    assert _rows(w.history()) == replayed


def test_stop_inside_the_history_step_then_restart(spark, inputs, replayed, monkeypatch):
    w = _warehouse(spark)
    original = Warehouse.write_history
    calls = {"n": 0}

    def failing(self, rows):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("stopped while applying the third delivery")
        return original(self, rows)

    monkeypatch.setattr(Warehouse, "write_history", failing)
    with pytest.raises(RuntimeError):
        ingest_deliveries(w, *inputs)
    monkeypatch.setattr(Warehouse, "write_history", original)
    assert ingest_deliveries(w, *inputs) == [103]
    assert _rows(w.history()) == replayed


def test_backfill_then_one_more_cut(spark, inputs, replayed):
    w = _warehouse(spark)
    replay_into(w, *inputs, max_load_seq=2)
    assert ingest_deliveries(w, *inputs) == [103]
    assert _rows(w.history()) == replayed


def test_empty_cut_changes_nothing(spark, inputs, replayed):
    files, rows = inputs
    # A fourth, empty delivery after the others.
    extra = files.limit(1).selectExpr(
        "104L AS delivery_id", "'cut_004.parquet' AS file_name", "cut_date", "delivered_at + INTERVAL 2 DAYS AS delivered_at",
        "columns", "sender", "file_note",
    )
    w = _warehouse(spark)
    ingest_deliveries(w, files.unionByName(extra), rows)
    assert _rows(w.history()) == replayed
    assert w.ledger().count() == 4


def test_missing_column_is_null_and_extra_column_dropped(spark, inputs):
    files, rows = inputs
    drifted = files.selectExpr(
        "delivery_id", "file_name", "cut_date", "delivered_at",
        "CASE WHEN delivery_id = 101 THEN filter(columns, c -> c <> 'commercial_name') ELSE columns END AS columns",
        "sender", "file_note",
    )
    raw = CutModel(drifted, rows).raw
    assert raw.where("delivery_id = 101 AND commercial_name IS NOT NULL").count() == 0
    assert raw.where("delivery_id = 102 AND commercial_name IS NOT NULL").count() > 0
    assert "channel" not in raw.columns
