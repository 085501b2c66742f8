"""Physical plan properties: JVM-only expressions, one shuffle for the history, pushdown."""

from __future__ import annotations

import re

from cutwise import jobs
from cutwise.plans import audits
from cutwise.plans.ingest import replay_into
from cutwise.plans.model import CutModel
from cutwise.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_the_model(spark, tiny):
    m = CutModel.from_tables(spark, tiny)
    for df in (m.staged, m.history, m.changes, m.labelled, m.labelled_by_client, m.current):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_history_shuffles_the_rows_once_by_transaction_id(spark, tiny):
    plan = _plan(CutModel.from_tables(spark, tiny).history)
    assert len(re.findall(r"Exchange hashpartitioning\(transaction_id", plan)) == 1
    assert "SortMergeJoin" not in plan


def test_single_delivery_read_is_pushed_to_the_scan(spark, tiny):
    plan = _plan(jobs.scan_delivery(spark, tiny, 4810233269))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(delivery_id,4810233269\)", plan)


def test_layer_counts_read_the_rows_twice(spark, tiny):
    assert len(re.findall(r"FileScan parquet [^\n]*cut_rows", _plan(jobs.layer_row_counts(spark, tiny)))) == 2


def test_raw_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(CutModel.from_tables(spark, tiny).raw.select("delivery_id", "amount"))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "description" not in read and "channel" not in read


def test_labelled_history_shuffles_the_rows_once(spark, tiny):
    plan = _plan(CutModel.from_tables(spark, tiny).labelled)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_labels_by_client_leave_the_history_partitioned_by_transaction(spark, tiny):
    plan = _plan(CutModel.from_tables(spark, tiny).labelled_by_client)
    assert not re.search(r"Exchange hashpartitioning\([^)]*opened_seq", plan)


def test_row_hashes_are_not_shuffled(spark, tiny):
    plan = _plan(CutModel.from_tables(spark, tiny).history)
    assert plan.split("Exchange hashpartitioning(transaction_id")[1].count("md5(") == 1


def test_backfill_archives_rows_without_a_shuffle_and_stores_the_open_set(spark, tiny, tmp_path, monkeypatch):
    plans = []
    write_raw = Warehouse.write_raw
    monkeypatch.setattr(Warehouse, "write_raw", lambda self, rows: plans.append(_plan(rows)) or write_raw(self, rows))
    warehouse = Warehouse(spark, str(tmp_path))
    m = CutModel.from_tables(spark, tiny)
    replay_into(warehouse, m.cut_files, m.cut_rows)
    assert len(plans) == 1 and not re.search(r"Exchange (hash|range|RoundRobin)", plans[0])
    live = warehouse.open_versions(warehouse.loads())
    assert "Join" not in _plan(live)
    assert live.count() == m.current.count()


def test_key_audit_puts_equal_rows_together_before_it_tries_the_keys(spark, tiny):
    plan = _plan(jobs.identity_key_audit(spark, tiny))
    assert "collect_set(batch_no" in plan.split("Expand")[-1]


def test_superseded_duplicates_shuffle_the_rows_once(spark, tiny):
    plan = _plan(audits.superseded_duplicates(CutModel.from_tables(spark, tiny).cleaned))
    assert plan.count("Exchange hashpartitioning") == 1


def test_staging_deals_the_rows_out_before_it_sorts_them(spark, tiny):
    reading = _plan(CutModel.from_tables(spark, tiny).staged).split("Exchange hashpartitioning(delivery_id")
    assert len(reading) == 2 and "Sort [" not in reading[1]
