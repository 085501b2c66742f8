"""The pivot's column names, the integrity check and the failing quality report, on made-up rows."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from cutwise.operators import quality
from cutwise.plans import audits, marts
from cutwise.sources.deliveries import plan_deliveries
from cutwise.sources.tables import read_table


def test_pivot_accepts_any_fund_name(spark):
    volume = spark.createDataFrame(
        [("CDT", "renta s.a.", 2), ("CDT", None, 1), ("FIC", "product", 3), (None, "(no fund)", 4), ("FIC", "a`b", 5)],
        "product string, fund string, transaction_count long")
    found = marts.pivot_product_fund(volume)
    assert found.columns == ["product", "(no fund)", "a`b", "fund: (no fund)", "fund: product", "renta s.a."]
    assert [tuple(r) for r in found.collect()] == [("CDT", 1, 0, 0, 0, 2), ("FIC", 0, 5, 0, 3, 0), (None, 0, 0, 4, 0, 0)]


def test_integrity_finds_each_kind_of_broken_validity(spark):
    def day(n):
        return None if n is None else dt.datetime(2026, 1, n)

    rows = [
        ("good", 1, 3), ("good", 3, None),
        ("two open", 1, None), ("two open", 4, None),
        ("overlap", 1, 5), ("overlap", 4, 6),
        ("empty inside", 1, 9), ("empty inside", 4, 4),
    ]
    history = spark.createDataFrame(
        [(i, day(a), day(b)) for i, a, b in rows], "transaction_id string, valid_from timestamp, valid_to timestamp")
    assert {tuple(r) for r in quality.snapshot_integrity(history).collect()} == {
        ("two open", "several_open", 2), ("two open", "overlap", 2), ("overlap", "overlap", 2), ("empty inside", "empty_interval", 1)}


def test_only_errors_fail_the_report():
    quality.raise_on_errors([{"check_name": "a", "status": "warn"}, {"check_name": "b", "status": "pass"}])
    with pytest.raises(quality.QualityCheckFailed, match="c"):
        quality.raise_on_errors([{"check_name": "a", "status": "warn"}, {"check_name": "c", "status": "error"}])


def test_a_long_listing_is_planned_quickly(spark):
    files = spark.range(3_000).selectExpr(
        "id as delivery_id", "concat('cut_', id % 2900) as file_name", "date'2026-01-01' as cut_date",
        "timestamp_seconds(id) as delivered_at", "array('date') as columns")
    began = time.time()
    found = plan_deliveries(files)
    assert found.taken.count() == 2_900 and found.listing.count() == 3_000
    assert time.time() - began < 60


def test_each_check_finds_its_violations(spark):
    """Made-up rows that break every rule once or more."""
    staged = spark.createDataFrame(
        [(1, 1, "x", "C1", 0.0, "entrada", "h"), (1, 2, "x", "C1", None, "refund", "h"), (1, 3, "y", None, 0.0, None, None), (2, 1, "x", "C1", 1.0, "refund", "h")],
        "delivery_id long, row_no long, transaction_id string, id_cliente string, amount double, type string, row_hash string")
    current = staged.where("delivery_id = 1")
    history = spark.createDataFrame([("C1", "new"), ("C1", "lost"), (None, "gone")], "id_cliente string, event_type string")
    assert [tuple(r) for r in audits.key_collisions(staged).collect()] == [(1, "x", 2, 2)]
    assert [tuple(r) for r in quality.check_unique(current).collect()] == [("x", 2)]
    assert [r["row_no"] for r in quality.check_zero_amount(staged).collect()] == [1]
    accepted = quality.check_accepted_values({"staging": staged, "history": history})
    assert {tuple(r) for r in accepted.collect()} == {("staging", "type", "warn", 1, 2), ("history", "event_type", "error", 2, 2)}
    report = quality.quality_report(staged, current, history)
    assert {r["check_name"]: (r["failures"], r["status"]) for r in report.collect()} == {
        "staging_id_cliente_not_null": (1, "error"), "staging_amount_not_null": (1, "warn"), "staging_row_hash_not_null": (1, "error"),
        "staging_type_accepted": (1, "warn"), "staging_amount_not_zero_when_typed": (1, "warn"),
        "current_id_cliente_not_null": (1, "error"), "history_id_cliente_not_null": (1, "error"), "history_event_type_accepted": (2, "error")}


def test_the_report_reads_each_table_once(spark, tiny):
    tables = [read_table(spark, tiny, "cut_rows").selectExpr(
        "delivery_id", "id_cliente", "1 as amount", "type", "id_cliente as row_hash", "type as event_type")] * 3
    plan = quality.quality_report(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3
