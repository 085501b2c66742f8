"""Reads and traces over stored tables, with answers worked out by hand from the three-cut scenario."""

from __future__ import annotations

import uuid
from collections import Counter
from decimal import Decimal

import pytest

from cutwise import jobs
from tests import scenario

CLIENT = "CLI000001"


@pytest.fixture(scope="module")
def tables(spark) -> str:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    folder = f"{spark.sparkContext.getCheckpointDir()}/reads-test-{uuid.uuid4().hex[:8]}"
    scenario.cut_files(spark).coalesce(1).write.parquet(f"{folder}/cut_files.parquet")
    scenario.cut_rows(spark).coalesce(1).write.parquet(f"{folder}/cut_rows.parquet")
    return folder


def test_client_traces_follow_the_rows_through_every_layer(spark, tables):
    raw = [r["date"] for r in jobs.trace_client_raw(spark, tables, CLIENT).collect()]
    assert raw == ["05/03/2024"] * 2 + ["06/03/2024"] * 3 + ["2024-03-05"] + ["2024-03-08"] * 2
    staged = [r["movement_date"].day for r in jobs.trace_client_staging(spark, tables, CLIENT).collect()]
    assert staged == [5, 5, 5, 6, 6, 6, 8, 8]
    versions = [(r["amount"], r["valid_to"] is None) for r in jobs.trace_client_snapshot(spark, tables, CLIENT).collect()]
    assert versions == [(Decimal("100.00"), True), (Decimal("50.01"), False), (Decimal("55.00"), True), (Decimal("-7.50"), True)]
    events = [r["event_type"] for r in jobs.trace_client_history(spark, tables, CLIENT).collect()]
    assert events == ["new", "new", "corrected", "new"]
    live = {r["amount"] for r in jobs.client_transactions(spark, tables, CLIENT).collect()}
    assert live == {Decimal("100.00"), Decimal("55.00"), Decimal("-7.50")}


def test_flows_and_dates_of_live_transactions(spark, tables):
    flow = [(r["movement_date"].day, r["product"], r["net_flow"]) for r in jobs.net_flow_head(spark, tables).collect()]
    assert flow == [(5, "CDT", 100), (5, "FIC", 20), (6, "CDT", -55), (8, "FIC", Decimal("7.5"))]
    series = [(r["product"], r["point"], r["net_flow"]) for r in jobs.net_flow_series(spark, tables).collect()]
    assert series == [("CDT", 1, 100), ("CDT", 2, -55), ("FIC", 1, 20), ("FIC", 2, Decimal("7.5"))]
    assert [r["product"] for r in jobs.distinct_products(spark, tables).collect()] == ["CDT", "FIC"]
    dates = [r["movement_date"] and r["movement_date"].day for r in jobs.current_by_date(spark, tables).collect()]
    assert dates == [5, 5, 6, 8, None]


def test_deliveries_and_their_differences(spark, tables):
    assert {r["filename"]: r["row_count"] for r in jobs.processed_files(spark, tables).collect()} == {
        "cut_001.parquet": 7, "cut_002.parquet": 5, "cut_003.parquet": 5}
    assert Counter(r["delivery_id"] for r in jobs.latest_cut(spark, tables).collect()) == {103: 5}
    statuses = Counter(r["status"] for r in jobs.compare_two_cuts(spark, tables, 101, 102).collect())
    assert statuses == {"same": 3, "changed": 1, "removed": 1, "added": 1}
    changed = {
        (r["id_cliente"], r["delivery_id"]): (r["new_count"], r["corrected_count"], r["deleted_count"])
        for r in jobs.client_change_summary(spark, tables).collect() if r["id_cliente"] in (CLIENT, "CLI000004")}
    assert changed == {
        (CLIENT, 101): (2, 0, 0), (CLIENT, 102): (1, 1, 0), ("CLI000004", 101): (1, 0, 0), ("CLI000004", 103): (0, 0, 1)}
    assert jobs.rejected_rows(spark, tables).count() == 1
    assert jobs.key_collisions(spark, tables).count() == 0
