"""The three-cut scenario end to end: versions, labels, marts and checks."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cutwise.operators import quality
from cutwise.plans import marts
from cutwise.plans.model import CutModel
from tests import scenario


@pytest.fixture(scope="module")
def model(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return CutModel(scenario.cut_files(spark), scenario.cut_rows(spark))


def _cut(ts) -> int:
    days = {29: 1, 30: 2, 1: 3}
    return days[ts.day]


EXPECTED_VERSIONS = {
    ("363543097183e4556cff1b1e1e65aca8", "ecd2df152e92c31618a6b75b5c5d0217", Decimal("100.00"), 1, None),
    ("08642783ef88350c27c836be1df85446", "297b20105fbbdc21df364639206ae98b", Decimal("50.01"), 1, 2),
    ("08642783ef88350c27c836be1df85446", "7251607b468a7776851d784eaa2b2443", Decimal("55.00"), 2, None),
    ("58b1b525861a35129e00669fe1ed6be2", "b0778affd5c08a326c3bf2dfacf45aeb", Decimal("20.00"), 1, 2),
    ("58b1b525861a35129e00669fe1ed6be2", "b0778affd5c08a326c3bf2dfacf45aeb", Decimal("20.00"), 3, None),
    ("f2f4dfd73e081bc6afede4c761c4e852", "a3ddfe9afcd30f288ce0f809c7c59a18", None, 1, None),
    ("41730040fa36f4fd1e89779f055bd6be", "afaf6b192745c5999f3b41cf1529de98", Decimal("0.00"), 1, 3),
    ("7a7c0e5e8074a7e89e26356689746805", "bc726c28ba8c9360a27a583826eb564e", Decimal("-7.50"), 2, None),
}


def _versions(history):
    return {
        (r.transaction_id, r.row_hash, r.amount, _cut(r.valid_from), None if r.valid_to is None else _cut(r.valid_to))
        for r in history.collect()
    }


def test_replayed_versions(model):
    assert model.history.count() == 8
    assert _versions(model.history) == EXPECTED_VERSIONS


def _events(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.source_file, {})[r.event_type] = r.event_count
    return out


def test_events_labelled_per_transaction(model):
    assert _events(marts.event_counts(model.labelled)) == {
        "cut_001.parquet": {"new": 5},
        "cut_002.parquet": {"new": 1, "corrected": 1, "deleted": 1},
        "cut_003.parquet": {"corrected": 1, "deleted": 1},
    }


def test_events_labelled_per_client(model):
    assert _events(marts.event_counts(model.labelled_by_client)) == {
        "cut_001.parquet": {"new": 4, "corrected": 1},
        "cut_002.parquet": {"corrected": 2},
        "cut_003.parquet": {"corrected": 1},
    }


def test_changes_per_cut(model):
    got = {(r.delivery_id, r.change): r["count"] for r in model.changes.groupBy("delivery_id", "change").count().collect()}
    assert got == {
        (101, "new"): 5,
        (102, "unchanged"): 3, (102, "corrected"): 1, (102, "deleted"): 1, (102, "new"): 1,
        (103, "unchanged"): 4, (103, "new"): 1, (103, "deleted"): 1,
    }
    returned = [r.transaction_id for r in model.changes.where("returned").collect()]
    assert returned == ["58b1b525861a35129e00669fe1ed6be2"]


def test_current_and_product_summary(model):
    assert model.current.count() == 5
    totals = [r.total_amount for r in marts.insights_by_product(model.current).collect()]
    assert totals == [None, Decimal("100.00"), Decimal("55.00"), Decimal("20.00"), Decimal("-7.50")]


def test_net_flow(model):
    flow = marts.net_flow(model.current).collect()
    assert len(flow) == 4
    assert sum(r.net_flow for r in flow if r.net_flow is not None) == Decimal("72.50")


def test_quality_checks(model):
    report = {r.check_name: (r.failures, r.status) for r in quality.quality_report(model.staged, model.current, model.labelled).collect()}
    assert report["staging_amount_not_null"] == (3, "warn")
    assert report["staging_amount_not_zero_when_typed"] == (2, "warn")
    assert all(status == "pass" for name, (_, status) in report.items() if name not in {
        "staging_amount_not_null", "staging_amount_not_zero_when_typed"})
    assert quality.snapshot_integrity(model.history).count() == 0
    assert quality.check_unique(model.current).count() == 0


def test_tombstones(model):
    rows = {(r.transaction_id, _cut(r.valid_from), None if r.valid_to is None else _cut(r.valid_to)) for r in model.deletions.collect()}
    assert rows == {("58b1b525861a35129e00669fe1ed6be2", 2, 3), ("41730040fa36f4fd1e89779f055bd6be", 3, None)}


def test_mean_rounds_from_the_exact_quotient(spark):
    # 10,000 amounts of 0.01 and 10,001 of 0.00: the exact mean 0.0049997... rounds to 0.00.
    df = spark.range(20001).selectExpr(
        "CAST(IF(id < 10000, 0.01, 0.00) AS DECIMAL(18,2)) AS amount", "'P' AS product", "'f' AS fund", "'entrada' AS type"
    )
    row = marts.insights_by_product(df).collect()[0]
    assert row.avg_amount == Decimal("0.00")
    assert row.total_amount == Decimal("100.00")


def test_partial_extract_alerts(model):
    from cutwise.plans.changes import partial_extract_alerts

    rows = {r.source_file: r for r in partial_extract_alerts(model.changes, model.batches).collect()}
    # Cut 2: A, B, C, D, E live before, C deleted; client CLI000002 omitted (1 of 4 clients).
    two = rows["cut_002.parquet"]
    assert (two.live_before, two.deleted_count, two.clients_before, two.clients_omitted) == (5, 1, 4, 1)
    assert two.suspected_partial
    # Cut 3: A, B, D, E, F live before, E deleted; client CLI000004 omitted (1 of 3 clients).
    three = rows["cut_003.parquet"]
    assert (three.live_before, three.deleted_count, three.clients_before, three.clients_omitted) == (5, 1, 3, 1)
    first = rows["cut_001.parquet"]
    assert (first.live_before, first.deleted_count, first.suspected_partial) == (0, 0, False)
