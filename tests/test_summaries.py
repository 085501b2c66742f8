"""Summaries without a fixed SQL form: checked against exact counterparts and invariants."""

from __future__ import annotations

from cutwise import jobs
from cutwise.plans import marts
from cutwise.plans.model import CutModel
from pyspark.sql import functions as F


def test_estimated_distinct_clients_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = {r.delivery_id: r.distinct_clients for r in jobs.profile_cuts(spark, tables).collect()}
    for r in jobs.profile_cuts_approx(spark, tables).collect():
        want = exact[r.delivery_id]
        assert (r.distinct_clients_est == 0) if want == 0 else abs(r.distinct_clients_est - want) <= 0.05 * want


def test_pivot_cells_add_up_to_the_live_state(spark, tiny):
    model = CutModel.from_tables(spark, tiny)
    wide = marts.pivot_product_fund(marts.volume_by_product_fund(marts.insights_by_product(model.current)))
    funds = [c for c in wide.columns if c != "product"]
    total = wide.select(sum(F.col(c) for c in funds).alias("t")).agg(F.sum("t")).first()[0]
    assert total == model.current.count()
    assert wide.count() == model.current.select("product").distinct().count()


def test_state_as_of_bounds(spark, tiny):
    model = CutModel.from_tables(spark, tiny)
    before = marts.state_as_of(model.history, F.lit("2000-01-01 00:00:00").cast("timestamp"))
    after = marts.state_as_of(model.history, F.lit("2100-01-01 00:00:00").cast("timestamp"))
    assert before.count() == 0
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, model.current.collect()))


def test_total_count_reconciles_with_live_state(spark, tiny):
    assert jobs.total_transaction_count(spark, tiny).first()[0] == jobs.current_transactions(spark, tiny).count()
