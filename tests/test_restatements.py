"""Late cuts, changed identities, restated sums and history diffs, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from cutwise.plans.model import CutModel
from tests import scenario

UTC = dt.timezone.utc


def _model(spark, cuts: list[tuple[str, list[tuple]]]) -> CutModel:
    """Cuts of (cut date, rows), delivered at noon of 1, 2, ... October; rows are client, date, product, amount and type."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    files = [
        (n, f"{day}.parquet", dt.date.fromisoformat(day), dt.datetime(2026, 10, n, 12, tzinfo=UTC), scenario.COLUMNS, None, None)
        for n, (day, _) in enumerate(cuts, start=1)
    ]
    rows = [
        (n, i, client, date, product, amount, "text", "fund", kind, "shop", None)
        for n, (_, cut) in enumerate(cuts, start=1) for i, (client, date, product, amount, kind) in enumerate(cut)
    ]
    return CutModel(spark.createDataFrame(files, scenario.cut_files(spark).schema), spark.createDataFrame(rows, scenario.cut_rows(spark).schema))


@pytest.fixture(scope="module")
def corrected(spark) -> CutModel:
    """August changes but adds up to the same, July changes its outflow, October is not over yet."""
    return _model(spark, [
        ("2026-09-30", [("C1", "2026-08-01", "a", "5", "in"), ("C1", "2026-08-02", "b", "6", "in"), ("C1", "2026-07-01", "a", "1", "out"),
                        ("C1", "2026-10-01", "a", "1", "in"), ("C1", None, "a", "1", "in")]),
        ("2026-10-05", [("C1", "2026-08-01", "a", "6", "in"), ("C1", "2026-08-02", "b", "5", "in"), ("C1", "2026-07-01", "a", "-2", "out"),
                        ("C2", "2026-07-01", "a", "3", "in")]),
    ])


def test_old_values_are_those_of_the_closed_version(spark):
    """NULL and ``~`` hash alike, so the second cut opens no version and the correction closes the first one's."""
    m = _model(spark, [("2026-09-10", [("C1", "2026-09-01", "a", "1", "in")])] * 3)
    text = F.element_at(F.array(F.lit(None), F.lit("~"), F.lit("~x")), F.col("delivery_id").cast("int"))
    files = m.cut_files.withColumn("file_name", F.col("delivery_id").cast("string"))
    changes = CutModel(files, m.cut_rows.withColumn("description", text)).changes
    (corrected,) = changes.where("change = 'corrected'").collect()
    assert (corrected["delivery_id"], corrected["prev_description"], corrected["description"]) == (3, None, "~x")
