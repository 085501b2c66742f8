"""Scalar cases of the cleaning rules, one small DataFrame per rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cutwise.functions import cleaning as C


def _apply(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(rule("v")).collect()]


def test_blank_to_null_trims_spaces_only(spark):
    assert _apply(spark, C.blank_to_null, [" a ", "", "  ", "\ta", None]) == ["a", None, None, "\ta", None]


def test_dates_accept_iso_prefix_and_exact_day_month_year(spark):
    good = ["2024-03-05", "2024-03-05T10:00:00", "05/03/2024", "2024-03-05 00:00:00", "2024-03-05 "]
    assert _apply(spark, C.parse_movement_date, good) == [dt.date(2024, 3, 5)] * len(good)


@pytest.mark.parametrize(
    "text",
    ["2024/03/05", "5/3/2024", "2024-3-5", " 2024-03-05", "05/03/2024\n", "2024-02-30", "31/02/2024", "n/a", ""],
)
def test_dates_reject_other_shapes_and_impossible_days(spark, text):
    assert _apply(spark, C.parse_movement_date, [text]) == [None]


def test_amounts_round_half_away_from_zero(spark):
    got = _apply(spark, C.parse_amount, ["100", "1.005", "-1.005", "-0.001", "100.5", "007"])
    assert got == [Decimal("100.00"), Decimal("1.01"), Decimal("-1.01"), Decimal("0.00"), Decimal("100.50"), Decimal("7.00")]


@pytest.mark.parametrize(
    "text",
    ["+5", ".5", "5.", "1e3", "1,000", " 5", "12\n", "NaN", "$ 300000", "12345678901234567", "N/A", ""],
)
def test_amounts_reject_other_shapes_and_overflow(spark, text):
    assert _apply(spark, C.parse_amount, [text]) == [None]


def test_fund_collapses_ascii_whitespace_and_lowercases(spark):
    got = _apply(spark, C.normalize_fund, [" Renta \t FIJA ", "  ", "Liquidez  X", None])
    assert got == ["renta fija", None, "liquidez  x", None]


def test_type_synonyms(spark):
    got = _apply(spark, C.normalize_type, ["IN", " Entrada ", "out", "SALIDA", "transfer", "\tin", None])
    assert got == ["entrada", "entrada", "salida", "salida", None, None, None]


def test_commercial_name_keeps_inner_whitespace(spark):
    assert _apply(spark, C.normalize_commercial_name, [" ACME  Co ", ""]) == ["acme  co", None]


def test_hash_format_writes_null_as_marker(spark):
    df = spark.createDataFrame(
        [("CLI000001", dt.date(2024, 3, 5), "CDT", "renta fija", "entrada", Decimal("100.00"), "Aporte", "acme"),
         ("CLI000003", None, "FIC", None, None, None, None, None)],
        "id_cliente string, movement_date date, product string, fund string, type string, "
        "amount decimal(18,2), description string, commercial_name string",
    )
    rows = df.select(C.transaction_id().alias("t"), C.row_hash().alias("h")).collect()
    assert [tuple(r) for r in rows] == [
        ("363543097183e4556cff1b1e1e65aca8", "ecd2df152e92c31618a6b75b5c5d0217"),
        ("f2f4dfd73e081bc6afede4c761c4e852", "a3ddfe9afcd30f288ce0f809c7c59a18"),
    ]
