"""A three-cut scenario, made up for the tests, covering every kind of change.

Cut 1: A, B, a duplicate of C (C wins as the later row), X without client, D
with NULL key parts, E. Cut 2: A changed only cosmetically, B corrected, C
deleted, F new. Cut 3: C comes back, E is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc
COLUMNS = ["id_cliente", "date", "product", "amount", "description", "fund", "type", "commercial_name"]

ROWS = {
    "A": ("CLI000001", "2024-03-05", "CDT", "100", "Aporte", " Renta  Fija ", "IN", "Acme"),
    "A2": ("CLI000001", "05/03/2024", "CDT", "100.00", "Aporte", "RENTA FIJA", "entrada", "ACME"),
    "B": ("CLI000001", "06/03/2024", "CDT", "50.005", "Retiro", "renta fija", "Salida", ""),
    "B2": ("CLI000001", "06/03/2024", "CDT", "55", "Retiro", "renta fija", "Salida", ""),
    "C1": ("CLI000002", "2024-03-05", "FIC", "10", "first", "Liquidez", "entrada", "Beta"),
    "C": ("CLI000002", "05/03/2024", "FIC", "20", "last", "LIQUIDEZ", "in", "Beta"),
    "X": ("  ", "2024-03-05", "FIC", "5", "orphan", "liquidez", "in", "Beta"),
    "D": ("CLI000003", "2024/03/05", "FIC", "1,000", None, None, "transfer", None),
    "E": ("CLI000004", "2024-03-07", "CDT", "0", "Ajuste", "renta fija", "out", "Acme"),
    "F": ("CLI000001", "2024-03-08", "FIC", "-7.5", "Reverso", "liquidez", "out", "Beta"),
}

CUTS = [
    ["A", "B", "C1", "C", "X", "D", "E"],
    ["A2", "B2", "D", "E", "F"],
    ["A2", "B2", "C", "D", "F"],
]

LOAD_TIMES = [dt.datetime(2026, 9, 29, tzinfo=UTC), dt.datetime(2026, 9, 30, tzinfo=UTC), dt.datetime(2026, 10, 1, tzinfo=UTC)]


def delivery_id(n: int) -> int:
    return 100 + n


def cut_files(spark: SparkSession) -> DataFrame:
    rows = [
        (delivery_id(n), f"cut_00{n}.parquet", (LOAD_TIMES[n - 1] - dt.timedelta(days=1)).date(), LOAD_TIMES[n - 1], COLUMNS, None, None)
        for n in (1, 2, 3)
    ]
    return spark.createDataFrame(
        rows,
        "delivery_id bigint, file_name string, cut_date date, delivered_at timestamp, columns array<string>, "
        "sender string, file_note string",
    )


def cut_rows(spark: SparkSession) -> DataFrame:
    rows = []
    for n, names in enumerate(CUTS, start=1):
        for row_no, name in enumerate(names):
            rows.append((delivery_id(n), row_no, *ROWS[name], None))
    return spark.createDataFrame(
        rows,
        "delivery_id bigint, row_no bigint, id_cliente string, date string, product string, amount string, "
        "description string, fund string, type string, commercial_name string, channel string",
    )
