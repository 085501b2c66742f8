"""Runs of the loader against one lasting warehouse: over a folder of plain files, or day after day.

A run knows earlier ones only from the stored ledger. It takes the files whose names
the ledger lacks, in the binary order of their names. The n-th of them is loaded
n milliseconds after the run began, so that no two loads share an instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutwise.plans.ingest import apply_load, arrivals
from cutwise.plans.publishing import replace_marts
from cutwise.plans.warehouse import LOADED, Load, Warehouse
from cutwise.sources.folder import cut_names, scan_folder
from cutwise.sources.raw import with_listed_columns


def _micros(at: dt.datetime) -> int:
    return round(at.timestamp() * 1_000_000)


def load_folder(warehouse: Warehouse, folder: str, run_at: dt.datetime) -> list[str]:
    """Load the plain cut files of a folder that are not in the ledger yet; return their names.

    Whatever columns and types a file has, its rows are archived as text, with their
    position in the file as ``row_no``. Files carry no delivery id; each gets its load's number.
    """
    loads = warehouse.loads()
    known = {x.filename for x in loads}
    new = [name for name in cut_names(warehouse.spark, folder) if name not in known]
    for n, name in enumerate(new, start=1):
        number = max((x.load_seq for x in loads), default=0) + 1
        loads = apply_load(warehouse, loads, scan_folder(warehouse.spark, folder, [name]), name, number, _micros(run_at) + 1000 * n)
    return new


def closing_files(warehouse: Warehouse) -> DataFrame:
    """Every version with ``closed_by``, the name of the file that closed it (NULL while open)."""
    names = warehouse.ledger().where(F.col("status") == LOADED).select(F.col("load_seq").alias("closed_seq"), F.col("filename").alias("closed_by"))
    return warehouse.versions().join(names, "closed_seq", "left")


def in_folder(listing: list[dict], at: dt.datetime) -> list[dict]:
    """The latest delivery of each file name that arrived before a moment, in binary order of names."""
    latest: dict[str, dict] = {}
    for d in sorted(listing, key=lambda d: (d["delivered_us"], d["delivery_id"])):
        if d["delivered_us"] < _micros(at):
            latest[d["file_name"]] = d
    return sorted(latest.values(), key=lambda d: d["file_name"].encode())


def run_once(warehouse: Warehouse, listing: list[dict], cut_rows: DataFrame, at: dt.datetime) -> list[Load]:
    """One scheduled run: load the new files of the folder, then replace the published tables.

    Returns the ledger rows of what it loaded. A run without new files writes nothing.
    """
    loads = warehouse.loads()
    known, before = {x.filename for x in loads}, len(loads)
    new = [d for d in in_folder(listing, at) if d["file_name"] not in known]
    for n, d in enumerate(new, start=1):
        rows = with_listed_columns(cut_rows.where(F.col("delivery_id") == F.lit(d["delivery_id"])), d["columns"])
        loads = apply_load(warehouse, loads, rows, d["file_name"], d["delivery_id"], _micros(at) + 1000 * n)
    if new:
        replace_marts(warehouse)
    return loads[before:]


def run_daily(warehouse: Warehouse, cut_files: DataFrame, cut_rows: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """One row for each run: files and raw rows it loaded, versions it opened and closed, and what is live after it."""
    listing = arrivals(cut_files)
    report = []
    for at in times:
        done = run_once(warehouse, listing, cut_rows, at)
        live = warehouse.loads()[-1:]
        report.append((
            _micros(at), len(done), sum(x.row_count for x in done), sum(x.opened for x in done), sum(x.closed for x in done),
            live[0].live if live else 0,
        ))
    return warehouse.spark.createDataFrame(
        report, "at bigint, files_loaded bigint, raw_rows_added bigint, versions_opened bigint, versions_closed bigint, live_transactions bigint",
    ).select(F.timestamp_micros("at").alias("run_at"), "files_loaded", "raw_rows_added", "versions_opened", "versions_closed", "live_transactions")
