"""Loading, repairing and publishing on one lasting warehouse, against histories rebuilt from the rows."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from cutwise import jobs
from cutwise.plans import publishing, schedule
from cutwise.plans.ingest import ingest_deliveries, replay_into
from cutwise.plans.model import CutModel, live_rows
from cutwise.plans.warehouse import Warehouse
from cutwise.sources.tables import HISTORY_COLUMNS
from tests import scenario


def _warehouse(spark) -> Warehouse:
    return Warehouse(spark, f"{spark.sparkContext.getCheckpointDir()}/recovery-test-{uuid.uuid4().hex[:8]}")


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or HISTORY_COLUMNS).collect()), key=str)


@pytest.fixture(scope="module")
def inputs(spark):
    """The scenario's three cuts, and a resend of the second one that the loader skips."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    files, rows = scenario.cut_files(spark), scenario.cut_rows(spark)
    resend = files.where("delivery_id = 102").withColumn("delivery_id", F.lit(105).cast("long")).withColumn(
        "delivered_at", F.col("delivered_at") + F.expr("INTERVAL 3 DAYS"))
    # It lacks D, has C again and corrects E.
    sent = rows.where("delivery_id = 102 AND id_cliente <> 'CLI000003'").unionByName(
        rows.where("delivery_id = 103 AND id_cliente = 'CLI000002'").withColumn("row_no", F.lit(9).cast("long"))
    ).withColumn("delivery_id", F.lit(105).cast("long")).withColumn("amount", F.when(F.col("id_cliente") == "CLI000004", "1").otherwise(F.col("amount")))
    return files.unionByName(resend).cache(), rows.unionByName(sent).cache()


def test_two_deliveries_at_one_instant(spark):
    """The second and the third cut share a load time; versions and deletions still belong to their own cut."""
    files, rows = scenario.cut_files(spark), scenario.cut_rows(spark)
    files = files.withColumn("delivered_at", F.when(F.col("delivery_id") == 103, F.lit(scenario.LOAD_TIMES[1])).otherwise(F.col("delivered_at")))
    model = CutModel(files, rows)
    step_by_step, at_once = _warehouse(spark), _warehouse(spark)
    ingest_deliveries(step_by_step, files, rows)
    replay_into(at_once, files, rows)
    assert _rows(step_by_step.history()) == _rows(at_once.history()) == _rows(model.history)
    assert model.history.count() == 8
    assert {(r.id_cliente, r.delivery_id) for r in model.deletions.collect()} == {("CLI000002", 102), ("CLI000004", 103)}


def test_stop_followed_by_another_delivery(spark, monkeypatch):
    """A cut stops after its history step; before the next run, another one takes its place."""
    files, rows = scenario.cut_files(spark), scenario.cut_rows(spark)
    warehouse, original = _warehouse(spark), Warehouse.write_ledger

    def stop_at_second(self, loads):
        if len(loads) == 2:
            raise RuntimeError("stopped")
        return original(self, loads)

    monkeypatch.setattr(Warehouse, "write_ledger", stop_at_second)
    with pytest.raises(RuntimeError):
        ingest_deliveries(warehouse, files, rows)
    monkeypatch.setattr(Warehouse, "write_ledger", original)
    left = files.where("delivery_id <> 102")
    ingest_deliveries(warehouse, left, rows)
    assert _rows(warehouse.history()) == _rows(CutModel(left, rows).history)


def test_folder_of_plain_files(spark, inputs, tmp_path):
    """One file has typed columns in another order and one more; a second run loads nothing."""
    rows = inputs[1]
    for n in (1, 2, 3):
        cut = rows.where(F.col("delivery_id") == 100 + n).orderBy("row_no").select(*scenario.COLUMNS).toPandas()
        if n == 3:
            cut["date"] = [dt.date(2024, 3, int(d[8:10] if d[4] == "-" else d[:2])) if "/03/05" not in d else None for d in cut["date"]]
            cut = cut[["date", *[c for c in cut.columns if c != "date"]]].assign(note=1)
        cut.to_parquet(tmp_path / f"cut_00{n}.parquet", index=False)
    warehouse = _warehouse(spark)
    at = dt.datetime(2026, 10, 5, tzinfo=dt.timezone.utc)
    assert schedule.load_folder(warehouse, f"file://{tmp_path}", at) == ["cut_001.parquet", "cut_002.parquet", "cut_003.parquet"]
    assert schedule.load_folder(warehouse, f"file://{tmp_path}", at) == []
    names = F.regexp_replace("source_file", r".*/", "")
    expected = CutModel(inputs[0].where("delivery_id < 104"), rows).history
    columns = ("transaction_id", "amount", "row_hash")
    assert _rows(schedule.closing_files(warehouse).select(*columns, names.alias("f")), *columns, "f") == _rows(
        expected.select(*columns, F.col("source_file").alias("f")), *columns, "f")
    closed = {r["closed_by"] for r in schedule.closing_files(warehouse).collect()}
    assert closed == {None, "cut_002.parquet", "cut_003.parquet"}


def test_daily_runs_take_new_files_only(spark, inputs):
    """The resend lands before noon of 2 October, long after its name was loaded."""
    warehouse = _warehouse(spark)
    noon = [dt.datetime(2026, 9, 29, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=n) for n in range(-1, 5)]
    report = [tuple(r)[1:] for r in schedule.run_daily(warehouse, *inputs, noon).collect()]
    assert report == [(0, 0, 0, 0, 0), (1, 7, 5, 0, 5), (1, 5, 2, 2, 5), (1, 5, 1, 1, 5), (0, 0, 0, 0, 5), (0, 0, 0, 0, 5)]
    assert publishing.published(warehouse).latest() == 3
    assert publishing.published(warehouse).read("current").count() == 5


def test_published_tables_are_replaced_and_reruns_append_nothing(spark, tiny):
    warehouse = _warehouse(spark)
    for _ in range(2):
        raw = jobs.load_raw(spark, tiny, root=warehouse.root + "/raw-only")
    assert raw.count() == raw.select("delivery_id", "row_no").distinct().count()
    first = jobs.publish_marts(spark, tiny, root=warehouse.root).collect()
    assert jobs.publish_marts(spark, tiny, root=warehouse.root).collect() == first
    tables = publishing.published(warehouse)
    assert {r["table_name"]: r["row_count"] for r in first} == {r["table_name"]: tables.read(r["table_name"]).count() for r in first}
    assert tables.latest() == 2


def test_pages_and_clients_from_the_published_listing(spark, inputs):
    warehouse = _warehouse(spark)
    replay_into(warehouse, *inputs)
    index = publishing.publish_client_index(warehouse)
    live = sorted(live_rows(warehouse.versions().where("valid_to IS NULL")).collect(), key=lambda r: (r["id_cliente"], r["transaction_id"]))
    assert sorted(map(tuple, index.collect())) == [("CLI000001", 3, 1, 3), ("CLI000002", 1, 4, 4), ("CLI000003", 1, 5, 5)]
    listing = publishing.client_index(warehouse)
    page = publishing.read_page(listing, limit=3, offset=1)
    assert [tuple(r) for r in page.collect()] == [(n + 1, *live[n]) for n in (1, 2, 3)]
    assert publishing.read_page(listing, limit=10, offset=5).count() == 0
    assert sorted(publishing.read_client(listing, "CLI000001").collect()) == sorted(live[:3])
    assert publishing.read_client(listing, "cli000001").count() == 0
    read = {f.split("/client_index/")[1].split("/")[1] for f in page.inputFiles()}
    assert read <= {"transactions", "parts"}
    assert listing.read("files").count() == 3


def test_statements_are_stored_compactly(spark, tiny, tmp_path):
    jobs.client_statements(spark, tiny, root=str(tmp_path))
    stored = [f.name for f in tmp_path.glob("statements/release-*/*/*.parquet")]
    assert stored and all(name.endswith(".zstd.parquet") for name in stored)


def test_client_listing_is_stored_compactly(spark, tiny, tmp_path):
    jobs.publish_client_index(spark, tiny, root=str(tmp_path))
    stored = [f.name for f in tmp_path.glob("client_index/release-*/transactions/*/*.parquet")]
    assert stored and all(name.endswith(".zstd.parquet") for name in stored)
