"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir, **parameters)``, where
``tables_dir`` holds ``cut_files.parquet``, ``cut_rows.parquet`` and
``lookup_requests.parquet``. Jobs that persist tables (the raw archive, the
ledger, the version history, quarantine, published marts) return what they wrote,
read back. They take the folder of a lasting warehouse as ``root``; without it, they
work in a fresh one under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutwise.functions.cleaning import blank_to_null
from cutwise.operators import quality, scd2
from cutwise.plans import audits, changes, guard, lookups, marts, publishing, recovery, restatements, schedule
from cutwise.plans.ingest import ingest_deliveries, load_raw_only, replay_into
from cutwise.plans.model import CutModel
from cutwise.plans.warehouse import Warehouse
from cutwise.session import new_work_dir, use_utc
from cutwise.sources import deliveries as dl
from cutwise.sources.raw import delivery_rows
from cutwise.sources.tables import CUT_FILES, CUT_ROWS, LOOKUP_REQUESTS, read_table

OMNIBUS_CLIENT = "CLI000417"
# Deliveries that a repair takes out of the history, and those it replaces by their resends.
WITHDRAWN_CUTS = (4810233773,)
REPLACED_CUTS = ((4810233185, 4810234025),)


def _model(spark: SparkSession, tables_dir: str) -> CutModel:
    use_utc(spark)
    return CutModel.from_tables(spark, tables_dir)


def _client_model(spark: SparkSession, tables_dir: str, client: str) -> CutModel:
    """The model over one client's rows only; batches are still numbered over all clients."""
    m = _model(spark, tables_dir)
    own = m.cut_rows.where(blank_to_null("id_cliente") == F.lit(client))
    return CutModel(m.cut_files, own, deliveries=m.deliveries)


def _warehouse(spark: SparkSession, root: str | None, purpose: str) -> Warehouse:
    use_utc(spark)
    return Warehouse(spark, root or new_work_dir(spark, purpose))


def _cut_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, CUT_FILES), read_table(spark, tables_dir, CUT_ROWS)


def _loaded(spark: SparkSession, tables_dir: str, root: str | None, purpose: str) -> Warehouse:
    """A warehouse with every delivery loaded: at once if it is empty, else the pending ones."""
    warehouse = _warehouse(spark, root, purpose)
    load = ingest_deliveries if warehouse.loads() else replay_into
    load(warehouse, *_cut_tables(spark, tables_dir))
    return warehouse


def _ts(text: str):
    return F.lit(text).cast("timestamp")


# --- loading -----------------------------------------------------------------


def ingest_cuts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load every delivered cut once, in arrival order, keeping every version.

    Runs the incremental loader batch by batch and returns the stored version history.
    """
    warehouse = _warehouse(spark, root, "ingest")
    ingest_deliveries(warehouse, *_cut_tables(spark, tables_dir))
    return warehouse.history()


def replay_cuts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the whole version history in one set-based pass, as a backfill."""
    warehouse = _warehouse(spark, root, "replay")
    replay_into(warehouse, *_cut_tables(spark, tables_dir))
    return warehouse.history()


def apply_one_cut(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Apply the (k+1)-th taken delivery to the stored history of the first k."""
    warehouse = _warehouse(spark, None, "apply")
    replay_into(warehouse, *_cut_tables(spark, tables_dir), max_load_seq=k)
    ingest_deliveries(warehouse, *_cut_tables(spark, tables_dir), max_load_seq=k + 1)
    return warehouse.history()


def pending_cuts(
    spark: SparkSession,
    tables_dir: str,
    ledger_cutoff: str = "2026-09-20 00:00:00",
    run_time: str = "2026-09-26 00:00:00",
) -> DataFrame:
    """Files a run would load: in the landing folder, not in the ledger, by file name."""
    use_utc(spark)
    return audits.pending_cuts(read_table(spark, tables_dir, CUT_FILES), _ts(ledger_cutoff), _ts(run_time))


def load_raw(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Append each delivery not yet loaded to the raw archive with lineage and record it in the ledger."""
    warehouse = _warehouse(spark, root, "raw")
    load_raw_only(warehouse, *_cut_tables(spark, tables_dir))
    return warehouse.raw()


def scan_delivery(spark: SparkSession, tables_dir: str, delivery_id: int = 4810233269) -> DataFrame:
    """One delivered file, taken or not, conformed to the eight business text columns."""
    return delivery_rows(
        read_table(spark, tables_dir, CUT_ROWS), read_table(spark, tables_dir, CUT_FILES), delivery_id
    )


def stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, typed, deduplicated rows of all loaded cuts with identity and change hashes."""
    return _model(spark, tables_dir).staged


def publish_marts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all cuts, replace the four published tables, then run the quality report.

    Returns one row per written table with its row count. An error-level
    check fails the job after every check ran; the tables stay published.
    """
    counts = publishing.publish_marts(_loaded(spark, tables_dir, root, "publish"))
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def restore_as_of(spark: SparkSession, tables_dir: str, delivery_id: int = 4810233689, root: str | None = None) -> DataFrame:
    """Load all cuts, then put the warehouse back to the moment right after one delivery; return its history."""
    warehouse = _loaded(spark, tables_dir, root, "restore")
    recovery.restore_as_of(warehouse, read_table(spark, tables_dir, CUT_FILES), delivery_id)
    return warehouse.history()


def repair_history(
    spark: SparkSession,
    tables_dir: str,
    withdrawn: tuple[int, ...] = WITHDRAWN_CUTS,
    replaced: tuple[tuple[int, int], ...] = REPLACED_CUTS,
    root: str | None = None,
) -> DataFrame:
    """Load all cuts, then take bad ones out of the history and put resends in place of others."""
    warehouse = _loaded(spark, tables_dir, root, "repair")
    recovery.repair_history(warehouse, *_cut_tables(spark, tables_dir), list(withdrawn), dict(replaced))
    return warehouse.history()


def daily_runs(
    spark: SparkSession, tables_dir: str, first: str = "2026-09-15", last: str = "2026-09-27", root: str | None = None
) -> DataFrame:
    """Run the loader at noon of each day on one lasting warehouse and report what every run did."""
    begin, end = (dt.datetime.fromisoformat(f"{day}T12:00:00+00:00") for day in (first, last))
    times = [begin + dt.timedelta(days=n) for n in range((end - begin).days + 1)]
    return schedule.run_daily(_warehouse(spark, root, "daily"), *_cut_tables(spark, tables_dir), times)


def publish_client_index(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all cuts, then publish the live transactions in listing order with their index by client."""
    return publishing.publish_client_index(_loaded(spark, tables_dir, root, "client-index"))


def client_statements(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all cuts, then publish every client's monthly account statements with running balances."""
    return publishing.publish_statements(_loaded(spark, tables_dir, root, "statements"))


def guarded_ingest(spark: SparkSession, tables_dir: str, percent: float = 33, released: tuple[int, ...] = (),
                   root: str | None = None) -> DataFrame:
    """Load cuts one by one, holding back those that would overturn much of the live state; return the history."""
    warehouse = _warehouse(spark, root, "guarded")
    guard.guarded_ingest(warehouse, *_cut_tables(spark, tables_dir), percent, released)
    return warehouse.history()


# --- audits of deliveries and cleaning ----------------------------------------


def skipped_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redeliveries the loader skipped and whether their content differed."""
    m = _model(spark, tables_dir)
    return audits.skipped_deliveries(m.cut_rows, m.deliveries)


def profile_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: columns, rows and exact distinct raw client ids."""
    m = _model(spark, tables_dir)
    return audits.profile_cuts(m.cut_files, m.cut_rows, m.deliveries)


def profile_cuts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: exact rows and an estimate of distinct raw client ids."""
    m = _model(spark, tables_dir)
    return audits.profile_cuts(m.cut_files, m.cut_rows, m.deliveries, exact=False)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: missing, extra and reordered columns."""
    return audits.schema_drift_report(read_table(spark, tables_dir, CUT_FILES))


def clean_cut_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row cleaned and typed, nothing dropped."""
    return audits.clean_cut_rows(_model(spark, tables_dir).cleaned)


def date_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct raw date text parses, with its frequency."""
    return audits.date_parse_audit(_model(spark, tables_dir).raw)


def amount_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct raw amount text parses, with its frequency."""
    return audits.amount_parse_audit(_model(spark, tables_dir).raw)


def label_normalization_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw product, fund, type and merchant spelling with its cleaned value."""
    return audits.label_normalization_audit(_model(spark, tables_dir).raw)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine raw rows without a client id into their own table and return it."""
    m = _model(spark, tables_dir)
    path = f"{new_work_dir(spark, 'quarantine')}/rejected_rows"
    audits.rejected_rows(m.raw).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def superseded_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows discarded because a later row of the same file has the same key."""
    return audits.superseded_duplicates(_model(spark, tables_dir).cleaned)


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows of one cut that share a transaction id although their keys differ."""
    return audits.key_collisions(_model(spark, tables_dir).staged)


def identity_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would become of the data if a transaction were identified by one column less or more."""
    m = _model(spark, tables_dir)
    return audits.identity_key_audit(m.cleaned, m.batches)


# --- history and change tracking ---------------------------------------------


def latest_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows of the most recently loaded cut that has any valid rows."""
    m = _model(spark, tables_dir)
    latest = changes.latest_applied_delivery(m.batches)
    if latest is None:
        return m.staged.limit(0)
    return m.staged.where(F.col("delivery_id") == F.lit(latest))


def cut_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction at every applied cut: new, corrected, deleted or unchanged."""
    return changes.cut_changes(_model(spark, tables_dir).changes)


def scd2_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history row per deletion, with the last known values and the dropping cut."""
    return _model(spark, tables_dir).deletions


def current_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live state: the open version of every transaction."""
    return _model(spark, tables_dir).current


def historical_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version and every deletion, labelled new, corrected or deleted per transaction."""
    return _model(spark, tables_dir).labelled


def historical_transactions_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version labelled per client: a client's first version is new, the rest corrected."""
    return _model(spark, tables_dir).labelled_by_client


def state_as_of(spark: SparkSession, tables_dir: str, at: str = "2026-09-21 12:00:00") -> DataFrame:
    """The live state as it stood at a given moment."""
    return marts.state_as_of(_model(spark, tables_dir).history, _ts(at))


def transaction_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction: first seen, versions, corrections, deletions, live, last change."""
    m = _model(spark, tables_dir)
    return changes.transaction_lifecycle(m.versions, m.deletions)


def client_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, corrected and deleted transactions per client and applied cut."""
    return changes.client_change_summary(_model(spark, tables_dir).changes)


def correction_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new values of every correction."""
    return changes.correction_details(_model(spark, tables_dir).changes)


def compare_two_cuts(
    spark: SparkSession, tables_dir: str, old_id: int = 4810233437, new_id: int = 4810233605
) -> DataFrame:
    """Each transaction of two deliveries classified added, removed, changed or same."""
    return changes.compare_two_cuts(
        read_table(spark, tables_dir, CUT_ROWS), read_table(spark, tables_dir, CUT_FILES), old_id, new_id
    )


def backdated_new_transactions(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Transactions first seen in a cut more than ``days`` after their movement date."""
    m = _model(spark, tables_dir)
    return changes.backdated_new_transactions(m.changes, m.batches, days)


def cut_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded cut: rows received and kept, and transactions by kind of change."""
    m = _model(spark, tables_dir)
    return changes.cut_load_summary(m.deliveries.taken, m.raw, m.staged, m.changes)


def late_cut_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that a cut deleted, reverted or revived because it arrived after a later-dated one."""
    m = _model(spark, tables_dir)
    tracked = scd2.track_rows(m.cleaned.where("has_client"), restatements.compared_batches(m.batches))
    return restatements.late_cut_impact(scd2.transitions(scd2.number_staged(tracked), m.batches), tracked, m.batches)


def rekeyed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletions paired with the new transaction that replaced them under another identity."""
    m = _model(spark, tables_dir)
    return restatements.rekeyed_transactions(m.versions, m.taken)


def restated_statements(spark: SparkSession, tables_dir: str, issued: str = "2026-09-20 00:00:00") -> DataFrame:
    """Clients and months whose inflow or outflow changed after their statements were sent."""
    return restatements.restated_statements(_model(spark, tables_dir).history, _ts(issued))


def net_flow_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's net flow per product after every cut, and how new, corrected and deleted transactions moved it."""
    m = _model(spark, tables_dir)
    return restatements.net_flow_revisions(m.versions, m.batches)


def misanswered_calls(
    spark: SparkSession,
    tables_dir: str,
    withdrawn: tuple[int, ...] = WITHDRAWN_CUTS,
    replaced: tuple[tuple[int, int], ...] = REPLACED_CUTS,
) -> DataFrame:
    """Client lookups that had been answered from cuts that a repair then took out or replaced."""
    warehouse = _loaded(spark, tables_dir, None, "misanswered")
    given = warehouse.history()
    recovery.repair_history(warehouse, *_cut_tables(spark, tables_dir), list(withdrawn), dict(replaced))
    return restatements.misanswered_calls(read_table(spark, tables_dir, LOOKUP_REQUESTS), given, warehouse.history())


def client_history_diff(
    spark: SparkSession,
    tables_dir: str,
    client: str = OMNIBUS_CLIENT,
    after: str = "2026-09-20 00:00:00",
    until: str = "2026-09-25 00:00:00",
) -> DataFrame:
    """Every version of one client's transactions that began or ended between two moments."""
    m = _client_model(spark, tables_dir, client)
    return restatements.history_diff(m.versions, m.taken, _ts(after), _ts(until))


# --- published tables and summaries -------------------------------------------


def insights_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, total and average amount of live transactions per product, fund and direction."""
    return marts.insights_by_product(_model(spark, tables_dir).current)


def insights_by_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, corrected and deleted events per loaded cut, labelled per transaction."""
    return marts.event_counts(_model(spark, tables_dir).labelled)


def insights_by_change_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per loaded cut, labelled per client."""
    return marts.event_counts(_model(spark, tables_dir).labelled_by_client)


def volume_by_product_fund(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live transactions per product and fund."""
    return marts.volume_by_product_fund(marts.insights_by_product(_model(spark, tables_dir).current))


def pivot_product_fund(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product by fund matrix of live transaction counts."""
    by_product = marts.insights_by_product(_model(spark, tables_dir).current)
    return marts.pivot_product_fund(marts.volume_by_product_fund(by_product))


def net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflows, outflows and net flow per movement date and product."""
    return marts.net_flow(_model(spark, tables_dir).current)


def net_flow_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten rows of the net-flow series."""
    return marts.net_flow_head(marts.net_flow(_model(spark, tables_dir).current))


def net_flow_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's net flow as a numbered series in date order."""
    return marts.net_flow_series(marts.net_flow(_model(spark, tables_dir).current))


def distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products present in the net-flow series."""
    return marts.distinct_products(marts.net_flow(_model(spark, tables_dir).current))


def total_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the product summary's counts, equal to the number of live transactions."""
    return marts.total_transaction_count(marts.insights_by_product(_model(spark, tables_dir).current))


def layer_row_counts(spark: SparkSession, tables_dir: str, client: str = OMNIBUS_CLIENT) -> DataFrame:
    """One client's rows in each layer, and the size of current."""
    m = _model(spark, tables_dir)
    return changes.layer_row_counts(m.raw, m.versions, client)


def current_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All live transactions in movement-date order."""
    return marts.current_by_date(_model(spark, tables_dir).current)


# --- reads the service answers ------------------------------------------------


def page_transactions(spark: SparkSession, tables_dir: str, limit: int = 100, offset: int = 0) -> DataFrame:
    """One stable page of live transactions ordered by client."""
    return lookups.page_transactions(_model(spark, tables_dir).current, limit, offset)


def client_transactions(spark: SparkSession, tables_dir: str, client: str = OMNIBUS_CLIENT) -> DataFrame:
    """All live transactions of one client."""
    return lookups.client_transactions(_client_model(spark, tables_dir, client).current, client)


def processed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load ledger."""
    m = _model(spark, tables_dir)
    return lookups.processed_files(m.deliveries.taken, dl.delivery_client_counts(m.cut_rows))


def trace_client_raw(spark: SparkSession, tables_dir: str, client: str = OMNIBUS_CLIENT) -> DataFrame:
    """One client's raw rows as received, by date text."""
    raw = _model(spark, tables_dir).raw
    return raw.where(F.col("id_cliente") == F.lit(client)).orderBy(F.col("date").asc_nulls_last())


def trace_client_staging(spark: SparkSession, tables_dir: str, client: str = OMNIBUS_CLIENT) -> DataFrame:
    """One client's staged rows across all loaded cuts."""
    staged = _client_model(spark, tables_dir, client).staged
    return staged.where(F.col("id_cliente") == F.lit(client)).orderBy(
        F.col("movement_date").asc_nulls_last(), F.col("loaded_at").asc_nulls_last()
    )


def trace_client_snapshot(spark: SparkSession, tables_dir: str, client: str = OMNIBUS_CLIENT) -> DataFrame:
    """Every version of one client's transactions."""
    history = _client_model(spark, tables_dir, client).history
    return history.where(F.col("id_cliente") == F.lit(client)).orderBy(
        F.col("movement_date").asc_nulls_last(), F.col("valid_from").asc_nulls_last()
    )


def trace_client_history(spark: SparkSession, tables_dir: str, client: str = OMNIBUS_CLIENT) -> DataFrame:
    """One client's labelled history, versions and deletions."""
    labelled = _client_model(spark, tables_dir, client).labelled
    return labelled.where(F.col("id_cliente") == F.lit(client)).orderBy(
        F.col("movement_date").asc_nulls_last(), F.col("valid_from").asc_nulls_last()
    )


def answer_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged call replayed against the state it saw."""
    m = _model(spark, tables_dir)
    answers = lookups.answer_requests(read_table(spark, tables_dir, LOOKUP_REQUESTS), lookups.ServingState.of(m))
    return answers.select(*lookups.ANSWER_COLUMNS)


def lookup_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, outcomes and rows served per endpoint."""
    m = _model(spark, tables_dir)
    answers = lookups.answer_requests(read_table(spark, tables_dir, LOOKUP_REQUESTS), lookups.ServingState.of(m))
    return lookups.lookup_outcomes(answers)


# --- data quality -------------------------------------------------------------


def _checked_tables(m: CutModel) -> dict[str, DataFrame]:
    return {"staging": m.staged, "current": m.current, "history": m.labelled}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five not-null checks and their violation counts."""
    return quality.check_not_null(_checked_tables(_model(spark, tables_dir)))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction and event labels outside their allowed values."""
    return quality.check_accepted_values(_checked_tables(_model(spark, tables_dir)))


def check_zero_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with a direction but a zero amount."""
    return quality.check_zero_amount(_model(spark, tables_dir).staged)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids with more than one live version."""
    return quality.check_unique(_model(spark, tables_dir).current)


def snapshot_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken validity in the version history."""
    return quality.snapshot_integrity(_model(spark, tables_dir).history)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight checks with a status each; a check with status ``error`` fails the job after all ran."""
    m = _model(spark, tables_dir)
    report = quality.quality_report(m.staged, m.current, m.labelled)
    rows = report.collect()
    quality.raise_on_errors(rows)
    return spark.createDataFrame(rows, report.schema)


def partial_extract_alerts(spark: SparkSession, tables_dir: str, max_deleted_share: float = 0.2) -> DataFrame:
    """Applied cuts that deleted or omitted an unusually large share of what was live."""
    m = _model(spark, tables_dir)
    return changes.partial_extract_alerts(m.changes, m.batches, max_deleted_share)
