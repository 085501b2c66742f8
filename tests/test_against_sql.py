"""Each job against the same query stated independently in SQL (DuckDB), on the smallest tables."""

from __future__ import annotations

import pytest

from cutwise import jobs
from cutwise.plans import reference_sql as sql
from tests import oracle

CASES = {
    "load_raw": sql.RAW_ROWS_SQL,
    "stage_transactions": sql.STAGED_TRANSACTIONS_SQL,
    "clean_cut_rows": sql.CLEANED_ROWS_SQL,
    "replay_cuts": sql.VERSION_HISTORY_SQL,
    "cut_changes": sql.CUT_CHANGES_SQL,
    "scd2_tombstones": sql.TOMBSTONES_SQL,
    "historical_transactions": sql.LABELLED_HISTORY_SQL,
    "historical_transactions_by_client": sql.CLIENT_LABELLED_HISTORY_SQL,
    "state_as_of": sql.STATE_AS_OF_SQL,
    "transaction_lifecycle": sql.TRANSACTION_LIFECYCLE_SQL,
    "correction_details": sql.CORRECTION_DETAILS_SQL,
    "cut_load_summary": sql.CUT_LOAD_SUMMARY_SQL,
    "insights_by_product": sql.INSIGHTS_BY_PRODUCT_SQL,
    "net_flow": sql.NET_FLOW_SQL,
    "page_transactions": sql.PAGE_TRANSACTIONS_SQL,
    "skipped_deliveries": sql.SKIPPED_DELIVERIES_SQL,
    "superseded_duplicates": sql.SUPERSEDED_DUPLICATES_SQL,
    "label_normalization_audit": sql.LABEL_NORMALIZATION_AUDIT_SQL,
    "amount_parse_audit": sql.AMOUNT_PARSE_AUDIT_SQL,
    "date_parse_audit": sql.DATE_PARSE_AUDIT_SQL,
    "profile_cuts": sql.PROFILE_CUTS_SQL,
    "schema_drift_report": sql.SCHEMA_DRIFT_SQL,
    "pending_cuts": sql.PENDING_CUTS_SQL,
    "quality_report": sql.QUALITY_REPORT_SQL,
    "backdated_new_transactions": sql.BACKDATED_NEW_TRANSACTIONS_SQL,
    "snapshot_integrity": sql.SNAPSHOT_INTEGRITY_SQL,
    "answer_lookup_requests": sql.LOOKUP_ANSWERS_SQL,
    "lookup_outcomes": sql.LOOKUP_OUTCOMES_SQL,
    "partial_extract_alerts": sql.PARTIAL_EXTRACT_ALERTS_SQL,
    "daily_runs": sql.DAILY_RUNS_SQL,
    "restore_as_of": sql.RESTORED_HISTORY_SQL,
    "repair_history": sql.REPAIRED_HISTORY_SQL,
    "publish_client_index": sql.CLIENT_INDEX_SQL,
    "late_cut_impact": sql.LATE_CUT_IMPACT_SQL,
    "rekeyed_transactions": sql.REKEYED_TRANSACTIONS_SQL,
    "restated_statements": sql.RESTATED_STATEMENTS_SQL,
    "client_history_diff": sql.CLIENT_HISTORY_DIFF_SQL,
    "scan_delivery": sql.SCAN_DELIVERY_SQL,
    "layer_row_counts": sql.LAYER_ROW_COUNTS_SQL,
    "client_statements": sql.CLIENT_STATEMENTS_SQL,
    "net_flow_revisions": sql.NET_FLOW_REVISIONS_SQL,
    "misanswered_calls": sql.MISANSWERED_CALLS_SQL,
    "identity_key_audit": sql.IDENTITY_KEY_AUDIT_SQL,
}

ORDERED = {"insights_by_product": False, "net_flow": True, "page_transactions": True}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tiny, name):
    df = getattr(jobs, name)(spark, tiny)
    assert oracle.diff(df, tiny, CASES[name], ordered=ORDERED.get(name, False)) is None


@pytest.mark.parametrize("name", ["replay_cuts", "stage_transactions", "cut_changes", "insights_by_product", "superseded_duplicates"])
def test_job_matches_sql_on_odd_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert oracle.diff(df, odd, CASES[name]) is None


def test_product_summary_order(spark, tiny):
    totals = [r.total_amount for r in jobs.insights_by_product(spark, tiny).collect()]
    nulls = [t for t in totals if t is None]
    rest = [t for t in totals if t is not None]
    assert totals == nulls + rest and rest == sorted(rest, reverse=True)
