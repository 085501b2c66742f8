"""Replaying the call log, against a brute-force replay over validity intervals."""

from __future__ import annotations

import pandas as pd

from cutwise import jobs
from cutwise.plans.model import CutModel


def _brute_force(history: pd.DataFrame, taken: pd.DataFrame, calls: pd.DataFrame) -> dict:
    out = {}
    for call in calls.drop_duplicates("request_id").itertuples():
        t = call.requested_at
        live = history[(history.valid_from <= t) & (history.valid_to.isna() | (t < history.valid_to))]
        if call.endpoint == "files":
            items = list(taken[taken.loaded_at <= t].sort_values("loaded_at").file_name)
            outcome = "ok"
        elif call.endpoint == "client":
            items = sorted(live[live.id_cliente == call.id_cliente].transaction_id)
            outcome = "ok" if items else "not_found"
        else:
            limit = 100 if pd.isna(call.limit_n) else int(call.limit_n)
            offset = 0 if pd.isna(call.offset_n) else int(call.offset_n)
            if limit < 0 or offset < 0:
                items, outcome = [], "invalid"
            else:
                ordered = live.sort_values(["id_cliente", "transaction_id"]).transaction_id.tolist()
                items, outcome = ordered[offset:offset + limit], "ok"
        out[call.request_id] = (len(items), items[0] if items else None, items[-1] if items else None, outcome)
    return out


def test_answers_match_a_brute_force_replay(spark, tiny):
    model = CutModel.from_tables(spark, tiny)
    history = model.history.select("transaction_id", "id_cliente", "valid_from", "valid_to").toPandas()
    taken = model.deliveries.taken.select("file_name", "loaded_at").toPandas()
    calls = spark.read.parquet(f"{tiny}/lookup_requests.parquet").toPandas()
    expected = _brute_force(history, taken, calls)
    got = {
        r.request_id: (r.rows_returned, r.first_item, r.last_item, r.outcome)
        for r in jobs.answer_lookup_requests(spark, tiny).collect()
    }
    assert got == expected


def test_answers_match_a_brute_force_replay_on_odd_tables(spark, odd):
    test_answers_match_a_brute_force_replay(spark, odd)
