"""Feed-page queries against the record-by-record walk in ``bruteforce``."""

from datetime import timezone

import duckdb
import pandas as pd
import pytest

import bruteforce as BF
from conftest import folder, odd_folder
from ledgerflow import queries as Q

FOLDERS = [folder("sf0.001"), folder("sf0.01")] + ([odd_folder()] if odd_folder() else [])


def _inputs(data):
    con = duckdb.connect()
    pages = con.execute(f"SELECT * FROM '{data}/feed_pages.parquet'").df().to_dict("records")
    cursors = con.execute(f"SELECT * FROM '{data}/feed_cursors.parquet'").df().to_dict("records")
    for r in pages:
        r["fetched_at"] = r["fetched_at"].to_pydatetime()
    for c in cursors:
        v = c["last_processed_ts"]
        c["last_processed_ts"] = None if pd.isna(v) else v.to_pydatetime()
    return pages, cursors


def _utc(t):
    return None if t is None else t.replace(tzinfo=timezone.utc)


@pytest.mark.parametrize("data", FOLDERS)
def test_page_cutoff(spark, data):
    pages, _ = _inputs(data)
    exp = {k: (v[1], v[2], v[3]) for k, v in BF.cutoff(pages).items()}
    got = {(r.feed, r.poll_id): (r.last_page, r.records, r.ok) for r in Q.page_cutoff(spark, data).collect()}
    assert got == exp


@pytest.mark.parametrize("data", FOLDERS)
@pytest.mark.parametrize("mode,query", [
    ("filtered", Q.bronze_load), ("unfiltered", Q.bronze_load_unfiltered),
    ("bounded", Q.bronze_load_bounded_pull)])
def test_raw_load_report(spark, data, mode, query):
    pages, cursors = _inputs(data)
    exp, _ = BF.bronze_load(pages, cursors, mode)
    got = {(r.feed, r.poll_id): (r.inserted, _utc(r.cursor)) for r in query(spark, data).collect()}
    assert got == exp


@pytest.mark.parametrize("data", [folder("sf0.01")])
def test_raw_rows_of_each_kind(spark, data):
    pages, cursors = _inputs(data)
    _, inserted = BF.bronze_load(pages, cursors)

    def nested(rec, *path):
        v = rec
        for k in path:
            v = v.get(k) if isinstance(v, dict) else None
        return BF.text(v)

    exp = sorted((loc, rec.get("id"), BF.text(rec.get("txn_amount")), nested(rec, "payer", "ref"), t)
                 for loc, kind, rec, t in inserted if kind == "payin")
    got = sorted(((r.feed, r.poll_id, r.page, r.ordinal), r.id, r.txn_amount, r.payer_ref, _utc(r.created_on))
                 for r in Q.bronze_payin_rows(spark, data).collect())
    assert got == exp
    exp = sorted((loc, nested(rec, "bank", "branch", "code"), nested(rec, "note"))
                 for loc, kind, rec, t in inserted if kind == "payout")
    got = sorted(((r.feed, r.poll_id, r.page, r.ordinal), r.bank_branch_code, r.note)
                 for r in Q.bronze_payout_rows(spark, data).collect())
    assert got == exp


@pytest.mark.parametrize("data", FOLDERS[:2])
def test_flatten_records(spark, data):
    pages, _ = _inputs(data)
    exp = sorted((f, p, pg, i, path, val) for f, p, pg, i, kind, rec in BF.records(pages)
                 if isinstance(rec, dict) for path, val in BF.leaves(rec))
    got = sorted(tuple(r) for r in Q.flatten_records(spark, data).collect())
    assert got == exp


@pytest.mark.parametrize("data", [folder("sf0.01")])
def test_parse_and_cursor_filter(spark, data):
    pages, cursors = _inputs(data)
    recs = BF.records(pages)
    exp = sorted(((f, p, pg, i), BF.parse_time(rec.get("created_on") if isinstance(rec, dict) else None))
                 for f, p, pg, i, kind, rec in recs)
    got = sorted(((r.feed, r.poll_id, r.page, r.ordinal), _utc(r.created_on))
                 for r in Q.parse_event_time(spark, data).collect())
    assert got == exp
    cur = BF.current_cursors(pages, cursors)
    exp_kept = sorted(loc for loc, t in exp if t is not None and t > cur[loc[0]])
    got_kept = sorted((r.feed, r.poll_id, r.page, r.ordinal) for r in Q.cursor_filter(spark, data).collect())
    assert got_kept == exp_kept


def test_rerun_inserts_nothing(spark):
    data = folder("sf0.001")
    first = {(r.feed, r.poll_id): r.cursor for r in Q.bronze_load(spark, data).collect()}
    final = {}
    for (feed, poll), c in sorted(first.items()):
        final[feed] = c
    for r in Q.bronze_rerun_noop(spark, data).collect():
        assert r.inserted == 0
        assert r.cursor == final[r.feed]


def test_restart_after_failure_matches_clean_run(spark):
    data = folder("sf0.001")
    clean = sorted(tuple(r) for r in Q.bronze_payin_rows(spark, data).collect())
    restarted = sorted(tuple(r) for r in Q.bronze_restart_after_failure(spark, data).collect())
    assert restarted == clean


def test_streaming_ingest_equals_batch(spark):
    data = folder("sf0.001")
    batch = sorted(tuple(r) for r in Q.bronze_load(spark, data).collect())
    stream = sorted(tuple(r) for r in Q.streaming_bronze_ingest(spark, data).collect())
    assert stream == batch


def test_cycle_and_streaming_cycle_agree(spark):
    data = folder("sf0.001")
    a = sorted(tuple(r) for r in Q.merchant_etl_cycle(spark, data).collect())
    b = sorted(tuple(r) for r in Q.streaming_etl_cycle(spark, data).collect())
    assert a == b
