"""Loads that set bad polls aside, against a walk over every poll and record."""

import json
import re
from collections import defaultdict
from datetime import datetime, timezone

import pytest

import bruteforce as BF
from conftest import folder, odd_folder
from ledgerflow import queries as Q
from ledgerflow.plans import configured, jobs
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.session import new_run_dir, prepare
from ledgerflow.sources import tables

TABLES = {"payin": "payins", "payout": "payouts", "merchant": "merchants"}


def rows_of(spark, data, name):
    prepare(spark)
    return [r.asDict() for r in tables.read_table(spark, data, name).collect()]


def aware(t):
    return None if t is None else t.replace(tzinfo=timezone.utc)


def json_rows(body):
    """A body with every number as a string that is marked with a NUL."""
    try:
        return json.loads(body, parse_float=lambda n: "\0" + n, parse_int=lambda n: "\0" + n)
    except (TypeError, ValueError):
        return None


def as_written(value):
    if value is None or isinstance(value, str):
        return value and value.lstrip("\0")
    return re.sub(r'"\\u0000([^"]*)"', r"\1", json.dumps(value, separators=(",", ":"), ensure_ascii=False))


def paths(record, prefix=""):
    for k, v in record.items():
        if isinstance(v, dict):
            yield from paths(v, f"{prefix}{k}.")
        else:
            yield prefix + k, as_written(v)


def walk_outage(pages, cursors, columns):
    cut, cursor, out = BF.cutoff(pages), BF.current_cursors(pages, cursors), {}
    for feed, poll in sorted(cut):
        kind, _, _, ok, counted = cut[feed, poll]
        rows, after = BF.run_poll([((feed, poll, page, i), kind, r) for page, data in counted for i, r in enumerate(data)], cursor[feed])
        used = {path.replace(".", "_") for _, _, r, _ in rows for path, _ in BF.leaves(r)}
        reason = ("page" if not ok else "no_time_key" if any(not any("created_on" in r for r in data) for _, data in counted)
                  else "new_field" if kind in columns and used - set(columns[kind]) else None)
        if reason is None:
            cursor[feed] = after
        out[feed, poll] = (reason, 0 if reason else len(rows), cursor[feed])
    return out


@pytest.mark.parametrize("data", [folder("sf0.001")] + ([odd_folder()] if odd_folder() else []))
def test_stream_goes_on_past_bad_polls(spark, data):
    pages, cursors = rows_of(spark, data, "outage_pages"), rows_of(spark, data, "feed_cursors")
    for c in cursors:
        c["last_processed_ts"] = aware(c["last_processed_ts"])
    want = walk_outage(pages, cursors, {k: tables.read_table(spark, data, t).columns for k, t in TABLES.items()})
    got = {(r.feed, r.poll_id): (r.reason, r.inserted, aware(r.cursor)) for r in Q.streaming_outage_load(spark, data).collect()}
    assert got == want


def walk_configured(settings, pages):
    """{(feed, poll): reason} and the rows of every feed's table."""
    final, out, reasons = BF.final_attempts(pages), [], {}
    polls = defaultdict(set)
    for feed, poll, _ in final:
        polls[feed].add(poll)
    for s in settings:
        feed, key, cursor, columns = s["feed"], s["time_column"], BF.EPOCH, None
        for poll in sorted(polls[feed]):
            counted, page, reason = [], 1, None
            while True:
                r = final.get((feed, poll, page))
                body = json_rows(r["body"]) if r and r["http_status"] == 200 else None
                if not isinstance(body, list if s["response_form"] == "array" else dict):
                    reason = "page"
                    break
                data = body if isinstance(body, list) else body.get("data")
                if not isinstance(data, list) or not data:
                    break
                counted.append((page, data))
                if isinstance(body, list) or not isinstance(body.get("meta"), dict) or body["meta"].get("hasNextPage") is not True:
                    break
                page += 1
            timed = [(page, i, r, BF.parse_time(r.get(key))) for page, data in counted for i, r in enumerate(data)]
            new = [t for t in timed if t[3] is not None and t[3] > cursor]
            used = {path for _, _, r, _ in new for path, _ in paths(r)}
            if reason is None and any(not any(key in r for r in data) for _, data in counted):
                reason = "no_time_key"
            elif reason is None and timed and all(t[3] is None for t in timed):
                reason = "no_time"
            elif reason is None and columns is not None and used - columns:
                reason = "new_field"
            reasons[feed, poll] = reason
            if reason is None and new:
                columns, cursor = columns or used, max(t[3] for t in new)
                out += [(feed, poll, page, i, time, dict(paths(r))) for page, i, r, time in new]
        out = [(*row[:5], path, row[5].get(path)) if len(row) == 6 else row for row in out
               for path in (sorted(columns) if len(row) == 6 else [None])]
    return reasons, sorted(out, key=repr)


@pytest.mark.parametrize("data", [folder("sf0.01")] + ([odd_folder()] if odd_folder() else []))
def test_configured_feeds_match_a_walk(spark, data):
    _, want = walk_configured(rows_of(spark, data, "partner_feeds"), rows_of(spark, data, "partner_pages"))
    got = sorted(((*r[:4], aware(r.event_time), r.path, r.value) for r in Q.configured_feed_load(spark, data).collect()), key=repr)
    assert got == want


def test_bad_polls_change_nothing_for_configured_feeds(spark):
    """Made-up polls of one feed: each bad one stands between two good ones."""
    prepare(spark)
    bodies = [
        '[{"no": 1, "at": "2024-06-01T00:00:00Z", "fee": {"pct": 1.50}}]', '{"error": "busy"}', '[{"no": 2}]', '[{"no": 2, "at": "soon"}]',
        '[{"no": 3, "at": "2024-06-02T00:00:00Z", "extra": 1}]',
        '[{"no": 4, "at": "2024-06-02T00:00:00Z"}, {"no": 5, "at": "2024-05-01T00:00:00Z", "extra": 1}]', '[]']
    at = datetime(2024, 6, 30, tzinfo=timezone.utc)
    pages = spark.createDataFrame(
        [(i, "fees-x", "fees", i, 1, at, 200, b) for i, b in enumerate(bodies)],
        "fetch_id bigint, feed string, kind string, poll_id bigint, page int, fetched_at timestamp, http_status int, body string")
    settings = spark.createDataFrame([("fees-x", "at", "array")], "feed string, time_column string, response_form string")
    wh = Warehouse(spark, new_run_dir(spark, "test"), {})
    report = {r.poll_id: (r.reason, r.inserted) for r in configured.load_configured_feeds(wh, settings, pages).collect()}
    assert report == {0: (None, 1), 1: ("page", 0), 2: ("no_time_key", 0), 3: ("no_time", 0), 4: ("new_field", 0), 5: (None, 1), 6: (None, 0)}
    want = {("at", "2024-06-01T00:00:00Z"), ("fee.pct", "1.50"), ("no", "1"), ("at", "2024-06-02T00:00:00Z"), ("fee.pct", None), ("no", "4")}
    assert {(r.path, r.value) for r in configured.configured_rows(wh).collect()} == want
    assert {r.inserted for r in configured.load_configured_feeds(wh, settings, pages).collect()} == {0}
    assert configured.configured_rows(wh).count() == 6


def test_tables_created_by_a_load_keep_every_field(spark):
    """Made-up accounts: a field that no account had so far gets a column."""
    prepare(spark)
    wh = Warehouse(spark, new_run_dir(spark, "test"), {})
    at = datetime(2024, 6, 30, tzinfo=timezone.utc)
    for poll, extra in ((1, '"iban": "x1"'), (2, '"limit": {"day": 10.0}')):
        body = '{"data": [{"id": "a%d", "created_on": "2024-06-0%dT00:00:00Z", %s}]}' % (poll, poll, extra)
        pages = spark.createDataFrame(
            [(poll, "account-x", "account", poll, 1, at, 200, body)],
            "fetch_id bigint, feed string, kind string, poll_id bigint, page int, fetched_at timestamp, http_status int, body string")
        jobs.run_bronze(wh, pages)
    assert {(r.id, r.iban, r.limit_day) for r in wh.raw_table("account").collect()} == {("a1", "x1", None), ("a2", None, "10.0")}
