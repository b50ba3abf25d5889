"""Edge cases on small made-up inputs: time parsing, amounts, envelopes and failures.

All bodies, ids and values below are made up for these tests.
"""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import eventtime
from ledgerflow.operators import silver
from ledgerflow.plans import jobs
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.session import new_run_dir, prepare
from ledgerflow.sources.landed import LandedPolls

UTC = timezone.utc


def _parse(spark, values):
    prepare(spark)
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(eventtime.parse_event_time(F.col("t"))).collect()]


def test_event_time_accepted_forms(spark):
    got = _parse(spark, [
        "2024-03-01T15:30:00+05:30", "2024-03-01 10:00:00", "2024-03-01T10:00:00Z",
        "2024-03-01T10:00:00.5Z", "2024-03-01T10:00:00.123456-01:00", "1970-01-01T00:00:00Z",
        "1969-12-31T23:59:59Z"])
    assert got == [
        datetime(2024, 3, 1, 10, 0), datetime(2024, 3, 1, 10, 0), datetime(2024, 3, 1, 10, 0),
        datetime(2024, 3, 1, 10, 0, 0, 500000), datetime(2024, 3, 1, 11, 0, 0, 123456),
        datetime(1970, 1, 1), datetime(1969, 12, 31, 23, 59, 59)]


def test_event_time_rejected_forms(spark):
    bad = ["junk", "", "2024-02-30T00:00:00Z", "10:00:00", "9999-01-01T00:00:00Z", "1709287200",
           "2024-03-01t10:00:00Z", " 2024-03-01T10:00:00Z", "2024-03-01T10:00:00z",
           "2024-03-01T10:00:00.1234567Z", "2024-03-01T24:00:00Z", "2262-04-12T00:00:00Z",
           "03/01/2024 10:00", "N/A", None]
    assert _parse(spark, bad) == [None] * len(bad)
    assert _parse(spark, ["2262-04-11T23:00:00Z"])[0] is not None


def _pages(spark, rows):
    """rows: (feed, poll, page, status, body); one attempt each unless repeated."""
    out = []
    for i, (feed, poll, page, status, body) in enumerate(rows):
        out.append((i, feed, feed.split("-")[0], poll, page,
                    datetime(2024, 6, 30, 12, 0, i, tzinfo=UTC), status, body))
    return spark.createDataFrame(
        out, "fetch_id bigint, feed string, kind string, poll_id bigint, page int, "
             "fetched_at timestamp, http_status int, body string")


REC = '{"id":"%s","merchant_id":"m1","txn_amount":"1.00","status":"SUCCESS","created_on":"%s"}'


def test_cutoff_rules(spark):
    prepare(spark)
    a1 = '{"data":[%s],"meta":{"hasNextPage":true}}' % (REC % ("a", "2024-06-30T00:00:00Z"))
    last = '{"data":[%s]}' % (REC % ("b", "2024-06-30T00:00:00Z"))
    rows = [
        # poll 1: page 1 has more, page 2 has no meta so it ends; page 3 is ignored
        ("payin-x", 1, 1, 200, a1), ("payin-x", 1, 2, 200, last), ("payin-x", 1, 3, 500, None),
        # poll 2: an empty page with hasNextPage true still ends the poll
        ("payin-x", 2, 1, 200, a1), ("payin-x", 2, 2, 200, '{"data":[],"meta":{"hasNextPage":true}}'),
        ("payin-x", 2, 3, 200, a1),
        # poll 3: a retried page whose final attempt is fine; then data null
        ("payin-x", 3, 1, 503, "<html>busy</html>"), ("payin-x", 3, 1, 200, a1),
        ("payin-x", 3, 2, 200, '{"data":null,"meta":{"hasNextPage":true}}'),
        # poll 4: truncated JSON fails the poll
        ("payin-x", 4, 1, 200, a1), ("payin-x", 4, 2, 200, '{"data":[{"id":'),
        # poll 5: page 2 is missing
        ("payin-x", 5, 1, 200, a1), ("payin-x", 5, 3, 200, last),
        # poll 6: hasNextPage as a string does not continue
        ("payin-x", 6, 1, 200, '{"data":[%s],"meta":{"hasNextPage":"true"}}' % (REC % ("c", "2024-06-30T00:00:00Z"))),
        ("payin-x", 6, 2, 200, a1),
    ]
    cut = {r.poll_id: (r.last_page, r.records, r.ok)
           for r in LandedPolls(_pages(spark, rows)).cutoff.collect()}
    assert cut == {1: (2, 2, True), 2: (2, 1, True), 3: (2, 1, True), 4: (2, None, False),
                   5: (2, None, False), 6: (1, 1, True)}


def _warehouse(spark, base):
    prepare(spark)
    return Warehouse(spark, new_run_dir(spark, "test"), base)


def test_raw_load_fails_on_page_without_event_time(spark):
    body = '{"data":[{"id":"a","ts":"2024-06-30T00:00:00Z"}]}'
    pages = _pages(spark, [("payin-x", 1, 1, 200, body)])
    wh = _warehouse(spark, {})
    with pytest.raises(Exception, match="no created_on"):
        jobs.run_bronze(wh, pages)
    assert wh.raw_table("payin").count() == 0
    assert wh.appended_cursor_rows().count() == 0


def test_raw_load_can_require_usable_event_times(spark):
    body = '{"data":[%s]}'
    pages = _pages(spark, [("payin-a", 1, 1, 200, body % (REC % ("a", "N/A"))),
                           ("payin-b", 2, 1, 200, body % (REC % ("b", "2024-06-30T00:00:00Z")))])
    assert {r.feed: r.inserted for r in jobs.run_bronze(_warehouse(spark, {}), pages).collect()} == {"payin-a": 0, "payin-b": 1}
    wh = _warehouse(spark, {})
    with pytest.raises(Exception, match="payin-a: poll 1 has no usable event time"):
        jobs.run_bronze(wh, pages, require_times=True)
    assert {r.source_name for r in wh.appended_cursor_rows().collect()} == {"payin-b"}


def test_raw_load_fails_on_unknown_field_and_keeps_other_feeds(spark):
    good = '{"data":[%s]}' % (REC % ("g", "2024-06-30T00:00:00Z"))
    extra = '{"data":[{"id":"e","created_on":"2024-06-30T00:00:00Z","surprise":{"x":1}}]}'
    pages = _pages(spark, [("payin-a", 1, 1, 200, good), ("payin-b", 2, 1, 200, extra)])
    payins = spark.createDataFrame(
        [], "id string, merchant_id string, txn_amount string, status string, created_on timestamp, "
            "currency string, method string, payer_ref string, tags array<string>")
    wh = _warehouse(spark, {"payins": payins})
    with pytest.raises(Exception, match="surprise_x"):
        jobs.run_bronze(wh, pages)
    assert [r.id for r in wh.raw_table("payin").collect()] == ["g"]
    assert {r.source_name for r in wh.appended_cursor_rows().collect()} == {"payin-a"}


def test_fact_load_fails_without_appending(spark):
    payins = spark.createDataFrame(
        [("p1", "m1", "12.5", "SUCCESS", datetime(2024, 1, 2, tzinfo=UTC)),
         ("p2", "m1", "1,000", "SUCCESS", datetime(2024, 1, 3, tzinfo=UTC))],
        "id string, merchant_id string, txn_amount string, status string, created_on timestamp")
    payouts = payins.limit(0)
    wh = _warehouse(spark, {"payins": payins, "payouts": payouts})
    with pytest.raises(Exception, match="non-numeric"):
        jobs.run_silver(wh)
    assert wh.facts().count() == 0


def test_summary_refresh_failure_keeps_previous_snapshot(spark):
    facts = spark.createDataFrame(
        [("t1", "m1", 5.0, "SUCCESS", "PAYIN", datetime(2024, 1, 1))],
        "id string, merchant_id string, txn_amount double, status string, txn_type string, ts timestamp_ntz")
    merchants = spark.createDataFrame(
        [("m1", "Acme", "retail", "VERIFIED", datetime(2024, 1, 1, tzinfo=UTC))],
        "id string, name string, category string, kyc_status string, created_on timestamp")
    wh = _warehouse(spark, {"fact_history": facts, "merchants": merchants})
    first = [tuple(r) for r in jobs.run_gold(wh).collect()]
    assert first == [("Acme", "retail", "VERIFIED", 5.0, 0.0, 1)]
    broken = facts.withColumn("txn_amount", F.raise_error(F.lit("refresh failed")).cast("double"))
    wh.base["fact_history"] = broken
    with pytest.raises(Exception, match="refresh failed"):
        jobs.run_gold(wh)
    assert [tuple(r) for r in wh.published_summary().collect()] == first


def test_marks_are_independent_and_epoch_when_empty(spark):
    facts = spark.createDataFrame(
        [("t1", "m1", 5.0, "SUCCESS", "PAYIN", datetime(2024, 1, 1)),
         ("t2", "m1", 1.0, "SUCCESS", "payin", datetime(2025, 1, 1))],
        "id string, merchant_id string, txn_amount double, status string, txn_type string, ts timestamp_ntz")
    prepare(spark)
    marks = {r.txn_type: (r.mark, r.rows) for r in silver.fact_marks(facts).collect()}
    assert marks == {"PAYIN": (datetime(2024, 1, 1), 1), "PAYOUT": (datetime(1970, 1, 1), 0)}


def test_bare_array_records(spark):
    from ledgerflow.operators.monitoring import bare_array_records
    prepare(spark)
    rows = [
        ("payin-x", 1, 1, 200, '[{"id":"a","n":1.5,"name":"é"}, "s", null, [1, 2]]'),
        ("payin-x", 1, 2, 200, '{"data":[{"id":"b"}]}'),
        ("payin-x", 1, 3, 200, '[{"id":'),
        ("payin-x", 1, 4, 500, '[{"id":"c"}]'),
        ("payin-x", 1, 5, 200, None),
    ]
    got = sorted(tuple(r) for r in bare_array_records(_pages(spark, rows)).collect())
    assert got == [("payin-x", 1, 1, 0, '{"id":"a","n":1.5,"name":"é"}'), ("payin-x", 1, 1, 1, '"s"'),
                   ("payin-x", 1, 1, 2, "null"), ("payin-x", 1, 1, 3, "[1,2]")]


def test_status_blind_spots(spark):
    from ledgerflow.operators.monitoring import status_update_blind_spots
    prepare(spark)
    rec = '{"id":"p1","status":%s,"created_on":"2024-06-30T00:00:00Z"}'
    rows = [
        ("payin-x", 1, 1, 200, '{"data":[%s]}' % (rec % '"PENDING"')),
        ("payin-x", 2, 1, 200, '{"data":[%s,%s]}' % (rec % '"SUCCESS"', rec % "null")),
    ]
    polls = LandedPolls(_pages(spark, rows))
    got = [tuple(r) for r in status_update_blind_spots(polls.records()).collect()]
    assert got == [("payin-x", "p1", "2024-06-30T00:00:00Z", "PENDING", None, 2)]
