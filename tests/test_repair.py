"""Repairs of the fact table, against a walk over every record that polls served."""

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import bruteforce as BF
from conftest import folder, odd_folder
from ledgerflow import queries as Q
from ledgerflow.plans import cycle, jobs, repair
from ledgerflow.session import prepare
from ledgerflow.sources import tables

TYPES = {"payin": "PAYIN", "payout": "PAYOUT"}
FOLDERS = [folder("sf0.001")] + ([odd_folder()] if odd_folder() else [])


def all_pages(spark, data):
    return tables.feed_pages(spark, data).unionByName(tables.read_table(spark, data, "outage_pages"))


def last_servings(spark, data, timed):
    found = {}
    for feed, poll, page, i, kind, r in BF.records([p.asDict() for p in all_pages(spark, data).collect()]):
        time = BF.parse_time(r.get("created_on"))
        if kind not in TYPES or r.get("id") is None or timed and (time is None or time <= BF.EPOCH):
            continue
        key, at = (TYPES[kind], BF.text(r["id"])), (poll, page, i, feed)
        if key not in found or at > found[key][0]:
            found[key] = (at, BF.text(r.get("status")), BF.text(r.get("merchant_id")), time)
    return found


@pytest.mark.parametrize("data", FOLDERS)
def test_backfill_adds_what_is_missing_once(spark, data):
    wh = Q.warehouse(spark, data, "test")
    cycle.run_cycle(wh, tables.feed_pages(spark, data))
    before = {(r.txn_type, r.id) for r in wh.facts().select("txn_type", "id").collect()}
    want = {key: (status, merchant, time.replace(tzinfo=None)) for key, (_, status, merchant, time)
            in last_servings(spark, data, True).items() if key not in before}
    added = repair.backfill_transactions(wh, all_pages(spark, data)).collect()
    assert len(added) == len(want) > 0
    assert {(r.txn_type, r.id): (r.status, r.merchant_id, r.ts) for r in added} == want
    assert repair.backfill_transactions(wh, all_pages(spark, data)).count() == 0


@pytest.mark.parametrize("data", FOLDERS)
def test_refresh_gives_facts_their_last_status(spark, data):
    wh = Q.warehouse(spark, data, "test", ("fact_history", "merchants"))
    before = wh.facts().collect()
    served = last_servings(spark, data, False)
    want = Counter((r.txn_type, r.id, r.merchant_id, r.ts, r.status, served[r.txn_type, r.id][1]) for r in before
                   if (r.txn_type, r.id) in served and served[r.txn_type, r.id][1] != r.status)
    summary = {tuple(r)[:3]: r.txn_count for r in jobs.run_gold(wh).collect()}
    assert Counter(map(tuple, repair.refresh_statuses(wh, all_pages(spark, data)).collect())) == want
    after = Counter((r.txn_type, r.id, r.ts, r.txn_amount, served.get((r.txn_type, r.id), (0, r.status))[1]) for r in before)
    assert Counter((r.txn_type, r.id, r.ts, r.txn_amount, r.status) for r in wh.facts().collect()) == after
    assert repair.refresh_statuses(wh, all_pages(spark, data)).count() == 0
    assert {tuple(r)[:3]: r.txn_count for r in jobs.run_gold(wh).collect()} == summary


def test_failed_refresh_leaves_the_old_table(spark):
    data = folder("sf0.001")
    wh = Q.warehouse(spark, data, "test", ("fact_history",))
    broken = wh.facts().withColumn("status", F.when(F.col("ts") > "2000-01-01", F.raise_error(F.lit("disk gone"))).otherwise("x"))
    with pytest.raises(Exception, match="disk gone"):
        wh.replace_facts(broken)
    assert wh.facts().count() == tables.fact_history(spark, data).count()


def test_backfill_with_a_bad_amount_appends_nothing(spark):
    """Made-up pay-ins, one with words for an amount."""
    prepare(spark)
    wh = Q.Warehouse(spark, Q.new_run_dir(spark, "test"), {})
    body = '{"data": [{"id": "a", "txn_amount": 5, "created_on": "2024-06-01T00:00:00Z"}, {"id": "b", "txn_amount": "%s", "created_on": "2024-06-01T00:00:00Z"}]}'

    def pages(amount):
        return spark.createDataFrame([(1, "payin-x", "payin", 1, 1, datetime(2024, 6, 30, tzinfo=timezone.utc), 200, body % amount)],
                                     "fetch_id bigint, feed string, kind string, poll_id bigint, page int, fetched_at timestamp, http_status int, body string")

    with pytest.raises(Exception, match="non-numeric"):
        repair.backfill_transactions(wh, pages("ten"))
    assert wh.facts().count() == 0
    assert {r.txn_amount for r in repair.backfill_transactions(wh, pages("10")).collect()} == {5.0, 10.0}
