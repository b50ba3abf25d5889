import json
import os
import time
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

import bruteforce as BF
from conftest import folder, odd_folder
from ledgerflow import queries as Q
from ledgerflow.functions import eventtime, jsonfields
from ledgerflow.operators.bronze import plan_load, schema_drift
from ledgerflow.operators.monitoring import dropped_time_rows, feed_poll_health
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.session import new_run_dir, prepare
from ledgerflow.sources import tables
from ledgerflow.sources.landed import LandedPolls
from ledgerflow.streaming import rounds as ST

FOLDERS = [folder("sf0.001")] + ([odd_folder()] if odd_folder() else [])


@pytest.fixture
def far_zone():
    """The planning machine in another time zone."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Kolkata"
    time.tzset()
    yield
    os.environ.pop("TZ")
    if before is not None:
        os.environ["TZ"] = before
    time.tzset()


def test_fact_load_ignores_the_planning_time_zone(spark, far_zone):
    prepare(spark)
    data = folder("sf0.001")
    facts = tables.fact_history(spark, data)
    waiting = 0
    for name, kind in (("payins", "PAYIN"), ("payouts", "PAYOUT")):
        mark = facts.where(F.col("txn_type") == kind).select(F.max("ts").alias("mark"))
        raw = tables.read_table(spark, data, name).select(F.col("created_on").cast("timestamp_ntz").alias("t"))
        waiting += raw.join(mark, F.col("t") > F.col("mark")).count()
    assert Q.silver_load(spark, data).count() == waiting


def test_time_and_body_edges(spark):
    texts = ["2024-03-01T10:00:00Z", "2024-03-01T10:00:00Z\n", " 2024-03-01T10:00:00Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(eventtime.parse_event_time(F.col("t")).isNotNull().alias("ok"))
    assert [r.ok for r in rows.collect()] == [True, False, False]
    bodies = ['{"data": []}', '\n\t{"data": []}\n', '{"data": []} trailing', '[1]']
    rows = spark.createDataFrame([(b,) for b in bodies], "b string").select(jsonfields.envelope_facts(F.col("b"))["is_object"].alias("ok"))
    assert [r.ok for r in rows.collect()] == [True, True, False, False]


def test_round_that_lands_after_the_start_is_loaded(spark):
    """A restarted stream goes on with the second round, and ends where one batch run ends."""
    prepare(spark)
    data = folder("sf0.001")
    root = new_run_dir(spark, "late-round")
    pages = tables.feed_pages(spark, data)
    ST.land_rounds(pages, f"{root}/ready")
    names = ("feed_cursors", "payins", "payouts", "merchants")
    wh = Warehouse(spark, f"{root}/wh", {n: tables.read_table(spark, data, n) for n in names})
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for k in (1, 2):
        for part in ("pages", "markers"):
            source, target = (hadoop.fs.Path(f"{root}/{at}/{part}/round={k}") for at in ("ready", "landing"))
            fs = source.getFileSystem(conf)
            hadoop.fs.FileUtil.copy(fs, source, fs, target, False, conf)
        ST.stream_bronze(wh, f"{root}/landing", f"{root}/progress").awaitTermination()
    streamed = {(r.feed, r.poll_id): r.inserted for r in ST.stream_reports(wh).collect()}
    assert streamed == {(r.feed, r.poll_id): r.inserted for r in Q.bronze_load(spark, data).collect()}


def test_fact_stream_reads_tables_stored_as_folders(spark):
    data, copy = folder("sf0.001"), new_run_dir(spark, "folder-tables")
    for name in ("payins", "payouts", "fact_history"):
        tables.read_table(spark, data, name).repartition(2).write.parquet(f"{copy}/{name}.parquet")
    assert Q.streaming_silver_load(spark, copy).count() == Q.silver_load(spark, data).count() > 0


def test_flattening_follows_objects_at_any_depth(spark):
    """Made-up records: braces inside strings, empty objects, arrays of objects, nulls."""
    prepare(spark)
    records = ['{"a":1,"b":{"c":{"d":"x{\\"{","e":null},"f":{}},"g":[{"h":1}],"t":true}', '{}', '{"k":{"l":{"m":{"n":"deep"}}}}']
    rows = spark.createDataFrame(list(enumerate(records)), "i int, record string")
    depths = [r[0] for r in rows.orderBy("i").select(jsonfields.object_depth_bound(F.col("record"))).collect()]
    assert depths == [3, 1, 4]
    got = sorted(tuple(r) for r in jsonfields.flatten(rows, ["i"], "record", max(depths)).collect())
    assert got == sorted((i, *leaf) for i, r in enumerate(records) for leaf in BF.leaves(json.loads(r)))


def test_drift_names_new_fields_by_path_and_absent_ones_by_column(spark):
    paths = spark.createDataFrame(
        [("payin", "id", "id"), ("payin", "payer.ref", "payer_ref"), ("payin", "device.os", "device_os"), ("account", "x", "x")],
        "kind string, path string, column string")
    got = {tuple(r) for r in schema_drift(paths, {"payin": ["id", "payer_ref", "tags"]}).collect()}
    assert got == {("payin", "device.os", "new"), ("payin", "tags", "absent")}


@pytest.mark.parametrize("data", FOLDERS)
def test_poll_health_matches_the_page_and_record_views(spark, data):
    prepare(spark)
    pages = tables.feed_pages(spark, data).unionByName(tables.read_table(spark, data, "outage_pages"))
    polls = LandedPolls(pages)
    got = {r.feed: r for r in Q.feed_poll_health(spark, data).collect()}
    cutoff, dropped = defaultdict(list), defaultdict(int)
    for r in polls.cutoff.collect():
        cutoff[r.feed].append(r.ok)
    for r in dropped_time_rows(polls.records()).collect():
        dropped[r.feed] += r.records
    attempts = defaultdict(int)
    for r in pages.select("feed", "poll_id", "page").collect():
        attempts[tuple(r)] += 1
    assert {f: (len(oks), oks.count(False), dropped[f]) for f, oks in cutoff.items()} == {
        f: (r.polls, r.failed_polls, r.no_time_records) for f, r in got.items()}
    assert sum(n > 1 for n in attempts.values()) == sum(r.retried_pages for r in got.values())


def test_poll_health_counts_late_records_that_nothing_holds(spark):
    """Made-up polls: the second serves one late record that is known, one that isn't and one without id."""
    prepare(spark)

    def body(*records):
        return json.dumps({"data": [{"id": i, "created_on": f"2024-06-{day:02}T00:00:00Z"} for i, day in records]})

    at = datetime(2024, 6, 30, tzinfo=timezone.utc)
    pages = spark.createDataFrame(
        [(1, "payin-x", "payin", 1, 1, at, 200, body(("new", 20))), (2, "payin-x", "payin", 2, 1, at, 200, None),
         (3, "payin-x", "payin", 3, 1, at, 200, body(("new", 3), ("held", 4), ("lost", 5), (None, 6)))],
        "fetch_id bigint, feed string, kind string, poll_id bigint, page int, fetched_at timestamp, http_status int, body string")
    state = spark.createDataFrame([("payin-x", datetime(2024, 6, 10, tzinfo=timezone.utc))], "source_name string, last_processed_ts timestamp")
    health = feed_poll_health(plan_load(LandedPolls(pages), state), {"payin": spark.createDataFrame([("held",)], "id string")})
    assert [tuple(r) for r in health.collect()] == [("payin-x", 3, 1, 0, 0, 2)]
