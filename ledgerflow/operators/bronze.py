"""The incremental raw load as a declarative plan.

Each feed's polls are replayed in poll_id order. A run inserts the records of
its poll's counted pages whose event time is strictly after the run's start
cursor, and the cursor then moves to the later of itself and the newest
inserted time. Because the cursor only ever takes the running maximum of
poll-level maxima, all runs of all feeds are planned at once: one aggregate
per poll, a running max over polls, and one broadcast join back to records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from ledgerflow.functions import jsonfields as J
from ledgerflow.operators import cursors as C
from ledgerflow.operators import records as R
from ledgerflow.sources.landed import LandedPolls, POLL_KEYS

# Records a bounded pull reads per poll, as one request with count=3000 would.
BOUNDED_PULL_RECORDS = 3000


class LoadFailure(RuntimeError):
    """A raw load that must not commit: a failed poll, a page without event
    times, or a record field the raw table does not have."""


@dataclass
class BronzePlan:
    """Lazy frames of one raw load over landed polls."""

    polls: LandedPolls
    starts: DataFrame        # feed, cursor: the cursor each feed starts from
    records: DataFrame       # every counted record with fields and event time
    runs: DataFrame          # feed, poll_id, kind, ok, start_cursor
    inserted: DataFrame      # records the runs insert
    report: DataFrame        # feed, poll_id, inserted, cursor


def plan_load(polls: LandedPolls, cursor_state: DataFrame, mode: str = "filtered") -> BronzePlan:
    """Plan the raw load of every landed poll.

    mode "filtered" is the normal load; "unfiltered" appends every counted
    record whatever its time; "bounded" reads only the first 3000 records of
    each poll in page and array order.
    """
    starts = C.current_cursors(polls.cutoff, cursor_state)
    recs = polls.decoded()
    if mode == "bounded":
        recs = _first_records(recs, polls, BOUNDED_PULL_RECORDS)

    poll_max = recs.groupBy(*POLL_KEYS).agg(F.max("created_on").alias("poll_max"))
    polls_all = polls.cutoff.select(*POLL_KEYS, "kind", "ok")
    runs = C.poll_start_cursors(polls_all.join(poll_max, POLL_KEYS, "left"), starts)

    joined = recs.join(runs.select(*POLL_KEYS, "start_cursor"), POLL_KEYS)
    if mode == "unfiltered":
        inserted = joined
    else:
        inserted = joined.where(F.col("created_on") > F.col("start_cursor"))

    per_poll = inserted.groupBy(*POLL_KEYS).agg(
        F.count(F.lit(1)).alias("inserted"), F.max("created_on").alias("_newest"))
    report = (
        runs.join(per_poll, POLL_KEYS, "left")
        .select(
            *POLL_KEYS,
            F.coalesce(F.col("inserted"), F.lit(0)).cast("long").alias("inserted"),
            F.when(F.coalesce(F.col("inserted"), F.lit(0)) > 0,
                   F.greatest(F.col("start_cursor"), F.coalesce(F.col("_newest"), F.col("start_cursor"))))
            .otherwise(F.col("start_cursor")).alias("cursor"))
    )
    return BronzePlan(polls, starts, recs, runs, inserted, report)


def _first_records(recs: DataFrame, polls: LandedPolls, limit: int) -> DataFrame:
    """Keep the first ``limit`` records of each poll in page, then array order.

    Page offsets come from a running sum over the small per-page table, so no
    poll's records are sorted together.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*POLL_KEYS).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    # Every counted page holds at least one record, so pages past ``limit``
    # can never be among the first ``limit`` records.
    offsets = polls.counted.where(F.col("page") <= limit).select(
        *POLL_KEYS, "page",
        F.coalesce(F.sum("n_records").over(w), F.lit(0)).alias("_offset"))
    return (
        recs.join(offsets, POLL_KEYS + ["page"])
        .where(F.col("_offset") + F.col("ordinal") < limit)
        .drop("_offset")
    )


def inserted_paths(plan: BronzePlan) -> DataFrame:
    """Distinct leaf paths of inserted records: kind, dotted path and the column it fills."""
    depth = R.record_depth(plan.inserted)
    leaves = J.flatten(plan.inserted.select("kind", "record"), ["kind"], "record", depth)
    return leaves.select("kind", "path").distinct().withColumn("column", F.replace("path", F.lit("."), F.lit("_")))


def schema_drift(paths: DataFrame, table_columns: dict[str, list[str]]) -> DataFrame:
    """What only one side has: a record path without a column ('new'), a column no record fills ('absent')."""
    spark = paths.sparkSession
    cols = spark.createDataFrame(
        [(k, c) for k, cs in table_columns.items() for c in cs], "kind string, column string")
    checked = paths.where(F.col("kind").isin(list(table_columns)))
    new = checked.join(cols, ["kind", "column"], "left_anti").select("kind", "path", F.lit("new").alias("status"))
    absent = cols.join(checked, ["kind", "column"], "left_anti").select(
        "kind", F.col("column").alias("path"), F.lit("absent").alias("status"))
    return new.unionByName(absent)


def validate(plan: BronzePlan, require_times: bool = False) -> dict[str, str]:
    """Feeds whose load must fail for their pages, with the first reason found (empty when all pass).

    ``require_times`` also fails a feed with a poll whose records carry no usable event time at all.

    Each check reduces to at most one row per feed before anything reaches
    the driver, so the result stays as small as the number of feeds.
    """
    failed: dict[str, str] = {}
    first_bad_poll = (plan.polls.cutoff.where(~F.col("ok"))
                      .groupBy("feed").agg(F.min("poll_id").alias("poll_id")))
    for row in first_bad_poll.collect():
        failed.setdefault(row.feed, f"poll {row.poll_id} failed before its last page")
    pages_without_time = (
        plan.records.groupBy("feed", "poll_id", "page")
        .agg(F.count_if("has_created_on").alias("with_key"))
        .where(F.col("with_key") == 0)
        .groupBy("feed").agg(F.min(F.struct("poll_id", "page")).alias("at")))
    for row in pages_without_time.collect():
        failed.setdefault(row.feed, f"page {row.at.page} of poll {row.at.poll_id} has no created_on")
    if require_times:
        polls_without_time = (
            plan.records.groupBy(*POLL_KEYS).agg(F.count("created_on").alias("with_time"))
            .where(F.col("with_time") == 0)
            .groupBy("feed").agg(F.min("poll_id").alias("poll_id")))
        for row in polls_without_time.collect():
            failed.setdefault(row.feed, f"poll {row.poll_id} has no usable event time")
    return failed


def new_columns(rows: DataFrame, table_columns: dict[str, list[str]]) -> tuple[dict[str, str], dict[str, list[str]]]:
    """What records hold beyond the raw tables: feeds that must fail, and the columns of tables yet to create.

    ``rows`` have their fields by column name; a kind missing from
    ``table_columns`` has no table yet and takes any field.
    """
    used = rows.select("feed", "kind", F.explode(F.map_keys("fields")).alias("column")).distinct().checkpoint()
    columns: dict[str, list[str]] = {}
    for r in used.select("kind", "column").distinct().orderBy("kind", "column").collect():
        columns.setdefault(r.kind, []).append(r.column)
    created = {k: c for k, c in columns.items() if k not in table_columns}
    unknown = [F.struct(F.lit(k), F.lit(c)) for k, cs in columns.items() for c in cs if c not in table_columns.get(k, cs)]
    if not unknown:
        return {}, created
    failing = used.where(F.struct("kind", "column").isin(unknown)).groupBy("feed").agg(F.min(F.struct("kind", "column")).alias("f"))
    return {r.feed: f"field {r.f.column} is not a column of the {r.f.kind} table" for r in failing.collect()}, created
