"""Which landed polls a load accepts, when a bad poll must not stop the others.

Polls of a feed depend on each other: what an accepted poll inserts moves the
cursor and may create the raw table, and both decide about the next poll. A
record is inserted if its time is after the cursor, so the latest time at which
a poll has a field tells whether a record to insert has it. One small row per
poll thus holds all that matters, and each feed's rows are walked in order
without going back to its records.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.functions import jsonfields as J
from ledgerflow.sources.landed import POLL_KEYS

# Why a poll is set aside, in the order in which the reasons are looked for.
PAGE = "page"                # it failed before its last page
NO_TIME_KEY = "no_time_key"  # a page with records has none with the event time's key
NO_TIME = "no_time"          # no record has a usable time, where that is required
NEW_FIELD = "new_field"      # a record to insert has a field that its table lacks

DECISIONS = "feed string, poll_id long, reason string, start_cursor long, cursor long, columns array<string>"


def with_leaves(records: DataFrame) -> DataFrame:
    """Decoded records with ``fields``: value text by dotted path."""
    depth = int(records.agg(F.max("depth")).first()[0] or 0)
    return records.withColumn("fields", F.map_from_entries(J.leaves(F.col("record"), depth)))


def _walk(polls: pa.Table) -> pa.Table:
    """Decide about one feed's polls, one after another."""
    rows = sorted(polls.to_pylist(), key=lambda r: r["poll_id"])
    cursor, columns, out = rows[0]["initial"], rows[0]["columns"], []
    for r in rows:
        reason, newest, start = None, r["newest"], cursor
        added = {f["name"] for f in r["fields"] or [] if f["newest"] is not None and f["newest"] > cursor}
        if not r["ok"]:
            reason = PAGE
        elif r["pages_without_key"]:
            reason = NO_TIME_KEY
        elif r["needs_time"] and r["records"] and newest is None:
            reason = NO_TIME
        elif columns is not None and added - set(columns):
            reason = NEW_FIELD
        elif newest is not None and newest > cursor:
            cursor = newest
            if columns is None and r["first_fixes"]:
                columns = sorted(added)
        out.append({"feed": r["feed"], "poll_id": r["poll_id"], "reason": reason, "start_cursor": start, "cursor": cursor, "columns": columns})
    return pa.Table.from_pylist(out, pa.schema([
        ("feed", pa.string()), ("poll_id", pa.int64()), ("reason", pa.string()), ("start_cursor", pa.int64()),
        ("cursor", pa.int64()), ("columns", pa.list_(pa.string()))]))


def decide(polls: DataFrame, records: DataFrame, feeds: DataFrame, column_name=lambda path: path,
           first_fixes: bool = False, needs_time: bool = False) -> DataFrame:
    """Accept or set aside every poll of every feed, in the order of poll_id.

    ``polls`` has one row per poll with ok, ``records`` their decoded records
    with ``fields``, and ``feeds`` the cursor to start from and the columns of the
    raw table, NULL if it takes any field. With ``first_fixes``, the first poll
    that inserts fixes those columns. ``column_name`` turns a field's path into
    its column. Returns per poll the reason it is set aside (NULL if it isn't),
    the cursor before and after it, and the columns of its table after it.
    """
    time = F.unix_micros("created_on")
    pages = (records.groupBy(*POLL_KEYS, "page").agg(F.count(F.lit(1)).alias("n"), F.count_if("has_created_on").alias("with_key"), F.max(time).alias("newest"))
             .groupBy(*POLL_KEYS).agg(F.sum("n").alias("records"), F.count_if(F.col("with_key") == 0).alias("pages_without_key"),
                                      F.max("newest").alias("newest")))
    # Records at or before the feed's first cursor are never inserted, whatever the polls do.
    late = records.join(feeds.select("feed", "cursor"), "feed").where(F.col("created_on") > F.col("cursor"))
    fields = (late.select(*POLL_KEYS, time.alias("time"), F.explode(F.map_keys("fields")).alias("path"))
              .groupBy(*POLL_KEYS, column_name(F.col("path")).alias("name")).agg(F.max("time").alias("newest"))
              .groupBy(*POLL_KEYS).agg(F.collect_list(F.struct("name", "newest")).alias("fields")))
    walked = (polls.select(*POLL_KEYS, "ok").join(pages, POLL_KEYS, "left").join(fields, POLL_KEYS, "left")
              .join(feeds.select("feed", F.unix_micros("cursor").alias("initial"), "columns"), "feed")
              .withColumns({"first_fixes": F.lit(first_fixes), "needs_time": F.lit(needs_time)}))
    return walked.groupBy("feed").applyInArrow(_walk, DECISIONS).withColumns(
        {c: F.timestamp_micros(c) for c in ("start_cursor", "cursor")})


def accepted_records(records: DataFrame, decisions: DataFrame) -> DataFrame:
    """The records that accepted polls insert: those after the cursor that their poll starts from."""
    good = decisions.where("reason is null").select(*POLL_KEYS, "start_cursor")
    return records.join(good, POLL_KEYS).where(F.col("created_on") > F.col("start_cursor"))


def underscored(path: Column) -> Column:
    """Raw-table column of a dotted path."""
    return F.replace(path, F.lit("."), F.lit("_"))
