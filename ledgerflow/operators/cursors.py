"""Per-feed timestamp cursors: read, filter by, and advance.

A cursor is the latest record time loaded from a feed. State is append-only:
a feed's current cursor is the greatest non-null value stored for it, and an
unseen feed starts at the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerflow.functions import eventtime


def current_cursors(feeds: DataFrame, state: DataFrame) -> DataFrame:
    """One row per feed in ``feeds``: its current cursor, the epoch if never loaded.

    ``state`` has (source_name, last_processed_ts); it is reduced per feed
    first, so the join sees one small row per feed.
    """
    latest = state.groupBy(F.col("source_name").alias("feed")).agg(
        F.max("last_processed_ts").alias("_latest"))
    return (
        feeds.select("feed").distinct()
        .join(latest, "feed", "left")
        .select("feed", F.coalesce(F.col("_latest"), eventtime.epoch()).alias("cursor"))
    )


def cursor_filter(times: DataFrame, cursors: DataFrame) -> DataFrame:
    """Records strictly newer than their feed's cursor; NULL times drop out."""
    return (
        times.join(cursors.select("feed", "cursor"), "feed")
        .where(F.col("created_on") > F.col("cursor"))
        .drop("cursor")
    )


def poll_start_cursors(polls: DataFrame, starts: DataFrame, time_col: str = "poll_max") -> DataFrame:
    """The cursor each poll's run starts from, replaying a feed's polls in order.

    A run inserts records newer than its start cursor and moves the cursor to
    the later of the two, so the start of poll k is the greater of the feed's
    initial cursor and the latest record time of all earlier polls. That is a
    running maximum over one small row per poll.
    """
    w = Window.partitionBy("feed").orderBy("poll_id").rowsBetween(
        Window.unboundedPreceding, -1)
    return (
        polls.join(starts.select("feed", F.col("cursor").alias("_initial")), "feed", "left")
        .withColumn("_initial", F.coalesce(F.col("_initial"), eventtime.epoch()))
        .withColumn("start_cursor", F.greatest(
            F.col("_initial"), F.coalesce(F.max(time_col).over(w), F.col("_initial"))))
        .drop("_initial")
    )


def advanced_cursors(report: DataFrame, starts: DataFrame) -> DataFrame:
    """Per feed after a load: records inserted, final cursor and whether it moved."""
    per_feed = report.groupBy("feed").agg(
        F.sum("inserted").alias("inserted"),
        F.max("cursor").alias("_final"))
    return (
        starts.join(per_feed, "feed", "left")
        .select(
            "feed",
            F.coalesce(F.col("inserted"), F.lit(0)).cast("long").alias("inserted"),
            F.greatest(F.col("cursor"), F.coalesce(F.col("_final"), F.col("cursor"))).alias("cursor_after"),
            F.col("cursor").alias("cursor_before"))
        .select("feed", "inserted", F.col("cursor_after").alias("cursor"),
                (F.col("cursor_after") != F.col("cursor_before")).alias("moved"))
    )
