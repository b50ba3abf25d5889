"""Loading feeds from their settings alone: each names its event-time field and response form.

Nothing about these feeds' records is known beforehand. The first poll that
inserts records creates the feed's raw table with the fields they have, and
later polls must keep to them. Values are stored as text, as they were written.
A bad poll is set aside with its reason; the next one still runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from ledgerflow.functions import jsonfields as J
from ledgerflow.operators import cursors as C
from ledgerflow.operators import runs as RU
from ledgerflow.operators.records import RECORD_KEYS, decode
from ledgerflow.plans.jobs import register_feeds, save_progress
from ledgerflow.plans.warehouse import Warehouse, read_batches
from ledgerflow.sources.landed import PAGE_KEYS, POLL_KEYS, LandedPolls, final_pages

ROWS = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("poll_id", T.LongType()), T.StructField("page", T.IntegerType()),
    T.StructField("ordinal", T.IntegerType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())), T.StructField("batch_id", T.LongType())])
COLUMNS = T.StructType([T.StructField("feed", T.StringType()), T.StructField("columns", T.ArrayType(T.StringType()))])


def _array_polls(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Polls whose only page is a bare JSON array: whether each is usable, and the records of those that are."""
    final = final_pages(pages).where("page = 1 and final_status = 200").select(*PAGE_KEYS, "kind", F.col("final_fetch_id").alias("fetch_id"))
    arrays = pages.select("fetch_id", "body").where(J.is_array(F.col("body"))).join(final, "fetch_id")
    polls = (pages.select(*POLL_KEYS, "kind").distinct()
             .join(arrays.select(*POLL_KEYS, F.lit(True).alias("ok")), POLL_KEYS, "left")
             .withColumn("ok", F.coalesce("ok", F.lit(False))))
    records = arrays.select(*PAGE_KEYS, "kind", F.posexplode(J.array_items(F.col("body"))).alias("ordinal", "record"))
    return polls, records


def _landed(pages: DataFrame, settings: DataFrame, staging: str) -> tuple[DataFrame, DataFrame]:
    """All polls with ok, and their records with the event time that the settings name."""
    spark = pages.sparkSession

    def of_form(form: str) -> DataFrame:
        return pages.join(settings.where(F.col("response_form") == form).select("feed"), "feed", "left_semi")

    enveloped = LandedPolls(of_form("envelope"))
    polls, records = _array_polls(of_form("array"))
    columns = [*PAGE_KEYS, "kind", "ordinal", "record"]
    polls.select(*POLL_KEYS, "ok").union(enveloped.cutoff.select(*POLL_KEYS, "ok")).write.mode("overwrite").parquet(f"{staging}/polls")
    records = records.select(*columns).union(enveloped.records().select(*columns)).join(settings.select("feed", "time_column"), "feed")
    decode(records, F.col("time_column")).write.mode("overwrite").parquet(f"{staging}/records")
    return spark.read.parquet(f"{staging}/polls"), spark.read.parquet(f"{staging}/records")


def table_columns(wh: Warehouse) -> DataFrame:
    """The columns of each configured feed's raw table, as dotted paths."""
    saved = read_batches(wh.spark, f"{wh.root}/configured_columns", COLUMNS.names, COLUMNS)
    return saved.groupBy("feed").agg(F.min_by("columns", "batch").alias("columns"))


def load_configured_feeds(wh: Warehouse, settings: DataFrame, pages: DataFrame) -> DataFrame:
    """Load landed polls of the feeds in ``settings`` (feed, time_column, response_form).

    A poll is set aside if it fails, if a page with records has none with the
    event-time field, if none of its records has a usable time, or if a record to
    insert has a field outside the columns of the feed's table. The rows become
    visible with the feed's saved cursor, as in every raw load. Returns the report:
    feed, poll_id, inserted, cursor and the reason of polls set aside.
    """
    register_feeds(wh, settings)
    batch = wh.next_batch(wh.cursor_dir)
    staging = f"{wh.root}/staging/batch={batch}"
    polls, records = _landed(pages, settings, staging)
    feeds = C.current_cursors(settings, wh.cursor_state()).join(table_columns(wh), "feed", "left")
    records = RU.with_leaves(records)
    RU.decide(polls, records, feeds, first_fixes=True, needs_time=True).write.mode("overwrite").parquet(f"{staging}/decisions")
    decisions = wh.spark.read.parquet(f"{staging}/decisions")

    # Polls only ever add the columns once, so any poll that has them has all.
    (decisions.where("columns is not null").groupBy("feed").agg(F.first("columns").alias("columns"))
     .coalesce(1).write.mode("overwrite").parquet(f"{wh.root}/configured_columns/batch={batch}"))
    path = f"{wh.root}/configured/batch={batch}"
    (RU.accepted_records(records, decisions).withColumns({"event_time": F.col("created_on"), "batch_id": F.lit(batch).cast("long")})
     .select(*ROWS.names).write.mode("overwrite").partitionBy("feed").parquet(path))
    written = wh.spark.read.schema(ROWS).parquet(path).groupBy(*POLL_KEYS).agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("newest"))
    return save_progress(wh, batch, decisions, written)


def configured_rows(wh: Warehouse) -> DataFrame:
    """The raw tables of configured feeds in long form: one row per record and column."""
    rows = read_batches(wh.spark, f"{wh.root}/configured", ROWS.names, ROWS)
    commits = wh.appended_cursor_rows().select(F.col("source_name").alias("feed"), "batch_id").distinct()
    return (rows.join(commits, ["feed", "batch_id"], "left_semi").join(table_columns(wh), "feed")
            .select(*RECORD_KEYS, "event_time", "fields", F.explode("columns").alias("path"))
            .select(*RECORD_KEYS, "event_time", "path", F.element_at("fields", F.col("path")).alias("value")))
