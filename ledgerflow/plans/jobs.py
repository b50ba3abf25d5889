"""The three stages as jobs that write to a warehouse and commit.

Each job plans its work as DataFrames, writes one new batch folder, and
commits it by the rule of its table (see ``warehouse``). Jobs never modify
or delete committed data, so a failed run leaves every table readable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from ledgerflow import schemas
from ledgerflow.functions import eventtime
from ledgerflow.operators import bronze as B
from ledgerflow.operators import cursors as C
from ledgerflow.operators import gold as G
from ledgerflow.operators import runs as RU
from ledgerflow.operators import silver as S
from ledgerflow.operators import records as R
from ledgerflow.operators.records import RECORD_KEYS
from ledgerflow.plans.warehouse import COLUMN_SCHEMA, RAW_SCHEMA, Warehouse, batch_numbers
from ledgerflow.sources.landed import LandedPolls

REPORT_DDL = "feed string, poll_id bigint, inserted bigint, cursor timestamp, reason string"


def _append(wh: Warehouse, batch: int, rows: DataFrame, runs: DataFrame, created: dict[str, list[str]],
            on_rows_written: Callable[[int], None] | None = None) -> DataFrame:
    """Write a load's rows, then its report, then the cursors, which make the rows visible.

    ``rows`` have their ``fields`` by column name, ``runs`` one row per poll with
    the cursor it starts from and the reason if it is set aside. Feeds that never
    had a cursor get one at the epoch if nothing is inserted.
    """
    spark = wh.spark
    names = sorted({c for t in wh.raw_columns().values() for c in t.names} | {"id"} | {c for cs in created.values() for c in cs})
    columns = spark.createDataFrame([(k, c) for k, cs in created.items() for c in cs], COLUMN_SCHEMA)
    wh.write_batch(columns.coalesce(1), wh.column_dir, batch)
    rows = rows.withColumn("batch_id", F.lit(batch).cast("long")).select(
        *RAW_SCHEMA.names, F.struct(*[F.col("fields")[c].alias(c) for c in names]).alias("fields"))
    wh.write_batch(rows, wh.raw_dir, batch, "kind")
    if on_rows_written is not None:
        on_rows_written(batch)

    written = (spark.read.schema("feed string, poll_id bigint, created_on timestamp")
               .parquet(f"{wh.raw_dir}/batch={batch}")
               .groupBy("feed", "poll_id")
               .agg(F.count(F.lit(1)).alias("n"), F.max("created_on").alias("newest")))
    return save_progress(wh, batch, runs, written)


def save_progress(wh: Warehouse, batch: int, runs: DataFrame, written: DataFrame) -> DataFrame:
    """Save the report of a load and then its cursors; returns the report.

    ``written`` counts each poll's inserted rows (n) and has their latest time (newest).
    """
    spark = wh.spark
    (runs.join(written, ["feed", "poll_id"], "left")
     .select("feed", "poll_id",
             F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("inserted"),
             F.when(F.coalesce(F.col("n"), F.lit(0)) > 0,
                    F.greatest("start_cursor", F.coalesce("newest", "start_cursor")))
             .otherwise(F.col("start_cursor")).alias("cursor"), "reason")
     .write.mode("overwrite").parquet(f"{wh.root}/reports/batch={batch}"))
    report = spark.read.schema(REPORT_DDL).parquet(f"{wh.root}/reports/batch={batch}")

    known = wh.cursor_state().select(F.col("source_name").alias("feed"), F.lit(True).alias("known")).distinct()
    moved = (
        report.groupBy("feed").agg(F.max(F.when(F.col("inserted") > 0, F.col("cursor"))).alias("last_processed_ts"))
        .join(known, "feed", "left").where("last_processed_ts is not null or known is null")
        .select(F.col("feed").alias("source_name"), F.coalesce("last_processed_ts", eventtime.epoch()).alias("last_processed_ts"),
                F.lit(batch).cast("long").alias("batch_id"))
    )
    wh.write_batch(moved.coalesce(1), wh.cursor_dir, batch)
    return report


def register_feeds(wh: Warehouse, feeds: DataFrame) -> None:
    """Save a cursor at the epoch for every feed that never had one."""
    known = wh.cursor_state().select(F.col("source_name").alias("feed"))
    batch = wh.next_batch(wh.cursor_dir)
    new = feeds.select("feed").distinct().join(known, "feed", "left_anti").select(
        F.col("feed").alias("source_name"), eventtime.epoch().alias("last_processed_ts"), F.lit(batch).cast("long").alias("batch_id"))
    wh.write_batch(new.coalesce(1), wh.cursor_dir, batch)


def _strict_columns(wh: Warehouse) -> dict[str, list[str]]:
    """Columns of the raw tables that were there before any load. Only these turn new fields away."""
    return {k: c.names for k, c in wh.raw_columns().items() if schemas.RAW_TABLE_OF_KIND[k] in wh.base}


def run_bronze(wh: Warehouse, pages: DataFrame, mode: str = "filtered",
               on_rows_written: Callable[[int], None] | None = None,
               require_times: bool = False) -> DataFrame:
    """Load landed polls into the raw tables and advance the feed cursors.

    Order of commits: raw rows of all feeds go to one new batch folder, then
    one cursor row per feed that moved is saved with the batch number, which
    makes that feed's rows visible. A stop in between leaves the rows
    invisible and the cursors unchanged, so a rerun loads them again once.
    Feeds that fail validation write nothing; the job then raises. With
    ``require_times``, a poll whose records have no usable event time fails its feed.
    Returns the per-poll report (feed, poll_id, inserted, cursor).
    """
    # Numbered by the saved cursors, so that a stopped run's rows are written over.
    batch = wh.next_batch(wh.cursor_dir)
    polls = LandedPolls(pages).materialize(f"{wh.root}/staging/batch={batch}")
    plan = B.plan_load(polls, wh.cursor_state(), mode)
    failed = B.validate(plan, require_times)
    rows = R.with_columns(plan.inserted.where(~F.col("feed").isin(list(failed))))
    unknown, created = B.new_columns(rows, _strict_columns(wh))
    failed |= unknown
    runs = plan.runs.where(~F.col("feed").isin(list(failed))).select(
        "feed", "poll_id", "start_cursor", F.lit(None).cast("string").alias("reason")).checkpoint()
    report = _append(wh, batch, rows.where(~F.col("feed").isin(list(unknown))), runs, created, on_rows_written)
    if failed:
        raise B.LoadFailure("raw load failed for " + "; ".join(
            f"{feed}: {why}" for feed, why in sorted(failed.items())))
    return report.drop("reason")


def run_bronze_past_failures(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """The raw load for times when polls go wrong: a bad one is set aside and stops nothing.

    It inserts no rows and leaves its feed's cursor where it was, so a later poll
    brings what it missed. Returns the per-poll report with the reason of every
    poll set aside; the warehouse keeps it (``Warehouse.failed_polls``).
    """
    batch = wh.next_batch(wh.cursor_dir)
    staging = f"{wh.root}/staging/batch={batch}"
    polls = LandedPolls(pages).materialize(staging)
    tables = _strict_columns(wh)
    columns = F.lit(None).cast("array<string>")
    for kind, names in tables.items():
        columns = F.when(F.col("kind") == kind, F.lit(names)).otherwise(columns)
    feeds = C.current_cursors(polls.cutoff, wh.cursor_state()).join(
        polls.cutoff.select("feed", columns.alias("columns")).dropDuplicates(["feed"]), "feed")
    RU.decide(polls.cutoff, RU.with_leaves(polls.decoded()), feeds, RU.underscored).write.mode("overwrite").parquet(f"{staging}/decisions")
    decisions = wh.spark.read.parquet(f"{staging}/decisions")
    rows = R.with_columns(RU.accepted_records(polls.decoded(), decisions))
    _, created = B.new_columns(rows, tables)
    return _append(wh, batch, rows, decisions, created)


def run_silver(wh: Warehouse) -> DataFrame:
    """Append raw pay-ins and pay-outs past each type's mark to the fact table.

    The marks are two driver values, so the time filters reach the Parquet
    scans. The batch is written partitioned by type and committed by its
    _SUCCESS marker; a non-numeric amount fails a task and so the whole
    batch, which then never becomes visible.
    """
    marks = S.collect_marks(wh.facts())
    return append_facts(wh, S.new_fact_rows(wh.raw_table("payin"), wh.raw_table("payout"), marks))


def append_facts(wh: Warehouse, new: DataFrame) -> DataFrame:
    """Append rows to the fact table as one batch; returns them as stored."""
    batch = wh.next_fact_batch()
    path = wh.write_batch(new, wh.fact_dir, batch, "txn_type")
    return (wh.spark.read.schema(schemas.FACT).option("basePath", path).parquet(path)
            .select(*schemas.FACT.fieldNames()))


def run_gold(wh: Warehouse) -> DataFrame:
    """Rebuild the merchant summary into a new snapshot and publish it.

    Readers take the latest snapshot with a _SUCCESS marker, so a refresh
    that fails leaves the previous summary in place.
    """
    summary = G.merchant_summary(wh.facts(), wh.raw_table("merchant"))
    batch = wh.next_batch(wh.summary_dir)
    summary.write.mode("overwrite").parquet(f"{wh.summary_dir}/batch={batch}")
    return wh.published_summary()


def raw_rows_of_kind(wh: Warehouse, kind: str) -> DataFrame:
    """Committed raw rows of one kind appended by jobs, with their record location."""
    return wh.appended_rows(kind, schemas.known_columns(kind), *RECORD_KEYS)


def committed_raw_batches(wh: Warehouse) -> list[int]:
    """Raw batch numbers whose cursor rows were saved, since the last compaction."""
    return batch_numbers(wh.spark, wh.cursor_dir)
