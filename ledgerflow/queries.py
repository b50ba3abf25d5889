"""Named analyses over a data folder: each takes (spark, folder) and returns a DataFrame.

The folder holds the input tables as ``<name>.parquet``: landed pages
(feed_pages), cursor state (feed_cursors), the raw tables (payins, payouts,
merchants) and the fact table (fact_history). Jobs that write do so in a
fresh folder under the session's storage root, starting from those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow import schemas
from ledgerflow.functions import eventtime
from ledgerflow.operators import bronze as B
from ledgerflow.operators import cursors as C
from ledgerflow.operators import monitoring as M
from ledgerflow.operators import records as R
from ledgerflow.operators import silver as S
from ledgerflow.plans import compaction, configured, cycle, jobs, repair
from ledgerflow.streaming import rounds as ST
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.session import new_run_dir, prepare
from ledgerflow.sources import tables
from ledgerflow.sources.landed import LandedPolls, page_final_status as _page_final_status

INPUT_TABLES = ("feed_cursors", "payins", "payouts", "merchants", "fact_history")


def warehouse(spark: SparkSession, folder: str, label: str,
              start_from: tuple[str, ...] = INPUT_TABLES) -> Warehouse:
    """A fresh warehouse whose tables start as the folder's input tables."""
    prepare(spark)
    base = {name: tables.read_table(spark, folder, name) for name in start_from}
    return Warehouse(spark, new_run_dir(spark, label), base)


def _landed(spark: SparkSession, folder: str) -> LandedPolls:
    prepare(spark)
    return LandedPolls(tables.feed_pages(spark, folder))


# ---- facts and the merchant summary -------------------------------------------

def merchant_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and publish the merchant summary; returns the published snapshot."""
    wh = warehouse(spark, folder, "summary", ("fact_history", "merchants"))
    return jobs.run_gold(wh)


def fact_high_water(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return S.fact_marks(tables.fact_history(spark, folder))


def silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append new raw transactions to the fact table; returns the appended rows."""
    wh = warehouse(spark, folder, "silver", ("payins", "payouts", "fact_history"))
    return jobs.run_silver(wh)


def fact_rows_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """First fact load into an empty fact table: every raw row after the epoch."""
    wh = warehouse(spark, folder, "facts", ("payins", "payouts"))
    return jobs.run_silver(wh)


def silver_rerun_noop(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fact load twice; returns what the second run appended (nothing)."""
    wh = warehouse(spark, folder, "silver-rerun", ("payins", "payouts", "fact_history"))
    jobs.run_silver(wh)
    return jobs.run_silver(wh)


def amount_cast_check(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw rows with non-numeric amounts to a quarantine table and return it."""
    wh = warehouse(spark, folder, "quarantine", ("payins", "payouts", "fact_history"))
    bad = S.amount_cast_check(wh.base["payins"], wh.base["payouts"], wh.base["fact_history"])
    bad.write.mode("overwrite").parquet(wh.quarantine_dir)
    return spark.read.parquet(wh.quarantine_dir)


def silver_backlog(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return S.silver_backlog(tables.payins(spark, folder), tables.payouts(spark, folder),
                            tables.fact_history(spark, folder))


def fact_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return S.fact_type_totals(tables.fact_history(spark, folder))


def duplicate_fact_ids(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return S.duplicate_fact_ids(tables.fact_history(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return S.approx_amount_quantiles(tables.fact_history(spark, folder))


# ---- landed pages and records ------------------------------------------------------

def page_final_status(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return _page_final_status(tables.feed_pages(spark, folder))


def page_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return _landed(spark, folder).cutoff.select("feed", "poll_id", "last_page", "records", "ok")


def envelope_records(spark: SparkSession, folder: str) -> DataFrame:
    return R.envelope_records(_landed(spark, folder).records())


def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    recs = _landed(spark, folder).records()
    return R.flatten_records(recs, R.record_depth(recs)).select(
        "feed", "poll_id", "page", "ordinal", "path", "value")


def required_column_check(spark: SparkSession, folder: str) -> DataFrame:
    return R.required_column_check(_landed(spark, folder).records())


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return R.parse_event_times(_landed(spark, folder).records())


def strict_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    return R.strict_event_times(_landed(spark, folder).records())


def bare_array_records(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return M.bare_array_records(tables.feed_pages(spark, folder))


def all_null_time_check(spark: SparkSession, folder: str) -> DataFrame:
    return M.all_null_time_check(_landed(spark, folder))


def dropped_time_rows(spark: SparkSession, folder: str) -> DataFrame:
    return M.dropped_time_rows(_landed(spark, folder).records())


def approx_distinct_ids_per_poll(spark: SparkSession, folder: str) -> DataFrame:
    return M.approx_distinct_ids_per_poll(_landed(spark, folder).records())


def status_update_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    return M.status_update_blind_spots(_landed(spark, folder).records())


# ---- cursors -------------------------------------------------------------------------

def current_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's cursor; a feed never loaded gets one at the epoch, which is saved."""
    wh = warehouse(spark, folder, "cursors", ("feed_cursors",))
    feeds = _landed(spark, folder).cutoff
    jobs.register_feeds(wh, feeds)
    return C.current_cursors(feeds, wh.cursor_state())


def cursor_filter(spark: SparkSession, folder: str) -> DataFrame:
    polls = _landed(spark, folder)
    cur = C.current_cursors(polls.cutoff, tables.feed_cursors(spark, folder))
    times = R.parse_event_times(polls.records())
    return C.cursor_filter(times, cur).select("feed", "poll_id", "page", "ordinal", "created_on")


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    polls = _landed(spark, folder)
    cur = C.current_cursors(polls.cutoff, tables.feed_cursors(spark, folder))
    return M.feed_freshness(polls, cur)


# ---- the raw load ----------------------------------------------------------------------

def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental raw load from the folder's state; returns the per-poll report."""
    wh = warehouse(spark, folder, "bronze")
    return jobs.run_bronze(wh, tables.feed_pages(spark, folder))


def bronze_load_unfiltered(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder, "bronze-unfiltered")
    return jobs.run_bronze(wh, tables.feed_pages(spark, folder), mode="unfiltered")


def bronze_load_bounded_pull(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder, "bronze-bounded")
    return jobs.run_bronze(wh, tables.feed_pages(spark, folder), mode="bounded")


def configured_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load newly configured feeds into raw tables of their own; returns every value they now hold."""
    wh = warehouse(spark, folder, "configured", ())
    configured.load_configured_feeds(wh, tables.read_table(spark, folder, "partner_feeds"), tables.read_table(spark, folder, "partner_pages"))
    return configured.configured_rows(wh)


def _loaded_rows(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    wh = warehouse(spark, folder, f"bronze-{kind}")
    jobs.run_bronze(wh, tables.feed_pages(spark, folder))
    return jobs.raw_rows_of_kind(wh, kind)


def bronze_payin_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_rows(spark, folder, "payin")


def bronze_payout_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_rows(spark, folder, "payout")


def bronze_merchant_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_rows(spark, folder, "merchant")


def bronze_account_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded_rows(spark, folder, "account")


def advanced_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Run the raw load and report each feed's cursor after it."""
    wh = warehouse(spark, folder, "bronze-cursors")
    pages = tables.feed_pages(spark, folder)
    starts = C.current_cursors(LandedPolls(pages).cutoff, tables.feed_cursors(spark, folder))
    report = jobs.run_bronze(wh, pages)
    return C.advanced_cursors(report, starts)


def bronze_rerun_noop(spark: SparkSession, folder: str) -> DataFrame:
    """Run the raw load twice on the same pages; returns the second run's report."""
    wh = warehouse(spark, folder, "bronze-rerun")
    pages = tables.feed_pages(spark, folder)
    jobs.run_bronze(wh, pages)
    return jobs.run_bronze(wh, pages)


def schema_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Record paths to be inserted that the raw tables lack, and columns no record has."""
    wh = warehouse(spark, folder, "drift")
    plan = B.plan_load(LandedPolls(tables.feed_pages(spark, folder)), wh.cursor_state())
    columns = {kind: [c for c in wh.base[schemas.RAW_TABLE_OF_KIND[kind]].columns]
               for kind in ("payin", "payout", "merchant")}
    return B.schema_drift(B.inserted_paths(plan), columns)


def late_row_losses(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder, "late")
    plan = B.plan_load(LandedPolls(tables.feed_pages(spark, folder)), wh.cursor_state())
    return M.late_row_losses(plan, {k: wh.base[schemas.RAW_TABLE_OF_KIND[k]]
                                    for k in ("payin", "payout", "merchant")})


def feed_poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Failed polls, retried pages and lost records of each feed, the polls around an outage included."""
    wh = warehouse(spark, folder, "poll-health")
    pages = tables.feed_pages(spark, folder).unionByName(tables.read_table(spark, folder, "outage_pages"))
    polls = LandedPolls(pages).materialize(f"{wh.root}/staging")
    return M.feed_poll_health(B.plan_load(polls, wh.cursor_state()),
                              {k: wh.base[schemas.RAW_TABLE_OF_KIND[k]] for k in ("payin", "payout", "merchant")})


class StopBeforeCursorSave(RuntimeError):
    """Raised on purpose between the raw write and the cursor save."""


def bronze_restart_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a raw load after its rows are written but before its cursors are
    saved, start it again, and return every pay-in row the table now holds."""
    wh = warehouse(spark, folder, "bronze-restart")
    pages = tables.feed_pages(spark, folder)

    def stop(batch: int) -> None:
        raise StopBeforeCursorSave(f"stopped after writing raw batch {batch}")

    try:
        jobs.run_bronze(wh, pages, on_rows_written=stop)
    except StopBeforeCursorSave:
        pass
    jobs.run_bronze(wh, pages)
    return jobs.raw_rows_of_kind(wh, "payin")


# ---- the scheduled cycle -------------------------------------------------------------------

def merchant_etl_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run raw load, fact load and summary refresh per poll round; returns the final summary."""
    wh = warehouse(spark, folder, "cycle")
    return cycle.run_cycle(wh, tables.feed_pages(spark, folder))


def warehouse_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cycle, fold the batches it left into few, and return the fact table."""
    wh = warehouse(spark, folder, "compaction")
    cycle.run_cycle(wh, tables.feed_pages(spark, folder))
    compaction.compact(wh)
    return wh.facts()


def cycle_mark_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cycle and list transactions raw-loaded at or before their fact mark."""
    wh = warehouse(spark, folder, "cycle-losses")
    cycle.run_cycle(wh, tables.feed_pages(spark, folder), record_losses=True)
    return cycle.recorded_losses(wh)


# ---- repairs from landed pages ---------------------------------------------------------------

def _all_pages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.feed_pages(spark, folder).unionByName(tables.read_table(spark, folder, "outage_pages"))


def _backfilled(spark: SparkSession, folder: str, label: str) -> tuple[Warehouse, DataFrame]:
    """A warehouse after the scheduled cycle and a backfill, and the rows that the backfill added."""
    wh = warehouse(spark, folder, label)
    cycle.run_cycle(wh, tables.feed_pages(spark, folder))
    return wh, repair.backfill_transactions(wh, _all_pages(spark, folder))


def transaction_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cycle, then add the transactions it missed and refresh the summary; returns the added facts."""
    wh, added = _backfilled(spark, folder, "backfill")
    jobs.run_gold(wh)
    return added


def fact_status_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the statuses of stored facts up to date with what polls served last; returns the changed rows."""
    wh = warehouse(spark, folder, "statuses", ("fact_history",))
    return repair.refresh_statuses(wh, _all_pages(spark, folder))


# ---- continuous loads ----------------------------------------------------------------------

def streaming_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed polls round by round into the raw load; returns per-poll reports."""
    wh = warehouse(spark, folder, "stream-bronze")
    ST.land_rounds(tables.feed_pages(spark, folder), f"{wh.root}/landing")
    q = ST.stream_bronze(wh, f"{wh.root}/landing", f"{wh.root}/_stream")
    q.awaitTermination()
    return ST.stream_reports(wh).drop("reason")


def streaming_outage_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the polls around an outage into the raw load; returns per-poll reports with what went wrong.

    Bad polls are set aside with their reason, while other feeds and later polls load.
    """
    wh = warehouse(spark, folder, "stream-outage", ("feed_cursors", "payins", "payouts", "merchants"))
    ST.land_rounds(tables.read_table(spark, folder, "outage_pages"), f"{wh.root}/landing")
    ST.stream_bronze_past_failures(wh, f"{wh.root}/landing", f"{wh.root}/_stream").awaitTermination()
    return ST.stream_reports(wh).select("feed", "poll_id", "reason", "inserted", "cursor")


def streaming_etl_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Stream poll rounds into the full cycle; returns the summary published last."""
    wh = warehouse(spark, folder, "stream-cycle")
    ST.land_rounds(tables.feed_pages(spark, folder), f"{wh.root}/landing")
    q = ST.stream_cycle(wh, f"{wh.root}/landing", f"{wh.root}/_stream")
    q.awaitTermination()
    return wh.published_summary()


def streaming_silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw pay-ins and pay-outs into the fact load; returns the appended facts."""
    wh = warehouse(spark, folder, "stream-silver", ("fact_history",))
    ddl = {k: tables.read_table(spark, folder, schemas.RAW_TABLE_OF_KIND[k]).schema for k in ("payin", "payout")}
    q = ST.stream_facts(
        wh, {k: f"{folder.rstrip('/')}/{schemas.RAW_TABLE_OF_KIND[k]}.parquet" for k in ddl},
        ddl, f"{wh.root}/_stream")
    q.awaitTermination()
    return _appended_facts(wh)


def _appended_facts(wh: Warehouse) -> DataFrame:
    from ledgerflow.plans.warehouse import read_batches
    return read_batches(wh.spark, wh.fact_dir, schemas.FACT.fieldNames(), schemas.FACT).drop("batch")


# ---- trends, compliance and audits ---------------------------------------------------------


# ---- relational database publishing --------------------------------------------------------
