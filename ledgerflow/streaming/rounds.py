"""Continuous loads with Structured Streaming.

Landed polls arrive in a landing folder: the pages of a poll round first,
then one small marker file naming the polls of that round. The stream reads
marker files, one per micro-batch, so a poll is never split across batches
and a feed's polls arrive in poll_id order. ``foreachBatch`` runs the batch
stages on the polls of each marker; every stage loads only what is newer
than its saved cursor or mark, so a replayed micro-batch after a restart
adds nothing twice. Stream progress lives in the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.plans import cycle, jobs
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.schemas import FEED_PAGES

MARKER_DDL = "feed string, poll_id bigint, round int"


def land_rounds(pages: DataFrame, landing: str) -> int:
    """Lay landed pages out as a stream source, round by round; returns the round count.

    This is the layout a live fetch produces: the pages of each poll round
    under ``pages/round=k``, then a marker file under ``markers/round=k``.
    """
    n = cycle.write_rounds(pages, f"{landing}/pages")
    for k in range(1, n + 1):
        polls = pages.sparkSession.read.schema(FEED_PAGES).parquet(f"{landing}/pages/round={k}").select("feed", "poll_id").distinct()
        polls.withColumn("round", F.lit(k)).coalesce(1).write.mode("overwrite").json(f"{landing}/markers/round={k}")
    return n


def _poll_stream(spark: SparkSession, landing: str) -> DataFrame:
    return (spark.readStream.schema(MARKER_DDL).option("maxFilesPerTrigger", 1)
            .json(f"{landing}/markers/round=*/*.json"))


def _run_stream(spark: SparkSession, landing: str, checkpoint: str,
                per_batch: Callable[[DataFrame], None], available_now: bool = True,
                interval: str = "5 minutes"):
    def handle(markers: DataFrame, epoch_id: int) -> None:
        polls = markers.select("feed", "poll_id").distinct()
        # A batch is one marker file, so this is one round, which landed before its marker.
        rounds = [r["round"] for r in markers.select("round").distinct().collect()]
        if not rounds:
            return
        pages = spark.read.schema(FEED_PAGES).parquet(*[f"{landing}/pages/round={k}" for k in rounds])
        batch_pages = pages.join(polls, ["feed", "poll_id"], "left_semi")
        per_batch(batch_pages)

    writer = _poll_stream(spark, landing).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_bronze(wh: Warehouse, landing: str, checkpoint: str, available_now: bool = True):
    """Continuous raw load: each arriving poll round is one raw-load run."""
    return _run_stream(wh.spark, landing, checkpoint,
                       lambda p: jobs.run_bronze(wh, p), available_now)


def stream_cycle(wh: Warehouse, landing: str, checkpoint: str, available_now: bool = True):
    """Continuous cycle: each arriving poll round runs raw load, fact load and summary."""
    return _run_stream(wh.spark, landing, checkpoint,
                       lambda p: cycle.run_round(wh, p), available_now)


def stream_bronze_past_failures(wh: Warehouse, landing: str, checkpoint: str, available_now: bool = True):
    """Continuous raw load that sets bad polls aside and goes on with all others."""
    return _run_stream(wh.spark, landing, checkpoint,
                       lambda p: jobs.run_bronze_past_failures(wh, p), available_now)


def stream_reports(wh: Warehouse) -> DataFrame:
    """Per feed and poll, the report of the run that first processed it."""
    first = F.min_by(F.struct("inserted", "cursor", "reason"), F.col("batch"))
    return (wh.reports().groupBy("feed", "poll_id").agg(first.alias("r"))
            .select("feed", "poll_id", "r.inserted", "r.cursor", "r.reason"))


def stream_facts(wh: Warehouse, sources: dict[str, str], schemas_ddl: dict[str, str],
                 checkpoint: str, available_now: bool = True):
    """Continuous fact load: raw rows stream in and are appended past the moving marks.

    ``sources`` maps a kind (payin, payout) to the raw table to stream: one
    Parquet file or a folder of them.
    """
    from ledgerflow.operators import silver as S
    from ledgerflow import schemas as SC

    spark = wh.spark
    streams = []
    for kind, path in sources.items():
        # As a pattern, the path may name a file as well as a folder.
        s = spark.readStream.schema(schemas_ddl[kind]).parquet(f"{path}*").select(
            "id", "merchant_id", "txn_amount", "status", "created_on").withColumn("kind", F.lit(kind))
        streams.append(s)
    stream = streams[0]
    for s in streams[1:]:
        stream = stream.unionByName(s)

    def handle(rows: DataFrame, epoch_id: int) -> None:
        marks = S.collect_marks(wh.facts())
        new = S.new_fact_rows(rows.where(F.col("kind") == "payin"),
                              rows.where(F.col("kind") == "payout"), marks)
        jobs.append_facts(wh, new)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
