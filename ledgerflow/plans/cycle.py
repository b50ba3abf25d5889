"""The scheduled cycle: per poll round, raw load, then fact load, then summary.

Poll round k is the k-th poll (by poll_id) of every feed. Rounds run in
order; each stage commits before the next starts, so a stage that fails
stops the later stages and rounds and leaves every table readable. Because
every stage only loads what is newer than its saved cursor or mark, running
the cycle again on the same warehouse resumes without repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerflow import schemas
from ledgerflow.functions import eventtime
from ledgerflow.operators import silver as S
from ledgerflow.plans import jobs
from ledgerflow.plans.warehouse import Warehouse

LOSS_COLUMNS = ["feed", "poll_id", "page", "ordinal", "txn_type", "created_on", "mark"]


def poll_rounds(pages: DataFrame) -> DataFrame:
    """(feed, poll_id, round): the rank of each poll among its feed's polls."""
    polls = pages.select("feed", "poll_id").distinct()
    w = Window.partitionBy("feed").orderBy("poll_id")
    return polls.withColumn("round", F.dense_rank().over(w))


def write_rounds(pages: DataFrame, path: str) -> int:
    """Write landed pages in one pass, a folder ``round=<k>`` for each poll round; returns how many there are."""
    rounds = poll_rounds(pages).checkpoint()
    pages.join(rounds, ["feed", "poll_id"]).write.mode("overwrite").partitionBy("round").parquet(path)
    return rounds.agg(F.max("round")).first()[0] or 0


def mark_losses(wh: Warehouse, batch: int, marks: dict) -> DataFrame:
    """Transactions a round's raw load inserted at or before their type's fact mark."""
    rows = wh.committed_raw_rows().where(
        (F.col("batch_id") == batch) & F.col("kind").isin("payin", "payout"))
    txn_type = F.when(F.col("kind") == "payin", F.lit(schemas.PAYIN)).otherwise(F.lit(schemas.PAYOUT))
    mark = F.timestamp_micros(F.when(txn_type == schemas.PAYIN, F.lit(marks[schemas.PAYIN]))
                              .otherwise(F.lit(marks[schemas.PAYOUT]))).cast("timestamp_ntz")
    return (
        rows.select("feed", "poll_id", "page", "ordinal", txn_type.alias("txn_type"), "created_on",
                    mark.alias("mark"))
        .where(eventtime.wall_clock(F.col("created_on")) <= F.col("mark"))
    )


def run_round(wh: Warehouse, round_pages: DataFrame, record_losses: bool = False) -> DataFrame:
    """One round: raw load, fact load, summary refresh. Returns the published summary."""
    jobs.run_bronze(wh, round_pages)
    batch = max(jobs.committed_raw_batches(wh), default=0)
    if record_losses:
        marks = S.collect_marks(wh.facts())
        (mark_losses(wh, batch, marks)
         .write.mode("overwrite").parquet(f"{wh.root}/mark_losses/batch={batch}"))
    jobs.run_silver(wh)
    return jobs.run_gold(wh)


def run_cycle(wh: Warehouse, pages: DataFrame, record_losses: bool = False) -> DataFrame:
    """Run every poll round in order; returns the summary published last."""
    path = f"{wh.root}/staging/rounds"
    summary = wh.published_summary()
    for k in range(1, write_rounds(pages, path) + 1):
        summary = run_round(wh, wh.spark.read.schema(schemas.FEED_PAGES).parquet(f"{path}/round={k}"), record_losses)
    return summary


def recorded_losses(wh: Warehouse) -> DataFrame:
    spark = wh.spark
    schema = ("feed string, poll_id bigint, page int, ordinal int, txn_type string, "
              "created_on timestamp, mark timestamp_ntz")
    path = f"{wh.root}/mark_losses"
    from ledgerflow.plans.warehouse import batch_numbers
    nums = batch_numbers(spark, path)
    if not nums:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/batch={n}" for n in nums])
