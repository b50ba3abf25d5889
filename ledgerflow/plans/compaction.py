"""Folding the many small batches of frequent loads into few large ones.

Every table is folded by itself: all its batches so far are written into one new
folder, and once that is complete, readers take it in place of them. So each row
is seen once at any moment, also if the job stops halfway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerflow.plans.warehouse import COLUMN_SCHEMA, Warehouse, batch_numbers, folded_dir, last_batch, read_batches
from ledgerflow.schemas import FACT


def _fold(wh: Warehouse, table_dir: str, rows: DataFrame, upto: int, *partition_by: str) -> None:
    """Write a table's rows in files of a good size, then remove what they replace."""
    if len(batch_numbers(wh.spark, table_dir)) + len(batch_numbers(wh.spark, folded_dir(table_dir))) < 2:
        return
    wh.write_batch(rows.drop("batch").hint("rebalance", *partition_by), folded_dir(table_dir), upto, *partition_by)
    for folder, numbers in ((table_dir, batch_numbers(wh.spark, table_dir)), (folded_dir(table_dir), batch_numbers(wh.spark, folded_dir(table_dir))[:-1])):
        for n in numbers:
            if n <= upto:
                wh.remove_own(f"{folder}/batch={n}")


def compact(wh: Warehouse) -> None:
    """Fold the raw tables, the cursors and the facts that loads have appended.

    Starting tables stay as they are, and so does every row. Raw rows come
    first: those of unfinished runs are left out, and from then on the folded
    ones no longer need the cursor rows that made them visible. Of these only each
    feed's latest remains. Folders that another process wrote are no longer read,
    but not removed. No load may run at the same time.
    """
    upto = last_batch(wh.spark, wh.cursor_dir)
    if not upto:
        return
    _fold(wh, wh.raw_dir, wh.committed_raw_rows(), upto, "kind")
    _fold(wh, wh.column_dir, read_batches(wh.spark, wh.column_dir, COLUMN_SCHEMA.names, COLUMN_SCHEMA).select(*COLUMN_SCHEMA.names).distinct(), upto)
    latest = wh.appended_cursor_rows().groupBy("source_name").agg(
        F.max("last_processed_ts").alias("last_processed_ts"), F.max("batch_id").alias("batch_id"))
    _fold(wh, wh.cursor_dir, latest, upto)
    since = max([0, *batch_numbers(wh.spark, wh.fact_version_dir)])
    facts = read_batches(wh.spark, wh.fact_dir, FACT.names, FACT, since)
    _fold(wh, wh.fact_dir, facts, last_batch(wh.spark, wh.fact_dir), "txn_type")
