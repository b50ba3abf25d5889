"""Repairing the fact table from what landed polls served, after the fact.

The scheduled loads only ever append what is newer than a cursor or a mark. They
miss transactions that arrive too late, and changes of status. Both are still in
the landed pages, so these jobs compare the fact table with the last serving of
every transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerflow import schemas
from ledgerflow.functions import amounts, eventtime
from ledgerflow.operators import records as R
from ledgerflow.plans import jobs
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.sources.landed import LandedPolls

KEY = ["txn_type", "id"]
CHANGES = ["txn_type", "id", "merchant_id", "ts", "old_status", "new_status"]


def last_servings(records: DataFrame, timed: bool = False) -> DataFrame:
    """The record that served each transaction last: by poll, then page, then place, then feed.

    Returns txn_type, id, merchant_id, amount (as text), status and created_on.
    ``timed`` leaves out records without a time after the epoch. One grouped
    maximum, reduced before the shuffle, so an id served very often does no harm.
    """
    rows = R.with_event_time(R.with_fields(records))
    txn_type = F.when(F.col("kind") == "payin", schemas.PAYIN).when(F.col("kind") == "payout", schemas.PAYOUT)
    fields = [F.col("_f")[source].alias(name) for source, name in (("merchant_id", "merchant_id"), ("txn_amount", "amount"), ("status", "status"))]
    rows = rows.select(txn_type.alias("txn_type"), F.col("_f")["id"].alias("id"), F.struct(*fields, "created_on").alias("served"),
                       F.struct("poll_id", "page", "ordinal", "feed").alias("at")).where("txn_type is not null and id is not null")
    if timed:
        rows = rows.where(F.col("served.created_on") > eventtime.epoch())
    return rows.groupBy(*KEY).agg(F.max_by("served", "at").alias("served")).select(*KEY, "served.*")


def backfill_transactions(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Append every transaction that landed polls served and no fact row has; returns the appended rows.

    An id that any fact row of its type has is left alone, so a second run
    appends nothing. An amount that is no number fails the job before its one
    commit. Cursors stay as they are.
    """
    served = last_servings(LandedPolls(pages).records(), timed=True)
    missing = served.join(wh.facts().select(*KEY), KEY, "left_anti")
    return jobs.append_facts(wh, missing.select(
        "id", "merchant_id", amounts.amount_or_fail(F.col("amount")).alias("txn_amount"), "status", "txn_type",
        eventtime.wall_clock(F.col("created_on")).alias("ts")))


def refresh_statuses(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Give every fact row the status that its transaction was last served with; returns the rows that change.

    The whole fact table is written anew, with what it replaces beside it, and
    takes the old one's place at once when the write is complete. Until then, and
    if it fails, readers see the old table. Facts that no poll served stay as they are.
    """
    served = last_servings(LandedPolls(pages).records()).select(*KEY, F.col("status").alias("new_status"), F.lit(True).alias("served"))
    facts = wh.facts().withColumnRenamed("status", "old_status").join(served, KEY, "left")
    status = F.when(F.col("served"), F.col("new_status")).otherwise(F.col("old_status"))
    version = wh.replace_facts(facts.select(
        "id", "merchant_id", "txn_amount", status.alias("status"), "txn_type", "ts", "old_status"))
    changed = version.where(~F.col("status").eqNullSafe(F.col("old_status")))
    return changed.withColumnRenamed("status", "new_status").select(*CHANGES)
