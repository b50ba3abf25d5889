"""Feed monitoring and data-quality views over landed polls and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerflow.functions import eventtime, jsonfields as J
from ledgerflow.operators import records as R
from ledgerflow.sources.landed import LandedPolls, POLL_KEYS, final_pages


def bare_array_records(pages: DataFrame) -> DataFrame:
    """Responses that are a bare JSON array: one row per element, as compact JSON.

    Only final attempts with HTTP 200 count. Elements keep their JSON form: a
    string element stays quoted, null stays ``null``.
    """
    finals = final_pages(pages).where(F.col("final_status") == 200).select(
        "feed", "poll_id", "page", F.col("final_fetch_id").alias("fetch_id"))
    bodies = pages.select("fetch_id", "body").where(F.json_array_length("body").isNotNull())
    elems = F.arrays_zip(
        J.array_items(F.col("body")).alias("text"),
        F.from_json("body", "array<variant>").alias("value"))
    return (
        bodies.join(finals, "fetch_id")
        .select("feed", "poll_id", "page", F.posexplode(elems).alias("ordinal", "e"))
        .select("feed", "poll_id", "page", F.col("ordinal").cast("int").alias("ordinal"),
                F.when(J.json_type(F.col("e.value")).isin("STRING", "NULL"), F.to_json(F.col("e.value")))
                .otherwise(F.col("e.text")).alias("record"))
    )


def all_null_time_check(polls: LandedPolls) -> DataFrame:
    """Per ok poll: counted records, those with a usable time, and whether any has one."""
    recs = polls.decoded()
    with_time = recs.groupBy(*POLL_KEYS).agg(F.count("created_on").alias("with_time"))
    return (
        polls.cutoff.where("ok").select(*POLL_KEYS, "records")
        .join(with_time, POLL_KEYS, "left")
        .select(*POLL_KEYS, "records",
                F.coalesce(F.col("with_time"), F.lit(0)).cast("long").alias("with_time"))
        .withColumn("ok", (F.col("records") == 0) | (F.col("with_time") > 0))
    )


def dropped_time_rows(records: DataFrame) -> DataFrame:
    """Records the raw load drops for their event time, per poll and reason."""
    f = R.with_fields(records)
    raw = F.col("_f")["created_on"]
    parsed = eventtime.parse_event_time(raw)
    reason = (
        F.when(~F.coalesce(F.map_contains_key(F.col("_f"), "created_on"), F.lit(False)), F.lit("missing"))
        .when(raw.isNull(), F.lit("null"))
        .when(parsed.isNull(), F.lit("unparseable"))
        .when(parsed <= eventtime.epoch(), F.lit("not_after_epoch"))
    )
    return (
        f.select(*POLL_KEYS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy(*POLL_KEYS, "reason").agg(F.count(F.lit(1)).alias("records"))
    )


def approx_distinct_ids_per_poll(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per poll: exact record count and a HyperLogLog++ estimate of distinct ids."""
    f = R.with_fields(records)
    return (
        f.groupBy(*POLL_KEYS)
        .agg(F.count(F.lit(1)).alias("records"),
             F.approx_count_distinct(F.col("_f")["id"], rsd).alias("_approx"))
        .select(*POLL_KEYS, "records",
                F.least(F.col("_approx"), F.col("records")).cast("double").alias("approx_ids"))
    )


def status_update_blind_spots(records: DataFrame) -> DataFrame:
    """Transactions served with changing status but an unchanged event time.

    One pass over the records: each is decoded once, and the per-record
    figures reduce through partial aggregates (distinct statuses, earliest
    and latest by (poll, page, ordinal), distinct polls).
    """
    f = R.with_fields(records).withColumn("_ty", J.record_type_map(F.col("record")))
    rows = f.where(
        F.col("kind").isin("payin", "payout")).select(
        "feed", "poll_id", "page", "ordinal",
        F.col("_f")["id"].alias("id"),
        J.string_value(F.col("_f"), F.col("_ty"), "created_on").alias("created_on_text"),
        F.col("_f")["status"].alias("status"),
    ).where(F.col("id").isNotNull() & F.col("created_on_text").isNotNull())
    order = F.struct("poll_id", "page", "ordinal")
    value = F.struct(F.col("status").isNull().alias("n"), F.coalesce("status", F.lit("")).alias("v"))
    return (
        rows.groupBy("feed", "id", "created_on_text")
        .agg(F.count_distinct(value).alias("_statuses"),
             F.min_by("status", F.struct("poll_id", -F.col("page"), -F.col("ordinal"))).alias("first_status"),
             F.max_by("status", order).alias("last_status"),
             F.count_distinct("poll_id").alias("polls"))
        .where(F.col("_statuses") > 1)
        .select("feed", "id", "created_on_text", "first_status", "last_status",
                F.col("polls").cast("long").alias("polls"))
    )


def feed_freshness(polls: LandedPolls, cursors: DataFrame) -> DataFrame:
    """Per feed: how far its cursor trails the newest record of its latest poll."""
    latest = polls.cutoff.groupBy("feed").agg(
        F.max_by(F.struct("poll_id", "ok"), F.col("poll_id")).alias("_p"))
    latest = latest.select("feed", F.col("_p.poll_id").alias("latest_poll"), F.col("_p.ok").alias("_ok"))
    recs = polls.decoded().select("feed", "poll_id", "created_on")
    seen = (
        recs.join(latest.select("feed", F.col("latest_poll").alias("poll_id")), ["feed", "poll_id"])
        .join(cursors.select("feed", "cursor"), "feed")
        .groupBy("feed")
        .agg(F.max("created_on").alias("latest_seen"),
             F.count_if(F.col("created_on") > F.col("cursor")).alias("pending"))
    )
    return (
        cursors.join(latest, "feed").join(seen, "feed", "left")
        .select("feed", "cursor", "latest_poll",
                F.when(F.col("_ok"), F.col("latest_seen")).alias("latest_seen"),
                F.when(F.col("_ok"), F.coalesce(F.col("pending"), F.lit(0))).otherwise(F.lit(0))
                .cast("long").alias("pending"))
        .withColumn("lag_seconds", F.floor(
            (F.unix_micros("latest_seen") - F.unix_micros("cursor")) / F.lit(1000000)).cast("long"))
    )


def feed_poll_health(plan, raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed, over all its landed polls: failures, retries and records that no load keeps.

    A late record counts only when no raw table and no record that these runs
    insert has its id, so a transaction that another poll delivered is not lost.
    """
    polls = plan.polls.cutoff.groupBy("feed").agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(~F.col("ok")).alias("failed_polls"))
    retried = plan.polls.finals.groupBy("feed").agg(F.count_if(F.col("attempts") > 1).alias("retried_pages"))
    no_time = dropped_time_rows(plan.polls.records()).groupBy("feed").agg(F.sum("records").alias("no_time_records"))
    inserted = plan.inserted.where(F.col("id").isNotNull()).select("kind", "id").distinct()
    late = (late_row_losses(plan, raw_tables).where(F.col("created_on") > eventtime.epoch())
            .join(inserted, ["kind", "id"], "left_anti")
            .groupBy("feed").agg(F.count(F.lit(1)).alias("late_records")))
    return (polls.join(retried, "feed", "left").join(no_time, "feed", "left").join(late, "feed", "left")
            .na.fill(0).select("feed", "polls", "failed_polls", "retried_pages", "no_time_records", "late_records"))


def late_row_losses(plan, raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Records with valid times at or before their run's cursor that no raw table holds."""
    recs = plan.records.join(plan.runs.select(*POLL_KEYS, "start_cursor"), POLL_KEYS)
    late = recs.where(F.col("created_on").isNotNull() & (F.col("created_on") <= F.col("start_cursor")))
    ids = None
    for kind, table in raw_tables.items():
        part = table.select(F.lit(kind).alias("kind"), F.col("id").alias("_id")).where(F.col("_id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    late = late.select(*R.RECORD_KEYS, "kind", "id", "created_on",
                       F.col("start_cursor").alias("cursor"))
    ids = ids.distinct().withColumnRenamed("kind", "_kind")
    return late.join(ids, (late["kind"] == ids["_kind"]) & (late["id"] == ids["_id"]), "left_anti")
