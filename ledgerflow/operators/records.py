"""Record-level views of the counted feed pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.functions import eventtime, jsonfields as J

RECORD_KEYS = ["feed", "poll_id", "page", "ordinal"]


def with_fields(records: DataFrame) -> DataFrame:
    """Add the record's key -> text map (``_f``) to each record row."""
    return records.withColumn("_f", J.record_text_map(F.col("record")))


def with_event_time(fields: DataFrame, key: Column | None = None) -> DataFrame:
    """Add has_created_on and created_on, the leniently parsed event time.

    ``key`` names the field that holds it, which is created_on for most feeds.
    """
    key = F.lit("created_on") if key is None else key
    text = F.element_at("_f", key)
    return fields.withColumns({
        "has_created_on": F.coalesce(F.map_contains_key(F.col("_f"), key), F.lit(False)),
        "created_on": eventtime.parse_event_time(text),
    })


def envelope_records(records: DataFrame) -> DataFrame:
    """One row per record of counted pages: id, raw time text and key presence."""
    f = with_fields(records).withColumn("_ty", J.record_type_map(F.col("record")))
    return f.select(
        *RECORD_KEYS, "kind",
        F.col("_f")["id"].alias("record_id"),
        J.string_value(F.col("_f"), F.col("_ty"), "created_on").alias("created_on_text"),
        F.coalesce(F.map_contains_key(F.col("_f"), "created_on"), F.lit(False)).alias("has_created_on"),
    )


def parse_event_times(records: DataFrame) -> DataFrame:
    """Each record's created_on text and its lenient UTC parse."""
    env = envelope_records(records)
    return env.select(
        *RECORD_KEYS, "created_on_text",
        eventtime.parse_event_time(F.col("created_on_text")).alias("created_on"))


def strict_event_times(records: DataFrame) -> DataFrame:
    """Event times under the strict option: a present, unusable value fails the job.

    An absent key or JSON null gives NULL; any other value must be an
    accepted time string, else the task raises and the job returns nothing.
    """
    f = with_fields(records).withColumn("_ty", J.record_type_map(F.col("record")))
    raw = F.col("_f")["created_on"]
    parsed = eventtime.parse_event_time(J.string_value(F.col("_f"), F.col("_ty"), "created_on"))
    return f.select(
        *RECORD_KEYS,
        F.when(raw.isNull(), F.lit(None).cast("timestamp"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(
            F.lit("unusable created_on in "), F.col("feed"), F.lit(" poll "),
            F.col("poll_id").cast("string"), F.lit(": '"), raw, F.lit("'")))
            .cast("timestamp")).alias("created_on"))


def flatten_records(records: DataFrame, depth: int) -> DataFrame:
    """Leaf fields of every record in long form, named by dotted key paths."""
    return J.flatten(records, RECORD_KEYS + ["kind"], "record", depth)


def record_depth(records: DataFrame) -> int:
    """Object nesting bound over all records (one small aggregate)."""
    row = records.agg(F.max(J.object_depth_bound(F.col("record")))).first()
    return int(row[0] or 0)


def required_column_check(records: DataFrame) -> DataFrame:
    """Per counted page with records: how many carry a created_on key."""
    f = with_fields(records)
    return (
        f.groupBy("feed", "poll_id", "page")
        .agg(F.count(F.lit(1)).alias("records"),
             F.count_if(F.coalesce(F.map_contains_key(F.col("_f"), "created_on"), F.lit(False))).alias("with_key"))
        .withColumn("ok", F.col("with_key") > 0)
    )


def decode(records: DataFrame, time_key: Column | None = None) -> DataFrame:
    """Records with their id, has_created_on, parsed created_on and nesting depth.

    The record text is kept for the fields that only inserted records need.
    """
    return with_event_time(with_fields(records), time_key).withColumns({
        "id": F.col("_f")["id"], "depth": J.object_depth_bound(F.col("record"))}).drop("_f")


def with_columns(decoded: DataFrame) -> DataFrame:
    """Decoded records with ``fields``: value text by raw-table column name."""
    depth = int(decoded.agg(F.max("depth")).first()[0] or 0)
    leaves = F.transform(J.leaves(F.col("record"), depth),
                         lambda e: F.struct(F.replace(e["path"], F.lit("."), F.lit("_")), e["value"]))
    return decoded.withColumn("fields", F.map_from_entries(leaves))
