"""Event-time parsing and time constants, as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted event-time text: date, 'T' or one space, time, an optional 1-6
# digit fraction, then optionally 'Z' or a +HH:MM / -HH:MM offset.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?\z"
)

# Latest representable event time: anything after this day is rejected,
# matching the nanosecond-timestamp range of the upstream loader.
LATEST_DAY = "2262-04-11"


def epoch() -> Column:
    """1970-01-01T00:00:00Z as a TIMESTAMP."""
    return F.timestamp_seconds(F.lit(0))


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a TIMESTAMP_NTZ."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def is_event_time_text(text: Column) -> Column:
    """True when the text has the accepted shape (values may still be impossible)."""
    return F.coalesce(text.rlike(EVENT_TIME_PATTERN), F.lit(False))


def parse_event_time(text: Column) -> Column:
    """Lenient UTC parse of one event-time string; NULL for anything not accepted.

    The text is rewritten to one canonical layout (fraction padded to six
    digits, missing zone read as UTC) and parsed with a strict resolver, so
    impossible dates or times come back NULL instead of rolling over.
    """
    date = F.regexp_extract(text, EVENT_TIME_PATTERN, 1)
    clock = F.regexp_extract(text, EVENT_TIME_PATTERN, 2)
    frac = F.regexp_extract(text, EVENT_TIME_PATTERN, 4)
    zone = F.regexp_extract(text, EVENT_TIME_PATTERN, 5)
    canonical = F.concat(
        date, F.lit(" "), clock, F.lit("."), F.rpad(frac, 6, "0"),
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    parsed = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    in_range = parsed < F.to_timestamp(F.lit(LATEST_DAY)) + F.expr("INTERVAL 1 DAY")
    return F.when(is_event_time_text(text) & in_range, parsed)


def wall_clock(ts: Column) -> Column:
    """UTC wall-clock time of an instant (the session zone is pinned to UTC)."""
    return ts.cast("timestamp_ntz")
