"""The fact load: cast and tag raw pay-ins and pay-outs past each type's mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerflow import schemas
from ledgerflow.functions import amounts, eventtime

FACT_COLUMNS = schemas.FACT.fieldNames()


def fact_marks(facts: DataFrame) -> DataFrame:
    """Exactly two rows, PAYIN and PAYOUT: latest ts (epoch if none) and row count.

    Built from an ungrouped-per-type aggregate joined to a fixed list of
    types, so a type without rows still gets its epoch mark.
    """
    spark = facts.sparkSession
    types = spark.createDataFrame([(schemas.PAYIN,), (schemas.PAYOUT,)], "txn_type string")
    per_type = (
        facts.where(F.col("txn_type").isin(schemas.PAYIN, schemas.PAYOUT))
        .groupBy("txn_type").agg(F.max("ts").alias("_max"), F.count(F.lit(1)).alias("rows"))
    )
    return (
        types.join(per_type, "txn_type", "left")
        .select("txn_type",
                F.coalesce(F.col("_max"), eventtime.epoch_ntz()).alias("mark"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    )


def collect_marks(facts: DataFrame) -> dict[str, int]:
    """The two marks as driver values (two rows), for literal, pushed-down filters.

    They are microseconds since the epoch: a Python datetime would be read in
    the time zone of the machine that plans the query.
    """
    marks = fact_marks(facts).select("txn_type", F.unix_micros(F.col("mark").cast("timestamp")).alias("mark"))
    return {r.txn_type: r.mark for r in marks.collect()}


def _tagged(raw: DataFrame, txn_type: str) -> DataFrame:
    return raw.select(
        "id", "merchant_id", "txn_amount", "status", "created_on",
        F.lit(txn_type).alias("txn_type"))


def raw_transactions(payins: DataFrame, payouts: DataFrame) -> DataFrame:
    """Raw pay-ins and pay-outs in one frame, tagged with their fact type."""
    return _tagged(payins, schemas.PAYIN).unionByName(_tagged(payouts, schemas.PAYOUT))


def _after_mark(raw: DataFrame, mark) -> DataFrame:
    # The bound has the column's type, so the filter reaches the scan.
    if mark is None:
        return raw
    return raw.where(F.col("created_on") > F.timestamp_micros(F.lit(mark)))


def fact_rows(raw: DataFrame, txn_type: str) -> DataFrame:
    """Raw rows of one type in the fact schema (amount cast strictly)."""
    return raw.select(
        F.col("id").cast("string").alias("id"),
        F.col("merchant_id").cast("string").alias("merchant_id"),
        amounts.amount_or_fail(F.col("txn_amount").cast("string")).alias("txn_amount"),
        F.col("status").cast("string").alias("status"),
        F.lit(txn_type).alias("txn_type"),
        eventtime.wall_clock(F.col("created_on")).alias("ts"),
    )


def new_fact_rows(payins: DataFrame, payouts: DataFrame, marks: dict[str, int]) -> DataFrame:
    """Rows the fact load appends: raw rows strictly after their own type's mark."""
    return fact_rows(_after_mark(payins, marks.get(schemas.PAYIN)), schemas.PAYIN).unionByName(
        fact_rows(_after_mark(payouts, marks.get(schemas.PAYOUT)), schemas.PAYOUT))


def silver_backlog(payins: DataFrame, payouts: DataFrame, facts: DataFrame) -> DataFrame:
    """Per type: the fact mark, raw rows waiting past it, and the newest raw time."""
    marks = fact_marks(facts).select("txn_type", "mark")
    raw = raw_transactions(payins, payouts).select(
        "txn_type", eventtime.wall_clock(F.col("created_on")).alias("wall"))
    return (
        raw.join(F.broadcast(marks), "txn_type")
        .groupBy("txn_type")
        .agg(F.count_if(F.col("wall") > F.col("mark")).alias("pending_rows"),
             F.max("wall").alias("latest_raw"))
        .join(marks, "txn_type", "right")
        .select("txn_type", "mark",
                F.coalesce(F.col("pending_rows"), F.lit(0)).cast("long").alias("pending_rows"),
                "latest_raw")
    )


def amount_cast_check(payins: DataFrame, payouts: DataFrame, facts: DataFrame) -> DataFrame:
    """Raw rows whose amount text is not a number, and whether each blocks the next load."""
    marks = fact_marks(facts).select("txn_type", "mark")
    raw = raw_transactions(payins, payouts)
    bad = raw.where(F.col("txn_amount").isNotNull() & ~amounts.is_number_text(F.col("txn_amount")))
    return (
        bad.join(F.broadcast(marks), "txn_type")
        .select("txn_type", "id", "merchant_id", "txn_amount", "created_on",
                (eventtime.wall_clock(F.col("created_on")) > F.col("mark")).alias("blocks_load"))
    )


def fact_type_totals(facts: DataFrame) -> DataFrame:
    """Control totals per transaction type (NULL type a group of its own)."""
    return facts.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("txn_amount"), F.lit(0.0)).alias("amount_sum"),
        F.count_if(F.col("txn_amount").isNull()).alias("null_amounts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def duplicate_fact_ids(facts: DataFrame) -> DataFrame:
    """Ids stored more than once per type, and whether all copies are identical.

    Copies are identical when the group holds a single distinct row; rows are
    hashed into one value per row so the distinct count stays a partial
    aggregate even for an id with very many copies.
    """
    row_hash = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in FACT_COLUMNS],
                          *[F.col(c).isNull() for c in FACT_COLUMNS])
    return (
        facts.where(F.col("id").isNotNull())
        .groupBy("txn_type", "id")
        .agg(F.count(F.lit(1)).alias("copies"),
             F.min(row_hash).alias("_lo"), F.max(row_hash).alias("_hi"))
        .where(F.col("copies") > 1)
        .select("txn_type", "id", "copies", (F.col("_lo") == F.col("_hi")).alias("identical"))
    )


def approx_amount_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of non-null amounts per type (rank error ~1/accuracy)."""
    q = F.percentile_approx("txn_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        facts.where(F.col("txn_amount").isNotNull())
        .groupBy("txn_type")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("txn_type", "rows",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


# Reference SQL over tables named payins, payouts and fact_history. Wall-clock
# time is the UTC rendering of the stored instant.
FACT_MARKS_SQL = """
SELECT t.txn_type,
       COALESCE(MAX(f.ts), TIMESTAMP '1970-01-01 00:00:00') AS mark,
       COUNT(f.ts) AS rows
FROM (VALUES ('PAYIN'), ('PAYOUT')) t(txn_type)
LEFT JOIN fact_history f ON f.txn_type = t.txn_type
GROUP BY t.txn_type
"""

FACT_TYPE_TOTALS_SQL = """
SELECT txn_type, COUNT(*) AS rows, COALESCE(SUM(txn_amount), 0) AS amount_sum,
       COUNT(*) - COUNT(txn_amount) AS null_amounts, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM fact_history GROUP BY txn_type
"""

NEW_FACT_ROWS_SQL = """
WITH marks AS (
  SELECT t.txn_type, COALESCE(MAX(f.ts), TIMESTAMP '1970-01-01 00:00:00') AS mark
  FROM (VALUES ('PAYIN'), ('PAYOUT')) t(txn_type)
  LEFT JOIN fact_history f ON f.txn_type = t.txn_type GROUP BY t.txn_type),
raw AS (
  SELECT id, merchant_id, txn_amount, status, 'PAYIN' AS txn_type, created_on FROM payins
  UNION ALL
  SELECT id, merchant_id, txn_amount, status, 'PAYOUT' AS txn_type, created_on FROM payouts)
SELECT r.id, r.merchant_id, CAST(trim(r.txn_amount) AS DOUBLE) AS txn_amount, r.status, r.txn_type,
       (r.created_on AT TIME ZONE 'UTC') AS ts
FROM raw r JOIN marks m ON r.txn_type = m.txn_type
WHERE (r.created_on AT TIME ZONE 'UTC') > m.mark
"""

SILVER_BACKLOG_SQL = """
WITH marks AS (
  SELECT t.txn_type, COALESCE(MAX(f.ts), TIMESTAMP '1970-01-01 00:00:00') AS mark
  FROM (VALUES ('PAYIN'), ('PAYOUT')) t(txn_type)
  LEFT JOIN fact_history f ON f.txn_type = t.txn_type GROUP BY t.txn_type),
raw AS (
  SELECT 'PAYIN' AS txn_type, (created_on AT TIME ZONE 'UTC') AS wall FROM payins
  UNION ALL
  SELECT 'PAYOUT' AS txn_type, (created_on AT TIME ZONE 'UTC') AS wall FROM payouts)
SELECT m.txn_type, m.mark, COUNT(r.wall) FILTER (WHERE r.wall > m.mark) AS pending_rows,
       MAX(r.wall) AS latest_raw
FROM marks m LEFT JOIN raw r ON r.txn_type = m.txn_type
GROUP BY m.txn_type, m.mark
"""

DUPLICATE_FACT_IDS_SQL = """
SELECT txn_type, id, COUNT(*) AS copies,
       COUNT(DISTINCT (id, merchant_id, txn_amount, status, txn_type, ts)) = 1
       AND COUNT(*) FILTER (WHERE merchant_id IS NULL) IN (0, COUNT(*))
       AND COUNT(*) FILTER (WHERE txn_amount IS NULL) IN (0, COUNT(*))
       AND COUNT(*) FILTER (WHERE status IS NULL) IN (0, COUNT(*)) AS identical
FROM fact_history WHERE id IS NOT NULL
GROUP BY txn_type, id HAVING COUNT(*) > 1
"""
