"""Table schemas and the record fields of each feed kind."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()

FEED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("feed", S),
    T.StructField("kind", S),
    T.StructField("poll_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", TS),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", S),
])

FEED_CURSORS = T.StructType([
    T.StructField("source_name", S),
    T.StructField("last_processed_ts", TS),
])

FACT = T.StructType([
    T.StructField("id", S),
    T.StructField("merchant_id", S),
    T.StructField("txn_amount", T.DoubleType()),
    T.StructField("status", S),
    T.StructField("txn_type", S),
    T.StructField("ts", NTZ),
])

SUMMARY = T.StructType([
    T.StructField("merchant_name", S),
    T.StructField("category", S),
    T.StructField("kyc_status", S),
    T.StructField("total_payin", T.DoubleType()),
    T.StructField("total_payout", T.DoubleType()),
    T.StructField("txn_count", T.LongType()),
])

# Transaction type tags of the fact table, and the raw kind each comes from.
PAYIN = "PAYIN"
PAYOUT = "PAYOUT"
TXN_KINDS = {PAYIN: "payin", PAYOUT: "payout"}

# The four feed kinds and the raw table each one loads.
RAW_TABLE_OF_KIND = {
    "payin": "payins",
    "payout": "payouts",
    "merchant": "merchants",
    "account": "accounts",
}

# Columns of the raw tables, as far as they are known before the first record
# arrives. A table that exists has its own columns, which decide; one that a load
# creates also gets those of its first records.
KIND_COLUMNS = {
    "payin": ["id", "merchant_id", "txn_amount", "status", "created_on",
              "currency", "method", "payer_ref", "tags"],
    "payout": ["id", "merchant_id", "txn_amount", "status", "created_on",
               "currency", "bank_name", "bank_branch_code", "utr", "note"],
    "merchant": ["id", "name", "category", "kyc_status", "created_on",
                 "country"],
    "account": ["id", "merchant_id", "created_on", "balance", "currency",
                "bank_name", "bank_ifsc"],
}


def known_columns(kind: str) -> T.StructType:
    """The known columns of a kind: text, but for the event time and the list of tags."""
    types = {"tags": T.ArrayType(S), "created_on": TS}
    return T.StructType([T.StructField(c, types.get(c, S)) for c in KIND_COLUMNS.get(kind, ["created_on"])])


def path_column(path: str) -> str:
    """Raw-table column name of a record path: keys joined with underscores."""
    return path.replace(".", "_")
