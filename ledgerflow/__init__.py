"""ledgerflow: incremental payment-feed analytics on Apache Spark.

The library loads paginated JSON feed responses into raw (bronze) tables,
advances a per-feed timestamp cursor so each run adds only new records,
casts and tags pay-ins and pay-outs into one fact table, and publishes a
merchant summary. Every stage is a Spark DataFrame plan; state lives in
plain Parquet folders with explicit commit markers.
"""

__all__ = ["session", "schemas"]
