"""Writing an intermediate result once, where every executor can read it again."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import new_run_dir


#: Spark's setting to delete a query's shuffle files as soon as it ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder of ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so a lost executor costs only its own
    tasks, and the planner knows how large the table is when it picks a join.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A staged table of a few narrow columns, marked for broadcast only if its counted rows are few."""
    return F.broadcast(df) if df.count() <= rows else df


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 400) -> Iterator[pa.RecordBatch]:
    """Batches cut up, so that what is made from one stays small in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
