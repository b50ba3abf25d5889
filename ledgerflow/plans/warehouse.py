"""Tables as numbered batch folders with commit markers.

Plain Parquet has no transactions, so every write goes to a fresh folder
``<table>/batch=<n>`` and becomes visible only once committed: a fact or
summary batch when Spark has written its ``_SUCCESS`` marker, a raw batch of
a feed once that feed's cursor row for the batch is saved. A failed or
stopped write leaves an invisible folder that the next run of the same batch
number overwrites. Starting state (the input tables) is read as batch zero.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ledgerflow import schemas

_BATCH_DIR = re.compile(r"^batch=(\d+)$")

# Raw rows of all kinds: where a record was served, its event time, and its
# fields as text under the column names of its raw table.
RAW_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("created_on", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

COLUMN_SCHEMA = T.StructType([T.StructField("kind", T.StringType()), T.StructField("name", T.StringType())])

CURSOR_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("last_processed_ts", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def batch_numbers(spark: SparkSession, table_dir: str, committed_only: bool = True) -> list[int]:
    """Batch numbers under a table folder, ascending; by default only committed ones."""
    fs, p = _hadoop_path(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _BATCH_DIR.match(st.getPath().getName())
        if not m or not st.isDirectory():
            continue
        if committed_only and not fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        out.append(int(m.group(1)))
    return sorted(out)


def folded_dir(table_dir: str) -> str:
    """Where compaction keeps a table's earlier batches: ``batch=<n>`` holds all up to number n."""
    return f"{table_dir}_folded"


def last_batch(spark: SparkSession, table_dir: str) -> int:
    """The number of a table's latest committed batch, folded or not; 0 without any."""
    return max([0, *batch_numbers(spark, table_dir), *batch_numbers(spark, folded_dir(table_dir))])


def read_folded(spark: SparkSession, table_dir: str, schema: T.StructType, since: int = 0) -> tuple[DataFrame | None, int]:
    """The folded batches of a table (None if there are none after ``since``) and the number they reach to."""
    folded = [n for n in batch_numbers(spark, folded_dir(table_dir)) if n > since]
    if not folded:
        return None, since
    path = f"{folded_dir(table_dir)}/batch={folded[-1]}"
    return spark.read.schema(schema).parquet(path).select(*schema.names).withColumn("batch", F.lit(folded[-1])), folded[-1]


def read_batches(spark: SparkSession, table_dir: str, columns: list[str],
                 empty_schema: T.StructType, since: int = 0, folded: bool = True) -> DataFrame:
    """Committed batches of a table after ``since``, with a ``batch`` column (empty frame if none).

    ``folded`` tells whether those that compaction has folded come along.
    """
    earlier, since = read_folded(spark, table_dir, empty_schema, since)
    nums = [n for n in batch_numbers(spark, table_dir) if n > since]
    schema = T.StructType(empty_schema.fields + [T.StructField("batch", T.IntegerType())])
    rows = (spark.read.schema(schema).option("basePath", table_dir).parquet(*[f"{table_dir}/batch={n}" for n in nums])
            if nums else None)
    if earlier is not None and folded:
        rows = earlier if rows is None else earlier.unionByName(rows)
    return (spark.createDataFrame([], schema) if rows is None else rows).select(*columns, "batch")


@dataclass
class Warehouse:
    """Raw tables, cursor state, facts and summary of one deployment.

    ``base`` maps a table name to the frame it starts from (the input tables);
    the folders under ``root`` hold what jobs have appended since.
    """

    spark: SparkSession
    root: str
    base: dict[str, DataFrame] = field(default_factory=dict)
    #: Batch folders written through this object, which alone compaction may remove.
    own: set[str] = field(default_factory=set)

    # ---- locations -------------------------------------------------------
    @property
    def raw_dir(self) -> str:
        return f"{self.root}/raw"

    @property
    def column_dir(self) -> str:
        return f"{self.root}/columns"

    @property
    def cursor_dir(self) -> str:
        return f"{self.root}/cursors"

    @property
    def fact_dir(self) -> str:
        return f"{self.root}/facts"

    @property
    def fact_version_dir(self) -> str:
        return f"{self.root}/fact_versions"

    @property
    def summary_dir(self) -> str:
        return f"{self.root}/summary"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.root}/quarantine"

    def next_batch(self, table_dir: str) -> int:
        """The number a new batch takes: one past the last committed batch.

        An uncommitted folder with that number is overwritten by the write.
        """
        return last_batch(self.spark, table_dir) + 1

    def write_batch(self, rows: DataFrame, table_dir: str, batch: int, *partition_by: str) -> str:
        """Write one batch of a table; returns its folder."""
        path = f"{table_dir}/batch={batch}"
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        self.own.add(path)
        return path

    def remove_own(self, path: str) -> None:
        """Remove a batch folder that this object has written; any other stays."""
        if path in self.own:
            fs, p = _hadoop_path(self.spark, path)
            fs.delete(p, True)
            self.own.discard(path)

    # ---- cursor state ----------------------------------------------------
    def appended_cursor_rows(self) -> DataFrame:
        return read_batches(self.spark, self.cursor_dir, CURSOR_SCHEMA.fieldNames(), CURSOR_SCHEMA)

    def cursor_state(self) -> DataFrame:
        """All cursor rows: the starting state plus every saved advance."""
        rows = self.appended_cursor_rows().select("source_name", "last_processed_ts")
        base = self.base.get("feed_cursors")
        if base is not None:
            rows = base.select("source_name", "last_processed_ts").unionByName(rows)
        return rows

    def reports(self) -> DataFrame:
        """What every load did with each poll, with the number of its batch."""
        schema = T._parse_datatype_string("feed string, poll_id bigint, inserted bigint, cursor timestamp, reason string")
        return read_batches(self.spark, f"{self.root}/reports", schema.names, schema)

    def failed_polls(self) -> DataFrame:
        """Polls that loads set aside, with the reason."""
        return self.reports().where("reason is not null").select("feed", "poll_id", "reason").distinct()

    # ---- raw tables ------------------------------------------------------
    def raw_columns(self) -> dict[str, T.StructType]:
        """Columns of every raw table that exists.

        A starting table has its own; one that loads created has the columns of
        the records they inserted.
        """
        created: dict[str, T.StructType] = {}
        for r in read_batches(self.spark, self.column_dir, ["kind", "name"], COLUMN_SCHEMA).select("kind", "name").distinct().sort("name").collect():
            own = created.setdefault(r.kind, schemas.known_columns(r.kind))
            if r.name not in own.names:
                created[r.kind] = T.StructType([*own.fields, T.StructField(r.name, T.StringType())])
        return created | {k: self.base[t].schema for k, t in schemas.RAW_TABLE_OF_KIND.items() if t in self.base}

    def committed_raw_rows(self) -> DataFrame:
        """Raw rows of batches whose feed cursor row was saved, all kinds, with their ``fields`` as text."""
        names = sorted({c for table in self.raw_columns().values() for c in table.names})
        fields = T.StructType([T.StructField(c, T.StringType()) for c in names])
        schema = T.StructType([*RAW_SCHEMA.fields, T.StructField("fields", fields)])
        raw = read_batches(self.spark, self.raw_dir, schema.names, schema, folded=False)
        commits = self.appended_cursor_rows().select(
            F.col("source_name").alias("feed"), "batch_id").distinct()
        raw = raw.join(commits, ["feed", "batch_id"], "left_semi").select(*schema.names, "batch")
        # Only committed rows are ever folded.
        folded, _ = read_folded(self.spark, self.raw_dir, schema)
        return raw if folded is None else folded.unionByName(raw)

    def appended_rows(self, kind: str, columns: T.StructType, *keys: str) -> DataFrame:
        """Committed raw rows of one kind in the types of ``columns``, after the given key columns."""
        rows = self.committed_raw_rows().where(F.col("kind") == kind)
        have = rows.schema["fields"].dataType.names

        def value(c: T.StructField) -> Column:
            if c.name == "created_on":
                return F.col("created_on")
            text = F.col("fields").getField(c.name) if c.name in have else F.lit(None).cast("string")
            if isinstance(c.dataType, (T.ArrayType, T.MapType, T.StructType)):
                return F.from_json(text, c.dataType)
            return text.cast(c.dataType)

        return rows.select(*keys, *[value(c).alias(c.name) for c in columns])

    def raw_table(self, kind: str) -> DataFrame:
        """The raw table of a kind: its starting rows plus committed appends."""
        columns = self.raw_columns().get(kind, schemas.known_columns(kind))
        appended = self.appended_rows(kind, columns)
        base = self.base.get(schemas.RAW_TABLE_OF_KIND[kind])
        return appended if base is None else base.unionByName(appended)

    # ---- facts -------------------------------------------------------------
    def next_fact_batch(self) -> int:
        """The number of the next batch or version of the fact table."""
        return max(last_batch(self.spark, self.fact_dir), last_batch(self.spark, self.fact_version_dir)) + 1

    def facts(self) -> DataFrame:
        """The fact table: its latest whole version, or its starting rows, plus the batches committed since."""
        versions = batch_numbers(self.spark, self.fact_version_dir)
        since = versions[-1] if versions else 0
        appended = read_batches(self.spark, self.fact_dir, schemas.FACT.fieldNames(), schemas.FACT, since)
        appended = appended.select(*schemas.FACT.fieldNames())
        if versions:
            return self.spark.read.schema(schemas.FACT).parquet(f"{self.fact_version_dir}/batch={since}").unionByName(appended)
        base = self.base.get("fact_history")
        if base is None:
            return appended
        return base.select(*schemas.FACT.fieldNames()).unionByName(appended)

    def replace_facts(self, facts: DataFrame) -> DataFrame:
        """Write the whole fact table anew. Readers switch to it once its _SUCCESS marker is there.

        Rows may have more columns than facts do; they are returned with them.
        """
        path = f"{self.fact_version_dir}/batch={self.next_fact_batch()}"
        facts.sortWithinPartitions("txn_type", "ts").write.mode("overwrite").parquet(path)
        return self.spark.read.schema(facts.schema).parquet(path)

    # ---- summary -------------------------------------------------------------
    def published_summary(self) -> DataFrame:
        """The latest committed summary snapshot (empty before the first refresh)."""
        nums = batch_numbers(self.spark, self.summary_dir)
        if not nums:
            return self.spark.createDataFrame([], schemas.SUMMARY)
        return self.spark.read.schema(schemas.SUMMARY).parquet(f"{self.summary_dir}/batch={nums[-1]}")
