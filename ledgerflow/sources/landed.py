"""Landed HTTP responses: which attempts count and where each poll ends.

``feed_pages`` holds one row per fetch attempt of one page of one poll of a
feed. Page bodies dominate its size, so every page-level decision runs on
small per-attempt facts decoded map-side, and bodies are read again only for
the pages that count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerflow.functions import jsonfields as J

POLL_KEYS = ["feed", "poll_id"]
PAGE_KEYS = ["feed", "poll_id", "page"]


def attempt_facts(pages: DataFrame) -> DataFrame:
    """One row per attempt with the envelope facts of its body (no body kept)."""
    facts = J.envelope_facts(F.col("body"))
    return pages.select(
        "fetch_id", "feed", "kind", "poll_id", "page", "fetched_at", "http_status",
        facts["is_object"].alias("is_object"),
        facts["n_records"].alias("n_records"),
        facts["has_next"].alias("has_next"),
    )


def final_pages(pages: DataFrame) -> DataFrame:
    """The final attempt of each landed page with its envelope facts.

    The final attempt has the latest fetched_at, ties broken by the greater
    fetch_id. One grouped aggregate with map-side partial maxima, so retries
    of one page never need to meet in a sort.
    """
    facts = attempt_facts(pages)
    order = F.struct("fetched_at", "fetch_id")
    last = F.max_by(
        F.struct("fetch_id", "kind", "http_status", "is_object", "n_records", "has_next"),
        order)
    return (
        facts.groupBy(*PAGE_KEYS)
        .agg(F.count(F.lit(1)).alias("attempts"), last.alias("f"))
        .select(*PAGE_KEYS, "attempts",
                F.col("f.fetch_id").alias("final_fetch_id"),
                F.col("f.kind").alias("kind"),
                F.col("f.http_status").alias("final_status"),
                F.col("f.is_object").alias("is_object"),
                F.col("f.n_records").alias("n_records"),
                F.col("f.has_next").alias("has_next"))
    )


def page_final_status(pages: DataFrame) -> DataFrame:
    """Final attempt and status of every landed page."""
    return final_pages(pages).select(
        *PAGE_KEYS, "attempts", "final_fetch_id", "final_status",
        (F.col("final_status") == 200).alias("ok"))


def poll_cutoff(finals: DataFrame) -> DataFrame:
    """Where each poll ends, from the final attempts of its pages.

    Walking pages 1, 2, ...: a page fails when absent, not HTTP 200 or not a
    JSON object; a page with a missing, null or empty data array ends the poll
    and adds nothing; otherwise its records count and it ends the poll unless
    meta.hasNextPage is JSON true. The first stop decides: last_page, the
    record total up to it (NULL when the poll failed) and ok.

    Gaps are found with an anti-join on (feed, poll_id, page + 1) and the stop
    with grouped minima, so a poll with very many pages is never sorted in
    one task.
    """
    p = finals.withColumn(
        "fails", (F.col("final_status") != 200) | ~F.col("is_object")
    ).withColumn(
        "stops", F.col("fails") | F.coalesce(F.col("n_records") == 0, F.lit(True)) | ~F.col("has_next")
    )
    present = p.select(*PAGE_KEYS)
    gaps = (
        present.select(*POLL_KEYS, (F.col("page") + 1).alias("page"))
        .join(present, PAGE_KEYS, "left_anti")
        .groupBy(*POLL_KEYS).agg(F.min("page").alias("after_gap"))
    )
    per_poll = p.groupBy(*POLL_KEYS).agg(
        F.first("kind").alias("kind"),
        F.min("page").alias("first_page"),
        F.min(F.when(F.col("stops"), F.col("page"))).alias("first_stop"),
    )
    stop = (
        per_poll.join(gaps, POLL_KEYS, "left")
        .withColumn("missing", F.when(F.col("first_page") > 1, F.lit(1)).otherwise(F.col("after_gap")))
        .withColumn("last_page", F.least("first_stop", "missing"))
        .select(*POLL_KEYS, "kind", "last_page",
                F.coalesce(F.col("first_stop") == F.col("last_page"), F.lit(False)).alias("_stop_present"))
    )
    counted = (
        p.join(stop.select(*POLL_KEYS, "last_page"), POLL_KEYS)
        .where(F.col("page") <= F.col("last_page"))
        .groupBy(*POLL_KEYS).agg(
            F.sum(F.coalesce(F.col("n_records"), F.lit(0))).alias("n"),
            F.max(F.when(F.col("page") == F.col("last_page"), F.col("fails"))).alias("last_fails"),
        )
    )
    return (
        stop.join(counted, POLL_KEYS, "left")
        .withColumn("ok", F.col("_stop_present") & ~F.coalesce(F.col("last_fails"), F.lit(True)))
        .select(*POLL_KEYS, "kind", F.col("last_page").cast("int").alias("last_page"),
                F.when(F.col("ok"), F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("records"),
                "ok")
    )


def counted_pages(finals: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Final attempts of pages whose records count: up to the end of ok polls."""
    return (
        finals.join(cutoff.where("ok").select(*POLL_KEYS, "last_page"), POLL_KEYS)
        .where((F.col("page") <= F.col("last_page")) & (F.col("n_records") > 0))
        .select(*PAGE_KEYS, "kind", F.col("final_fetch_id").alias("fetch_id"), "n_records")
    )


def records_of(pages: DataFrame, counted: DataFrame) -> DataFrame:
    """One row per element of the data array of each counted page.

    Bodies are matched to the counted attempts by fetch_id; the counted side
    holds one small row per page, so adaptive execution broadcasts it when it
    is small and falls back to a shuffle join when it is not.
    """
    bodies = pages.select("fetch_id", "body")
    return (
        bodies.join(counted.select("fetch_id", *PAGE_KEYS, "kind"), "fetch_id")
        .select(*PAGE_KEYS, "kind", F.posexplode(J.page_records(F.col("body"))).alias("ordinal", "record"))
        .withColumn("ordinal", F.col("ordinal").cast("int"))
    )


class LandedPolls:
    """The page-level view of a ``feed_pages`` table, built once and reused.

    ``materialize`` writes the small page tables and the decoded records of
    counted pages to a folder once, so a job that asks several questions of
    the same polls parses each body only once and later reads only the
    columns it needs.
    """

    def __init__(self, pages: DataFrame):
        self.pages = pages
        self.finals = final_pages(pages)
        self.cutoff = poll_cutoff(self.finals)
        self.counted = counted_pages(self.finals, self.cutoff)
        self._decoded: DataFrame | None = None

    def records(self) -> DataFrame:
        """Counted records as (feed, poll_id, page, kind, ordinal, record) JSON text."""
        if self._decoded is not None:
            return self._decoded.select(*PAGE_KEYS, "kind", "ordinal", "record")
        return records_of(self.pages, self.counted)

    def decoded(self) -> DataFrame:
        """Counted records with event time and raw-table columns decoded."""
        if self._decoded is not None:
            return self._decoded
        from ledgerflow.operators.records import decode
        return decode(self.records())

    def materialize(self, folder: str) -> "LandedPolls":
        """Write page facts, poll cutoffs and decoded records under ``folder``."""
        spark = self.pages.sparkSession
        staged = LandedPolls.__new__(LandedPolls)
        staged.pages = self.pages
        self.finals.write.mode("overwrite").parquet(f"{folder}/finals")
        staged.finals = spark.read.parquet(f"{folder}/finals")
        poll_cutoff(staged.finals).write.mode("overwrite").parquet(f"{folder}/cutoff")
        staged.cutoff = spark.read.parquet(f"{folder}/cutoff")
        staged.counted = counted_pages(staged.finals, staged.cutoff)
        from ledgerflow.operators.records import decode
        decode(records_of(self.pages, staged.counted)).write.mode("overwrite").parquet(f"{folder}/records")
        staged._decoded = spark.read.parquet(f"{folder}/records")
        return staged
