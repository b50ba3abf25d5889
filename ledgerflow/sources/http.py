"""Fetching feed pages from an HTTP API on the executors.

Pages are requested in waves: for every poll still open, the next
``wave`` page numbers at once, fetched in parallel by a Pandas UDF with
one connection pool per task. Each attempt, retries included, is landed as
a ``feed_pages`` row. After each wave the landed pages decide which polls
have ended (see ``landed.poll_cutoff``); only open polls get another wave.

The transport is a function from a requests DataFrame to a responses
DataFrame, so the same job runs against the live API or any other source
of responses.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.schemas import FEED_PAGES
from ledgerflow.sources.landed import final_pages, poll_cutoff

# Requests: one row per page to fetch.
REQUEST_DDL = "feed string, kind string, poll_id bigint, page int, url string, from_ts string, count int"
RESPONSE_DDL = ("feed string, kind string, poll_id bigint, page int, attempt int, "
                "fetched_at timestamp, http_status int, body string")

Transport = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RetryPolicy:
    """Retries on server errors with exponential backoff, as the feed client does."""

    total: int = 3
    backoff_factor: float = 2.0
    status_forcelist: tuple[int, ...] = (500, 502, 503, 504)
    connect_timeout: float = 5.0
    read_timeout: float = 120.0

    def sleep_before(self, retry: int) -> float:
        return 0.0 if retry <= 1 else self.backoff_factor * (2 ** (retry - 1))


def _fetch_partition(policy: RetryPolicy):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import requests

        session = requests.Session()
        for reqs in batches:
            rows = []
            for r in reqs.itertuples(index=False):
                params = {"page": int(r.page)}
                if isinstance(r.from_ts, str):
                    params["from_ts"] = r.from_ts
                if pd.notna(r.count):
                    params["count"] = int(r.count)
                for attempt in range(1, policy.total + 2):
                    time.sleep(policy.sleep_before(attempt - 1))
                    stamp = pd.Timestamp.now(tz="UTC")
                    try:
                        resp = session.get(r.url, params=params,
                                           timeout=(policy.connect_timeout, policy.read_timeout))
                        status, body = resp.status_code, resp.text
                    except requests.RequestException as exc:
                        status, body = 599, str(exc)
                    rows.append((r.feed, r.kind, r.poll_id, r.page, attempt, stamp, status, body))
                    if status not in policy.status_forcelist and status != 599:
                        break
            yield pd.DataFrame(rows, columns=[
                "feed", "kind", "poll_id", "page", "attempt", "fetched_at", "http_status", "body"])
    return fetch


def http_transport(policy: RetryPolicy = RetryPolicy()) -> Transport:
    """GET ``url?page=N`` (plus from_ts / count when set) for every request row."""
    def transport(requests_df: DataFrame) -> DataFrame:
        return requests_df.mapInPandas(_fetch_partition(policy), RESPONSE_DDL)
    return transport


def _requests(open_polls: DataFrame, first: int, wave: int) -> DataFrame:
    pages = F.explode(F.sequence(F.lit(first), F.lit(first + wave - 1)))
    return open_polls.select("feed", "kind", "poll_id", pages.alias("page"), "url", "from_ts", "count")


def _as_feed_pages(responses: DataFrame) -> DataFrame:
    return responses.select(
        F.xxhash64("feed", "poll_id", "page", "attempt", "fetched_at").alias("fetch_id"),
        "feed", "kind", "poll_id", F.col("page").cast("int").alias("page"), "fetched_at",
        F.col("http_status").cast("int").alias("http_status"), "body")


def fetch_polls(spark: SparkSession, polls: DataFrame, transport: Transport, landing: str,
                wave: int = 8) -> DataFrame:
    """Fetch one poll of every feed in ``polls`` and land every attempt.

    ``polls`` has (feed, kind, poll_id, url, from_ts, count); from_ts and
    count may be NULL. Returns the landed pages, in the ``feed_pages`` layout.
    """
    open_polls = polls.select("feed", "kind", "poll_id", "url", "from_ts", "count")
    first = 1
    while not open_polls.isEmpty():
        reqs = _requests(open_polls, first, wave).repartition(
            max(1, spark.sparkContext.defaultParallelism))
        _as_feed_pages(transport(reqs)).write.mode("append").parquet(landing)
        landed = spark.read.schema(FEED_PAGES).parquet(landing)
        cut = poll_cutoff(final_pages(landed.join(
            open_polls.select("feed", "poll_id"), ["feed", "poll_id"], "left_semi")))
        ended = cut.where(F.col("last_page") < first + wave).select("feed", "poll_id")
        open_polls = open_polls.join(ended, ["feed", "poll_id"], "left_anti").checkpoint()
        first += wave
    return spark.read.schema(FEED_PAGES).parquet(landing)
