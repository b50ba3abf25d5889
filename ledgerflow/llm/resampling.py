"""Drawing documents that read like a target corpus, by importance resampling.

Both corpora are described by how often each of 10,000 buckets of features
occurs. A feature is a word or two words in a row, and its bucket follows from
its CRC-32. Documents whose features are more common in the target weigh more.
Adding seeded Gumbel noise to the weights and keeping the highest is a draw
without replacement in proportion to the weights.

Few words and pairs make up most of every text. These are found first, over all
documents, and every task gets their checksums ready-made: for a word the state
from which that of a following word goes on, for a pair its bucket. Any feature
that is not among them gets its checksum from its own bytes.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.rawtext import in_portions
from ledgerflow.llm.staging import staged
from ledgerflow.sources.tables import read_table

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: A word or pair is frequent if it makes up one in so many; there can't be more of either.
FREQUENT = 100_000
#: Text, in bytes, whose words and pairs are counted together in memory.
COUNTED_TEXT = 1 << 23

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[bytes]:
    """Words of letters, digits and signs beyond ASCII; A-Z count as a-z."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class _WordStates(dict):
    """Word to the checksum of the word and a blank. Words not in it are worked out."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word + b" ")


class _WordBuckets(dict):
    """Word to bucket. Words not in it are worked out."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word) % BUCKETS


class _PairBuckets(dict):
    """Pair of words to bucket. Pairs not in it go on from the state of their first word."""

    def __init__(self, pairs: dict, states: _WordStates):
        super().__init__(pairs)
        self.states = states

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(pair[1], self.states[pair[0]]) % BUCKETS


class Vocabulary:
    """The bucket of every feature, quickly for frequent ones."""

    def __init__(self, frequent: list[bytes]):
        singles = [w for w in frequent if b" " not in w]
        self.states = _WordStates({w: crc32(w + b" ") for w in singles})
        self.singles = _WordBuckets({w: crc32(w) % BUCKETS for w in singles})
        self.pairs = _PairBuckets({tuple(p.split(b" ")): crc32(p) % BUCKETS for p in frequent if b" " in p}, self.states)

    def buckets(self, text: str | None) -> np.ndarray:
        """The bucket of each word and each pair of a text."""
        found = words(text)
        return np.array([*map(self.singles.__getitem__, found), *map(self.pairs.__getitem__, zip(found, found[1:]))], "<u2")


def frequent_features(docs: DataFrame) -> list[bytes]:
    """Words and pairs that make up one in ``FREQUENT`` of all words, or of all pairs.

    What is frequent in all texts is so in at least one portion of them, so each
    portion only reports what it has often. A pair is written with a blank.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, COUNTED_TEXT):
            singles, pairs = Counter(), Counter()
            for text in batch.column("text"):
                found = words(text.as_py())
                singles.update(found)
                pairs.update(zip(found, found[1:]))
            total = singles.total()
            rows = [(b"", total), *((w, n) for w, n in singles.items() if n * FREQUENT >= total)]
            rows += [(b" ".join(p), n) for p, n in pairs.items() if n * FREQUENT >= total]
            feature, n = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(feature, pa.binary()), pa.array(n, pa.int64())], ["feature", "n"])

    counts = staged(docs.select("text").mapInArrow(count, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n")), "features")
    total = counts.where(F.octet_length("feature") == 0).agg(F.sum("n")).first()[0] or 0
    often = counts.where((F.octet_length("feature") > 0) & (F.col("n") * FREQUENT >= total))
    return [bytes(r.feature) for r in often.select("feature").collect()]


def _feature_buckets(docs: DataFrame, frequent: list[bytes]) -> DataFrame:
    """Each document's buckets, as 16-bit numbers one after another."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in in_portions(batches):
            found = [vocabulary.buckets(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, buckets binary")


def _bucket_totals(features: DataFrame) -> list[int]:
    """How many features of all documents fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for held in batch.column("buckets"):
                total += np.bincount(np.frombuffer(held.as_buffer(), "<u2"), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    totals = [0] * BUCKETS
    for r in features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r.bucket] = r.n
    return totals


def bucket_gains(source: list[int], target: list[int]) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight, in thousandths."""
    s_all, t_all = sum(source), sum(target)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS)))) for s, t in zip(source, target)])


def _weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(b.as_buffer(), "<u2") for b in batch.column("buckets")]
            weights = [int(gains[b].sum()) // len(b) if len(b) else 0 for b in held]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(b) for b in held], pa.int64()), pa.array(weights, pa.int64())],
                ["doc_id", "n_features", "weight"])

    return features.mapInArrow(run, "doc_id long, n_features long, weight long")


def ranked(rows: DataFrame, *order) -> DataFrame:
    """Rows with their place in the whole order as ``rank``, from 1, without sorting them in one task."""
    place = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("~at", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("~at", 33)
    # One row for each sorted part, so the running sum over all of them is small.
    earlier = Window.orderBy("~part").rowsBetween(Window.unboundedPreceding, -1)
    before = place.groupBy(part.alias("~part")).agg(F.count("*").alias("~n")).select(
        "~part", F.coalesce(F.sum("~n").over(earlier), F.lit(0)).alias("~before"))
    return place.withColumn("~part", part).join(F.broadcast(before), "~part").select(
        *rows.columns, (F.col("~before") + F.col("~at").bitwiseAND((1 << 33) - 1) + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, the likelier the more they read like ``target``.

    Returns every row's doc_id, n_features, weight (the mean gain of its
    features, in thousandths), score (weight and noise) and rank, from 1 for the
    highest score; what isn't drawn has no rank. Documents of under
    ``LEAST_WORDS`` words aren't drawn and don't count. The noise follows from
    the seed and the doc_id alone, so a draw can be repeated and extended.

    A text that is null or without words has no features and weight 0. Rows that
    share a doc_id are drawn each for itself, with the same noise. Rows without
    doc_id have no score and are never drawn. Only doc_id and text are read, and
    of ``target`` only text.
    """
    frequent = frequent_features(docs)
    features = staged(_feature_buckets(docs, frequent), "feature-buckets")
    wanted = _feature_buckets(target.select(F.lit(0).alias("doc_id"), "text"), frequent)
    weights = _weights(features, bucket_gains(_bucket_totals(features), _bucket_totals(wanted)))
    part = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296)))
    scored = staged(weights.withColumn("score", F.col("weight") + noise), "scores")
    eligible = F.coalesce((F.col("n_features") >= 2 * LEAST_WORDS - 1) & F.col("score").isNotNull(), F.lit(False))
    drawn = percent * scored.where(eligible).count() // 100
    in_order = ranked(scored.where(eligible), F.desc("score"), "doc_id", "n_features", "weight")
    return in_order.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).union(
        scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to read like the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
