"""Finding the phrases of a language: runs of 2 to 4 words that stand together unusually often.

Most runs of words in a corpus are rare, and only frequent ones matter. Two
passes over the texts find and count these without ever listing the rest:

1. Texts are dealt into portions of one language. Each portion counts the hashes
   of its runs and sends them to hash partitions. A partition merges them into a
   Misra-Gries summary, which holds a bounded number of hashes. Whenever it grows
   too large, all its counts shrink by the same amount and those at zero go. With
   more room than the partition's runs divided by the threshold, they shrink by
   less than the threshold in total, so every frequent run is still there. The
   partition then adds up the exact counts of the hashes that are left.
2. Each frequent hash goes back to one of the portions that hold it, which looks
   up its words. So every frequent run is written once, not once a portion.

Runs are told apart by 64 bits of hash. No task holds more than one portion or
one partition, and no list of phrases is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.rawtext import text_bytes
from ledgerflow.llm.staging import staged
from ledgerflow.llm.wordhash import mixed
from ledgerflow.sources.tables import read_table

LONGEST = 4
#: Occurrences that make a run of words frequent.
LEAST_COUNT = 30
#: Text of one portion, in characters, and runs of words in one hash partition, about.
PORTION_TEXT = 1 << 22
PARTITION_RUNS = 1 << 24
#: Part of the threshold by which a summary's counts may shrink.
SHRINKAGE = 4
#: Parts into which the phrases of a language are dealt to be ranked.
LANGUAGE_PARTS = 64

_BREAK = np.isin(np.arange(256), [*map(ord, ".,;:!?"), 10, 11, 12, 13])
_BLANK = _BREAK | np.isin(np.arange(256), [9, 32])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BYTE_VALUES = np.random.default_rng(21).integers(1, 1 << 63, 256, np.uint64)
_PLACES = np.random.default_rng(22).integers(1, 1 << 63, LONGEST, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


class Runs:
    """All runs of 1 to ``LONGEST`` words that no sign or text end cuts, each with a hash."""

    def __init__(self, texts: pa.Array, seed: int = 0):
        data, offsets = text_bytes(texts)
        self.data = _LOWER[data]
        letter = ~_BLANK[self.data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(letter & (edge[:-1] | ~np.append(False, letter[:-1])))
        self.ends = np.flatnonzero(letter & (edge[1:] | ~np.append(letter[1:], False))) + 1
        piece = np.cumsum(_BREAK[self.data])[self.starts] + np.searchsorted(offsets, self.starts, side="right")
        words = self._word_hashes(letter)
        first, size, hashes, total = [], [], [], np.full(len(words), seed, np.int64).view(np.uint64)
        for k in range(min(LONGEST, len(words))):
            total = total[:len(words) - k] + words[k:] * _PLACES[k]
            whole = np.flatnonzero(piece[:len(total)] == piece[k:])
            first.append(whole)
            size.append(np.full(len(whole), k + 1))
            hashes.append(mixed(total[whole] + np.uint64(k)))
        self.first, self.size, self.hashes = (np.concatenate(x) if x else np.zeros(0, t) for x, t in (
            (first, np.int64), (size, np.int64), (hashes, np.uint64)))

    def _word_hashes(self, letter: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        length = self.ends - self.starts
        begin = np.cumsum(length) - length
        powers = np.full(length.max(), _BASE, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        values = _BYTE_VALUES[self.data[letter]] * powers[np.arange(length.sum()) - np.repeat(begin, length)]
        return mixed(np.add.reduceat(values, begin) + length.astype(np.uint64))

    def phrase(self, run: int) -> str:
        """A run's words with one blank between them."""
        at, n = self.first[run], self.size[run]
        return b" ".join([self.data[a:b].tobytes() for a, b in zip(self.starts[at:at + n], self.ends[at:at + n])]).decode()


class Summary:
    """A Misra-Gries summary of sorted hashes that holds ``room`` of them."""

    def __init__(self, room: int):
        self.room, self.shrunk = room, 0
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Add sorted distinct hashes with their counts."""
        place = np.searchsorted(self.hashes, hashes)
        held = np.append(self.hashes, np.uint64(0))[place] == hashes
        held &= place < len(self.hashes)
        self.counts[place[held]] += counts[held]
        self.hashes = np.insert(self.hashes, place[~held], hashes[~held])
        self.counts = np.insert(self.counts, place[~held], counts[~held])
        if len(self.hashes) > self.room:
            cut = np.partition(self.counts, -self.room - 1)[-self.room - 1]
            self.shrunk += int(cut)
            stay = self.counts > cut
            self.hashes, self.counts = self.hashes[stay], self.counts[stay] - cut

    def may_reach(self, count: int) -> np.ndarray:
        """The hashes that may have occurred so many times."""
        return self.hashes[self.counts + self.shrunk >= count]


def _in(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values a sorted array holds."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes as all their first bytes, then all second ones and so on: the highest hardly change, so they compress."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: pa.BinaryScalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed.as_buffer(), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _portions(docs: DataFrame) -> DataFrame:
    """Texts with their language and a portion of about ``PORTION_TEXT`` characters of it."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"), "doc_id")
    sizes = staged(docs.groupBy("lang").agg((F.floor(F.sum(F.length("text")) / PORTION_TEXT) + 1).alias("portions")), "language-sizes")
    return docs.join(sizes, "lang").select(
        "lang", F.pmod(F.xxhash64("doc_id", "text"), F.col("portions")).alias("portion"), F.xxhash64("lang").alias("seed"), "text")


def frequent_runs(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Every run of 1 to ``LONGEST`` words that occurs at least ``least`` times in its language, once.

    Returns lang, phrase (words with one blank between them) and f. Each portion
    adds an empty phrase with the number of its words.
    """
    portions = _portions(docs)
    n_runs = LONGEST * (docs.agg(F.sum(F.length("text"))).first()[0] or 0) / 6
    bits = max(0, int(np.ceil(np.log2(max(n_runs, 1) / PARTITION_RUNS))))

    def count(portion: pa.Table) -> pa.Table:
        """Distinct hashes of a portion, by hash partition: the first bits tell which."""
        runs = Runs(portion.column("text").combine_chunks(), portion.column("seed")[0].as_py())
        hashes, counts = np.unique(runs.hashes, return_counts=True)
        ends = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        parts = list(zip(range(1 << bits), ends, [*ends[1:], len(hashes)]))
        return pa.table({
            "lang": pa.array([portion.column("lang")[0].as_py()] * len(parts), pa.string()),
            "portion": pa.array([portion.column("portion")[0].as_py()] * len(parts), pa.int64()),
            "part": pa.array([p for p, _, _ in parts], pa.int32()),
            "hashes": pa.array([_packed(hashes[a:b]) for _, a, b in parts], pa.binary()),
            "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for _, a, b in parts], pa.binary())})

    def add_up(part: pa.Table) -> pa.Table:
        """The frequent hashes with their counts, each for one portion drawn from those that hold it."""
        hashes = part.column("hashes")
        counts = [np.frombuffer(c.as_buffer(), np.uint32) for c in part.column("counts")]
        summary = Summary(SHRINKAGE * sum(int(c.sum()) for c in counts) // least + 1)
        for h, c in zip(hashes, counts):
            summary.merge(_unpacked(h), c)
        left = summary.may_reach(least)
        total, holder, highest = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64), np.zeros(len(left), np.uint64)
        for i, (h, c) in enumerate(zip(hashes, counts)):
            h = _unpacked(h)
            held = np.flatnonzero(_in(h, left))
            at, draw = np.searchsorted(left, h[held]), mixed(h[held] + np.uint64(i))
            total[at] += c[held]
            wins = draw >= highest[at]
            holder[at[wins]], highest[at[wins]] = i, draw[wins]
        frequent = np.flatnonzero(total >= least)
        frequent = frequent[np.argsort(holder[frequent], kind="stable")]
        shares = np.split(frequent, np.searchsorted(holder[frequent], np.arange(1, len(counts))))
        return pa.table({"lang": part.column("lang"), "portion": part.column("portion"),
                         "frequent": pa.array([left[s].tobytes() for s in shares], pa.binary()),
                         "totals": pa.array([total[s].tobytes() for s in shares], pa.binary())})

    def look_up(portion: pa.Table, found: pa.Table) -> pa.Table:
        """The words behind a portion's share of the frequent hashes."""
        if not portion.num_rows:
            return pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "f": pa.array([], pa.int64())})
        runs = Runs(portion.column("text").combine_chunks(), portion.column("seed")[0].as_py())
        frequent = np.frombuffer(b"".join(found.column("frequent").to_pylist()), np.uint64)
        totals = np.frombuffer(b"".join(found.column("totals").to_pylist()), np.int64)
        order = np.argsort(frequent)
        at = np.flatnonzero(_in(runs.hashes, frequent[order]))
        _, first = np.unique(runs.hashes[at], return_index=True)
        phrases = ["", *map(runs.phrase, at[first])]
        return pa.table({"lang": pa.array([portion.column("lang")[0].as_py()] * len(phrases), pa.string()),
                         "phrase": pa.array(phrases, pa.string()), "f": pa.array([len(runs.starts), *totals[order]], pa.int64())})

    keys = ["lang", "portion"]
    found = staged(portions.groupBy(*keys).applyInArrow(count, "lang string, portion long, part int, hashes binary, counts binary")
                   .groupBy("part").applyInArrow(add_up, "lang string, portion long, frequent binary, totals binary"), "frequent-hashes")
    return portions.groupBy(*keys).cogroup(found.groupBy(*keys)).applyInArrow(look_up, "lang string, phrase string, f long")


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """The frequent runs of each language; the empty phrase stands for all its words."""
    return frequent_runs(docs, least).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _parts(shortest: int) -> Column:
    """All shorter runs of at least so many words within the array ``words``."""
    size = F.size("words")
    lengths = F.when(size > shortest, F.sequence(F.lit(shortest), size - 1)).otherwise(F.array())
    return F.flatten(F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words most often stand together.

    A phrase has 2 to 4 words without a sign or line end between them and occurs
    ``least`` times. It is judged at its weakest cut: with ``a`` occurrences of the
    whole and ``l`` and ``r`` of the two sides, the score is 2a / (l + r) in
    millionths. Phrases that stand inside one longer phrase in 80 of 100 cases are
    left out. Returns lang, rank, phrase, a, l, r, n (words of the language) and score.

    Texts without lang count as ``und``, null texts as empty. Repeated rows count
    each time. Only doc_id, text and lang are read.
    """
    counts = staged(phrase_counts(docs, least), "phrase-counts")
    runs = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    phrases = runs.where(F.size("words") > 1)

    def side(name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(f"{name}_side"), F.col("f").alias(name))

    cuts = phrases.select("lang", "phrase", "f", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "f", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("l_side"),
        F.array_join(F.slice("words", F.col("k") + 1, LONGEST), " ").alias("r_side"))
    cuts = cuts.join(side("l"), ["lang", "l_side"]).join(side("r"), ["lang", "r_side"])
    score = F.expr("cast(2000000 * cast(f as decimal(25,0)) div (cast(l as decimal(25,0)) + r) as long)")
    scored = cuts.groupBy("lang", "phrase", F.col("f").alias("a")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.select("lang", "f", F.explode(_parts(2)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(25,0)") * 100 < F.col("a").cast("decimal(25,0)") * 80))

    def best(rows: DataFrame, *groups) -> DataFrame:
        order = Window.partitionBy("lang", *groups).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # What is among the best of a language is among the best of any part of it.
    words = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return (best(best(own, F.pmod(F.xxhash64("phrase"), F.lit(LANGUAGE_PARTS)))).join(words, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language in the documents."""
    return collocations(read_table(spark, folder, "documents"))
