"""Benchmark passages in documents, also in parts and in another order.

Greedy string tiling covers a passage with the longest runs of words that it
shares with a document, each word used once. Runs are found from equal
fingerprints of five words, and a passage counts as leaked when the tiles cover
three quarters of its words. Moving sentences around doesn't change that.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerflow.llm.wordhash import runs, words_of
from ledgerflow.sources.tables import read_table

WIDTH = 5
COVERAGE = 0.75
BLOCK_CHARACTERS = 20_000_000


@dataclass
class Passages:
    """Passages with the places of their fingerprints, sorted by fingerprint."""

    ids: list[int]
    words: list[np.ndarray]
    prints: np.ndarray
    passage: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Passages:
        kept = [(i, w) for (i, _), w in zip(rows, words_of(t for _, t in rows)) if len(w) >= WIDTH]
        prints = [runs(w, WIDTH) for _, w in kept]
        every = np.concatenate([np.zeros(0, np.uint64), *prints])
        order = np.argsort(every, kind="stable")
        passage = np.repeat(np.arange(len(kept)), [len(p) for p in prints])
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(p)) for p in prints)])
        return cls([i for i, _ in kept], [w for _, w in kept], every[order], passage[order], place[order])

    def shared(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each passage with a common fingerprint: its number, and pairs of places in the document and in it."""
        if len(words) < WIDTH or not len(self.prints):
            return
        prints = runs(words, WIDTH)
        first, last = (np.searchsorted(self.prints, prints, side=s) for s in ("left", "right"))
        at = np.flatnonzero(last > first)
        n = last[at] - first[at]
        here = np.repeat(at, n)
        there = np.repeat(first[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        order = np.argsort(self.passage[there], kind="stable")
        here, there = here[order], there[order]
        numbers, starts = np.unique(self.passage[there], return_index=True)
        for number, a, b in zip(numbers, starts, [*starts[1:], len(there)]):
            yield int(number), here[a:b], self.place[there[a:b]]


def tiles(here: np.ndarray, there: np.ndarray) -> list[tuple[int, int, int]]:
    """Longest common runs that overlap nowhere: place in document, in passage, and words.

    ``here`` and ``there`` are the places where equal fingerprints start.
    """
    order = np.lexsort((here, here - there))
    here, there = here[order], there[order]
    new = np.flatnonzero((np.diff(here, prepend=-9) != 1) | (np.diff(there, prepend=-9) != 1))
    lengths = np.diff([*new, len(here)]) + WIDTH - 1
    heap = [(-int(n), int(here[i]), int(there[i])) for i, n in zip(new, lengths)]
    heapq.heapify(heap)
    used_here, used_there, out = set(), set(), []
    while heap:
        n, a, b = heapq.heappop(heap)
        free = [k for k in range(-n) if a + k not in used_here and b + k not in used_there]
        if len(free) == -n:
            out.append((a, b, -n))
            used_here.update(range(a, a - n))
            used_there.update(range(b, b - n))
            continue
        # Parts that longer tiles left over go back, if they are long enough.
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= WIDTH:
                    heapq.heappush(heap, (start - k, a + free[start], b + free[start]))
                start = k
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold a benchmark passage: doc_id, item_id, coverage and tiles.

    A row for each document and passage of which tiles cover at least
    ``coverage``. ``tiles`` has for each the first word in the document, in the
    passage, and the number of words. Only doc_id and text, and item_id and text
    of ``benchmark``, are read. Passages of under five words are no evidence and
    match nothing, like null texts. A benchmark of many passages is sent out in
    blocks, and each block is held against all documents.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_CHARACTERS) or 1
    id_kind, item_kind = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType.simpleString()
    item_arrow = to_arrow_type(benchmark.schema["item_id"].dataType)
    schema = f"doc_id {id_kind.simpleString()}, item_id {item_kind}, coverage double, tiles array<array<int>>"

    def search(passages) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = passages.value
            for batch in batches:
                rows, item, covered, found = [], [], [], []
                for i, words in enumerate(words_of(t.as_py() for t in batch.column("text"))):
                    for number, here, there in known.shared(words):
                        need = coverage * len(known.words[number])
                        if len(np.unique(there)) * WIDTH < need:
                            continue
                        best = tiles(here, there)
                        total = sum(n for _, _, n in best)
                        if total >= need:
                            rows.append(i)
                            item.append(known.ids[number])
                            covered.append(total / len(known.words[number]))
                            found.append([list(t) for t in sorted(best)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(item, item_arrow), pa.array(covered, pa.float64()),
                     pa.array(found, pa.list_(pa.list_(pa.int32())))], ["doc_id", "item_id", "coverage", "tiles"])

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    out = None
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        found = search(docs.sparkSession.sparkContext.broadcast(Passages.of([(r.item_id, r.text) for r in rows])))
        out = found if out is None else out.union(found)
    return out


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark passages."""
    found = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "coverage", F.size("tiles").alias("n_tiles"))
