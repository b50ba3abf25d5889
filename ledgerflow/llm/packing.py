"""Packing tokenised documents into training sequences of a fixed length.

Best-fit decreasing places the longest pieces first, each into the open
sequence with the least room that still holds it. Pieces of one length are
interchangeable, so the plan needs only how many pieces of each length there
are: at most ``capacity`` numbers, however large the corpus. The driver works
the plan out from them with a segment tree over the room left in open
sequences; tasks then look up the place of each piece by its rank among the
pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import in_slices, staged
from ledgerflow.llm.tokens import default_tokenizer, encoder
from ledgerflow.sources.tables import read_table

CAPACITY = 1024
END_ID = 2
_RANK_BITS = 44


class OpenSequences:
    """Open sequences by room left, with a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, first: int, n: int) -> None:
        """Open ``n`` sequences numbered from ``first``, each with this much room."""
        if room and n:
            self.runs[room].append((first, n))
            self._change(room, n)

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Remove up to ``most`` consecutive sequences that have exactly this much room."""
        first, n = self.runs[room].pop()
        if n > most:
            self.runs[room].append((first + most, n - most))
            n = most
        self._change(room, -n)
        return first, n

    def tightest(self, size: int) -> int | None:
        """The least room of an open sequence that holds ``size``."""
        node = self.leaves + size
        if self.count[node]:
            return size
        while node > 1:
            if node % 2 == 0 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where each piece goes, from the number of pieces of each length.

    A row (length, rank, first sequence, pieces per sequence, offset) holds for
    the pieces of that length from that rank up to the next row's.
    """
    open_, rows, used = OpenSequences(capacity), [], 0
    for size in sorted((s for s, n in counts.items() if n), reverse=True):
        rank, left = 0, counts[size]
        while left:
            room = open_.tightest(size)
            each = (room or capacity) // size
            need = -(-left // each)
            if room is None:
                room, first, n = capacity, used, need
                used += need
            else:
                first, n = open_.take(room, need)
            placed = min(left, n * each)
            in_last = placed - (n - 1) * each
            open_.add(room - each * size, first, n - 1)
            open_.add(room - in_last * size, first + n - 1, 1)
            rows.append((size, rank, first, each, capacity - room))
            rank, left = rank + placed, left - placed
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece; ``nth`` counts the pieces of its length in its part."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, end = TaskContext.get().partitionId(), [0] * (capacity + 1), np.array([end_id], "<u4").tobytes()
        encode = encoder(tokenizer).encode
        for batch in in_slices(batches):
            rows: dict[str, list] = {k: [] for k in ("row", "piece", "start", "length", "part", "nth", "ids")}
            for i, text in enumerate(batch.column("text")):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    for key, value in zip(rows, (i, piece, a, b - a, part, seen[b - a], ids[4 * a:4 * b])):
                        rows[key].append(value)
                    seen[b - a] += 1
            take = pa.array(rows.pop("row"), pa.int64())
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(take), *(pa.array(v, t) for v, t in zip(rows.values(), types))],
                ["doc_id", *rows])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, part int, nth long, ids binary")


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best fit needs.

    A document is its token ids and then ``end_id``. One longer than a sequence
    is cut into full pieces, after a first piece that may be shorter. Returns a
    row per piece: doc_id, piece, start, length, ids (little-endian unsigned
    32-bit), sequence_id and offset.

    Only doc_id and text are read. A null text counts as empty: its one token is
    ``end_id``. Repeated rows are packed each for itself, a null doc_id stays
    null, and an empty table gives an empty one.
    """
    pieces = staged(_pieces(docs, tokenizer or default_tokenizer(), capacity, end_id), "pieces")
    by_part = staged(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    plan = best_fit_plan({r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    ranks = staged(ranks.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before")),
                   "piece-ranks")
    keys = (plan[:, 0] << _RANK_BITS) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, k = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        row = plan[np.searchsorted(keys, (size << _RANK_BITS) + k, side="right") - 1]
        nth = k - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + nth // row[:, 3], "offset": row[:, 4] + nth % row[:, 3] * size})

    return (pieces.join(ranks, "part")
            .withColumn("place", place("length", F.col("nth") + F.col("before")[F.col("length")]))
            .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document of the corpus lies in the packed training sequences."""
    return digest(pack(read_table(spark, folder, "documents")))


def digest(packed: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their token ids."""
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
