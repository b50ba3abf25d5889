"""Removing passages that occur earlier in the corpus, byte by byte, with a suffix array.

A byte goes if it lies in a string of 100 bytes that also starts earlier: in a
document with a smaller id, or further ahead in the same one. Such strings stand
next to each other in the sorted order of all suffixes. That order is built in
two steps, so that a corpus is never written out once per byte:

1. Every string of 100 bytes has a seed, the least of its runs of 48 bytes by
   hash, which moves with the string wherever it stands. Starts that share a
   seed form a stretch, about 27 bytes long. One suffix per stretch is sorted, by
   its seed and then by the text of the whole stretch. A stretch equal to an
   earlier one repeats as a whole; one whose seed stands nowhere else is new.
2. What is left are stretches that only agree in part, where repeats begin and
   end. There the suffix of every single byte is sorted.

Both steps sort in the same way: sampled splitters deal the suffixes into ranges
by their leading tokens, each range is sorted by itself, and neighbours are
compared, also across the borders of ranges. Equal suffixes are ordered by
document and place, so a passage with any number of copies spreads over ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.rawtext import in_portions, text_bytes
from ledgerflow.llm.staging import staged
from ledgerflow.sources.tables import read_table

#: Bytes that must repeat, and bytes of the seed within them.
LENGTH = 100
SEED = 48
#: Suffixes that one task sorts, about.
RANGE_ROWS = 1_000_000

_BYTE_VALUES = np.random.default_rng(13).integers(0, 1 << 63, 256, np.uint64)
_ODD = np.random.default_rng(14).integers(0, 1 << 63, 16, np.uint64) | np.uint64(1)
_PLACE_BITS = 24
#: What a suffix is sorted by: its leading tokens, then where it stands.
ORDER = ["lead", "rest", "doc", "copy", "start"]
SUFFIX = "doc long, copy int, start int, n short, lead long, rest long"
DOC = ["doc", "copy"]


def _joined(left: np.ndarray, right: np.ndarray, at: int, k: int) -> np.ndarray:
    """Hashes of longer strings: ``left`` at each place, and ``right`` so many bytes further on."""
    n = len(right) - at
    out = left[:max(n, 0)] * _ODD[k] + right[at:]
    out ^= out >> np.uint64(31)
    return out


def string_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each string of ``SEED`` bytes, and for each of ``LENGTH`` bytes."""
    by_size = {1: _BYTE_VALUES[data]}
    for k, size in enumerate((2, 4, 8, 16, 32, 64)):
        by_size[size] = _joined(by_size[size // 2], by_size[size // 2], size // 2, k)
    seeds = _joined(by_size[32], by_size[16], 32, 6)
    return seeds, _joined(_joined(by_size[64], by_size[32], 64, 7), by_size[4], 96, 8)


def _starts(offsets: np.ndarray) -> np.ndarray:
    """Places from which ``LENGTH`` bytes lie in one text."""
    return np.concatenate([np.arange(a, b - LENGTH + 1) for a, b in zip(offsets, offsets[1:])] or [np.zeros(0, np.int64)])


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts in stretches of one seed: first start, number of starts, seed hash and text hash."""
    starts = _starts(offsets)
    if not len(starts):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    seeds, strings = string_hashes(data)
    width, place = LENGTH - SEED + 1, np.uint64((1 << _PLACE_BITS) - 1)
    # The place in the low bits makes the first of equal seeds the least.
    least, span = (seeds & ~place) | np.arange(len(seeds), dtype=np.uint64), 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    seed_at = (least[starts] & place).astype(np.int64)
    new = np.flatnonzero(np.diff(seed_at, prepend=-1) | (np.diff(starts, prepend=-2) != 1))
    first, n = starts[new], np.diff(np.append(new, len(starts)))
    last = first + n - 1
    text = strings[first] * _ODD[9] + strings[last] * _ODD[10] + n.astype(np.uint64)
    return first, n, seeds[seed_at[new]], text ^ (text >> np.uint64(29))


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """The sorted order of rows by several keys: a later key only sorts rows that tie in all before."""
    order = np.argsort(keys[0], kind="quicksort")
    tied, group = np.arange(len(order)), np.zeros(len(order), np.int64)
    for key, after in zip(keys, keys[1:]):
        values = key[order[tied]]
        differs = (np.diff(values, prepend=values[:1]) != 0) | (np.diff(group, prepend=-1) != 0)
        group = np.cumsum(differs)
        ties = np.append(~differs[1:], False)
        ties[1:] |= ~differs[1:]
        tied, group = tied[ties], group[ties]
        if not len(tied):
            break
        rows = order[tied]
        order[tied] = rows[np.lexsort((after[rows], group))]
    return order


def _sorted_ranges(suffixes: DataFrame, compare, schema: str) -> DataFrame:
    """Deal suffixes into ranges of bounded size, sort each and apply ``compare`` to its columns."""
    n_ranges = suffixes.count() // RANGE_ROWS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            rows = {c: np.concatenate([b.column(c).to_numpy() for b in batches]) for c in batches[0].schema.names}
            order = multikey_order([rows[c] for c in ORDER])
            found = compare({c: v[order] for c, v in rows.items()})
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in found.values()], list(found))

    return suffixes.repartitionByRange(n_ranges, *ORDER).mapInArrow(run, schema)


def _changes(rows: dict[str, np.ndarray], columns: list[str]) -> np.ndarray:
    """Where a row differs from the one before in any of the columns."""
    out = np.zeros(len(rows[columns[0]]), bool)
    out[0] = True
    for c in columns:
        out[1:] |= rows[c][1:] != rows[c][:-1]
    return out


def _repeats(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose text stands earlier in the same range, and rows that start a new text.

    A row stored twice is one place, not two.
    """
    new = _changes(rows, ["lead", "rest"])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    earlier = np.zeros(len(new), bool)
    for c in ("doc", "copy", "start"):
        earlier |= rows[c] != rows[c][first]
    return earlier, new


def _compare_stretches(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Stretches that repeat as a whole, and those to look at byte by byte.

    The latter share their seed with another text. Seeds at either end of a
    range may go on in the next one, so they count as shared.
    """
    repeated, new = _repeats(rows)
    seed = np.cumsum(_changes(rows, ["lead"])) - 1
    texts = np.bincount(seed, new)
    texts[[0, -1]] += 2
    found = repeated | (texts[seed] > 1)
    return {c: rows[c][found] for c in ("doc", "copy", "start", "n")} | {"repeated": repeated[found]}


def _compare_bytes(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Suffixes that repeat an earlier one, and the first and last of each range."""
    repeated, _ = _repeats(rows)
    found = repeated.copy()
    found[[0, -1]] = True
    end = np.zeros(len(found), bool)
    end[[0, -1]] = True
    out = {c: rows[c][found] for c in ORDER} | {"repeated": repeated[found], "border": end[found]}
    return out | {"range": np.full(found.sum(), TaskContext.get().partitionId(), np.int32)}


def _across_borders(found: DataFrame) -> DataFrame:
    """Repeated suffixes, the first of a range included if the range before ends with the same text."""
    # Two rows per range at most, so that one task can walk over them.
    before = Window.orderBy("range", *ORDER)
    borders = found.where("border").select(
        *found.columns, F.lag("lead").over(before).alias("~lead"), F.lag("rest").over(before).alias("~rest"),
        F.lag("range").over(before).alias("~range"))
    more = borders.where("not repeated and range <> `~range` and lead = `~lead` and rest = `~rest`")
    return found.where("repeated").select(*DOC, "start").union(more.select(*DOC, "start"))


def _with_doc_keys(docs: DataFrame) -> DataFrame:
    """Texts with what tells documents apart and orders them: their id, then a hash of the text."""
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                       F.hash("text").alias("copy"), "text")


def _pieces(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Rows with the bytes and offsets of their texts. A long text comes in several pieces.

    The last value is where in its text a piece starts. Pieces overlap, so that
    each string of ``LENGTH`` bytes starts in one of them.
    """
    for batch in in_portions(batches, most):
        data, offsets = text_bytes(batch.column("text"))
        if len(data) <= most:
            yield batch, data, offsets, 0
            continue
        for at in range(0, len(data), most):
            piece = data[at:at + most + LENGTH - 1]
            yield batch, piece, np.array([0, len(piece)]), at


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets, at in _pieces(batches):
        first, n, seed, text = stretches(data, offsets)
        row = np.searchsorted(offsets, first, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(row)), batch.column("copy").take(pa.array(row)),
             pa.array((first - offsets[row] + at).astype(np.int32)), pa.array(n.astype(np.int16)),
             pa.array(seed.view(np.int64)), pa.array(text.view(np.int64))], ["doc", "copy", "start", "n", "lead", "rest"])


def _list_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, starts and lengths of stretches that are held as a list per row."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    start, n = lists.flatten().flatten()
    return np.repeat(np.arange(len(lists)), sizes), start.to_numpy().astype(np.int64), n.to_numpy().astype(np.int64)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffix of every byte in the stretches of the column ``open``."""
    for batch, data, offsets, at in _pieces(batches):
        row, start, n = _list_values(batch.column("open"))
        row = np.repeat(row, n)
        start = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        here = offsets[row] + start - at
        inside = (here >= offsets[row]) & (here + LENGTH <= offsets[row + 1])
        row, start, here = row[inside], start[inside], here[inside]
        if not len(row):
            continue
        lead = np.zeros(len(here), np.uint64)
        for k in range(8):
            lead = (lead << np.uint64(8)) | data[here + k]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(row)), batch.column("copy").take(pa.array(row)), pa.array(start.astype(np.int32)),
             pa.array(np.ones(len(row), np.int16)), pa.array((lead ^ np.uint64(1 << 63)).view(np.int64)),
             pa.array(string_hashes(data)[1][here].view(np.int64))], ["doc", "copy", "start", "n", "lead", "rest"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the strings that start in the stretches of the column ``repeated``."""
    for batch in in_portions(batches):
        data, offsets = text_bytes(batch.column("text"))
        row, start, n = _list_values(batch.column("repeated"))
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, offsets[row] + start, 1)
        np.add.at(change, offsets[row] + start + n + LENGTH - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        opens = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])))
        closes = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False))) + 1
        of = np.searchsorted(offsets, opens, side="right") - 1
        spans = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(opens, offsets).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(opens - offsets[of]), pa.array(closes - offsets[of])], ["start", "end"]))
        kept, ends = data[~gone].tobytes(), np.append(0, np.cumsum(~gone))[offsets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), spans,
             pa.array([kept[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every text without the bytes that repeat a passage of 100 bytes from earlier in the corpus.

    Returns doc_id, n_bytes (the UTF-8 text's length), spans (removed runs of
    bytes, each as long as can be, end exclusive) and kept (the bytes left, as
    binary, since a cut may fall inside a character). Passages are judged on the
    texts as given, and lie in one text each.

    A null text counts as empty, and texts under 100 bytes stay whole. Only
    doc_id and text are read. Rows without doc_id count as the last documents.
    Rows that share a doc_id are documents of their own; if their texts are equal
    as well, they are one document, and each row is returned with its result.
    """
    docs = _with_doc_keys(docs)
    found = staged(_sorted_ranges(staged(docs.mapInArrow(_stretches, SUFFIX), "stretches"), _compare_stretches,
                                  "doc long, copy int, start int, n short, repeated boolean"), "shared-stretches")
    stretch = F.struct("start", "n")
    by_doc = found.groupBy(*DOC)
    open_ = docs.join(by_doc.agg(F.collect_list(F.when(~F.col("repeated"), stretch)).alias("open")).where(F.size("open") > 0), DOC)
    suffixes = staged(open_.select(*DOC, "text", "open").mapInArrow(_suffixes, SUFFIX), "suffixes")
    compared = staged(_sorted_ranges(suffixes, _compare_bytes, "lead long, rest long, doc long, copy int, start int, "
                                     "repeated boolean, border boolean, range int"), "compared-suffixes")
    repeated = (found.where("repeated").select(*DOC, stretch.alias("at"))
                .union(_across_borders(compared).select(*DOC, F.struct("start", F.lit(1).cast("short").alias("n")))))
    repeated = staged(repeated.groupBy(*DOC).agg(F.collect_list("at").alias("repeated")), "repeated-passages")
    return docs.join(repeated, DOC, "left").select("doc_id", "text", "repeated").mapInArrow(
        _cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to passages that occur earlier, and a digest of what is left."""
    cut = without_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
