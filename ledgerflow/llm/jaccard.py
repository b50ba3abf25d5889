"""Documents that share most of their word runs.

Every set of hashed word runs is also a point: how many of its runs fall into
each of 64 groups. Two sets share at most the sum, over the groups, of the
smaller count. An R-tree over such points leaves out whole boxes of documents
by this bound, and the sets of the others are compared exactly.

A tree over all documents could not be split between tasks. Documents are thus
first dealt into blocks by 40 keys of four minimum hashes each: two sets with
a similarity of 0.75 have a chance of one in four million to share none of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.staging import in_slices, staged
from ledgerflow.llm.wordhash import mixed, runs, words_of
from ledgerflow.sources.tables import read_table

WIDTH = 5
GROUPS = 64
KEYS, MINIMA = 40, 4
BLOCK_DOCUMENTS = 2000
_FACTORS = np.random.default_rng(8).integers(1, 1 << 63, (KEYS * MINIMA, 1), np.uint64) | np.uint64(1)
_PLACES = np.random.default_rng(9).integers(1, 1 << 63, MINIMA, np.uint64) | np.uint64(1)


def shingle_sets(texts) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word runs."""
    for words in words_of(texts):
        yield np.unique(runs(words, WIDTH))


def minimum_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys that two sets share the likelier the more alike they are."""
    least = np.full((KEYS * MINIMA, 1), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(least, (shingles[None, i:i + 512] * _FACTORS).min(1, keepdims=True), out=least)
    return mixed((mixed(least).reshape(KEYS, MINIMA) * _PLACES).sum(1, dtype=np.uint64) + np.arange(KEYS, dtype=np.uint64))


class CountTree:
    """R-tree over count vectors; a box keeps the largest count of each group below it."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, fan: int = 16):
        self.order = np.lexsort((points.argmax(1), sizes))
        self.fan, self.levels = fan, [(points[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > fan:
            top, low, high = self.levels[-1]
            cut = np.arange(0, len(low), fan)
            self.levels.append((np.maximum.reduceat(top, cut), np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut)))

    def may_link(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points whose sets can reach the similarity with a set of this point and size."""
        at = np.arange(len(self.levels[-1][1]))
        for depth, (top, low, high) in enumerate(reversed(self.levels)):
            if depth:
                at = (at[:, None] * self.fan + np.arange(self.fan)).ravel()
                at = at[at < len(low)]
            at = at[(100 * high[at] >= percent * size) & (100 * size >= percent * low[at])]
            shared = np.minimum(top[at], point).sum(1)
            at = at[(100 + percent) * shared >= percent * (size + low[at])]
        return self.order[at]


def linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets that connect the same ones as all links would."""
    sizes = np.array([len(s) for s in sets])
    points = np.stack([np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=GROUPS) for s in sets])
    tree, group = CountTree(points, sizes, 16), np.arange(len(sets))
    for i, own in enumerate(sets):
        others = tree.may_link(points[i], sizes[i], percent)
        others = others[group[others] != group[i]]
        for k in range(0, len(others), 256):
            some = others[k:k + 256]
            all_ = np.concatenate([sets[j] for j in some])
            place = np.minimum(np.searchsorted(own, all_), len(own) - 1)
            shared = np.add.reduceat((own[place] == all_).astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
            for j in some[100 * shared >= percent * (sizes[i] + sizes[some] - shared)]:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    yield i, int(j)


def _signatures(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            n, first, second, keys = [], [], [], []
            for s in shingle_sets(t.as_py() for t in batch.column("text")):
                n.append(len(s))
                first.append(np.bitwise_xor.reduce(mixed(s)).astype(np.int64) if len(s) else 0)
                second.append(s.sum(dtype=np.uint64).astype(np.int64))
                keys.append(minimum_keys(s).astype(np.int64) if len(s) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_a", "set_b", "keys"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>")


def _blocks(distinct: DataFrame) -> DataFrame:
    """Documents with their block: those that share keys, directly or through others."""
    by_key = Window.partitionBy("key").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    links = (distinct.select("doc_id", F.explode("keys").alias("key"))
             .select("doc_id", F.first("doc_id").over(by_key).alias("least")).where("doc_id <> least"))
    return components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))


def _cells(members: DataFrame, percent: int) -> DataFrame:
    """Members of each block in cells of bounded size; any two that can link share a cell.

    Linked sets have like sizes, so a large block is split by size class, each
    class at random into parts, and a cell takes two parts of one class or of
    neighbouring ones.
    """
    step = float(np.log(100 / percent)) + 1e-9
    whole = members.groupBy("block").agg(F.count("*").alias("in_block"))
    rows = members.join(whole, "block").withColumn(
        "class", F.when(F.col("in_block") > BLOCK_DOCUMENTS, F.floor(F.log("n_shingles") / step)).otherwise(0).cast("int"))
    parts = staged(rows.groupBy("block", "class").agg(F.ceil(F.count("*") * 2 / BLOCK_DOCUMENTS).cast("int").alias("parts")), "parts")
    for name, by in (("parts", 0), ("above", 1), ("below", -1)):
        rows = rows.join(parts.select("block", (F.col("class") - by).alias("class"), F.col("parts").alias(name)), ["block", "class"], "left")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")

    def each(n: str, cell) -> Column:
        some = F.coalesce(F.col(n), F.lit(0))
        return F.when(some > 0, F.transform(F.sequence(F.lit(0), F.greatest(some - 1, F.lit(0))), cell)).otherwise(F.array())

    here = F.col("class")
    same = each("parts", lambda j: F.struct(here.alias("low"), here.alias("high"), F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    above = each("above", lambda j: F.struct(here.alias("low"), (here + 1).alias("high"), own.alias("i"), j.alias("j")))
    below = each("below", lambda j: F.struct((here - 1).alias("low"), here.alias("high"), j.alias("i"), own.alias("j")))
    return rows.select("doc_id", "block", F.explode(F.concat(same, above, below)).alias("cell"))


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents whose sets of five-word runs link at ``percent`` similarity.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    reach. A document of fewer words has one run of all of them; one without
    words or text has none and links with nothing. Only doc_id and text are
    read. Rows that share a doc_id count as one document with several texts, and
    a row without doc_id comes back alone, without component_id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = staged(_signatures(docs), "shingle-sets")
    same = ["set_a", "set_b", "n_shingles"]
    some = signatures.where("n_shingles > 0 and doc_id is not null")
    first = staged(some.groupBy(*same).agg(F.min("doc_id").alias("first")), "distinct-sets")
    distinct = some.join(first, same).where("doc_id = first").select("doc_id", "n_shingles", "keys")
    members = staged(_blocks(distinct).join(distinct.drop("keys"), "doc_id"), "blocks")
    cells = staged(_cells(members, percent), "cells")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [s.astype("<u8").tobytes() for s in shingle_sets(t.as_py() for t in batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    def compare(cell: pa.Table) -> pa.Table:
        ids = cell.column("doc_id").to_pylist()
        found = list(linked([np.frombuffer(s, "<u8") for s in cell.column("shingles").to_pylist()], percent))
        return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.int64()), "b": pa.array([ids[j] for _, j in found], pa.int64())})

    compared = (docs.join(members.select("doc_id"), "doc_id", "left_semi").mapInArrow(sets, "doc_id long, shingles binary")
                .where(F.octet_length("shingles") > 0).join(cells, "doc_id")
                .groupBy("block", "cell").applyInArrow(compare, "a long, b long"))
    groups = components(compared).withColumnRenamed("node", "first")
    ids = first.join(groups, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    return (signatures.drop("keys").join(ids, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among all documents."""
    return similar_documents(read_table(spark, folder, "documents"))
