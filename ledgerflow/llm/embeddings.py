"""Groups of nearly equal embeddings, found with an inverted multi-index.

Each half of a vector has its own small codebook, and a pair of codewords names
a cell of the product grid. From a vector, a traversal visits the cells in
order of distance. How far it must go follows from the codebooks: vectors of a
sample are turned by the widest angle that still counts as a link, and the
search reaches as far as the cell where all but one in 500 of them land. Every
vector in a visited cell is then compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.staging import staged
from ledgerflow.sources.tables import read_table

LEAST_COSINE = 0.93
SAMPLE_VECTORS = 8192
CELL_VECTORS = 24
PART_VECTORS = 1024


def _distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (x ** 2).sum(1)[:, None] - 2 * x @ codes.T + (codes ** 2).sum(1)


def _codebook(x: np.ndarray, n: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    codes = x[rng.permutation(len(x))[:n]].copy()
    for _ in range(rounds):
        nearest = _distances(x, codes).argmin(1)
        for k in np.unique(nearest):
            codes[k] = x[nearest == k].mean(0)
    return codes


@dataclass
class MultiIndex:
    """Two codebooks, and how much farther than the nearest cell a search goes."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    @classmethod
    def fit(cls, sample: np.ndarray, codewords: int, least_cosine: float, missed: float = 0.002) -> MultiIndex:
        """Codebooks from unit vectors, and the reach for links at ``least_cosine``."""
        rng, half = np.random.default_rng(0), sample.shape[1] // 2
        index = cls(_codebook(sample[:, :half], codewords, rng), _codebook(sample[:, half:], codewords, rng), 0.0)
        turn = rng.normal(size=sample.shape)
        turn -= (turn * sample).sum(1, keepdims=True) * sample
        turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
        turned = least_cosine * sample + np.sqrt(1 - least_cosine ** 2) * turn
        a, b = index.halves(sample)
        cell = index.cells(turned)
        rows = np.arange(len(sample))
        index.reach = float(np.quantile(a[rows, cell // codewords] + b[rows, cell % codewords] - a.min(1) - b.min(1), 1 - missed))
        return index

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = x.shape[1] // 2
        return _distances(x[:, :half], self.first), _distances(x[:, half:], self.second)

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = self.halves(x)
        return a.argmin(1) * b.shape[1] + b.argmin(1)

    def visits(self, x: np.ndarray) -> Iterator[list[int]]:
        """The cells to search for each vector, nearest first."""
        for a, b in zip(*self.halves(x)):
            in_a, in_b = np.argsort(a), np.argsort(b)
            a, b, out = a[in_a].tolist(), b[in_b].tolist(), []
            heap, most = [(a[0] + b[0], 0, 0)], a[0] + b[0] + self.reach
            while heap and heap[0][0] <= most:
                _, i, j = heapq.heappop(heap)
                out.append(int(in_a[i]) * len(b) + int(in_b[j]))
                if j + 1 < len(b):
                    heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
                if j == 0 and i + 1 < len(a):
                    heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
            yield out


def unit_vectors(rows: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions of usable vectors, and those at length one. Null, zero, null parts and non-finite parts make one useless."""
    kept, units = [], []
    for i, row in enumerate(rows):
        if row.is_valid and len(row.values):
            v = row.values.to_numpy(zero_copy_only=False).astype(np.float64)
            norm = np.linalg.norm(v / (np.abs(v).max() or 1)) * np.abs(v).max() if np.isfinite(v).all() else 0
            if norm > 0:
                kept.append(i)
                units.append(v / norm)
    return np.array(kept, np.int64), units


def _joined(cosine: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of each left vector, and a link from every linked one to the smallest id it reaches here."""
    link = (cosine >= least) & (left[:, None] != right)
    rows, columns = np.nonzero(link)
    label_l, label_r = left.copy(), right.copy()
    while len(rows):
        low = np.minimum(label_l[rows], label_r[columns])
        before = label_l.sum() + label_r.sum()
        np.minimum.at(label_l, rows, low)
        np.minimum.at(label_r, columns, low)
        if label_l.sum() + label_r.sum() == before:
            break
    on_l, on_r = link.any(1), link.any(0)
    return link.sum(1), np.concatenate([left[on_l], right[on_r]]), np.concatenate([label_l[on_l], label_r[on_r]])


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links between vectors of equal label with at least this cosine.

    Returns vec_id, n_links, component_id (the smallest vec_id that links reach)
    and kept (whether that is its own). Only vec_id, embedding and label are
    read. A vector that is null, zero or has a null or non-finite part, or whose
    label is null, links with nothing, nor do vectors of unequal length. Rows
    that share a vec_id count as one, whose links are added up.
    """
    own = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    usable = own.where("vec_id is not null and embedding is not null and label is not null")
    size = F.size("embedding")
    shape = usable.agg(F.count("*").alias("n"), F.count_distinct("label").alias("labels"), F.max(size).alias("width")).first()
    sample = unit_vectors(pa.array([r.embedding for r in usable.where(size == shape.width).select("embedding").orderBy(
        F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).collect()], pa.list_(pa.float64())))[1] if shape.n else []
    none = own.select("vec_id").distinct()
    if not sample or shape.width < 2:
        sample = [np.ones(max(2, shape.width or 2)) / np.sqrt(max(2, shape.width or 2))]
    codewords = int(np.clip(np.sqrt(shape.n / max(1, shape.labels) / CELL_VECTORS), 1, 256))
    index = MultiIndex.fit(np.stack(sample), min(codewords, len(sample)), least_cosine)
    sent, width = own.sparkSession.sparkContext.broadcast(index), len(sample[0])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, units = unit_vectors(batch.column("embedding"))
            padded = np.zeros((len(units), width))
            for row, u in zip(padded, units):
                row[:len(u)] = u
            take = pa.array(kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(take), batch.column("label").take(take), pa.array([len(u) for u in units], pa.int32()),
                 pa.array(sent.value.cells(padded) if len(units) else [], pa.int32()),
                 pa.array(list(sent.value.visits(padded)) if len(units) else [], pa.list_(pa.int32())),
                 pa.array([u.tobytes() for u in units], pa.binary())], ["vec_id", "label", "width", "cell", "visits", "unit"])

    placed = staged(usable.mapInArrow(place, "vec_id long, label string, width int, cell int, visits array<int>, unit binary"), "vectors")
    cell = ["label", "width", "cell"]
    members = placed.drop("visits")
    seekers = placed.select("vec_id", "label", "width", "unit", F.explode("visits").alias("cell"))

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*cell).agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias(name))

    # Both sides of a full cell are split; every part of one meets every part of the other.
    split = staged(parts(members, "m_parts").join(parts(seekers, "s_parts"), cell), "cells")

    def dealt(rows: DataFrame, mine: str, others: str, seeks: bool) -> DataFrame:
        part, all_ = F.pmod(F.xxhash64("vec_id"), F.col(mine)).cast("int"), F.explode(F.sequence(F.lit(0), F.col(others) - 1))
        return rows.join(split, cell).select(*cell, "vec_id", "unit", F.lit(seeks).alias("seeks"), part.alias(mine), all_.alias(others))

    def compare(group: pa.Table) -> pa.Table:
        ids, seeks = group.column("vec_id").to_numpy(), group.column("seeks").to_numpy()
        units = np.frombuffer(b"".join(group.column("unit").to_pylist())).reshape(len(ids), -1)
        n, node, reached = _joined(units[seeks] @ units[~seeks].T, ids[seeks], ids[~seeks], least_cosine)
        found = n > 0
        return pa.table({"vec_id": pa.array([*ids[seeks][found], *node], pa.int64()), "n": pa.array([*n[found], *[0] * len(node)], pa.int64()),
                         "reached": pa.array([*ids[seeks][found], *reached], pa.int64())})

    both = dealt(members, "m_parts", "s_parts", False).unionByName(dealt(seekers, "s_parts", "m_parts", True))
    found = staged(both.groupBy(*cell, "m_parts", "s_parts").applyInArrow(compare, "vec_id long, n long, reached long"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = components(found.select("vec_id", "reached")).select(F.col("node").alias("vec_id"), "component")
    return (none.join(links, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal vectors among all embeddings."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
