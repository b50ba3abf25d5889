"""Toxicity scores from a factorization machine over hashed terms.

The model gives every term a weight and a short vector. Two terms of a document
add the product of their vectors to its score, so a pair such as an insult and
the name of a group can weigh more than the two by themselves.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.wordhash import in_portions
from ledgerflow.sources.tables import read_table

BUCKETS = 1 << 18
TRAINING_DOCUMENTS = 8000
THRESHOLD = 0.3
_WORD = re.compile(r"[^\W\d_]+")


def hashed_terms(text: str | None) -> np.ndarray:
    """Buckets of a text's distinct terms: its words, and their first four and six letters.

    The beginnings stand for forms of a word that no labelled text has.
    """
    words = set(_WORD.findall((text or "").lower()))
    terms = words | {w[:4] + "-" for w in words if len(w) > 4} | {w[:6] + "-" for w in words if len(w) > 6}
    return np.unique(np.fromiter(map(zlib.crc32, map(str.encode, terms)), np.int64, len(terms)) % BUCKETS)


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, documents: list[np.ndarray]) -> np.ndarray:
        """The score of each document, given as its term buckets, before the logistic function."""
        out = np.full(len(documents), self.bias)
        filled = [i for i, d in enumerate(documents) if len(d)]
        if filled:
            terms = np.concatenate([documents[i] for i in filled])
            starts = np.cumsum([0, *(len(documents[i]) for i in filled[:-1])])
            linear, pairs, _ = self._parts(terms, starts)
            out[filled] += linear + pairs
        return out

    def text_logits(self, texts: Iterable[str | None]) -> np.ndarray:
        """The same for texts, a portion at a time: the vectors of all their terms would take far more room than they do."""
        return np.concatenate([np.empty(0), *(self.logits([hashed_terms(t) for t in some]) for some in in_portions(texts))])

    def _parts(self, terms: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        v = self.vectors[terms]
        total = np.add.reduceat(v, starts)
        pairs = 0.5 * (total ** 2 - np.add.reduceat(v ** 2, starts)).sum(1)
        return np.add.reduceat(self.weights[terms], starts), pairs, total


def train(documents: list[np.ndarray], labels: Iterable[int], factors: int = 4, epochs: int = 12, rate: float = 0.05,
          decay: float = 1e-4, least_documents: int = 5, least_surprise: float = 5.0) -> FactorizationMachine:
    """Fit by stochastic gradient steps of adaptive size.

    Terms of fewer documents, or whose toxic share differs from the whole by
    fewer standard errors, count nothing.
    """
    rng, y = np.random.default_rng(0), np.array(list(labels), float)
    model = FactorizationMachine(0.0, np.zeros(BUCKETS), np.zeros((BUCKETS, factors)))
    if not len(y):
        return model
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model.bias = float(np.log(share / (1 - share)))
    # Terms about as frequent in either class say nothing, and most terms are such.
    each = np.bincount(np.concatenate(documents), minlength=BUCKETS)
    toxic = np.bincount(np.concatenate(documents), np.repeat(y, [len(d) for d in documents]), BUCKETS)
    surprise = np.abs(toxic - share * each) / np.sqrt(share * (1 - share) * np.maximum(each, 1))
    common = (each >= least_documents) & (surprise >= least_surprise)
    documents = [d[common[d]] for d in documents]
    model.vectors[common] = rng.normal(0, 0.01, (common.sum(), factors))
    grown_w, grown_v = np.full(BUCKETS, 1e-2), np.full((BUCKETS, factors), 1e-2)
    usable = np.flatnonzero([len(d) > 0 for d in documents])
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(usable), max(1, len(usable) // 64)):
            if not len(batch):
                continue
            terms = np.concatenate([documents[i] for i in batch])
            sizes = np.array([len(documents[i]) for i in batch])
            linear, pairs, total = model._parts(terms, np.cumsum(sizes) - sizes)
            error = 1 / (1 + np.exp(-np.clip(model.bias + linear + pairs, -30, 30))) - y[batch]
            each = np.repeat(error, sizes)
            seen, place = np.unique(terms, return_inverse=True)
            step_w = np.bincount(place, each) + decay * model.weights[seen]
            pull = each[:, None] * (np.repeat(total, sizes, axis=0) - model.vectors[terms])
            step_v = np.stack([np.bincount(place, pull[:, f]) for f in range(factors)], 1) + decay * model.vectors[seen]
            grown_w[seen] += step_w ** 2
            grown_v[seen] += step_v ** 2
            model.weights[seen] -= rate * step_w / np.sqrt(grown_w[seen])
            model.vectors[seen] -= rate * step_v / np.sqrt(grown_v[seen])
    return model


def fit_on(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """Train on at most ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are left out.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashed_terms(t.as_py()).astype("<i4").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.binary())],
                                             ["doc_id", "toxic", "terms"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int"))), "doc_id")
            .mapInArrow(terms, f"doc_id {kind}, toxic int, terms binary").collect())
    rows.sort(key=lambda r: (r.doc_id, r.terms, r.toxic))
    return train([np.frombuffer(r.terms, "<i4").astype(np.int64) for r in rows], [r.toxic for r in rows])


def score_documents(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """All columns of ``docs``, and ``toxicity`` from 0 to 1 in place of any column of that name.

    Only the text is read. A null or empty one gets the share of toxic
    documents that the model was trained on.
    """
    others = [c for c in docs.columns if c.lower() != "toxicity"]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = sent.value.text_logits(t.as_py() for t in batch.column("text"))
            scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*others, "toxicity"])

    own = docs.select(*others)
    return own.mapInArrow(run, own.withColumn("toxicity", F.lit(0.0)).schema)


def without_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.log(threshold / (1 - threshold))
        for batch in batches:
            logits = sent.value.text_logits(t.as_py() for t in batch.column("text"))
            yield batch.filter(pa.array(logits < least))

    return docs.mapInArrow(run, docs.schema)


def in_held_out_fold() -> Column:
    """Whether a document belongs to the quarter whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on(docs, read_table(spark, folder, "labels").where(~in_held_out_fold()))
    return score_documents(docs, model).select(
        "doc_id", in_held_out_fold().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
