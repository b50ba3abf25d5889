"""Preparing a corpus for training: five steps from raw documents to packed sequences.

Each step takes (spark, docs, folder) and returns documents with the columns it
was given, except the last one, which returns where each document lies in the
training sequences. ``folder`` holds the tables that a step needs besides the
documents: ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import benchmarks, jaccard, lines, packing, toxicity
from ledgerflow.llm.staging import staged
from ledgerflow.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model accepts. It learns from the labels of those in the corpus."""
    model = toxicity.fit_on(docs, read_table(spark, folder, "labels").where(~toxicity.in_held_out_fold()))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one has; those with nothing else go."""
    return lines.deduplicate_lines(docs, drop_emptied=True)


def keep_one_of_similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group that shares most word runs."""
    copies = staged(jaccard.similar_documents(docs).where("component_id <> doc_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    leaks = benchmarks.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return docs.join(staged(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document lies in the training sequences."""
    return packing.digest(packing.pack(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("similar_documents", keep_one_of_similar_documents),
    ("benchmark_leaks", drop_leaked_benchmarks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All steps over the documents of a folder, each from the table the one before wrote."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = staged(step(spark, docs, folder), name)
    return docs
