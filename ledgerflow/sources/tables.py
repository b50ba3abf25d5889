"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_pages")


def feed_cursors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_cursors")


def payins(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payins")


def payouts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payouts")


def merchants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "merchants")


def fact_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fact_history")
