"""Reading the project's tables from a folder of Parquet files.

A data folder holds one ``<name>.parquet`` per table.  Reads are lazy, so
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = [
    "price_lines", "quote_pulls", "score_requests", "watch_requests",
    "model_params", "model_presets", "adjusted_closes",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def price_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_lines")


def quote_pulls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_pulls")


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_requests")


def watch_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watch_requests")


def model_params(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_params")


def model_presets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_presets")
