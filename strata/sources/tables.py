"""Raw input tables stored as Parquet (one table per folder entry).

`logs_web` carries the eleven log columns as text plus `source_file`;
`users` and `ip_reputation` carry the exported documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; a missing input raises instead of yielding an empty frame."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logs_web")


def raw_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def raw_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_reputation")
