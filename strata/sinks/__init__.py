"""Writing layer tables as Parquet folders: full refresh and append.

Full refreshes are static overwrites, so no row of an earlier write survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import EVENT_DATE, OUTCOME, REJECTED, SILVER_SCHEMA, STORED_LINES_SCHEMA


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_full_refresh(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table's whole contents with `df`."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append rows by column name, creating the table when absent.

    Existing files are never rewritten; columns of `df` are bound to the
    table's columns by name, whatever their order.
    """
    if table_exists(spark, path):
        existing = spark.read.parquet(path).columns
        missing = set(existing) ^ set(df.columns)
        if missing:
            raise ValueError(f"column sets differ from the table at {path}: {sorted(missing)}")
        df = df.select(*existing)
    df.write.mode("append").parquet(path)


def _dated(df: DataFrame) -> DataFrame:
    """Spread over tasks by event date, and sorted by time in each.

    Rebalancing by the date lets adaptive execution split a heavy date over
    several tasks (and files) while merging light ones; sorting by time inside
    each file makes Parquet min/max statistics skip time ranges.
    """
    return df.hint("rebalance", EVENT_DATE).sortWithinPartitions(EVENT_DATE, "event_ts")


def write_by_event_date(df: DataFrame, path: str) -> None:
    """Full refresh of an event table, partitioned by UTC event date."""
    write_full_refresh(_dated(df.withColumn(EVENT_DATE, F.to_date("event_ts"))), path, [EVENT_DATE])


def read_event_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an event table written by `write_by_event_date`, in its column order; it may be empty."""
    stored = T.StructType([*SILVER_SCHEMA.fields, T.StructField(EVENT_DATE, T.DateType())])
    return spark.read.schema(stored).parquet(path).select(*columns)


def routed(lines: DataFrame) -> DataFrame:
    """Add the partition columns that keep events, by date, and rejected lines apart."""
    is_event = F.col(REJECTED).isNull()
    return lines.withColumns({OUTCOME: F.when(is_event, "event").otherwise("reject"), EVENT_DATE: F.when(is_event, F.to_date("event_ts"))})


def write_lines(lines: DataFrame, path: str) -> None:
    """Full refresh of stored silver: events and rejected lines in one pass."""
    write_full_refresh(_dated(routed(lines)), path, [OUTCOME, EVENT_DATE])


def read_events(spark: SparkSession, path: str, columns: list[str], days: Column | None = None) -> DataFrame:
    """The events of stored silver; `days` is a condition on the event date, and files of other dates aren't read."""
    events = spark.read.schema(STORED_LINES_SCHEMA).parquet(path).where(F.col(OUTCOME) == "event")
    return (events if days is None else events.where(days)).select(*columns)


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines of stored silver as they came, each with the reason."""
    return spark.read.schema(STORED_LINES_SCHEMA).parquet(path).where(F.col(OUTCOME) == "reject").select(f"{REJECTED}.*")
