"""Persisted layer runs: silver (with rejects) and the gold tables.

Each run fully replaces its tables, so running it twice leaves identical
tables.  Gold reads the persisted silver table, so the join is paid once for
all twelve aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.gold import GOLD_TABLES, daily_activity, kpis_of_days, trends_of_weeks
from strata.operators.silver import reputation_dimension, silver_lines
from strata.plans.lake import Lake
from strata.schemas import EVENT_DATE, SILVER_COLUMNS, SILVER_SCHEMA, SOURCE_FILE
from strata.sinks import read_events, read_rejected, write_full_refresh, write_lines

# Gold tables keyed by a UTC date column, and that column.
DATE_KEYED_GOLD = {
    "security_daily_summary": "event_date",
    "user_security_alerts": "alert_date",
    "user_segment_analytics": "analysis_date",
    "geographic_activity": "activity_date",
    "executive_daily_kpis": "kpi_date",
    "user_value_estimation": "value_date",
}

# Gold tables that are sums over the daily activity, which is stored next to them.
FROM_DAILY_ACTIVITY = {"executive_daily_kpis": kpis_of_days, "weekly_trends": trends_of_weeks}
#: What `write_gold` writes when it writes all tables, by the names under which a version is published.
GOLD_LAYERS = ["gold", "daily_activity"]


def write_silver(spark: SparkSession, logs: DataFrame, users: DataFrame,
                 reputation: DataFrame, lake: Lake) -> DataFrame:
    """Write silver partitioned by event date and its rejects next to it, from one parse; return silver.

    Each stored event keeps the landing file it came from (lineage for audits
    and per-file merges); readers of the event table select its 19 columns.
    The verdicts that events were joined to are kept, to find what a later
    snapshot changes.
    """
    carry = (SOURCE_FILE,) if SOURCE_FILE in logs.columns else ()
    write_lines(silver_lines(logs, users, reputation, carry=carry), lake.silver())
    write_full_refresh(reputation_dimension(reputation), lake.verdicts())
    return read_silver(spark, lake)


def read_silver(spark: SparkSession, lake: Lake, days: Column | None = None) -> DataFrame:
    """Silver events; `days`, a condition on event_date, prunes the files to read."""
    return read_events(spark, lake.silver(), SILVER_COLUMNS, days)


def read_dated_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver events with their event date, for conditions on it."""
    return read_events(spark, lake.silver(), [*SILVER_COLUMNS, EVENT_DATE])


def read_silver_with_source(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver events with the landing file each came from."""
    return read_events(spark, lake.silver(), SILVER_COLUMNS + [SOURCE_FILE])


def read_rejects(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_rejected(spark, lake.silver())


def gold_schema(spark: SparkSession, name: str) -> T.StructType:
    """Columns of a gold table (from its plan over an empty silver; nothing runs)."""
    return GOLD_TABLES[name](spark.createDataFrame([], SILVER_SCHEMA)).schema


def read_gold(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    schema = gold_schema(spark, name)
    return spark.read.schema(schema).parquet(lake.gold(name)).select(*schema.names)


def write_daily_activity(spark: SparkSession, silver: DataFrame, lake: Lake) -> DataFrame:
    """Write each day's counters and different users, addresses, countries and latencies, by day; return them as written."""
    write_full_refresh(daily_activity(silver).hint("rebalance", "kpi_date"), lake.table("daily_activity"), ["kpi_date"])
    return read_daily_activity(spark, lake)


def read_daily_activity(spark: SparkSession, lake: Lake) -> DataFrame:
    schema = daily_activity(spark.createDataFrame([], SILVER_SCHEMA)).schema
    return spark.read.schema(schema).parquet(lake.table("daily_activity"))


def write_gold(spark: SparkSession, silver: DataFrame, lake: Lake,
               names: list[str] | None = None) -> dict[str, DataFrame]:
    """Write each gold table in full from silver; any failure raises before counts are taken.

    Date-keyed tables are partitioned by their date, so reports and backfills read
    single dates.
    """
    out, names = {}, names or list(GOLD_TABLES)
    activity = write_daily_activity(spark, silver, lake) if set(names) & set(FROM_DAILY_ACTIVITY) else None
    for name in names:
        table = FROM_DAILY_ACTIVITY[name](activity) if name in FROM_DAILY_ACTIVITY else GOLD_TABLES[name](silver)
        key = DATE_KEYED_GOLD.get(name)
        write_full_refresh(table, lake.gold(name), [key] if key else None)
        out[name] = read_gold(spark, lake, name)
    return out


def write_events_and_gold(spark: SparkSession, logs: DataFrame, users: DataFrame, reputation: DataFrame,
                          lake: Lake) -> dict[str, DataFrame]:
    """Write silver, its rejects and all gold tables, with the landing files they cover; return the gold tables."""
    gold = write_gold(spark, write_silver(spark, logs, users, reputation, lake), lake)
    record_landing_files(logs, list(gold), lake)
    return gold


def record_landing_files(files: DataFrame, names: list[str], lake: Lake) -> None:
    """Note which landing files (source_file) the given gold tables have taken in."""
    for i, name in enumerate(names):
        # The lines are read for the first table only; its list is copied for the others.
        once = files.select(SOURCE_FILE).distinct() if i == 0 else _landing_files(files.sparkSession, lake, names[0])
        write_full_refresh(once, lake.gold_files(name))


def _landing_files(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    return spark.read.schema(f"{SOURCE_FILE} string").parquet(lake.gold_files(name))


def copy_landing_files(spark: SparkSession, earlier: Lake, lake: Lake, names: list[str]) -> None:
    """Note that the given gold tables have taken in the same landing files as in an earlier version."""
    for name in names:
        write_full_refresh(_landing_files(spark, earlier, name), lake.gold_files(name))


def read_landing_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """(source_file, table_name): the landing files that each gold table has taken in."""
    return reduce(DataFrame.union, [_landing_files(spark, lake, name).withColumn("table_name", F.lit(name)) for name in GOLD_TABLES])


def count_rows(spark: SparkSession, tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """(layer, table_name, row_count) for each table, as one distributed union of counts."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.col("row_count"))
        for layer, name, df in tables]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
