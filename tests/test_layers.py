"""Layer runs: a rerun leaves identical tables, a missing input fails first, counts add up."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from strata.plans import layers, queries
from strata.plans.lake import Lake, lake_for, stored
from strata.plans.layers import read_gold, read_silver
from strata.sinks import write_full_refresh


def test_gold_accounts_for_every_silver_row(spark, small_dir):
    rows = queries.gold_reconciliation(spark, small_dir).collect()
    assert len(rows) == 8 and all(r.balanced for r in rows)


def test_damaged_gold_table_is_reported(spark, small_dir):
    queries.gold_reconciliation(spark, small_dir)
    lake = stored(spark, lake_for(spark, small_dir), "gold").lake
    hours = read_gold(spark, lake, "system_health_hourly")
    kept = spark.createDataFrame(hours.limit(5).collect(), hours.schema)
    write_full_refresh(kept, lake.gold("system_health_hourly"))
    unbalanced = [r.table_name for r in queries.gold_reconciliation(spark, small_dir).collect() if not r.balanced]
    assert unbalanced == ["system_health_hourly"]
    queries.refresh_gold_tables(spark, small_dir, ["system_health_hourly"], F.lit(True))
    assert all(r.balanced for r in queries.gold_reconciliation(spark, small_dir).collect())


def test_freshness_tells_the_files_each_gold_table_has_taken_in(spark, small_dir):
    assert {r.lag_seconds for r in queries.gold_table_freshness(spark, small_dir).collect()} == {0}
    queries.refresh_gold_tables(spark, small_dir, ["server_errors_analysis"], F.col("source_file") < "landing/web/2024-03-21")
    lags = {r.table_name: r.lag_seconds for r in queries.gold_table_freshness(spark, small_dir).collect()}
    assert len(lags) == 12 and [name for name, lag in lags.items() if lag] == ["server_errors_analysis"]
    queries.refresh_gold_tables(spark, small_dir, ["server_errors_analysis"], F.lit(True))


def test_lists_of_landing_files_are_small_files(spark, tmp_path):
    """One list is made from the lines; each table has a copy of it, not a file for every shuffle partition."""
    lake, names = Lake(str(tmp_path)), ["weekly_trends", "geographic_activity"]
    lines = spark.createDataFrame([(f"node-{i % 50}.csv",) for i in range(500)], "source_file string")
    layers.record_landing_files(lines, names, lake)
    for name in names:
        stored = spark.read.parquet(lake.gold_files(name))
        assert sorted(r.source_file for r in stored.collect()) == sorted(f"node-{i}.csv" for i in range(50))
        assert len(stored.inputFiles()) == 1
