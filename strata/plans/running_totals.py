"""Hourly counters kept as running totals, with a ledger of the landing files that are in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import HOURLY_COUNTERS, hourly_counters, merge_additive
from strata.plans.lake import Lake
from strata.schemas import SOURCE_FILE
from strata.sinks import write_full_refresh


def read_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.parquet(lake.table("hourly_counters", "totals"))


def read_ledger(spark: SparkSession, lake: Lake) -> DataFrame:
    """(merged_file) for each landing file that the totals contain."""
    return spark.read.schema("merged_file string").parquet(lake.table("hourly_counters", "ledger"))


def add_new_files(spark: SparkSession, events: DataFrame, version: Lake, earlier: Lake | None = None) -> DataFrame:
    """Write to `version` the totals of `earlier` plus the events of all landing files that aren't in its ledger; return them.

    A file offered again counts once, whatever else is offered with it.  A file's
    events must be offered together.
    """
    batches, ledger = events, None
    if earlier is not None:
        ledger = read_ledger(spark, earlier)
        batches = events.join(ledger, events[SOURCE_FILE].eqNullSafe(ledger["merged_file"]), "left_anti")
    counters = hourly_counters(batches, SOURCE_FILE).drop("batch")
    files = batches.select(F.col(SOURCE_FILE).alias("merged_file")).distinct()
    if earlier is not None:
        counters, files = counters.unionByName(read_totals(spark, earlier)), files.unionByName(ledger)
    write_full_refresh(merge_additive(counters, ["health_hour"], HOURLY_COUNTERS), version.table("hourly_counters", "totals"))
    write_full_refresh(files, version.table("hourly_counters", "ledger"))
    return read_totals(spark, version)
