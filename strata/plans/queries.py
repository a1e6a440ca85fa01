"""One function per query, each taking (spark, data_dir) and returning a DataFrame.

`data_dir` holds the raw tables `logs_web`, `users` and `ip_reputation`.
Queries that persist tables write them under the dataset's lake folder
(see `strata.session.lake_dir`).
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import  cleaning, gold, merge, quality, scoring, silver, sketches
from strata.operators.gold import GOLD_TABLES
from strata.plans import layers, running_totals
from strata.plans.files import partition_values
from strata.plans.inputs import input_fingerprint, load_inputs
from strata.plans.lake import Lake, lake_for, new_version, publish, stored
from strata.schemas import EVENT_DATE, LOG_COLUMNS, SILVER_COLUMNS, SOURCE_FILE
from strata.session import fresh_dir, use_utc
from strata.sources.tables import raw_logs, raw_users
from strata.sinks import append, read_event_table, write_by_event_date, write_full_refresh


# --- row-level steps of the silver transform ---------------------------------

def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_event_time(load_inputs(spark, data_dir).logs)


def cast_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_raw_columns(load_inputs(spark, data_dir).logs)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_defaults(load_inputs(spark, data_dir).logs)


def filter_identified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_identified_events(load_inputs(spark, data_dir).logs)


def join_users(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_inputs(spark, data_dir)
    return silver.join_users(raw.logs, raw.users)


def join_ip_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_inputs(spark, data_dir)
    return silver.join_ip_reputation(raw.logs, raw.reputation)


def filter_threat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.filter_threat_events(current_silver(spark, data_dir))


# --- persisted silver and its rejects ----------------------------------------

# Bumped whenever the stored layout changes, so older builds are rebuilt.
LAYOUT = "versions/4"


def _input_version(spark: SparkSession, data_dir: str) -> str:
    return f"{LAYOUT}:{input_fingerprint(spark, data_dir)}"


def _build_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Build a new version of silver and its rejects from the raw inputs and make it the current one."""
    lake, built_from = lake_for(spark, data_dir), _input_version(spark, data_dir)
    raw, version = load_inputs(spark, data_dir), new_version(lake)
    layers.write_silver(spark, raw.logs, raw.users, raw.reputation, version)
    publish(spark, lake, version, ["silver"], built_from)
    return version


def _silver_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Where silver is stored, built first when it is missing or older than the inputs."""
    current = stored(spark, lake_for(spark, data_dir), "silver")
    if current and current.built_from == _input_version(spark, data_dir):
        use_utc(spark)
        return current.lake
    return _build_silver(spark, data_dir)


def current_silver(spark: SparkSession, data_dir: str, days: Column | None = None) -> DataFrame:
    """The stored silver table, rebuilt first when it is missing or older than the inputs.

    Gold tables aggregate this table, as a warehouse's marts read its fact
    table: the parse and the joins are paid once per input version, and each
    aggregate reads only the columns it needs and the dates that `days`, a
    condition on event_date, admits.
    """
    return layers.read_silver(spark, _silver_lake(spark, data_dir), days)


def silver_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver (partitioned by event date) and its rejects; return silver as written."""
    return layers.read_silver(spark, _build_silver(spark, data_dir))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and its rejects; return the rejects as written."""
    return layers.read_rejects(spark, _build_silver(spark, data_dir))


def _written(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write `df` as a new version of the table `name`, make it the current one and return it as written."""
    lake = lake_for(spark, data_dir)
    version = new_version(lake)
    write_full_refresh(df, version.table(name))
    publish(spark, lake, version, [name], LAYOUT)
    return spark.read.schema(df.schema).parquet(version.table(name))


# --- gold tables over the enriched events ------------------------------------

def _gold(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return GOLD_TABLES[name](current_silver(spark, data_dir))
    run.__name__ = name
    run.__qualname__ = name
    run.__doc__ = GOLD_TABLES[name].__doc__
    return run


security_daily_summary = _gold("security_daily_summary")
top_malicious_ips = _gold("top_malicious_ips")
user_security_alerts = _gold("user_security_alerts")
endpoint_performance = _gold("endpoint_performance")
system_health_hourly = _gold("system_health_hourly")
server_errors_analysis = _gold("server_errors_analysis")
user_segment_analytics = _gold("user_segment_analytics")
geographic_activity = _gold("geographic_activity")
user_journey_metrics = _gold("user_journey_metrics")
user_value_estimation = _gold("user_value_estimation")


def _activity_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Where the daily activity is stored, built first when it is missing or older than the inputs."""
    use_utc(spark)
    lake, built_from = lake_for(spark, data_dir), _input_version(spark, data_dir)
    current = stored(spark, lake, "daily_activity")
    if current and current.built_from == built_from:
        return current.lake
    version = new_version(lake)
    layers.write_daily_activity(spark, current_silver(spark, data_dir), version)
    publish(spark, lake, version, ["daily_activity"], built_from)
    return version


def executive_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily headline KPIs, from the stored daily activity."""
    return gold.kpis_of_days(layers.read_daily_activity(spark, _activity_lake(spark, data_dir)))


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly KPIs for weeks starting on Monday, from the stored daily activity; no events are read."""
    return gold.trends_of_weeks(layers.read_daily_activity(spark, _activity_lake(spark, data_dir)))


# --- reports -----------------------------------------------------------------

# Reports read only the event dates that can count in them.


# --- behaviour of users and clients ------------------------------------------


# --- data quality ------------------------------------------------------------

def raw_logs_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_logs_validation_report(load_inputs(spark, data_dir).logs)


def unmatched_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load_inputs(spark, data_dir)
    return quality.unmatched_join_keys(raw.logs, raw.users, raw.reputation)


def user_document_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.user_document_conflicts(raw_users(spark, data_dir))


def user_country_normalization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country values to clean in the user export; also writes the documents that have them."""
    affected = quality.normalized_countries(raw_users(spark, data_dir))
    return quality.user_country_normalization_report(_written(spark, data_dir, "user_country_fixes", affected))


def dedup_replayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated log table and return it."""
    return _written(spark, data_dir, "deduplicated_logs", quality.dedup_replayed_events(load_inputs(spark, data_dir).logs))


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored gold tables against silver; they are built first when missing or older than the inputs."""
    events = current_silver(spark, data_dir)
    current = stored(spark, lake_for(spark, data_dir), "gold")
    fresh = current and current.built_from == _input_version(spark, data_dir)
    lake = current.lake if fresh else _build_gold(spark, data_dir)
    return quality.gold_reconciliation(events, {name: layers.read_gold(spark, lake, name) for name in quality.RECONCILED_COUNTERS})


def gold_table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stored gold table is behind the newest landed log line."""
    taken_in = layers.read_landing_files(spark, _gold_lake(spark, data_dir))
    return quality.gold_table_freshness(raw_logs(spark, data_dir), taken_in)


# --- layer runs and sinks ----------------------------------------------------

def _write_gold(spark: SparkSession, data_dir: str, events: DataFrame, version: Lake) -> dict[str, DataFrame]:
    written = layers.write_gold(spark, events, version)
    layers.record_landing_files(raw_logs(spark, data_dir), list(written), version)
    return written


def _build_gold(spark: SparkSession, data_dir: str) -> Lake:
    """Build a new version of all gold tables from silver and make it the current one."""
    lake, built_from = lake_for(spark, data_dir), _input_version(spark, data_dir)
    version = new_version(lake)
    _write_gold(spark, data_dir, current_silver(spark, data_dir), version)
    publish(spark, lake, version, layers.GOLD_LAYERS, built_from)
    return version


def _gold_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Where the gold tables are stored, whatever inputs they reflect; built first when there are none."""
    use_utc(spark)
    current = stored(spark, lake_for(spark, data_dir), "gold")
    return current.lake if current else _build_gold(spark, data_dir)


def refresh_gold_tables(spark: SparkSession, data_dir: str, names: list[str], files: Column) -> None:
    """Rebuild some gold tables from the landing files that meet a condition on source_file, in a version that keeps the others."""
    current, lake = _gold_lake(spark, data_dir), lake_for(spark, data_dir)
    version = new_version(lake)
    events = layers.read_silver_with_source(spark, _silver_lake(spark, data_dir))
    layers.write_gold(spark, events.where(files).select(*SILVER_COLUMNS), version, names)
    layers.record_landing_files(raw_logs(spark, data_dir).where(files), names, version)
    publish(spark, lake, version.keeping(current, [name for name in GOLD_TABLES if name not in names]), ["gold"], "chosen landing files")


def gold_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the twelve gold tables from stored silver (built first when absent) and count them."""
    lake = _build_gold(spark, data_dir)
    return layers.count_rows(spark, [("gold", name, layers.read_gold(spark, lake, name)) for name in GOLD_TABLES])


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log rows twice (the second time with reversed columns) to a new table."""
    logs = load_inputs(spark, data_dir).logs
    path = fresh_dir(spark, data_dir, "sink_append")
    append(spark, logs, path)
    append(spark, logs.select(*reversed(logs.columns)), path)
    return spark.read.parquet(path).select(*LOG_COLUMNS, SOURCE_FILE)


def sink_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver into a date-partitioned table twice, replacing; return the table."""
    events = current_silver(spark, data_dir)
    path = fresh_dir(spark, data_dir, "sink_full_refresh")
    write_by_event_date(events, path)
    write_by_event_date(events, path)
    return read_event_table(spark, path, SILVER_COLUMNS)


# --- approximate variants and sketches ----------------------------------------

def executive_daily_kpis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.executive_daily_kpis(current_silver(spark, data_dir), approx=True)


def endpoint_performance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.endpoint_performance(current_silver(spark, data_dir), approx=True)


def system_health_hourly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.system_health_hourly(current_silver(spark, data_dir), approx=True)


def geographic_activity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.geographic_activity(current_silver(spark, data_dir), approx=True)


def weekly_active_users_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist daily distinct-count sketches, then merge them into weekly figures."""
    daily = sketches.daily_distinct_sketches(current_silver(spark, data_dir))
    return sketches.weekly_distinct_from_sketches(_written(spark, data_dir, "daily_distinct_sketches", daily))


# --- merges of per-batch results ---------------------------------------------

def _events_by_landing_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with each event's landing file: one batch per file, full dimensions."""
    return layers.read_silver_with_source(spark, _silver_lake(spark, data_dir))


def merge_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counters of all landing files, as running totals: a later run counts only the files that are new.

    Totals start anew if the documents or any earlier log data changed.
    """
    def built_from(until: int) -> str:
        documents = input_fingerprint(spark, data_dir, ("users", "ip_reputation"))
        return f"{LAYOUT}:{until}:{documents}:{input_fingerprint(spark, data_dir, ('logs_web',), until)}"

    lake, now = lake_for(spark, data_dir), time.time_ns() // 1_000_000
    events, current = _events_by_landing_file(spark, data_dir), stored(spark, lake, "hourly_counters")
    valid = current and current.built_from == built_from(int(current.built_from.split(":")[1]))
    version = new_version(lake)
    totals = running_totals.add_new_files(spark, events, version, current.lake if valid else None)
    publish(spark, lake, version, ["hourly_counters"], built_from(now))
    return totals


def merge_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reputation feed reduced to the newest document per address."""
    merged = merge.latest_reputation(load_inputs(spark, data_dir).reputation)
    return _written(spark, data_dir, "ip_reputation_latest", merged).select(*merge.REPUTATION_COLUMNS)


def merge_partial_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist per-file endpoint partial states, then combine them without rereading events."""
    partials = merge.endpoint_partials(_events_by_landing_file(spark, data_dir), SOURCE_FILE)
    return merge.merge_endpoint_partials(_written(spark, data_dir, "endpoint_partials", partials))


# --- learned scoring -----------------------------------------------------------

def suspicious_event_scoring(spark: SparkSession, data_dir: str,
                             split_date: str = scoring.DEFAULT_SPLIT_DATE) -> DataFrame:
    """Train on events before `split_date`, write one suspicion score per event id, return it."""
    events = current_silver(spark, data_dir)
    model = scoring.train_suspicion_model(events, split_date)
    return _written(spark, data_dir, "suspicion_scores", scoring.score_by_event_id(model, events))


# --- backfill ----------------------------------------------------------------------
