"""Data-quality jobs: profiles of raw text, unmatched join keys, duplicate
documents, replayed log lines and the reconciliation of gold against silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import event_time, int32
from strata.operators.cleaning import filter_identified_events
from strata.schemas import LOG_COLUMNS, SOURCE_FILE, USER_FIELDS


def _invalid_rule(column: str):
    value = F.col(column)
    if column == "event_ts":
        return event_time(value).isNull()
    if column == "is_suspicious":
        parsed = int32(value)
        return parsed.isNull() | ~parsed.isin(0, 1)
    if column in ("status_code", "bytes_sent", "response_time_ms"):
        return int32(value).isNull()
    return None


def raw_logs_validation_report(logs: DataFrame) -> DataFrame:
    """Per log column: rows, nulls, empty strings and non-empty values that fail the column's rule.

    One pass computes every counter, then the single wide row is unpivoted.
    """
    measures = [F.count(F.lit(1)).alias("total_rows")]
    for c in LOG_COLUMNS:
        value = F.col(c)
        measures.append(F.count_if(value.isNull()).alias(f"{c}__null"))
        measures.append(F.count_if(value == "").alias(f"{c}__empty"))
        rule = _invalid_rule(c)
        invalid = F.count_if(value.isNotNull() & (value != "") & rule) if rule is not None \
            else F.lit(0).cast("long")
        measures.append(invalid.alias(f"{c}__invalid"))
    wide = logs.agg(*measures)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_rows"),
                 F.col(f"{c}__empty").alias("empty_rows"), F.col(f"{c}__invalid").alias("invalid_rows"))
        for c in LOG_COLUMNS])
    return wide.select("total_rows", F.inline(entries)).select(
        "column_name", "total_rows", "null_rows", "empty_rows", "invalid_rows")


def unmatched_join_keys(logs: DataFrame, users: DataFrame, reputation: DataFrame) -> DataFrame:
    """Account ids and addresses of identified log rows that no document matches, with row counts.

    Log rows are first counted per key (partial aggregation collapses hot
    keys before the shuffle); only the distinct keys meet the documents in an
    anti join.
    """
    identified = filter_identified_events(logs)
    user_keys = identified.groupBy(F.col("user_id").alias("key_value")).agg(
        F.count(F.lit(1)).alias("events"))
    ip_keys = identified.groupBy(F.coalesce(F.col("ip_address"), F.lit("")).alias("key_value")).agg(
        F.count(F.lit(1)).alias("events"))
    known_users = users.select(F.col("_id").alias("key_value")).where(F.col("key_value").isNotNull())
    known_ips = reputation.select(F.col("ip").alias("key_value")).where(F.col("key_value").isNotNull())
    lost_users = user_keys.join(known_users, "key_value", "left_anti").select(
        F.lit("user").alias("key_kind"), "key_value", "events")
    lost_ips = ip_keys.join(known_ips, "key_value", "left_anti").select(
        F.lit("ip").alias("key_kind"), "key_value", "events")
    return lost_users.unionByName(lost_ips)


def user_document_conflicts(users: DataFrame) -> DataFrame:
    """User ids exported more than once: copies, distinct versions, and whether they disagree."""
    versions = users.groupBy(*USER_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("_id").agg(F.sum("_n").alias("copies"),
                                         F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("copies") > 1).select(
        "_id", "copies", "versions", (F.col("versions") > 1).alias("conflicting"))


def dedup_replayed_events(logs: DataFrame) -> DataFrame:
    """One row per distinct log line (11 columns, null equal to null), its copies and first file.

    The smallest text takes a sorting aggregation; with a hash as the first
    key, it rarely compares further columns.
    """
    return logs.groupBy(F.xxhash64(*LOG_COLUMNS).alias("_line"), *LOG_COLUMNS).agg(
        F.min(SOURCE_FILE).alias("first_source_file"),
        F.count(F.lit(1)).alias("copies"),
    ).drop("_line")


# Gold tables whose event counter must add up to the silver row count.
RECONCILED_COUNTERS = {
    "security_daily_summary": "total_events",
    "endpoint_performance": "total_requests",
    "system_health_hourly": "total_requests",
    "user_segment_analytics": "total_requests",
    "executive_daily_kpis": "total_requests",
    "weekly_trends": "total_requests",
    "user_journey_metrics": "page_views",
    "user_value_estimation": "activity_score",
}


def gold_reconciliation(silver: DataFrame, gold_tables: dict[str, DataFrame]) -> DataFrame:
    """Per gold table: its summed event counter against the silver row count."""
    silver_rows = silver.count()
    frames = []
    for name, counter in RECONCILED_COUNTERS.items():
        frames.append(gold_tables[name].agg(
            F.coalesce(F.sum(counter), F.lit(0)).cast("long").alias("gold_events")
        ).select(F.lit(name).alias("table_name"), "gold_events"))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result.select(
        "table_name", "gold_events", F.lit(silver_rows).cast("long").alias("silver_rows"),
        (F.col("gold_events") == F.lit(silver_rows)).alias("balanced"))


def gold_table_freshness(logs: DataFrame, taken_in: DataFrame) -> DataFrame:
    """Per gold table, the newest event it has taken in against the newest one landed.

    taken_in (table_name, source_file) has the landing files that each table
    reflects.  All lines of those files count, also those that a table leaves
    out, so a quiet table isn't stale.  Lines without a valid time don't count.
    """
    newest = logs.groupBy(SOURCE_FILE).agg(F.max(F.unix_timestamp(event_time(F.col("event_ts")))).alias("newest"))
    landed = F.lit(newest.agg(F.max("newest")).first()[0]).cast("long")
    files = taken_in.select("table_name", F.col(SOURCE_FILE).alias("_file")).distinct()
    seen = files.join(newest, F.col("_file").eqNullSafe(F.col(SOURCE_FILE)), "left").groupBy("table_name").agg(F.max("newest").alias("newest"))
    return seen.select("table_name", F.timestamp_seconds("newest").alias("newest_event_ts"),
                       F.timestamp_seconds(landed).alias("newest_landed_ts"), (landed - F.col("newest")).alias("lag_seconds"))


#: A country code with white space (in the Unicode sense) around it.
_OUTER_SPACE = r"(?U)\A\s+|\s+\z"


def normalized_countries(users: DataFrame) -> DataFrame:
    """(_id, country, normalized_country, unknown) of the user documents whose country code isn't clean.

    A code is known if it is two letters without outer white space, other than
    XX; its normal form has upper-case letters, and that of others is XX.
    """
    code = F.upper(F.regexp_replace("country", _OUTER_SPACE, ""))
    known = F.coalesce(F.regexp_replace("country", _OUTER_SPACE, "").rlike(r"\A[A-Za-z]{2}\z") & (code != "XX"), F.lit(False))
    marked = users.select("_id", "country", F.when(known, code).otherwise("XX").alias("normalized_country"), (~known).alias("unknown"))
    return marked.filter("unknown or country <> normalized_country")


def user_country_normalization_report(affected: DataFrame) -> DataFrame:
    """Documents per country value that needs cleaning, and what is wrong with it; takes `normalized_countries`."""
    matches = lambda pattern: F.coalesce(F.col("country").rlike(pattern), F.lit(False))
    return affected.groupBy("country", "normalized_country", "unknown").agg(F.count("*").alias("documents")).select(
        "country", "normalized_country", matches("[a-z]").alias("lower_case"), matches(_OUTER_SPACE).alias("padded"), "unknown", "documents")
