"""Merging per-batch results without rereading events.

* `merge_additive`: counters per key, summed across batches.
* `merge_latest`: an upsert - the newest version of each key wins.
* endpoint partial states: counts, sums, maxima and a latency histogram per
  (endpoint, hour, batch); combining them reproduces `endpoint_performance`
  exactly, percentiles included, whatever the batching.

All merges are aggregations with map-side partial combination, so a key
that appears in many batches never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import measures as m
from strata.functions.parsing import iso_time

S = F.col

# Additive hourly counters of system health.
HOURLY_COUNTERS = ["total_requests", "http_200_ok", "http_4xx", "http_5xx", "suspicious_events",
                   "high_risk_events", "total_bytes_sent"]


def hourly_counters(events: DataFrame, batch_column: str) -> DataFrame:
    """Per batch and hour, the additive system-health counters."""
    return events.groupBy(S(batch_column).alias("batch"), m.hour().alias("health_hour")).agg(
        m.rows().alias("total_requests"),
        m.count_if(S("status_code") == 200).alias("http_200_ok"),
        m.count_if(m.status_between(400, 499)).alias("http_4xx"),
        m.count_if(S("status_code") >= 500).alias("http_5xx"),
        m.count_if(m.suspicious()).alias("suspicious_events"),
        m.count_if(m.high_risk()).alias("high_risk_events"),
        F.sum("bytes_sent").cast("long").alias("total_bytes_sent"),
    )


def merge_additive(batches: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Sum additive columns per key across any number of batches (any order, any split)."""
    return batches.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in columns])


def merge_latest(versions: DataFrame, key: str, order: list, columns: list[str]) -> DataFrame:
    """Keep, per non-null key, the row that is least in `order` (a list of sort columns).

    `min_by` over a struct of the ordering columns is a plain aggregation with
    partial combination: a key with many versions never needs a global sort.
    """
    ranked = versions.where(S(key).isNotNull()).groupBy(key).agg(
        F.min_by(F.struct(*[S(c) for c in columns]), F.struct(*order)).alias("_row"))
    return ranked.select(*[S("_row")[c].alias(c) for c in columns])


REPUTATION_COLUMNS = ["ip", "_id", "source", "risk_level", "threat_type", "last_seen"]


def latest_reputation(reputation: DataFrame) -> DataFrame:
    """Per address, the document with the latest `last_seen`, fractions of a second included;
    unparseable times are oldest, and ties go to the smallest document id."""
    seen = F.unix_seconds(iso_time(S("last_seen")))
    fraction = F.regexp_extract("last_seen", r"\.([0-9]{1,18})", 1)
    # Newest first: negate the time; missing times sort after every valid one.
    order = [F.coalesce(-seen, F.lit(2 ** 62).cast("long")).alias("recency"),
             F.coalesce(-F.rpad(fraction, 18, "0").cast("long"), F.lit(0)).alias("fraction"), S("_id")]
    return merge_latest(reputation, "ip", order, REPUTATION_COLUMNS)


ENDPOINT_KEYS = ["url_path", "http_method", "performance_hour"]


def endpoint_partials(events: DataFrame, batch_column: str) -> DataFrame:
    """Per (endpoint, hour, batch): mergeable counters and a latency histogram.

    The histogram maps each latency value to its number of rows; its size is
    bounded by the distinct latencies of the group, not by its row count.
    """
    keyed = events.withColumn("performance_hour", m.hour()).withColumn("batch", S(batch_column))
    keys = ENDPOINT_KEYS + ["batch"]
    counters = keyed.groupBy(*keys).agg(
        m.rows().alias("total_requests"),
        m.count_if(m.status_between(200, 299)).alias("success_count"),
        m.count_if(m.status_between(400, 499)).alias("client_errors"),
        m.count_if(S("status_code") >= 500).alias("server_errors"),
        m.count_if(S("status_code") < 500).alias("available_count"),
        F.sum("response_time_ms").cast("long").alias("latency_sum"),
        F.max("response_time_ms").alias("max_latency_ms"),
        F.sum("bytes_sent").cast("long").alias("total_bytes_sent"),
    )
    histogram = keyed.groupBy(*keys, "response_time_ms").agg(m.rows().alias("n")).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("response_time_ms", "n"))).alias("latency_histogram"))
    return counters.join(histogram, keys, "inner")


def merge_endpoint_partials(partials: DataFrame) -> DataFrame:
    """Combine endpoint partial states into the endpoint_performance table.

    Means are total sums over total counts (never averages of averages);
    percentiles come from the merged histogram, weighting each latency by its
    frequency, which equals the percentile over the raw rows.
    """
    totals = partials.groupBy(*ENDPOINT_KEYS).agg(
        F.sum("total_requests").cast("long").alias("total_requests"),
        F.sum("success_count").cast("long").alias("success_count"),
        F.sum("client_errors").cast("long").alias("client_errors"),
        F.sum("server_errors").cast("long").alias("server_errors"),
        F.sum("available_count").cast("long").alias("available_count"),
        F.sum("latency_sum").cast("long").alias("latency_sum"),
        F.max("max_latency_ms").alias("max_latency_ms"),
        F.sum("total_bytes_sent").cast("long").alias("total_bytes_sent"),
    )
    cells = partials.select(*ENDPOINT_KEYS, F.explode("latency_histogram").alias("latency", "n"))
    quantiles = cells.groupBy(*ENDPOINT_KEYS, "latency").agg(F.sum("n").alias("n")).groupBy(
        *ENDPOINT_KEYS).agg(F.percentile(S("latency"), [0.5, 0.95, 0.99], S("n")).alias("_p"))
    merged = totals.join(quantiles, ENDPOINT_KEYS, "inner")
    requests = S("total_requests").cast("double")
    return merged.select(
        *ENDPOINT_KEYS, "total_requests", "success_count", "client_errors", "server_errors",
        (S("available_count").cast("double") * 100.0 / requests).alias("availability_pct"),
        S("_p")[0].alias("p50_latency_ms"), S("_p")[1].alias("p95_latency_ms"),
        S("_p")[2].alias("p99_latency_ms"),
        (S("latency_sum").cast("double") / requests).alias("avg_latency_ms"),
        "max_latency_ms", "total_bytes_sent",
        (S("total_bytes_sent").cast("double") / requests).alias("avg_bytes_per_request"),
    )
