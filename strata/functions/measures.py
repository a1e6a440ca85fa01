"""Measures shared by the gold tables, each defined once.

Periods are UTC: the session time zone is pinned by every entry point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# IP risk levels that make an address "high risk".
HIGH_RISK_LEVELS = ("high", "critical")
# IP risk levels that make an address a threat (together with the suspicious flag).
THREAT_RISK_LEVELS = ("high", "critical", "medium")


def day() -> Column:
    return F.to_date("event_ts")


def hour() -> Column:
    return F.date_trunc("hour", "event_ts")


def week_start() -> Column:
    """The Monday on or before the event's UTC day."""
    return F.trunc(F.to_date("event_ts"), "week")


def suspicious() -> Column:
    return F.col("is_suspicious") == 1


def high_risk() -> Column:
    return F.col("ip_risk_level").isin(*HIGH_RISK_LEVELS)


def threat() -> Column:
    return F.col("ip_risk_level").isin(*THREAT_RISK_LEVELS) | suspicious()


def status_between(low: int, high: int) -> Column:
    return (F.col("status_code") >= low) & (F.col("status_code") <= high)


def rows() -> Column:
    return F.count(F.lit(1))


def count_if(predicate: Column) -> Column:
    return F.count_if(predicate)


def ratio(part: str, whole: str, factor: float = 1.0) -> Column:
    """factor x part / whole of two totals, in double precision."""
    return F.col(part).cast("double") * factor / F.col(whole).cast("double")


# log2 of the HLL sketch's bucket count for approximate distinct counts:
# 2^14 buckets give about 0.8% relative error, so 5% is six standard errors away.
SKETCH_LG_K = 14
# Approximate percentiles round latencies to steps of this ratio, so half of it is the largest error.
LATENCY_STEP = 0.009


def distinct(column: str | Column, approx: bool = False) -> Column:
    """Distinct non-null values; `approx` uses a fixed-size HLL sketch instead of the
    exact two-level distinct aggregation, for very large groups."""
    col = F.col(column) if isinstance(column, str) else column
    if approx:
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))
    return F.count_distinct(col)


def distinct_if(column: str, predicate: Column, approx: bool = False) -> Column:
    return distinct(F.when(predicate, F.col(column)), approx)


def latency_percentiles(*quantiles: float, approx: bool = False) -> Column:
    """Interpolated percentiles of response_time_ms, as one array aggregate.

    Exact by default; `approx` rounds latencies to logarithmic steps first, which
    bounds a group's buffer (about 2,400 steps cover all integers) and keeps
    results within 0.5% in groups of every size.
    """
    if approx:
        latency = F.col("response_time_ms")
        step = F.exp(F.rint(F.log(F.abs(latency)) / LATENCY_STEP) * LATENCY_STEP)
        return F.percentile(F.when(latency == 0, 0.0).otherwise(F.signum(latency) * step), list(quantiles))
    return F.percentile(F.col("response_time_ms"), list(quantiles))


def latency_percentiles_by(df: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Exact interpolated percentiles of response_time_ms per group, one column per name.

    Rows are first counted per (group, latency) in a code-generated hash
    aggregation - which spreads a hot group over many tasks - and the
    percentile is then taken over that weighted histogram, whose size is
    bounded by the distinct latencies of a group.
    """
    names = list(quantiles)
    histogram = df.groupBy(*keys, "response_time_ms").agg(F.count(F.lit(1)).alias("_n"))
    summary = histogram.groupBy(*keys).agg(
        F.percentile(F.col("response_time_ms"), [quantiles[n] for n in names], F.col("_n")).alias("_p"))
    return summary.select(*keys, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minute boundaries crossed from start to end (09:00:59 -> 09:01:00 is 1)."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end))


def first_n(df: DataFrame, keys: list[str], order: list[str], n: int, alias: str) -> DataFrame:
    """Per group, the `order` columns of its first `n` rows in that order, duplicates kept.

    Ranking with `row_number() <= n` plans as a partial WindowGroupLimit before
    the shuffle, so a hot group ships at most n rows per map task and only
    n structs are ever collected per group.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ranked = df.select(*keys, *order, F.row_number().over(w).alias("_rank")).where(F.col("_rank") <= n)
    return ranked.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*order))).alias(alias))
