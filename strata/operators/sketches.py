"""Mergeable distinct-count summaries: daily HyperLogLog sketches, merged per week.

Daily sketches are small fixed-size binaries, so weekly (or any period's)
distinct users and visitors come from unioning seven sketches instead of
rereading a week of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import measures as m
from strata.functions.measures import SKETCH_LG_K


def daily_distinct_sketches(silver: DataFrame) -> DataFrame:
    """Per UTC day: HLL sketches of user ids and client addresses."""
    return silver.groupBy(m.day().alias("day")).agg(
        F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("users_sketch"),
        F.hll_sketch_agg("ip_address", SKETCH_LG_K).alias("visitors_sketch"),
    )


def weekly_distinct_from_sketches(daily: DataFrame) -> DataFrame:
    """Weekly distinct users and visitors (weeks start on Monday) from daily sketches only."""
    return daily.groupBy(F.trunc("day", "week").alias("week_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias("weekly_active_users"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors_sketch")).alias("weekly_unique_visitors"),
    )
