"""Left joins of a dimension onto the event fact, safe for skew and size.

A dimension is broadcast only after its size in bytes has been checked against
a bound; larger dimensions take a shuffle join.  In the shuffle join, the hot
keys of the fact (any key holding a noticeable share of rows, plus the null
key) are salted: their fact rows spread over `salt_buckets` partitions and
the matching dimension rows are replicated to each of them, so no single task
receives a hot key's rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (bytes, see `broadcast_bytes`) that is broadcast to every executor.
DEFAULT_MAX_BROADCAST_BYTES = 200 << 20
# Memory that a field of a broadcast row takes besides its text.
FIELD_BYTES = 16
# Fraction of fact rows sampled to find hot keys, and the share that makes a key hot.
DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_HOT_SHARE = 0.001
DEFAULT_SALT_BUCKETS = 64


@dataclass(frozen=True)
class JoinPlan:
    """How one dimension is joined: broadcast, or shuffle with salted hot keys."""

    broadcast: bool
    hot_keys: tuple = ()
    salt_buckets: int = DEFAULT_SALT_BUCKETS


def broadcast_bytes(dim: DataFrame) -> int:
    """Approximate memory of a dimension's rows once broadcast."""
    text = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in dim.columns]
    return dim.agg(F.coalesce(F.sum(sum(text, F.lit(FIELD_BYTES * len(text)))), F.lit(0))).first()[0]


def plan_dimension_join(fact: DataFrame, dim: DataFrame, fact_key: str, *,
                        max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
                        sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
                        hot_share: float = DEFAULT_HOT_SHARE,
                        salt_buckets: int = DEFAULT_SALT_BUCKETS) -> JoinPlan:
    """Decide the join strategy from the dimension's checked size and the fact's key skew.

    Hot keys are found on a sample of the fact.  At most 1 / hot_share keys
    can reach the share, so the list brought to the driver is bounded.
    """
    if broadcast_bytes(dim) <= max_broadcast_bytes:
        return JoinPlan(broadcast=True)
    sampled = fact.select(F.col(fact_key).alias("k")).sample(fraction=sample_fraction, seed=17)
    limit = int(1 / hot_share) + 1
    # One pass gives the number of all rows, in the first row, and the keys with most rows.
    total, *counts = (sampled.rollup("k").agg(F.count("*").alias("n"), F.grouping("k").alias("all"))
                      .where((F.col("all") == 1) | (F.col("k").isNotNull() & (F.col("n") > 1)))
                      .orderBy(F.desc("all"), F.desc("n")).limit(limit + 1).collect()) or [None]
    hot = tuple(r["k"] for r in counts if r["n"] >= total["n"] * hot_share)
    return JoinPlan(broadcast=False, hot_keys=hot, salt_buckets=salt_buckets)


def _row_salt(fact: DataFrame, buckets: int) -> Column:
    # A content hash, not rand(): a retried task must route every row the same way.
    return F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(buckets)).cast("int")


def left_join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                        plan: JoinPlan) -> DataFrame:
    """fact LEFT JOIN dim ON fact_key = dim_key (exact; null never matches).

    Every fact row appears once per matching dimension row, or once with
    null dimension columns when none matches.
    """
    if plan.broadcast:
        return fact.join(F.broadcast(dim), fact[fact_key] == dim[dim_key], "left")
    key = F.col(fact_key)
    is_hot = key.isNull()
    if plan.hot_keys:
        is_hot = is_hot | key.isin(list(plan.hot_keys))
    salted_fact = fact.withColumn(
        "_salt", F.when(is_hot, _row_salt(fact, plan.salt_buckets)).otherwise(F.lit(0)))
    dim_hot = F.col(dim_key).isin(list(plan.hot_keys)) if plan.hot_keys else F.lit(False)
    salted_dim = dim.withColumn(
        "_dim_salt",
        F.explode(F.when(dim_hot, F.sequence(F.lit(0), F.lit(plan.salt_buckets - 1)))
                  .otherwise(F.array(F.lit(0)))))
    joined = salted_fact.join(
        salted_dim,
        (salted_fact[fact_key] == salted_dim[dim_key]) & (salted_fact["_salt"] == salted_dim["_dim_salt"]),
        "left")
    return joined.drop("_salt", "_dim_salt")
