"""A uniform shuffle of rows into shards of exactly equal size.

Rows are dealt to partitions by a hash.  How many rows go from each partition to
each shard is drawn first, as a matrix: its rows come from the multivariate
hypergeometric distribution, which is how a uniform shuffle of all rows would
spread them, and its columns add up to the shard sizes.  Each partition then
permutes its own rows and deals them out by its counts, and after the exchange
every shard permutes what it got.  No task orders more than a part of a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged


#: Numbers below this are drawn by numpy's own hypergeometric sampler.
_MOST = 1_000_000_000
_TRIES = 1 << 16


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, rows: int) -> int:
    """How many of `rows` drawn from good + bad are good, also for numbers beyond `_MOST`.

    Two binomial numbers of the same chance have this distribution among the
    tries where they add up to `rows`.
    """
    if good + bad < _MOST:
        return int(draw.hypergeometric(good, bad, rows))
    chance = rows / (good + bad)
    while True:
        first, second = draw.binomial(good, chance, _TRIES), draw.binomial(bad, chance, _TRIES)
        hits = np.flatnonzero(first + second == rows)
        if len(hits):
            return int(first[hits[0]])


def _spread(draw: np.random.Generator, partition_rows: list[int], room: np.ndarray) -> np.ndarray:
    """The matrix for partitions whose rows fill `room`; large totals are split over halves of the partitions first."""
    if len(partition_rows) == 1:
        return room[None, :]
    out, room = np.zeros((len(partition_rows), len(room)), dtype=np.int64), room.copy()
    if room.sum() < _MOST:
        for i, rows in enumerate(partition_rows):
            out[i] = draw.multivariate_hypergeometric(room, rows, method="marginals")
            room -= out[i]
        return out
    half = len(partition_rows) // 2
    left, rest, first = sum(partition_rows[:half]), int(room.sum()), np.zeros_like(room)
    for shard, size in enumerate(room.tolist()):
        rest -= size
        first[shard] = _hypergeometric(draw, size, rest, left)
        left -= int(first[shard])
    return np.concatenate([_spread(draw, partition_rows[:half], first), _spread(draw, partition_rows[half:], room - first)])


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows from each partition (down) to each shard (across); shard totals differ by at most one."""
    draw, total = np.random.default_rng(seed), sum(partition_rows)
    room = np.full(shards, total // shards, dtype=np.int64)
    room[:total % shards] += 1
    return _spread(draw, partition_rows, room) if partition_rows else np.zeros((0, shards), dtype=np.int64)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 1, partitions: int = 1024) -> DataFrame:
    """`rows` with `shard` (0 to shards - 1) and `slot`, the place in the shard, counted from 0 without gaps.

    Existing columns of these names are replaced.  The order depends only on the
    seed and the rows' values, so reruns and repeated tasks agree; rows that are
    equal in all columns are interchangeable.  Every type but maps is allowed.
    The driver holds one number for each partition and shard.  `rows` is read
    twice.
    """
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    chance = lambda salt: F.xxhash64(F.lit(seed), F.lit(salt), *(F.col(f"`{c}`") for c in columns))
    dealt = rows.withColumn("_part", F.pmod(chance("part"), F.lit(partitions)))
    sizes = {r._part: r["count"] for r in dealt.groupBy("_part").count().collect()}
    parts = sorted(sizes)
    upto = communication_matrix([sizes[p] for p in parts], shards, seed).cumsum(axis=1).tolist()
    matrix = rows.sparkSession.createDataFrame(list(zip(parts, upto)), "_part long, _upto array<long>")

    place = F.row_number().over(Window.partitionBy("_part").orderBy(chance("deal"), *_orderable(rows)))
    dealt = dealt.withColumn("_place", place).join(F.broadcast(matrix), "_part") \
        .withColumn("shard", F.size(F.filter("_upto", lambda n: n < F.col("_place")))) \
        .withColumn("_cell", F.pmod(chance("cell"), F.lit(-(-partitions // shards)))).select(*columns, "shard", "_cell")
    dealt = staged(dealt, "dealt")

    cells = dealt.groupBy("shard", "_cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("shard", "_cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    slot = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy(chance("slot"), *_orderable(rows)))
    return dealt.withColumn("_slot", slot).join(F.broadcast(cells), ["shard", "_cell"]) \
        .select(*columns, "shard", (F.col("_start") + F.col("_slot") - 1).alias("slot"))


def _orderable(rows: DataFrame) -> list[Column]:
    """Columns that settle the order where two rows' hashes are equal."""
    return [F.col(f"`{name}`") for name, kind in rows.dtypes if kind in ("int", "bigint", "string")]
