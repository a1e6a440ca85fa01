"""Exact near-duplicate links between embedding vectors, by a subspace pigeonhole join.

Two unit vectors with a cosine of at least c lie within the squared distance
2 - 2c.  After one rotation, which spreads that distance over all coordinates,
the vectors are cut into blocks of eight coordinates.  The blocks' squared
distances add up to the whole, so at least one block keeps within its share.
Each block is therefore range-joined on a grid over its coordinates, and every
pair within the block's share is verified on the whole vectors.

The vectors are dealt into parts, and a task range-joins all blocks of two parts.
So a vector is shuffled once per part, not once for each cell that it is near to.

A pair can be a candidate in several blocks; only the first one counts it.  A
task returns link counts and a chain of links for each vector, never the pairs
themselves, and vectors that are equal are joined once, as one class.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components, local_roots
from strata.llm.staging import staged

_BLOCK = 8
#: Most vectors of a part, which bounds a task's memory, and the number of parts that keeps a cluster busy.
_PART, _LEAST_PARTS = 65536, 8
#: Pairs whose distances are held at once.
_PAIRS = 1 << 22
_OUT = "class long, links long, root long"


def usable(vector: Column) -> Column:
    """True for a vector with components that are all finite numbers and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation, extended by zeros to whole blocks."""
    turned, _ = np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))
    return np.pad(turned, ((0, 0), (0, -size % _BLOCK)))


def _turned(vectors: pa.Table, size: int) -> np.ndarray:
    """Rotated unit vectors, in double precision."""
    rows = pc.list_flatten(vectors.column("vector")).to_numpy().astype(np.float64).reshape(-1, size)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)) @ _rotation(size)


def _grid(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows in the order of their cells, which halve four coordinates; where cells start, and the corners of what is in them."""
    lead = x[:, :4]
    cell = (lead > np.median(lead, axis=0)) @ (1 << np.arange(4))
    order = np.argsort(cell, kind="stable")
    starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
    return order, starts, np.minimum.reduceat(x[order], starts), np.maximum.reduceat(x[order], starts)


def _within_reach(x: np.ndarray, y: np.ndarray, budget: float):
    """Pairs of rows of x and y, a bounded number at a time, whose squared distance is at most `budget`, and a few beyond."""
    (rows, starts, low, high), (cols, firsts, least, most) = _grid(x), _grid(y)
    x, y, limit = x[rows].astype(np.float32), y[cols].astype(np.float32), budget * 1.001 + 1e-6
    # (x, |x|^2, 1) . (-2y, 1, |y|^2) is the squared distance.
    left = np.column_stack([x, (x * x).sum(axis=1), np.ones(len(x), np.float32)])
    right = np.column_stack([-2 * y, np.ones(len(y), np.float32), (y * y).sum(axis=1)])
    sizes = np.diff(firsts, append=len(y))
    for k, (start, end) in enumerate(zip(starts, [*starts[1:], len(x)])):
        gap = np.maximum(0, np.maximum(least - high[k], low[k] - most))
        near = np.flatnonzero(np.repeat((gap * gap).sum(axis=1) <= limit, sizes))
        others = right[near].T
        step = max(1, _PAIRS // max(1, len(near)))
        for at in range(start, end, step):
            found = left[at:min(at + step, end)] @ others <= limit
            i, j = np.divmod(np.flatnonzero(found), max(1, len(near)))
            for part in range(0, len(i), 50_000):
                yield rows[at + i[part:part + 50_000]], cols[near[j[part:part + 50_000]]]


def _join(homes: pa.Table, guests: pa.Table, size: int, cosine: float, budget: float) -> pa.Table:
    """Links between the vectors of two parts, or within one part."""
    schema = pa.schema([("class", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])
    if not homes.num_rows or not guests.num_rows:
        return schema.empty_table()
    a, b = _turned(homes, size), _turned(guests, size)
    ids, others = (t.column("class").to_numpy() for t in (homes, guests))
    n, m = (t.column("n").to_numpy() for t in (homes, guests))
    within_one = homes.column("row")[0] == homes.column("col")[0]
    names = np.union1d(ids, others)
    at, to = np.searchsorted(names, ids), np.searchsorted(names, others)
    count, root = np.zeros(len(names), np.int64), np.arange(len(names))
    for block in range(a.shape[1] // _BLOCK):
        cut = slice(block * _BLOCK, block * _BLOCK + _BLOCK)
        for p, q in _within_reach(a[:, cut], b[:, cut], budget):
            if within_one:
                once = ids[p] < others[q]
                p, q = p[once], q[once]
            within = np.square(a[p] - b[q]).reshape(len(p), a.shape[1] // _BLOCK, _BLOCK).sum(axis=2) <= budget * (1 + 1e-9)
            first = within.any(axis=1) & (within.argmax(axis=1) == block)
            p, q = p[first], q[first]
            linked = np.einsum("ij,ij->i", a[p], b[q]) >= cosine
            p, q = p[linked], q[linked]
            np.add.at(count, at[p], m[q])
            np.add.at(count, to[q], n[p])
            new = root[at[p]] != root[to[q]]
            if new.any():
                joined = local_roots(root[at[p[new]]], root[to[q[new]]], len(names))
                root = joined[root]
    found = count > 0
    return pa.table([names[found], count[found], names[root[found]]], schema=schema)


def pairs_of_parts(classes: DataFrame, parts: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join of all classes with each other, dealt into parts: each pair of parts is one group (row, col).

    Together the sides hold a class once per part and once more, whatever is near it.
    """
    part, last = F.pmod(F.xxhash64("class"), F.lit(parts)).cast("int"), F.lit(parts - 1)
    homes = classes.select("*", part.alias("row"), F.explode(F.sequence(part, last)).alias("col"))
    guests = classes.select("*", F.explode(F.sequence(F.lit(0), part)).alias("row"), part.alias("col"))
    return homes, guests.toDF(*guests.columns)  # columns of its own, since both sides come from one table


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of `vectors` (vec_id, embedding); other columns are left out.

    n_links counts the other rows whose cosine with this one, in double
    precision, is at least `cosine`; component_id is the smallest vec_id that
    links reach, and kept tells if it is this row's.  A vector that is null,
    empty or zero, or has a component that is null or not finite, has no links
    and is its own component.  All others need the same length.
    """
    vectors = vectors.select("vec_id", "embedding").withColumn("usable", usable(F.col("embedding")))
    classes = vectors.filter("usable").groupBy(F.col("embedding").alias("vector")) \
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("n"))
    classes = staged(classes.withColumn("class", F.monotonically_increasing_id()), "classes")
    alone = vectors.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    different, size = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not different:
        return alone.withColumn("kept", F.lit(True))
    budget = (2 - 2 * cosine) / math.ceil(size / _BLOCK)

    parts = max(min(_LEAST_PARTS, math.ceil(different / 1000)), math.ceil(different / _PART))
    homes, guests = pairs_of_parts(classes.select("class", "n", "vector"), parts)
    groups, keys = 2 * parts * (parts + 1), ["row", "col"]
    found = homes.repartition(groups, *keys).groupBy(*keys).cogroup(guests.repartition(groups, *keys).groupBy(*keys)) \
        .applyInArrow(lambda h, g: _join(h, g, size, cosine, budget), _OUT)
    found = staged(found, "vector-links")

    counts = found.groupBy("class").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("class").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "class")
    named = classes.join(counts, "class", "left").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    firsts = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = named.join(firsts, "root").select("vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    linked = vectors.filter("usable").join(named, F.col("embedding") == F.col("vector")).select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
