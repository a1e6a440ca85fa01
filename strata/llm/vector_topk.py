"""Exact top-k search by inner product with a distributed M-tree.

Inner products become distances once every vector gets one more coordinate that
brings all to the same norm: the highest product is then the nearest vector.  A
bounded set of routing vectors divides the space.  Each row hangs on the nearest
one, and is stored on a page with the distance to that parent; the rows of a
parent are paged by that distance, so a page has an inner and an outer covering
radius.

A query first visits its most promising page, which gives a lower bound for its
k-th best score.  In the second wave it visits only pages whose radii leave room
for a better score, and on a page it skips, by the stored parent distances and
the triangle inequality, rows that are provably too far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged

_PAGE_ROWS, _QUERY_ROWS = 8192, 4096
_SLACK = 1e-6


def _values(column: pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.array(rows, dtype=np.float64).reshape(len(rows), -1)


def _lifted(vectors: np.ndarray, norm2: float) -> np.ndarray:
    """Vectors with the coordinate that brings each to the squared norm `norm2`."""
    return np.column_stack([vectors, np.sqrt(np.maximum(norm2 - (vectors * vectors).sum(axis=1), 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _hang(batches, routes: np.ndarray, norm2: float):
    """Each row's nearest routing vector and the distance to it."""
    parents = _lifted(routes, norm2)
    for batch in batches:
        far = _distances(_lifted(_values(batch.column("vector")), norm2), parents)
        near = far.argmin(axis=1)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near), pa.array(far[np.arange(len(far)), near])],
                                         names=[*batch.schema.names, "parent", "distance"])


def _visits(batches, routes: np.ndarray, norm2: float, pages: np.ndarray, k: int, first: bool):
    """Pages for each query to visit; pages: rows (page, parent, inner radius, outer radius, rows)."""
    parents = np.column_stack([routes, np.sqrt(np.maximum(norm2 - (routes * routes).sum(axis=1), 0))])
    number, parent, inner, outer, rows = pages.T
    parent = parent.astype(int)
    for batch in batches:
        queries = _values(batch.column("vector"))
        far = _distances(np.column_stack([queries, np.zeros(len(queries))]), parents)[:, parent]
        least = np.maximum(np.maximum(far - outer, inner - far), 0)
        if first:
            query = np.arange(len(queries))
            page = np.where(rows > k, least, least + 1e12 * (k + 1 - rows)).argmin(axis=1)
        else:
            best = ((queries * queries).sum(axis=1)[:, None] + norm2 - least ** 2) / 2
            floor = batch.column("floor").to_numpy(zero_copy_only=False)[:, None]
            query, page = np.nonzero(best * (1 + _SLACK) + _SLACK * norm2 >= floor)
        yield pa.RecordBatch.from_arrays(
            [*(c.take(pa.array(query)) for c in batch.columns), pa.array(number[page].astype(np.int64)), pa.array(far[query, page])],
            names=[*batch.schema.names, "page", "far"])


def _search(rows: pa.Table, queries: pa.Table, norm2: float, k: int) -> pa.Table:
    """The k best rows of a page for each query that visits it, from its score floor up."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    if not rows.num_rows or not queries.num_rows:
        return schema.empty_table()
    rows = rows.sort_by("distance")
    vectors, asked = _values(rows.column("vector")), _values(queries.column("vector"))
    exact = np.abs(vectors).max() * np.abs(asked).max() * vectors.shape[1] < 2 ** 53
    if not exact:  # beyond what a double adds up exactly
        vectors, asked = vectors.astype(np.int64), asked.astype(np.int64)
    ids, distance = rows.column("vec_id").to_numpy(), rows.column("distance").to_numpy()
    floors, far = queries.column("floor").to_numpy(), queries.column("far").to_numpy()
    room = (asked.astype(float) ** 2).sum(axis=1) + norm2 - 2 * floors
    reach = np.sqrt(np.maximum(room, 0)) * (1 + _SLACK) + _SLACK * np.sqrt(norm2) + 1e-3
    start, end = np.searchsorted(distance, far - reach), np.searchsorted(distance, far + reach, side="right")
    found = []
    for at, query in enumerate(queries.column("vec_id").to_pylist()):
        near = slice(start[at], end[at])
        scores, names = (vectors[near] @ asked[at]).astype(np.int64), ids[near]
        kept = np.flatnonzero((scores >= floors[at]) & (names != query))
        if len(kept) > k:
            kept = kept[np.lexsort((names[kept], -scores[kept]))[:k]]
        found.append((np.full(len(kept), query), names[kept], scores[kept]))
    return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*found)], schema=schema)


def top_products(rows: DataFrame, queries: Column, k: int = 10, routes: int = 32, rings: int = 4) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the highest inner product for each query.

    rows has vec_id and vector, an array of whole numbers; other columns are left
    out, and so are rows where either is null.  `queries` tells which rows are
    queries; none finds its own vec_id.  Equal scores rank by vec_id, and a
    query with fewer than k other rows gets all of them.  All vectors need the
    same length.  routes and rings set the number of pages; larger pages are cut
    into parts, and queries into blocks, that are searched in parallel.
    """
    rows = staged(rows.filter("vec_id is not null and vector is not null").select(
        "vec_id", "vector", F.coalesce(queries, F.lit(False)).alias("asked")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    norm2, asked = rows.agg(F.max(square), F.count_if("asked")).first()
    result = "query_id long, vec_id long, score long"
    if not asked:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(routes).collect()
    routing = np.array([r.vector for r in chosen], dtype=np.float64)

    hung = staged(rows.select("vec_id", "vector").mapInArrow(
        lambda b: _hang(b, routing, norm2), f"vec_id long, vector {rows.schema['vector'].dataType.simpleString()}, parent long, distance double"), "hung")
    cuts = hung.groupBy("parent").agg(F.percentile_approx("distance", [i / rings for i in range(1, rings)], 1000).alias("cuts"))
    paged = hung.join(F.broadcast(cuts), "parent").withColumn(
        "page", F.col("parent") * rings + F.size(F.filter("cuts", lambda c: c < F.col("distance")))).drop("cuts")
    pages = paged.groupBy("page", "parent").agg(F.min("distance"), F.max("distance"), F.count("*").alias("n")).collect()
    directory = np.array([tuple(p) for p in pages], dtype=np.float64)
    parts = F.broadcast(rows.sparkSession.createDataFrame([(p.page, -(-p.n // _PAGE_ROWS)) for p in pages], "page long, parts long"))
    blocks = -(-asked // _QUERY_ROWS)

    paged = paged.join(parts, "page").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select("page", "part", "block", "vec_id", "vector", "distance")
    wanted = rows.filter("asked").select("vec_id", "vector")

    def wave(queries: DataFrame, first: bool) -> DataFrame:
        columns = f"vec_id long, vector {rows.schema['vector'].dataType.simpleString()}, floor double, page long, far double"
        visits = queries.mapInArrow(lambda b: _visits(b, routing, norm2, directory, k, first), columns).join(parts, "page") \
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).drop("parts")
        keys = ["page", "part", "block"]
        return paged.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(lambda r, q: _search(r, q, norm2, k), result)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    nothing = -float(norm2) * 4 - 1
    seen = ranked(wave(wanted.withColumn("floor", F.lit(nothing)), True)).groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score").cast("double")).alias("least"))
    known = staged(wanted.join(seen, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", F.coalesce("least", F.lit(nothing)).alias("floor")), "floors")
    return ranked(wave(known, False)).select("query_id", "rank", "vec_id", "score")
