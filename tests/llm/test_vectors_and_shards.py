"""Vector links, top-k search and the shuffle into shards, against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm import shards
from strata.llm.shards import communication_matrix, shuffle_into_shards
from strata.llm.vector_dedup import near_vectors, pairs_of_parts
from strata.llm.vector_topk import top_products


def cloud(n: int, size: int, seed: int) -> np.ndarray:
    """Random vectors, a third of them near copies of a few, at chained distances."""
    draw = np.random.default_rng(seed)
    out = draw.standard_normal((n, size)) * draw.uniform(0.1, 30, (n, 1))
    for i in range(n // 3, 2 * n // 3):
        out[i] = out[i % 5 if i % 2 else i - 1] * draw.uniform(0.5, 2) + draw.standard_normal(size) * 0.08
    return out


ODD_VECTORS = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]


def test_vector_links_match_all_pairs(spark):
    vectors = cloud(400, 12, 1)
    vectors = np.concatenate([vectors, vectors[:30], vectors[:10]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    least = np.arange(len(vectors))
    while (new := np.array([least[row].min() for row in near])).tolist() != least.tolist():
        least = new
    odd = [(len(vectors) + i, v, 0) for i, v in enumerate(ODD_VECTORS)]
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>, n_links int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(frame).collect()}
    assert near.sum() > 2 * len(vectors)
    assert found == {i: (int(near[i].sum()) - 1, int(least[i]), bool(least[i] == i)) for i in range(len(vectors))} | {i: (0, i, True) for i, _, _ in odd}
    assert near_vectors(frame.limit(0)).count() == 0


def test_vectors_move_once_per_part(spark):
    homes, guests = (side.select("class", "row", "col").collect() for side in pairs_of_parts(spark.range(300).toDF("class"), 5))
    assert len(homes) + len(guests) == 300 * 6
    groups = lambda rows: {c: {(r.row, r.col) for r in rows if r["class"] == c} for c in range(300)}
    left, right = groups(homes), groups(guests)
    for a in range(0, 300, 7):
        for b in range(a):
            assert len(left[a] & right[b] | left[b] & right[a]) == 1


@pytest.mark.parametrize("rows, largest", [(700, 1000), (5, 3), (300, 10 ** 8)])
def test_top_products_match_a_full_search(spark, rows, largest):
    vectors = np.random.default_rng(rows).integers(-largest, largest + 1, (rows, 6))
    vectors[rows // 2:] = vectors[rows // 2 - 1]
    frame = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(9999, None, "x"), (None, [1] * 6, "x")],
                                  "vec_id long, vector array<long>, score string")
    found = {}
    for r in top_products(frame, F.col("vec_id") % 4 == 0, k=7, routes=5).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    for i in range(0, rows, 4):
        scores = vectors @ vectors[i]
        best = [(int(j), int(scores[j])) for j in np.lexsort((np.arange(rows), -scores)) if j != i][:7]
        assert found.pop(i) == dict(enumerate(best, 1))
    assert not found
    assert top_products(frame.limit(0), F.lit(True)).count() == 0


def test_shards_are_exact_and_repeatable(spark):
    frame = spark.createDataFrame([(i if i % 7 else None, "same" if i % 3 else None, 1) for i in range(1000)], "doc_id long, text string, shard int")
    found = shuffle_into_shards(frame, 24, partitions=16).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [41] * 8 + [42] * 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(str, found)) == sorted(map(str, shuffle_into_shards(frame.repartition(7), 24, partitions=16).collect()))
    assert shuffle_into_shards(frame.limit(0), 24).count() == 0


def test_communication_matrix_keeps_both_totals():
    sizes = [0, 5, 1000, 17, 3]
    matrix = communication_matrix(sizes, 7, 3)
    assert matrix.sum(axis=1).tolist() == sizes and np.ptp(matrix.sum(axis=0)) <= 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60, 90)] + [(5, i) for i in range(6, 30)] + [(3, 3), (100, 99), (99, 5)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 60 for i in range(60, 91)} | {i: 5 for i in [*range(5, 30), 99, 100]}


def test_matrix_of_billions_of_rows():
    rows = [20_000_000_000, 1, 0, 30_000_000_000, 999_999_999, 50_000_000_000]
    matrix = communication_matrix(rows, 7, seed=3)
    assert matrix.sum(axis=1).tolist() == rows and (matrix >= 0).all()
    assert np.ptp(matrix.sum(axis=0)) <= 1
    # Each cell lies within six standard deviations of its share.
    assert (np.abs(matrix - np.array(rows)[:, None] / 7) <= 6 * np.sqrt(np.array(rows)[:, None] / 7) + 1).all()


def test_large_draws_have_the_distribution_of_small_ones(monkeypatch):
    small = [shards._hypergeometric(np.random.default_rng(i), 30, 70, 20) for i in range(2000)]
    monkeypatch.setattr(shards, "_MOST", 1)
    large = [shards._hypergeometric(np.random.default_rng(i), 30, 70, 20) for i in range(2000)]
    assert abs(np.mean(small) - np.mean(large)) < 0.25 and abs(np.std(small) / np.std(large) - 1) < 0.1
