"""Ranked word search against a plain computation of every document's score, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import lexical_search
from tests.llm.test_text_operators import ODD, words


def plain(docs: list[tuple[int, str | None]], items: list[tuple[str, str]], k: int) -> list[tuple]:
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item in sorted({i for i, _ in items}):
        found = []
        for doc_id, count in counts:
            score = 0
            for term in {t for i, text in items if i == item for t in terms(text)}:
                df = sum(term in c for _, c in counts)
                if tf := count[term]:
                    m = 100 - 50 + 50 * count.total() * n_docs // n_terms
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], start=1)]
    return out


@pytest.mark.parametrize("k", [1, 5, 500])
def test_ranks_and_scores_match_a_plain_search(spark, monkeypatch, k):
    monkeypatch.setattr(lexical_search, "_QUERY_BYTES", 400)  # several passes
    draw = random.Random(k)
    texts = [*ODD, *["the same copy of a passage"] * 20, *(" ".join(draw.choices(["the", "of", "Passage", "É1", *words(i % 9, "abc", 30).split()], k=draw.randint(1, 40))) for i in range(150))]
    docs = [(None if i == 12 else i * 7 % 1000, text) for i, text in enumerate(texts)] + [(7, texts[1])]
    items = [(f"q{i}", words(i, "abc", 12) + " the of") for i in range(8)] + [("q9", "passage COPY é1"), ("q9", "the"), ("none", "..."), ("unknown", "zzzzzzzz")]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, score string, n int").repartition(3)
    queries = spark.createDataFrame([(*item, 0) for item in items] + [("null", None, 0)], "item_id string, text string, doc_id int")
    found = lexical_search.search(frame, queries, k)
    assert sorted(map(tuple, found.collect())) == sorted(plain(docs, items, k))
    assert lexical_search.search(frame.limit(0), queries, k).count() == lexical_search.search(frame, queries.limit(0), k).count() == 0


def test_documents_out_of_reach_get_no_score():
    rare, common = (np.arange(5), np.full(5, 900)), (np.arange(1000), np.full(1000, 10))
    places, scores = lexical_search.best_of_block([(1, 7), (2, 1)], {1: rare, 2: common}, 1000, k=5)
    assert places.tolist() == [0, 1, 2, 3, 4] and set(scores) == {7 * 900 + 10}
    assert len(lexical_search.best_of_block([(2, 1)], {2: common}, 1000, k=5, least=11)[0]) == 0
    assert len(lexical_search.best_of_block([(2, 1)], {2: common}, 1000, k=5, least=10)[0]) == 1000  # equal scores go by id
