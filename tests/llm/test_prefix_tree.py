"""The tree of conversation prefixes against a plain one, on made-up conversations."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from strata.llm import prefix_tree
from strata.llm.prefix_tree import _LEAST_DEPTH

CONVERSATIONS = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain(conversations: list[tuple]) -> list[tuple]:
    whole = [(conv_id, tuple((role or "", text or "") for role, text in turns or [])) for conv_id, turns in conversations]
    nodes = {turns[:d] for _, turns in whole for d in range(len(turns) + 1)}
    members = {node: [i for i, turns in whole if turns[:len(node)] == node] for node in nodes}
    smallest = {node: min((i for i in ids if i is not None), default=None) for node, ids in members.items()}
    out = []
    for node in nodes:
        below = [n for n in nodes if n[:len(node)] == node]
        children = lambda n: sum(m[:-1] == n for m in nodes if m)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(map(str, sorted(i for i, turns in whole if turns == node and i is not None)))
        out.append((smallest[node], len(node), smallest[node[:-1]] if node else None, len(members[node]), children(node),
                    sum(not children(n) for n in below), saved, sha256(ends.encode()).hexdigest()))
    return out


def made_up(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    turn = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["", None, "yes", "a b", " two  words\\n", "1:user"]))
    seeds = [[turn() for _ in range(draw.choice([0, 1, 3, 9, 14, 20]))] for _ in range(12)]
    rows = [(i * 40_000 - 90_000, (s := draw.choice(seeds))[:draw.randint(0, len(s))] + [turn() for _ in range(draw.randint(0, 2))]) for i in range(60)]
    return rows + [(10**9 + i, rows[0][1]) for i in range(5)] + [(None, rows[3][1]), (5, None), rows[1]]


@pytest.mark.parametrize("task_turns", [0, 1_000_000])
def test_nodes_match_a_plain_tree(spark, monkeypatch, task_turns):
    monkeypatch.setattr(prefix_tree, "_TASK_TURNS", task_turns)
    rows = made_up(task_turns)
    assert max(len(turns or []) for _, turns in rows) > 2 * _LEAST_DEPTH
    found = prefix_tree.prefix_tree(spark.createDataFrame([(i, turns, "x") for i, turns in rows], CONVERSATIONS)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plain(rows)))


def test_small_trees(spark):
    none = spark.createDataFrame([], CONVERSATIONS)
    assert prefix_tree.prefix_tree(none).count() == 0
    rows = [(3, []), (2, [])]
    found = prefix_tree.prefix_tree(spark.createDataFrame([(*row, "x") for row in rows], CONVERSATIONS)).collect()
    assert list(map(tuple, found)) == plain(rows)
