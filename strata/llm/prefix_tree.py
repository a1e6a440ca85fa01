"""The tree of prefixes that conversations share, with the tokens that caching them would save.

A node is a different sequence of first turns.  The tree is peeled from its
deepest turn upwards: conversations that end at a depth join the nodes that are
left there, equal ones merge, and then every node loses its last turn and the
next depth is grouped.  Each merge also sums what lies below, so nodes and their
totals are found in one pass.

A turn is represented by a digest of itself and all turns before it, so texts
are read once and never grouped.  Equal conversations become one row first.

Every depth is one aggregation with map-side partial sums, so a prefix shared by
most conversations is no burden.  The few conversations that are much longer
than the others are peeled inside tasks, down to the depth where many are left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.mixing import word_count
from strata.llm.staging import staged
from strata.operators.joins import left_join_dimension, plan_dimension_join

_NOBODY = sha256().hexdigest()
#: Conversations with so many turns together may be peeled by one task, whatever prefixes they share.
_TASK_TURNS = 1_000_000
#: Depths up to this one are always peeled by aggregations.
_LEAST_DEPTH = 8
#: Members of one conversation are listed in ranges of so many ids.
_RANGE = 1 << 16
#: Nodes with children go to all executors if they take no more than this; beyond it, children of frequent parents are spread.
_BROADCAST_BYTES = 64 << 20

_CLASS = pa.schema({"path": pa.list_(pa.binary()), "words": pa.list_(pa.int32()), "conv_id": pa.int64(), "n_convs": pa.int64(), "ends_sha256": pa.string()})
_CLASS_SQL = "path array<binary>, words array<int>, conv_id long, n_convs long, ends_sha256 string"
_TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = pa.schema([("depth", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()), *_CLASS, *((total, pa.int64()) for total in _TOTALS[1:])])
_NODE_SQL = f"depth int, node binary, parent binary, {_CLASS_SQL}, n_children long, n_leaves long, saved_tokens long"


def _paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, words): for each turn a digest of the conversation up to it, and its number of words."""
    def digest(before: Column, turn: Column) -> Column:
        said = F.concat(F.octet_length(turn.role).cast("string"), F.lit(":"), turn.role, turn.text)
        return F.unhex(F.md5(F.concat(before, said.cast("binary"))))

    turns = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")))
    path = F.aggregate("turns", F.array().cast("array<binary>"),
                       lambda path, turn: F.array_append(path, digest(_at(path, F.size(path)), turn)))
    return conversations.select("conv_id", turns.alias("turns")) \
        .select("conv_id", path.alias("path"), F.transform("turns", lambda t: word_count(t.text).cast("int")).alias("words"))


def _at(path: Column, depth: Column) -> Column:
    """Digest of the first `depth` turns; empty for the root."""
    return F.coalesce(F.get(path, depth - 1), F.lit(b""))


def _members(batches) -> Iterator[pa.RecordBatch]:
    """One row for each different conversation, from rows that list its members in ascending ranges."""
    held, ids = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if held and held["path"] == row["path"]:
                held["n_convs"] += row["n_convs"]
                ids.update(b"," * bool(row["ids"]) + row["ids"].encode())
                continue
            if held:
                done.append(held | {"ends_sha256": ids.hexdigest()})
            held, ids = row, sha256(row["ids"].encode())
        yield pa.RecordBatch.from_pylist(done, _CLASS)
    if held:
        yield pa.RecordBatch.from_pylist([held | {"ends_sha256": ids.hexdigest()}], _CLASS)


def _different(conversations: DataFrame) -> DataFrame:
    """(path, words, conv_id, n_convs, ends_sha256): each different conversation once, with its members."""
    ranges = _paths(conversations).groupBy("path", "words", F.floor(F.col("conv_id") / _RANGE).alias("range")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = ranges.repartition("path").sortWithinPartitions("path", F.asc_nulls_last("range"))
    return ordered.select("path", "words", "conv_id", "n_convs", "ids").mapInArrow(_members, _CLASS_SQL)


def _peeled(rows: pa.Table, above: int) -> pa.Table:
    """All nodes deeper than `above`, from the conversations that end there."""
    ended, left, out = defaultdict(list), [], []
    for row in rows.to_pylist():
        ended[len(row["path"])].append(row | dict.fromkeys(_TOTALS[1:], 0))
    for depth in range(max(ended), above, -1):
        nodes = {}
        for row in ended[depth] + left:
            node = nodes.setdefault(row["path"][depth - 1], row | dict.fromkeys(_TOTALS, 0))
            node["conv_id"] = min((i for i in (node["conv_id"], row["conv_id"]) if i is not None), default=None)
            node["ends_sha256"] = max(node["ends_sha256"], row["ends_sha256"])
            for total in _TOTALS:
                node[total] += row[total]
        for name, node in nodes.items():
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"][depth - 1]
            lists = {part: node[part][:depth] if depth == above + 1 else None for part in ("path", "words")}  # others aren't stripped again
            out.append(node | lists | {"depth": depth, "node": name, "parent": node["path"][depth - 2]})
        left = [node | {"n_children": 1, "ends_sha256": ""} for node in nodes.values()]
    return pa.Table.from_pylist(out, _NODE)


def _stripped(nodes: DataFrame, depth: int) -> DataFrame:
    """Nodes of the next depth without their last turn, each as a child of what is left."""
    return nodes.filter(F.col("depth") == depth + 1).select(
        F.slice("path", 1, depth).alias("path"), F.slice("words", 1, depth).alias("words"), "conv_id", "n_convs",
        F.lit("").alias("ends_sha256"), F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")


def _merged(rows: DataFrame, depth: int) -> DataFrame:
    """Nodes of one depth from the conversations that end there and the children left."""
    sums = rows.groupBy("path", "words").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), *(F.sum(total).alias(total) for total in _TOTALS))
    last = F.coalesce(F.get("words", F.lit(depth - 1)), F.lit(0))
    parent = _at(F.col("path"), F.lit(depth - 1)) if depth else F.lit(None).cast("binary")
    return sums.select(
        F.lit(depth).alias("depth"), _at(F.col("path"), F.lit(depth)).alias("node"), parent.alias("parent"), "path", "words", "conv_id", "n_convs", "ends_sha256",
        "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("saved_tokens") + (F.col("n_convs") - 1) * last).alias("saved_tokens"))


def _handover(classes: DataFrame) -> int:
    """The depth below which the conversations that are longer have few turns together."""
    lengths, longer = classes.groupBy(F.size("path").alias("n")).count().orderBy(F.desc("n")).collect(), 0
    for n, count in lengths:
        longer += n * count
        if longer > _TASK_TURNS or n <= _LEAST_DEPTH:
            return n
    return 0


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each node of the tree of `conversations` (conv_id: long, turns: array<struct<role, text>>).

    A node stands for a different sequence of first turns, down from the root
    without any; members are the conversations that start with it.  Columns:
    conv_id (the smallest member), depth, parent_conv_id (null for the root),
    n_convs (members), n_children, n_leaves (childless nodes in its subtree,
    which includes itself), saved_tokens (over its subtree, the words of a
    node's last text times its members but one), and ends_sha256 (digest of the
    comma-joined ids, ascending, of members that end there).

    Null roles and texts count as empty, and a null array as no turns.  Each row
    is a member, also with a repeated id; one without an id counts, but isn't
    listed or named.  An empty table has no nodes.  Other columns are left out.
    """
    classes = staged(_different(conversations), "conversations")
    start = _handover(classes)
    deep = classes.filter(F.size("path") > start)
    levels = [staged(deep.groupBy(F.get("path", F.lit(start - 1))).applyInArrow(lambda rows: _peeled(rows, start), _NODE_SQL), "nodes")]
    for depth in range(start, -1, -1):
        ended = classes.filter(F.size("path") == depth).select("*", *(F.lit(0).cast("long").alias(total) for total in _TOTALS[1:]))
        levels.append(staged(_merged(ended.unionByName(_stripped(levels[-1], depth)), depth), "nodes"))
    nodes = reduce(DataFrame.unionByName, [level.drop("path", "words") for level in levels])
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    plan = plan_dimension_join(nodes, parents, "parent", max_broadcast_bytes=_BROADCAST_BYTES)
    return left_join_dimension(nodes, parents, "parent", "parent_node", plan).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *_TOTALS,
        F.when(F.col("ends_sha256") == "", _NOBODY).otherwise(F.col("ends_sha256")).alias("ends_sha256"))
