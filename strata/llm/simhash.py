"""Near-duplicate documents by SimHash fingerprints.

Texts whose word shingles mostly agree get 64-bit fingerprints that differ in
few bits.  To find all pairs within a bit distance, each fingerprint is mapped
to the bit counts of its 32 two-bit segments.  The Manhattan distance of two
such count vectors never exceeds the bit distance, so a range join on a grid of
count vectors finds every pair, and the exact bit distance decides.

The segments are dealt to d // 2 + 1 parts for a distance of d.  Two
fingerprints within d bits then have a part whose counts are at most one step
apart, which is a join on equal grid points after one side also took every step
upwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import components, local_roots
from strata.llm.staging import NAMES, names_of, staged

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SEED = 42
_CHUNK = 1 << 16
_SEGMENTS = 32
_PAIR_BITS = 0x55555555


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of a whole text, as a signed 64-bit integer; 0 for a text without words or null.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    bit is set if more than half of the shingles' XXH64 values have it; repeated
    shingles count each time.  A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    total, ones = len(words) - size + 1, np.zeros(64, dtype=np.int64)
    for start in range(0, total, _CHUNK):
        part = np.fromiter(islice(hashes, _CHUNK), dtype="<u8", count=min(_CHUNK, total - start))
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text in a column; see `fingerprint_of`."""
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(each, "long").asNondeterministic()(text)


def _grid_points(print_: str, distance: int) -> Column:
    """Array of grid points: for each part its counts, and those with one count raised by one."""
    parts = max(2, distance // 2 + 1)
    points = []
    for part in range(parts):
        first, end = part * _SEGMENTS // parts, (part + 1) * _SEGMENTS // parts
        bits = F.shiftrightunsigned(F.col(print_), 2 * first).bitwiseAND(F.lit((1 << 2 * (end - first)) - 1))
        counts = bits - F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(_PAIR_BITS))
        here = counts + (part << 40)
        points.append(here)
        points += [F.when(F.shiftrightunsigned(counts, 2 * i).bitwiseAND(F.lit(3)) < 2, here + (1 << 2 * i))
                   for i in range(end - first)]
    return F.array_compact(F.array(*points))


def _near(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join each group of near prints, as index pairs; never all pairs of a group.

    Each print in turn takes the near ones out of those that no print has taken yet.
    """
    rest = np.arange(1, len(prints))
    queue = [0]
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
            continue
        at = queue.pop()
        near = np.bitwise_count(prints[rest] ^ prints[at]) <= distance
        taken = rest[near]
        if len(taken):
            yield np.full(len(taken), at), taken
            queue.extend(taken.tolist())
            rest = rest[~near]


def _links_of(points: np.ndarray, prints: np.ndarray, distance: int, long_run: int = 48):
    """Links between prints at the same grid point; rows come sorted by point."""
    starts = np.flatnonzero(np.r_[True, points[1:] != points[:-1]])
    sizes = np.diff(np.r_[starts, len(points)])
    found = []
    for start, size in zip(starts[sizes > long_run], sizes[sizes > long_run]):
        found += [(a + start, b + start) for a, b in _near(prints[start:start + size], distance)]
    left = np.repeat(np.where(sizes > long_run, 0, sizes), sizes) - (np.arange(len(points)) - np.repeat(starts, sizes)) - 1
    at = np.flatnonzero(left > 0)
    step = 1
    while len(at):
        near = np.bitwise_count(prints[at] ^ prints[at + step]) <= distance
        found.append((at[near], at[near] + step))
        step += 1
        at = at[left[at] >= step]
    if not found:
        return prints[:0], prints[:0]
    a, b = (np.concatenate(x) for x in zip(*found))
    return prints[a], prints[b]


def _link(batches, distance: int):
    held = np.empty((2, 0), dtype=np.int64)

    def out(rows: np.ndarray) -> pa.RecordBatch:
        a, b = _links_of(rows[0], rows[1].view(np.uint64), distance)
        names, index = np.unique(np.concatenate([a, b]), return_inverse=True)
        root = local_roots(index[:len(a)], index[len(a):], len(names))
        hung = root != np.arange(len(names))
        return pa.RecordBatch.from_arrays([pa.array(names[hung].view(np.int64)), pa.array(names[root[hung]].view(np.int64))],
                                          names=["a", "b"])

    for batch in batches:
        held = np.concatenate([held, [c.to_numpy(zero_copy_only=False) for c in batch.columns]], axis=1)
        whole = np.searchsorted(held[0], held[0][-1]) if held.shape[1] else 0
        if whole:
            yield out(held[:, :whole])
            held = held[:, whole:]
    if held.shape[1]:
        yield out(held)


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b) whose connected components are those of all pairs within `distance` bits.

    prints has different values of `fingerprint`.  A group of many near prints
    gives one row for each print, not one for each pair.
    """
    rows = prints.select(F.explode(_grid_points("fingerprint", distance)).alias("point"), "fingerprint") \
        .repartition("point").sortWithinPartitions("point")
    return rows.mapInArrow(lambda batches: _link(batches, distance), "a long, b long")


def near_groups(docs: DataFrame, distance: int = 3) -> DataFrame:
    """(fingerprint, component_id, keeper) for each different fingerprint of `docs` (doc_id, fingerprint).

    component_id is the smallest doc_id among all fingerprints that links reach,
    and keeper that document's fingerprint.  Null ids take part in links but
    name a component only if it has no others.
    """
    classes = staged(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = components(near_links(classes, distance)).withColumnRenamed("node", "fingerprint")
    named = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    keepers = named.groupBy("root").agg(F.min(F.struct(F.isnull("first").alias("unnamed"), "first", "fingerprint")).alias("k"))
    return named.join(keepers, "root").select("fingerprint", F.col("k.first").alias("component_id"), F.col("k.fingerprint").alias("keeper"))


def near_duplicates(docs: DataFrame, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of `docs` (doc_id, fingerprint); other columns are left out.

    Documents whose fingerprints differ in at most `distance` bits are linked,
    and component_id is the smallest doc_id that links reach.  Documents
    without words share fingerprint 0 and so one component.  Repeated rows stay
    repeated; a component of null ids alone has a null name.
    """
    docs = docs.select("doc_id", "fingerprint")
    return docs.join(near_groups(docs, distance).drop("keeper"), "fingerprint", "left") \
        .select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The rows of `docs` (doc_id, text and any others) without near duplicates: one of each component stays.

    It is the one with the smallest doc_id; of repeated rows one stays.
    """
    named = docs.select("*", *names_of("doc_id", "text"))
    narrow = staged(named.select("doc_id", *NAMES, fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "prints")
    groups = near_groups(narrow, distance).filter("fingerprint = keeper").select("fingerprint", F.col("component_id").alias("first"))
    chosen = narrow.join(groups, "fingerprint").filter(F.col("doc_id").eqNullSafe(F.col("first"))) \
        .groupBy("fingerprint").agg(F.min(F.struct(*NAMES)).alias("name")).select("name.*")
    turn = F.row_number().over(Window.partitionBy(*NAMES).orderBy(F.lit(0)))
    return named.join(chosen, NAMES).withColumn("_turn", turn).filter("_turn = 1").select(docs.columns)
