"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should take it.  Among
all rates that give each source its target of words, the mix uses those closest
to one in relative entropy.  Their form is known from the convex dual: a rate is
exp(lambda * length), tilted by the document's length and cut at a cap, with one
lambda for each constraint, which Newton's method finds.

A source alone would be balanced by dropping or repeating its longest documents
first.  So its target is split over bands of length (each twice as long as the
one before) in proportion to their words, and each band is a constraint: the mix
keeps every source's profile of short and long documents.

Only counts of documents by source and length enter the iterations, so their
cost doesn't grow with the texts, and a source that holds most rows is
pre-aggregated like any other.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import NAMES, names_of, staged

WORD = r"[^\x20\x09-\x0D]+"
#: Rows of one source and length are ranked in so many separate groups.
_DEALS = 1024


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space in the text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, cap: float) -> DataFrame:
    """(source, source_size, target) from `sizes` (source, source_size).

    Sources in code-point order, null last, take `weights` in turn.  They divide
    `share` times all words by weight, but none gets more than `cap` times its
    own; the others share what it leaves, again by weight.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(every) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1)) \
        .withColumn("most", cap * F.col("source_size"))
    # In order of most / weight, sources reach their cap one after the other as the level rises.
    full_first = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    onwards = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onwards)
    rows = rows.withColumn("level", level)
    open_ = F.col("level") * F.col("weight") <= F.col("most")
    rows = rows.withColumn("level", F.max(F.when(open_, F.col("level"))).over(whole))
    return rows.select("source", "source_size",
                       F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))


def _tilts(lengths: DataFrame, cap: float, tolerance: float = 1e-7, most_turns: int = 60) -> DataFrame:
    """(source, band, tilt): the dual solution for rows (source, band, size, n, target, source_size).

    Each turn sums every constraint's words and their slope over the rows.  A
    Newton step that leaves the bracket known to hold the solution gives way to
    the bracket's middle.
    """
    keys = ["source", "band"]
    words = F.col("size") * F.col("n")
    state = lengths.groupBy(*keys).agg((F.sum(words) * F.first(F.col("target") / F.col("source_size"))).alias("wanted"),
                                       F.sum(words).alias("words")) \
        .select(*keys, "wanted", F.lit(-100.0).alias("low"), F.lit(math.log(cap)).alias("high"),
                F.least(F.log(F.col("wanted") / F.col("words")), F.lit(math.log(cap))).alias("tilt"))
    x = F.col("size") / F.pow(F.lit(2.0), F.col("band"))  # length in units of the band's shortest: 1 to 2
    rate = F.exp(F.col("tilt") * x)
    for _ in range(most_turns):
        sums = lengths.select(*keys, "size", "n").join(state, keys).groupBy(*keys, "wanted", "low", "high", "tilt").agg(
            F.sum(words * F.least(rate, F.lit(cap))).alias("taken"),
            F.sum(F.when(rate < cap, words * x * rate).otherwise(0.0)).alias("slope"))
        off = F.col("taken") - F.col("wanted")
        sums = staged(sums.withColumn("done", F.abs(off) <= tolerance * F.col("wanted")), "newton")
        if not sums.filter("not done").head(1):
            break
        low, high = F.when(off < 0, F.col("tilt")).otherwise(F.col("low")), F.when(off > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - off / F.nullif(F.col("slope"), F.lit(0.0))
        state = sums.select(*keys, "wanted", low.alias("low"), high.alias("high"),
                            F.when(F.col("done"), F.col("tilt")).when((step > low) & (step < high), step)
                            .otherwise((low + high) / 2).alias("tilt"))
    return state.select(*keys, "tilt")


def _rounded(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for all documents of each length of one source.

    From the longest length down, each takes the copies that bring the words
    taken so far closest to the sum of the rates, so the last and shortest
    lengths make up for what rounding left.
    """
    rows = rows.sort_values("size", ascending=False)
    wanted, taken, copies = 0.0, 0, []
    for size, n, rate in zip(rows["size"], rows["n"], rows["rate"]):
        wanted += n * rate * size
        copies.append(int(min(max(round((wanted - taken) / size), n * math.floor(rate)), n * math.ceil(rate))))
        taken += copies[-1] * size
    return pd.DataFrame({"source": rows["source"], "size": rows["size"], "n": rows["n"], "copies": copies})


def mix(docs: DataFrame, size: str = "size", weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, cap: int = 2) -> DataFrame:
    """`docs` with the columns source_size, target and copies: how often the mix takes each document.

    docs has doc_id, source and a column `size` names (words, 0 or more) beside
    any others; its own columns of the three new names are replaced.  The targets are those of
    `source_targets`.  No document is taken more than `cap` times, and a
    source's words taken miss its target by about one short document.
    Documents without words are taken once, since they change no total.
    Which documents of a source and length get the extra copies depends on a
    hash of doc_id only, so reruns agree; null ids and repeated rows count like others.
    """
    docs = docs.drop("source_size", "target", "copies").withColumn("_deal", F.pmod(F.xxhash64("doc_id"), F.lit(_DEALS)))
    cells = staged(docs.groupBy(F.col("source").alias("name"), F.col(size).cast("long").alias("size"), "_deal").agg(F.count("*").alias("n")), "lengths")
    sizes = cells.groupBy("name").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).withColumnRenamed("name", "source")
    targets = source_targets(sizes, list(weights), share, cap)
    # From here on a number stands for the source, which may be null.
    targets = staged(targets.withColumn("id", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))), "targets")
    cells = cells.join(targets, cells["name"].eqNullSafe(targets["source"])) \
        .select(F.col("id").alias("source"), "name", "size", "_deal", "n", "source_size", "target")

    lengths = staged(cells.filter("size > 0").groupBy("source", "size", "source_size", "target").agg(F.sum("n").alias("n"))
                     .withColumn("band", F.length(F.conv(F.col("size").cast("string"), 10, 2)) - 1), "lengths")
    rate = F.least(F.exp(F.col("tilt") * F.col("size") / F.pow(F.lit(2.0), F.col("band"))), F.lit(float(cap)))
    rates = lengths.join(_tilts(lengths, float(cap)), ["source", "band"]).select("source", "size", "n", rate.alias("rate"))
    copies = rates.groupBy("source").applyInPandas(_rounded, "source int, size long, n long, copies long")

    before = Window.partitionBy("source", "size").orderBy("_deal").rowsBetween(Window.unboundedPreceding, -1)
    plan = cells.withColumn("_start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n") \
        .join(copies, ["source", "size"], "left") \
        .select(*names_of("name", "size", "_deal"), "_start", "source_size", "target", F.col("n").alias("_n"), F.col("copies").alias("_copies"))
    place = F.row_number().over(Window.partitionBy(*NAMES).orderBy("doc_id"))
    named = docs.withColumn("_size", F.col(size).cast("long")).select("*", *names_of("source", "_size", "_deal"))
    joined = named.withColumn("_place", place).join(staged(plan, "copies"), NAMES)
    upto = lambda k: F.expr(f"(_copies * (_start + _place - {k})) div _n")
    return joined.withColumn("copies", F.coalesce(upto(0) - upto(1), F.lit(1))) \
        .drop("_deal", "_place", "_size", "_start", "_n", "_copies", *NAMES)
