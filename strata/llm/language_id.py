"""Language identification with string kernels.

Two texts are alike as far as they hold the same character n-grams.  The kernel
is the blended-spectrum presence kernel: the number of n-grams of 1 to 4
characters that both texts hold, divided by the geometric mean of the numbers
that each holds.  A bounded set of landmark texts (Nystroem's method) stands for
the whole kernel matrix, and one ridge regression per language, against the
rest, is fitted in the space that the landmarks span.

A fitted model is one matrix of n-gram weights, the landmarks' presence rows
times their coefficients, so scoring a batch of texts is one product of their
sparse presence matrix with it.

A very long text holds almost every short n-gram, whatever its language.  Texts
are therefore compared in pieces of one page, and a text's scores are the means
of its pieces' scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"

#: n-grams are told apart by a hash of this many bits.
GRAM_BITS = 17
#: Odd multipliers of the hash, one for each place of an n-gram.
_PLACES = np.array([2654435761, 2246822519, 3266489917, 668265263], dtype=np.uint32)
#: Characters in the longest piece of a text.
PIECE = 4096


@dataclass(frozen=True)
class LanguageModel:
    """weights: n-gram x language; a piece's scores are the sum of its n-grams' rows over the root of their number."""

    languages: list[str]
    weights: np.ndarray


def _pieces(text: str | None) -> Iterator[str]:
    """The whole text in lower case, cut evenly, without the pieces that hold no letter."""
    text = (text or "").lower()
    size = math.ceil(len(text) / max(1, math.ceil(len(text) / PIECE)))
    for start in range(0, len(text), size or 1):
        piece = text[start:start + size]
        if any(map(str.isalpha, piece)):
            yield piece


def _present(piece: str, seen: np.ndarray) -> np.ndarray:
    """The distinct n-grams of a piece, as hashes in ascending order; `seen` is a table of flags, all false before and after."""
    codes = np.frombuffer(piece.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint32)
    gram, shift = codes * _PLACES[0], np.uint32(32 - GRAM_BITS)
    seen[gram >> shift] = True
    for n in range(1, min(len(_PLACES), len(codes))):
        gram = (gram[:-1] ^ (gram[:-1] >> np.uint32(15))) + codes[n:] * _PLACES[n]
        seen[gram >> shift] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


def _sample(labelled: DataFrame, per_language: int, in_all: int) -> DataFrame:
    """Different texts of each language, chosen by a hash of the text alone: as many as both bounds allow, but one at least."""
    rows = labelled.filter("lang is not null and text is not null and text <> ''") \
        .withColumn("u", F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53)))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("u").alias("n"))
    languages = F.count("*").over(Window.partitionBy(F.lit(0)))  # one row for each language
    share = F.least(F.lit(per_language), F.greatest(F.lit(1), F.floor(in_all / languages)))
    rates = sizes.select(F.col("lang").alias("of"), share.alias("share"), ((1.5 * share + 20) / F.col("n")).alias("rate"))
    drawn = rows.join(F.broadcast(rates), F.col("lang") == F.col("of")).filter("u < rate") \
        .select("lang", "text", "u", "share").dropDuplicates(["lang", "text"])
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("u", "text"))
    return drawn.withColumn("turn", turn).filter(F.col("turn") <= F.col("share"))


def _flags(batches):
    seen = np.zeros(1 << GRAM_BITS, dtype=bool)
    for batch in batches:
        kept, rows = [], []
        for at, (text, turn) in enumerate(zip(batch.column("text"), batch.column("turn").to_pylist())):
            if pieces := list(_pieces(text.as_py())):
                flags = np.zeros(1 << GRAM_BITS, dtype=np.uint8)
                flags[_present(pieces[turn % len(pieces)], seen)] = 1
                kept.append(at)
                rows.append(np.packbits(flags).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(kept, pa.int64())), batch.column("turn").take(pa.array(kept, pa.int64())),
                                          pa.array(rows, pa.binary())], names=["lang", "turn", "flags"])


def fit(labelled: DataFrame, per_language: int = 300, landmarks: int = 60, ridge: float = 0.01, in_all: int = 12_000) -> LanguageModel:
    """Fit on the columns `text` and `lang` of `labelled`; rows that lack either, or any letter, are left out.

    per_language and in_all bound the texts used, and landmarks those of each
    language that span the kernel space.  One piece of each text is learned
    from.  Only its presence flags, 16 KB, reach the driver.  Without any
    labelled text the model knows no language and finds every text undetermined.
    """
    rows = _sample(labelled.select("text", "lang"), per_language, in_all).mapInArrow(_flags, "lang string, turn int, flags binary")
    rows = sorted(rows.collect(), key=lambda r: (r.lang, r.turn))
    names = sorted({r.lang for r in rows})
    if not names:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), np.float32))
    flags = np.array([np.frombuffer(r.flags, np.uint64) for r in rows])
    held = np.bitwise_count(flags).sum(axis=1, dtype=np.int64)
    share = max(1, landmarks * min(1, in_all / per_language / len(names)))
    is_landmark = np.array([r.turn <= share for r in rows])
    marks, roots = flags[is_landmark], np.sqrt(held[is_landmark])

    kernel = np.array([np.bitwise_count(flags & mark).sum(axis=1, dtype=np.int64) for mark in marks]).T
    kernel = kernel / np.sqrt(held)[:, None] / roots
    values, vectors = np.linalg.eigh(kernel[is_landmark])
    kept = values > values[-1] * 1e-9
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    space = kernel @ whiten
    wanted = np.where(np.array([r.lang for r in rows])[:, None] == np.array(names), 1.0, -1.0)
    fitted = np.linalg.solve(space.T @ space + ridge * len(rows) / len(names) * np.eye(space.shape[1]), space.T @ wanted)
    by_mark = whiten @ fitted / roots[:, None]
    weights = np.zeros((1 << GRAM_BITS, len(names)))
    for mark, row in zip(marks, by_mark):
        weights[np.flatnonzero(np.unpackbits(mark.view(np.uint8)))] += row
    return LanguageModel(names, weights.astype(np.float32))


def _score(texts: pd.Series, model: LanguageModel) -> pd.DataFrame:
    totals, parts = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    seen = np.zeros(1 << GRAM_BITS, dtype=bool)
    pieces = ((i, piece) for i, text in enumerate(texts) for piece in _pieces(text))
    while model.languages and (some := list(islice(pieces, 64))):
        rows, grams = [i for i, _ in some], [_present(piece, seen) for _, piece in some]
        sizes = np.array([len(g) for g in grams])
        product = np.add.reduceat(model.weights[np.concatenate(grams)], np.r_[0, sizes.cumsum()[:-1]], axis=0)
        np.add.at(totals, rows, product / np.sqrt(sizes)[:, None])
        np.add.at(parts, rows, 1)
    names, scores, known = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts)), parts > 0
    if known.any():
        means = totals[known] / parts[known, None]
        names[known] = np.array(model.languages, dtype=object)[means.argmax(axis=1)]
        scores[known] = np.clip((means.max(axis=1) + 1) / 2, 0, 1)
    return pd.DataFrame({"lang": names, "score": scores})


def language(model: LanguageModel, docs: DataFrame, text: str = "text") -> Column:
    """struct<lang, score> for the whole text in a column of `docs`.

    score maps the winning regression's value from -1..1 to 0..1.  A null text,
    or one without any letter, is 'und' with score 0.  Equal scores go to the first language in
    alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _score(texts, shared.value)

    return F.pandas_udf(scored, "lang string, score double").asNondeterministic()(docs[text])
