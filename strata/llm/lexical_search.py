"""Ranked search for words: the documents that score highest for each of a set of queries.

Documents are scored term at a time, in blocks.  A block's postings give a score
so far (an accumulator) to every document that holds a query's rarest term, then
its next rarest, and so on.  Once all terms left could not lift a new document to
the kth best score, no more accumulators are made; the later, frequent terms only
update those that exist.  So each document returned has its exact score.

Three steps, each over all documents: terms of the queries are counted in every
text and written as postings; document frequencies and lengths are summed over
them; then every task searches its blocks for all queries and passes on k
documents for each, of which the best k overall remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged

#: Bytes of a text to bytes of words and blanks: A-Z in lower case, other ASCII but digits and a-z blank.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Texts of queries that are searched in one pass hold at most so many bytes together.
_QUERY_BYTES = 8_000_000
#: Documents and postings of one block.
_BLOCK_DOCS, _BLOCK_POSTINGS = 1 << 16, 1 << 24


def terms_of(text: bytes) -> list[bytes]:
    """Words of a whole text in UTF-8: runs of letters and digits of ASCII and of all characters beyond it."""
    return text.translate(_FOLD).split()


def _postings(batches, numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Length of each text, and how often it holds each numbered term; numbers start at 1."""
    for batch in batches:
        lengths, ends, terms, times = [], [0], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for text in batch.column("text"):
            words = terms_of(bytes(text.as_buffer() or b""))
            held, n = np.unique(np.fromiter(filter(None, map(numbers.get, words)), np.int32), return_counts=True)
            lengths.append(len(words))
            ends.append(ends[-1] + len(held))
            terms.append(held)
            times.append(n)
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x), pa.int32())) for x in (terms, times)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])


def best_of_block(terms: list[tuple[int, int]], postings: dict[int, tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the documents in a block that can be among the best k, given that k others score `least`.

    terms: a query's terms and their weights, rarest first.  postings: for each
    term the places of the documents that hold it, and their gains, which the
    term's weight multiplies.
    """
    held = [(weight, *postings[term]) for term, weight in terms if term in postings]
    most_left = np.cumsum([weight * int(gains.max()) for weight, _, gains in reversed(held)])[::-1]
    scores, making = np.zeros(n_docs, np.int64), True

    def kth() -> int:
        so_far = scores[scores > 0]
        return max(least, int(np.partition(so_far, -k)[-k])) if len(so_far) >= k else least

    for (weight, docs, gains), most in zip(held, most_left):
        if making:
            least = kth()
            making = most >= least  # with an equal score, a new document could still win by its id
        if not making:
            made = scores[docs] > 0
            docs, gains = docs[made], gains[made]
        scores[docs] += weight * gains
    places = np.flatnonzero(scores >= max(kth(), 1))
    return places, scores[places]


def _blocks(batches) -> Iterator[pa.Table]:
    held, docs, postings = [], 0, 0
    for batch in batches:
        held.append(batch)
        docs, postings = docs + batch.num_rows, postings + len(batch.column("terms").flatten())
        if docs >= _BLOCK_DOCS or postings >= _BLOCK_POSTINGS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, docs, postings = [], 0, 0
    if docs:
        yield pa.Table.from_batches(held).combine_chunks()


def _inverted(block: pa.Table, n_docs: int, n_terms: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Places and gains of the documents that hold each term."""
    lists, times = block.column("terms").chunk(0), block.column("times").chunk(0).flatten().to_numpy().astype(np.int64)
    docs, terms = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
    length = 100 - 50 + 50 * block.column("n").to_numpy() * n_docs // max(n_terms, 1)
    gains = 1_000_000_000 * times // (1000 * times + 20 * length[docs])
    order = np.argsort(terms, kind="stable")
    terms, docs, gains = terms[order], docs[order], gains[order]
    starts = np.flatnonzero(np.diff(terms, prepend=0))
    return {int(terms[a]): (docs[a:b], gains[a:b]) for a, b in zip(starts, [*starts[1:], len(terms)])}


def _searched(batches, queries: list[list[tuple[int, int]]], n_docs: int, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """(query, doc_id, score) of a task's best k documents for each query; equal scores go by doc_id."""
    none = np.zeros(0, np.int64)
    best = [(none, none)] * len(queries)
    for block in _blocks(batches):
        ids, postings = block.column("doc_id").to_numpy(), _inverted(block, n_docs, n_terms)
        for i, terms in enumerate(queries):
            docs, scores = best[i]
            places, new = best_of_block(terms, postings, len(ids), k, int(scores[-1]) if len(scores) == k else 0)
            docs, scores = np.concatenate([docs, ids[places]]), np.concatenate([scores, new])
            first = np.lexsort((docs, -scores))[:k]
            best[i] = docs[first], scores[first]
    for i, (docs, scores) in enumerate(best):
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), i), pa.int32()), pa.array(docs), pa.array(scores)], names=["query", "doc_id", "score"])


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Results for queries few enough to be held by every task."""
    spark = docs.sparkSession
    rows = items.select("item_id", F.collect_list("text").over(Window.partitionBy("item_id")).alias("texts")).distinct().collect()
    words = [sorted({word for text in row.texts for word in terms_of(text.encode())}) for row in rows]
    numbers = {word: i for i, word in enumerate(sorted(set().union(*words)), start=1)}
    shared = spark.sparkContext.broadcast(numbers)
    index = staged(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _postings(batches, shared.value), "doc_id long, n long, terms array<int>, times array<int>"), "postings")

    n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for term, df in frequency.items()}
    rarest_first = [sorted(((numbers[w], weight[numbers[w]]) for w in query if weight.get(numbers[w])), key=lambda t: (frequency[t[0]], t)) for query in words]
    queries = spark.sparkContext.broadcast(rarest_first)
    found = index.filter("doc_id is not null").mapInArrow(
        lambda batches: _searched(batches, queries.value, n_docs, n_terms, k), "query int, doc_id long, score long")

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents of `docs` (doc_id, text) for each of `items` (item_id, text).

    A document's score is the sum over the query's different terms of
    weight * (1000000000 * tf div (1000 * tf + 20 * m)), with the weight
    floor(1000 * ln((2 * N + 2) / (2 * df + 1))) and m = 50 + (50 * n * N div L):
    tf is how often the document holds the term, df how many documents do, n the
    document's terms, N the documents with any term and L all their terms.

    Only scores above 0 count, and equal ones go by doc_id, so a query may have
    fewer than k results, or none.  Null texts have no terms.  Items with the
    same id are one query with the terms of all.  Repeated documents are ranked
    each; those without an id count in N, L and df, but aren't returned.  Other columns are left out.

    Every pass over the documents answers as many queries as fit into a task's memory.
    """
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // _QUERY_BYTES + 1
    turn = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    return reduce(DataFrame.unionByName, [_search(docs, items.filter(turn == i), k) for i in range(passes)])
