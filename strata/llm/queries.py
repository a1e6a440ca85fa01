"""The operators applied to whole tables of a folder: documents, embeddings and conversations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    language_id, lexical_search, licenses, mixing, sentencepiece_codec, shards, simhash, token_files,
    vector_dedup, vector_topk)
from strata.llm.staging import staged
from strata.session import checkpoint_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(file: str) -> str:
    """Path of a tokenizer's file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of about four fifths of them.

    A fifth, told by a checksum of doc_id, is held out to measure accuracy.
    Rows without an id are held out as well.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang") \
        .withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)))
    model = language_id.fit(docs.filter("not held_out"))
    return docs.withColumn("found", language_id.language(model, docs)) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 in turn, takes of each document."""
    docs = table(spark, data_dir, "documents")
    sized = staged(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def sentencepiece_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and checksums of every document's SentencePiece ids and of the text decoded from them."""
    coded = sentencepiece_codec.encode_documents(table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near duplicates it belongs to."""
    docs = table(spark, data_dir, "documents")
    prints = staged(docs.select("doc_id", simhash.fingerprint(F.col("text")).alias("fingerprint")), "prints")
    found = simhash.near_duplicates(prints)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every embedding with others at a cosine of at least 0.95, and its component."""
    return vector_dedup.near_vectors(table(spark, data_dir, "embeddings"), cosine=0.95)


def best_vector_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings most alike to each hundredth one, by inner product of components in steps of 1/1024."""
    vectors = table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return vector_topk.top_products(vectors.filter(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 100 == 0, k=10)


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from token files written for them."""
    path = f"{checkpoint_dir(spark)}/strata-llm/token-files-{uuid.uuid4().hex[:12]}"
    token_files.write_token_files(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document: by the basic phrases alone, and with notices and identifier tags."""
    found = licenses.scan(table(spark, data_dir, "documents"))
    base = F.filter("notices", lambda n: n.phrase.isin(*licenses.NAMES))
    words = F.transform(base, lambda n: n.word)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    tags = F.flatten(F.transform("expressions", lambda e: e.labels))
    # A tag states the licence outright; each notice halves the doubt that is left.
    score = F.when(F.size("expressions") > 0, 1.0).otherwise(1 - F.pow(F.lit(0.5), F.size("notices")))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        joined(F.transform(base, lambda n: n.label)).alias("base_labels"),
        joined(F.concat(F.transform("notices", lambda n: n.label), tags)).alias("labels"), score.alias("score"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards whose row counts differ by at most one."""
    text = F.encode("text", "UTF-8")
    docs = staged(table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32")), "sizes")
    return shards.shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_of_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents whose words match each benchmark item best."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=50)
