"""From raw documents to training tokens, in four stages.

Each stage is a function of (spark, docs, sf_dir) that works on all documents
its predecessor kept.  `run` writes each stage's result to shared storage and
hands it on, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language_id, mixing, sentencepiece_codec, simhash
from strata.llm.queries import table, vocabulary
from strata.llm.staging import staged


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or without any letter, which have no language, and label those without a label.

    Where no text is labelled, no language can be learned, and letters alone decide.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_id.language(model, docs))
    return found.filter(F.col("_found.lang") != language_id.UNDETERMINED) \
        .withColumn("lang", F.coalesce("lang", "_found.lang")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are within three bits."""
    return simhash.one_of_each(docs, shingle_words=3, distance=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    rows = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("row"))
    return mixing.mix(rows).select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, as little-endian unsigned 32-bit integers."""
    coded = sentencepiece_codec.encode_documents(docs, vocabulary("piece_bpe_32k.model"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("token ids", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
