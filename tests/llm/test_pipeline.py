"""The corpus pipeline's stages on a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = docs.limit(3).withColumn("doc_id", F.col("doc_id") + 10_000).withColumn("text", F.lit(None).cast("string"))
    first, second, third, last = (stage for _, stage in corpus_pipeline.STAGES)
    half = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    known = first(spark, half.unionByName(odd), small_dir)
    assert known.columns == docs.columns and known.count() == docs.count()
    letters = docs.filter("lang is not null").select("doc_id", F.col("lang").alias("own"))
    assert known.filter("lang is null").count() == 0 and known.join(letters, "doc_id").filter("lang <> own").count() <= 0.05 * docs.count()
    unlabelled = docs.unionByName(odd).unionByName(odd.withColumn("text", F.lit("12 + 34"))).withColumn("lang", F.lit(None).cast("string"))
    assert first(spark, unlabelled, small_dir).count() == docs.count()
    alone = second(spark, known.unionByName(known), small_dir)
    assert alone.columns == docs.columns and 0.5 * docs.count() < alone.count() < docs.count()
    assert alone.select("doc_id").distinct().count() == alone.count()
    own = alone.withColumns({"target": F.lit("x"), "copies": F.lit("y"), "size": F.lit("z")})
    assert third(spark, own, small_dir).select("target", "copies", "size").distinct().collect() == [("x", "y", "z")]
    mixed = third(spark, alone, small_dir)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() > 0.5 * alone.count()
    assert last(spark, mixed, small_dir).filter("n_tokens > 2").count() == mixed.count()
    for stage in (first, second, third, last):
        assert stage(spark, docs.limit(0), small_dir).count() == 0
