"""Intermediate tables in the shared folder named by spark.checkpoint.dir."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def names_of(*columns: str) -> list[Column]:
    """Two 64-bit hashes that name a row's values in the given columns, nulls included.

    Neither is ever null, so a join on both and a window over both need the same
    distribution, and wide rows move once.
    """
    return [F.xxhash64(*columns).alias("_name1"), F.xxhash64(F.lit(1), *reversed(columns)).alias("_name2")]


NAMES = ["_name1", "_name2"]


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once to shared storage and read it back.

    Later steps then neither repeat the work above it nor depend on the
    executors that did it.  The folder is left to the retention rule of the
    checkpoint directory.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/strata-llm/{purpose}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
