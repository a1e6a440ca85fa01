"""Loading the three raw inputs of one dataset and the silver table built from them."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.plans.files import file_system
from strata.session import use_utc
from strata.sources.tables import raw_logs, raw_reputation, raw_users, table_path

RAW_TABLES = ("logs_web", "users", "ip_reputation")


@dataclass
class RawInputs:
    logs: DataFrame
    users: DataFrame
    reputation: DataFrame


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Give CPU-heavy parsing at least one task per core.

    Parquet row groups cannot be split, so a small log table stored in a few
    row groups is scanned by a few tasks; it is redistributed round-robin.
    A large input already arrives in many splits and is left as it is.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def load_inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    """The three raw inputs; a missing one raises before anything is written."""
    use_utc(spark)
    for name in RAW_TABLES:
        fs, root = file_system(spark, table_path(data_dir, name))
        if not fs.exists(root):
            raise FileNotFoundError(f"raw input {name} not found at {table_path(data_dir, name)}")
    return RawInputs(spread(spark, raw_logs(spark, data_dir)), raw_users(spark, data_dir),
                     raw_reputation(spark, data_dir))


def input_fingerprint(spark: SparkSession, data_dir: str, names: tuple[str, ...] = RAW_TABLES, until: int | None = None) -> str:
    """A digest of every raw input file's path, length and modification time; with `until`, only of files as old as that.

    Only file metadata is listed (no data is read), so the check is cheap at
    any scale; any change to an input yields a new fingerprint.
    """
    digest = hashlib.sha1()
    for name in names:
        fs, root = file_system(spark, table_path(data_dir, name))
        if not fs.exists(root):
            raise FileNotFoundError(f"raw input {name} not found at {table_path(data_dir, name)}")
        files = fs.listFiles(root, True)
        entries = []
        while files.hasNext():
            status = files.next()
            if until is None or status.getModificationTime() <= until:
                entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode("utf-8"))
    return digest.hexdigest()
