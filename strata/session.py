"""Session settings and storage locations.

All event-time logic is defined in UTC, so every entry point pins the session
time zone.  Tables are written under a *lake directory*; checkpoints (streaming
state, lineage cuts) go under the cluster's shared checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "strata.lake.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "strata", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: days, hours and weeks are UTC periods."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the cluster (spark.checkpoint.dir)."""
    value = _conf(spark, CHECKPOINT_DIR_CONF)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(e.g. an HDFS or object-store path) before running strata jobs")
    return value.rstrip("/")


def lake_dir(spark: SparkSession) -> str:
    """Root under which bronze, silver and gold tables are written.

    `strata.lake.dir` when set, else a `strata-lake` folder in the shared
    checkpoint directory.
    """
    value = _conf(spark, LAKE_DIR_CONF)
    if value:
        return value.rstrip("/")
    return checkpoint_dir(spark) + "/strata-lake"


def dataset_dir(spark: SparkSession, source_dir: str) -> str:
    """A lake folder dedicated to one input dataset (one folder of raw tables)."""
    path = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    name = os.path.basename(path.rstrip("/")) or "data"
    return f"{lake_dir(spark)}/{name}-{digest}"


def fresh_dir(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """A new, never-used folder for one run of a job that must start empty."""
    return f"{dataset_dir(spark, source_dir)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"
