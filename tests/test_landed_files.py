"""Landed files with other headers or old dates, and layers without any row, on made-up log lines."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from strata.functions.parsing import int32
from strata.operators import quality
from strata.plans import layers
from strata.plans.lake import Lake
from tests.test_edge_cases import LOG_SCHEMA, REP_SCHEMA, USER_SCHEMA, log


def land(folder, name: str, columns: list[str], rows: int, days_old: float = 0) -> None:
    lines = [",".join(columns)] + [",".join(f"{c}-{name}-{i}" for c in columns) for i in range(rows)]
    path = folder / name
    path.write_text("\n".join(lines) + "\n")
    os.utime(path, (time.time() - days_old * 86400,) * 2)


def test_layers_without_rows_are_readable(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    logs = spark.createDataFrame([log(user=""), log(user=None)], LOG_SCHEMA)
    events = layers.write_silver(spark, logs, spark.createDataFrame([], USER_SCHEMA), spark.createDataFrame([], REP_SCHEMA), lake)
    assert events.count() == 0 and layers.read_rejects(spark, lake).count() == 0
    assert {name: df.count() for name, df in layers.write_gold(spark, events, lake).items()} == dict.fromkeys(layers.GOLD_TABLES, 0)


def test_a_final_line_end_is_not_part_of_a_number(spark):
    assert spark.createDataFrame([("200\n",), ("200 ",)], "t string").select(int32(F.col("t"))).collect() == [(None,), (200,)]


def test_country_report(spark):
    values = ["ES", "es", " ES", " es", "Spain", "", None, "XX", "xx", "E5", "FR\u00a0", "es"]
    users = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "_id string, country string")
    found = {r.country: tuple(r)[1:] for r in quality.user_country_normalization_report(quality.normalized_countries(users)).collect()}
    assert found == {"es": ("ES", True, False, False, 2), " ES": ("ES", False, True, False, 1), " es": ("ES", True, True, False, 1),
                     "Spain": ("XX", True, False, True, 1), "": ("XX", False, False, True, 1), None: ("XX", False, False, True, 1),
                     "XX": ("XX", False, False, True, 1), "xx": ("XX", True, False, True, 1), "E5": ("XX", False, False, True, 1),
                     "FR\u00a0": ("FR", False, True, False, 1)}
