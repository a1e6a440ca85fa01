"""Incremental gold maintenance and the watermark rule, on rows and files the tests build."""

from __future__ import annotations

import csv
import datetime as dt
import os

from pyspark.sql import functions as F

from strata.operators import gold
from strata.operators.joins import JoinPlan
from strata.schemas import LOG_COLUMNS
from strata.streaming import jobs
from tests.compare import assert_same_rows
from tests.test_edge_cases import _silver, event


def test_states_of_all_batches_give_the_batch_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MERGED_BATCHES", 2)
    t, hours = dt.datetime(2024, 3, 10, 12, 0, 0), dt.timedelta(hours=1)
    batches = [
        [event("e1", t, user="u1", url="/a"), event("e2", t + hours, user="u1", url="/b"), event("e3", t, user="u2", status=503, agent="x")],
        # A late row before u1's first event, and rows of another day and week.
        [event("e0", t - 30 * hours, user="u1", url="/late", status=500, agent="y"), event("e4", t + 24 * hours, user="u2", flag=1, risk="critical")],
        [],
        [event("e5", t, user="u2", status=503, agent="w", latency=70, premium=True), event("e1", t, user="u1", url="/a")],
        [event("e6", t + 48 * hours, user="u3", ip="9.9.9.9", risk="high", flag=1)],
    ]
    maintainer = jobs.GoldMaintainer(str(tmp_path / "gold"))
    for i in (0, 1, 1, 2, 3, 3, 4):  # two of them again, as after a failure
        maintainer.apply(spark, _silver(spark, batches[i]), i)
    everything = _silver(spark, sum(batches, []))
    for name, fn in gold.GOLD_TABLES.items():
        assert_same_rows(maintainer.read(spark, name), fn(everything).toPandas())
    journey = maintainer.read(spark, "user_journey_metrics").where(F.col("user_id") == "u1").first()
    assert journey.navigation_path[0] == "/late" and journey.journey_date == dt.date(2024, 3, 9)


def test_states_are_read_from_few_runs():
    assert jobs.covering_runs(0) == []
    assert jobs.covering_runs(7) == [(i, i) for i in range(7)]
    assert jobs.covering_runs(64 + 8 + 2) == [(0, 63), (64, 71), (72, 72), (73, 73)]
    for n in range(600):
        runs = jobs.covering_runs(n)
        assert [i for first, last in runs for i in range(first, last + 1)] == list(range(n)) and len(runs) <= 28


def test_maintained_tables_need_only_their_own_events_and_columns(spark, tmp_path):
    t = dt.datetime(2024, 3, 10, 12, 0, 0)
    events = _silver(spark, [event("e1", t, user="u1"), event("e2", t, user="u2", status=503, agent="x"), event("e3", t, ip="9.9.9.9", risk="high", flag=1)])
    for name, fn in gold.GOLD_TABLES.items():
        maintainer = jobs.GoldMaintainer(str(tmp_path / name), [name])
        used = maintainer.used(events)
        assert len(used.columns) < len(events.columns)
        maintainer.apply(spark, used, 0)
        assert_same_rows(maintainer.read(spark, name), fn(events).toPandas())
    assert [r.user_id for r in jobs.GoldMaintainer("", ["server_errors_analysis"]).used(events).collect()] == ["u2"]


def _land(root, name, rows, mtime):
    """Write a small landed log file; its lines are made up for the test."""
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as handle:
        writer = csv.writer(handle, quoting=csv.QUOTE_NOTNULL)
        writer.writerow(LOG_COLUMNS)
        for event_id, ts in rows:
            writer.writerow([event_id, ts, "u1", "1.1.1.1", "GET", "/", "200", "1", "1", "a", "0"])
    os.utime(path, (mtime, mtime))


def test_a_large_dimension_is_joined_without_reading_the_batch_for_it(spark, monkeypatch):
    monkeypatch.setattr(jobs, "DEFAULT_MAX_BROADCAST_BYTES", 0)
    users = spark.createDataFrame([(f"u{i}", f"name{i}", "ES", True) for i in (1, 1, 2)], "_id string, username string, country string, is_premium boolean") \
        .withColumns({"email": F.lit(None).cast("string"), "role": F.lit("admin")})
    reputation = spark.createDataFrame([("10.0.0.1", "high", "scanner", "feed")], "ip string, risk_level string, threat_type string, source string")
    enricher = jobs.Enricher.for_snapshots(users, reputation)
    assert enricher.user_plan == enricher.ip_plan == JoinPlan(broadcast=False)
    # Log lines made up for this test: a user with two documents, one with none, and a rejected time.
    lines = [(str(i), when, user, "10.0.0.1") for i, (when, user) in enumerate([("1700000000", "u1"), ("1700000001", "u9"), ("never", "u2")])]
    logs = spark.createDataFrame(lines, "event_id string, event_ts string, user_id string, ip_address string").withColumns(
        {c: F.lit("200") for c in [*LOG_COLUMNS, "source_file"] if c not in ("event_id", "event_ts", "user_id", "ip_address")})
    rows = sorted((r.event_id, r.user_name, r.ip_risk_level, r.rejected is None) for r in enricher.lines(logs).collect())
    assert rows == [("0", "name1", "high", True)] * 2 + [("1", "Anonymous", "high", True), ("2", "Anonymous", "unknown", False)]
