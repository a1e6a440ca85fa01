"""Edge cases of parsing, defaults, joins and gold measures, on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.parsing import event_time, int32
from strata.operators import gold, quality
from strata.operators.joins import JoinPlan, left_join_dimension, plan_dimension_join
from strata.operators.silver import silver_events, silver_lines
from strata.schemas import LOG_COLUMNS

LOG_SCHEMA = ", ".join(f"{c} string" for c in LOG_COLUMNS + ["source_file"])
USER_SCHEMA = ("_id string, username string, email string, role string, country string, "
               "created_at string, is_premium boolean, risk_score double")
REP_SCHEMA = "_id string, ip string, source string, risk_level string, threat_type string, last_seen string"


def log(event_id="e1", ts="2024-03-05T14:03:09Z", user="u1", ip="1.1.1.1", method="GET", url="/",
        status="200", size="100", latency="10", agent="a", flag="0", source="f1"):
    return (event_id, ts, user, ip, method, url, status, size, latency, agent, flag, source)


SAME_INSTANT = ["2024-03-05T14:03:09Z", "2024-03-05T14:03:09.123Z", "2024-03-05T16:03:09+02:00",
                "2024-03-05T11:03:09-03:00", "2024-03-05 14:03:09", " 2024-03-05T14:03:09Z ",
                "1709647389", "05/03/2024 14:03:09", "20240305140309", "2024-03-05T14:03:09"]
INVALID_TIMES = ["", "N/A", "-", "yesterday", "2024-02-30T25:61:00Z", "0000-00-00 00:00:00",
                 "2024-02-30T10:00:00Z", "2024-03-05T24:00:00Z", "2024-03-05T14:03:60Z",
                 "31/02/2024 10:00:00", "20241305140309", "2024-03-05T14:03Z", "12345678901",
                 "2024-03-05T14:03:09+2:00", None]


def test_every_time_form_gives_one_instant(spark):
    df = spark.createDataFrame([(t,) for t in SAME_INSTANT], "t string")
    got = {r[0] for r in df.select(event_time(F.col("t"))).collect()}
    assert got == {dt.datetime(2024, 3, 5, 14, 3, 9)}


def test_impossible_or_unknown_times_are_null(spark):
    df = spark.createDataFrame([(t,) for t in INVALID_TIMES], "t string")
    assert [r[0] for r in df.select(event_time(F.col("t"))).collect()] == [None] * len(INVALID_TIMES)


def test_event_time_does_not_depend_on_the_session_zone(spark):
    # The first hour doesn't exist in New York.
    texts = ["2024-03-10T02:30:00Z", "10/03/2024 02:30:00", "20240310023000", "2024-03-10 08:00:00.9+05:30", "1710037800"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = spark.createDataFrame([(t,) for t in texts], "t string")
        assert {r[0] for r in frame.select(F.unix_seconds(event_time(F.col("t")))).collect()} == {1710037800}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("text,expected", [
    ("200", 200), (" 2048", 2048), ("-1", -1), ("999", 999), ("+7", 7), (" 404 ", 404),
    ("200.0", None), ("1e3", None), ("12.5", None), ("N/A", None), ("", None), ("3000000000", None),
    ("true", None), ("2OO", None), ("timeout", None), (None, None), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), ("2147483648", None),
])
def test_integer_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(int32(F.col("t"))).first()[0] == expected


def test_silver_defaults_fanout_and_rejects(spark):
    # Log lines, accounts and reputation entries below are made up for the test.
    logs = spark.createDataFrame([
        log("e1", user="u1", ip="9.9.9.9"),                 # known user, unlisted address
        log("e2", user="u2", ip="1.1.1.1"),                 # known user with empty fields, listed twice
        log("e3", user="nobody", ip=None, size="N/A", latency="12.5", flag="true"),
        log("e4", user="", ip="1.1.1.1"),                   # anonymous: dropped
        log("e5", user=None),                               # anonymous: dropped
        log("e6", ts="yesterday", user="u1"),               # rejected: time
        log("e7", ts=None, status="2OO", user="u1"),        # rejected: both
        log("e8", status="", user="u1"),                    # rejected: status
    ], LOG_SCHEMA)
    users = spark.createDataFrame([
        ("u1", "ana", "ana@example.com", "admin", "ES", "", True, 0.2),
        ("u2", "", None, "", "", None, None, None),
    ], USER_SCHEMA)
    rep = spark.createDataFrame([
        ("r1", "1.1.1.1", "feed_a", "high", "scanner", ""),
        ("r2", "1.1.1.1", "feed_b", "", None, ""),
    ], REP_SCHEMA)
    rows = {(r.event_id, r.ip_risk_level): r for r in silver_events(logs, users, rep).collect()}
    assert set(rows) == {("e1", "unknown"), ("e2", "high"), ("e2", "unknown"), ("e3", "unknown")}
    e1 = rows[("e1", "unknown")]
    assert (e1.user_name, e1.user_role, e1.user_country, e1.user_is_premium) == ("ana", "admin", "ES", True)
    assert (e1.ip_threat_type, e1.ip_source) == ("benign", "")
    e2 = rows[("e2", "unknown")]
    assert (e2.user_name, e2.user_email, e2.user_role, e2.user_country, e2.user_is_premium) == \
        ("Anonymous", "", "guest", "XX", False)
    assert rows[("e2", "high")].ip_source == "feed_a"
    e3 = rows[("e3", "unknown")]
    assert (e3.user_name, e3.ip_address, e3.bytes_sent, e3.response_time_ms, e3.is_suspicious) == \
        ("Anonymous", "", 0, 0, 0)
    # Rejected lines come from the same parse, once each, also where documents are listed twice.
    lines = silver_lines(logs, users, rep.unionByName(rep), carry=()).collect()
    rejected = {r.rejected.event_id: r.rejected for r in lines if r.rejected}
    assert {i: r.reason for i, r in rejected.items()} == {"e6": "event_ts", "e7": "event_ts,status_code", "e8": "status_code"}
    assert rejected["e7"].event_ts is None and rejected["e7"].status_code == "2OO" and len(lines) == 3 + 6


def _silver(spark, rows):
    cols = ("event_id string, event_ts timestamp, user_id string, ip_address string, http_method string, "
            "url_path string, status_code int, bytes_sent int, response_time_ms int, user_agent string, "
            "is_suspicious int, user_name string, user_email string, user_role string, user_country string, "
            "user_is_premium boolean, ip_risk_level string, ip_threat_type string, ip_source string")
    return spark.createDataFrame(rows, cols)


def event(event_id, ts, user="u1", ip="1.1.1.1", url="/", status=200, latency=10, agent="a", flag=0,
          risk="low", country="ES", premium=False, method="GET"):
    return (event_id, ts, user, ip, method, url, status, 100, latency, agent, flag, "n", "e", "r",
            country, premium, risk, "benign", "")


def test_alert_threshold_is_strict(spark):
    t = dt.datetime(2024, 3, 5, 12, 0, 0)
    # 5 suspicious rows (50) on one address (2) = 52; 4 suspicious (40) + 5 addresses (10) = 50.
    rows = [event(f"a{i}", t, user="u52", flag=1) for i in range(5)]
    rows += [event(f"b{i}", t, user="u50", ip=f"10.0.0.{i}", flag=1 if i < 4 else 0) for i in range(5)]
    alerts = {r.user_id: r.calculated_risk_score for r in gold.user_security_alerts(_silver(spark, rows)).collect()}
    assert alerts == {"u52": 52}


def test_off_hours_boundaries(spark):
    times = [dt.datetime(2024, 3, 5, h, m, 0) for h, m in ((5, 59), (6, 0), (22, 59), (23, 0))]
    rows = [event(f"e{i}", t) for i, t in enumerate(times)]
    scores = gold.user_security_scores(_silver(spark, rows)).first()
    assert scores.off_hours_activity == 2


def test_week_boundary_and_unknown_country(spark):
    rows = [event("e1", dt.datetime(2024, 3, 10, 23, 59, 59), country="XX"),
            event("e2", dt.datetime(2024, 3, 11, 0, 0, 0), country="es")]
    weeks = {r.week_start: r.total_requests for r in gold.weekly_trends(_silver(spark, rows)).collect()}
    assert weeks == {dt.date(2024, 3, 4): 1, dt.date(2024, 3, 11): 1}
    countries = {r.user_country for r in gold.geographic_activity(_silver(spark, rows)).collect()}
    assert countries == {"es"}
    kpis = gold.executive_daily_kpis(_silver(spark, rows)).collect()
    assert sum(r.countries_served for r in kpis) == 2


def test_percentiles_interpolate(spark):
    t = dt.datetime(2024, 3, 5, 9, 0, 0)
    rows = [event(f"e{i}", t, latency=v) for i, v in enumerate((100, 200, 300, 400))]
    r = gold.endpoint_performance(_silver(spark, rows)).first()
    assert (r.p50_latency_ms, r.p95_latency_ms) == (250.0, 385.0)
    assert abs(r.p99_latency_ms - 397.0) < 1e-9


def test_first_five_is_stable_and_minutes_count_boundaries(spark):
    base = dt.datetime(2024, 3, 5, 9, 0, 59)
    later = dt.datetime(2024, 3, 5, 9, 1, 0)
    rows = [event("e7", later, url="/g"), event("e3", base, url="/c"), event("e1", base, url="/a"),
            event("e2", base, url="/b"), event("e2", base, url="/a"), event("e5", later, url="/e"),
            event("e6", later, url="/f")]
    r = gold.user_journey_metrics(_silver(spark, rows)).first()
    assert r.navigation_path == ["/a", "/a", "/b", "/c", "/e"]
    assert r.session_duration_minutes == 1
    errors = [event(f"x{i}", base, status=503, agent=f"agent{i % 3}") for i in range(7)]
    sample = gold.server_errors_analysis(_silver(spark, errors)).first().sample_user_agents
    assert sample == ["agent0", "agent1", "agent2", "agent0", "agent1"]


def test_empty_silver_gives_empty_tables_with_schemas(spark):
    empty = _silver(spark, [])
    for name, fn in gold.GOLD_TABLES.items():
        out = fn(empty)
        assert out.count() == 0, name
        assert len(out.columns) > 3, name


def test_salted_shuffle_join_equals_broadcast_join(spark):
    # One hot key holding most rows, plus nulls and unmatched keys.
    fact = spark.range(20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 3 == 1, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        F.col("id"))
    dim = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k2", 4), ("absent", 5)],
                                "dkey string, attr int")
    expected = sorted(left_join_dimension(fact, dim, "key", "dkey", JoinPlan(broadcast=True))
                      .select("id", "attr").collect())
    plan = plan_dimension_join(fact, dim, "key", max_broadcast_bytes=0, sample_fraction=0.5,
                               hot_share=0.05, salt_buckets=8)
    assert not plan.broadcast and "hot" in plan.hot_keys
    got = sorted(left_join_dimension(fact, dim, "key", "dkey", plan).select("id", "attr").collect())
    assert got == expected


def test_log_lines_are_parsed_in_compiled_columns(spark, capsys):
    logs = spark.createDataFrame([log()], LOG_SCHEMA)
    silver_lines(logs, spark.createDataFrame([], USER_SCHEMA), spark.createDataFrame([], REP_SCHEMA)).explain()
    assert "Generate" not in capsys.readouterr().out  # generators are interpreted row by row


def test_document_conflicts_and_unmatched_keys(spark):
    # Made-up user documents for the test.
    users = spark.createDataFrame([
        ("u1", "a", None, "admin", "ES", "", True, 0.1),
        ("u1", "a", None, "admin", "ES", "", True, 0.1),
        ("u2", "b", "b@x", "admin", "ES", "", True, 0.1),
        ("u2", "b", "b@x", "standard", "ES", "", False, 0.1),
        ("u3", "c", "c@x", "admin", "ES", "", True, 0.1),
    ], USER_SCHEMA)
    got = {r._id: (r.copies, r.versions, r.conflicting)
           for r in quality.user_document_conflicts(users).collect()}
    assert got == {"u1": (2, 1, False), "u2": (2, 2, True)}
    logs = spark.createDataFrame([log("e1", user="u1", ip=None), log("e2", user=" u1"),
                                  log("e3", user="U1"), log("e4", user="")], LOG_SCHEMA)
    rep = spark.createDataFrame([("r1", "1.1.1.1", "", "low", "benign", "")], REP_SCHEMA)
    got = {(r.key_kind, r.key_value): r.events for r in quality.unmatched_join_keys(logs, users, rep).collect()}
    assert got == {("user", " u1"): 1, ("user", "U1"): 1, ("ip", ""): 1}
