"""Merges equal the direct computation under any batching; approximations stay in bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import gold, merge, sketches
from strata.plans.lake import Lake
from strata.plans.queries import current_silver
from strata.plans.running_totals import add_new_files, read_ledger
from tests.compare import assert_same_rows
from tests.test_edge_cases import _silver, event


def _spark_rows(df):
    return df.toPandas()


def test_partial_states_merge_exactly_for_any_batching(spark, medium_dir):
    events = current_silver(spark, medium_dir)
    direct = gold.endpoint_performance(events)
    for batches in (1, 7, 50):
        batched = events.withColumn("b", F.pmod(F.xxhash64("event_id", "event_ts"), F.lit(batches)))
        merged = merge.merge_endpoint_partials(merge.endpoint_partials(batched, "b"))
        assert_same_rows(merged, _spark_rows(direct.select(*merged.columns)))


def test_partial_states_remerge_with_empty_batch(spark, medium_dir):
    events = current_silver(spark, medium_dir)
    partials = merge.endpoint_partials(events.withColumn("b", F.lit(1)), "b")
    merged = merge.merge_endpoint_partials(partials.unionByName(partials.limit(0)))
    assert_same_rows(merged, _spark_rows(gold.endpoint_performance(events).select(*merged.columns)))


def test_additive_merge_ignores_batching(spark, medium_dir):
    events = current_silver(spark, medium_dir)
    one = merge.merge_additive(merge.hourly_counters(events.withColumn("b", F.lit(0)), "b"),
                               ["health_hour"], merge.HOURLY_COUNTERS)
    many = merge.merge_additive(
        merge.hourly_counters(events.withColumn("b", F.pmod(F.hash("event_id"), F.lit(13))), "b"),
        ["health_hour"], merge.HOURLY_COUNTERS)
    assert_same_rows(many, _spark_rows(one))


def test_a_file_offered_twice_counts_once(spark, tmp_path):
    t = dt.datetime(2024, 3, 5, 12)
    rows = [event(f"e{i}", t + dt.timedelta(hours=i % 2), flag=int(i % 3 == 0)) for i in range(12)]
    events = _silver(spark, rows).withColumn("source_file", F.when(F.col("event_id") < "e5", F.concat(F.lit("f"), F.length("event_id"))))
    once, first, second, third = (Lake(str(tmp_path / str(i))) for i in range(4))
    expected = add_new_files(spark, events, once).toPandas()
    add_new_files(spark, events.where("source_file = 'f2'"), first)
    assert_same_rows(add_new_files(spark, events, second, first), expected)
    # Files of the ledger aren't counted again, even with other contents.
    assert_same_rows(add_new_files(spark, events.unionByName(events), third, second), expected)
    assert read_ledger(spark, third).count() == 3 and expected.total_requests.sum() == 12


def test_latest_version_wins_and_is_order_free(spark):
    # Made-up reputation documents for the test.
    rows = [("1.1.1.1", "ip_2", "feed", "low", "benign", "2024-03-01T00:00:00Z"),
            ("1.1.1.1", "ip_1", "feed", "high", "scanner", "2024-03-02T00:00:00Z"),
            ("2.2.2.2", "ip_4", "feed", "low", "benign", "N/A"),
            ("2.2.2.2", "ip_3", "feed", "medium", "botnet", None),
            ("3.3.3.3", "ip_6", "a", "low", "benign", "2024-03-01 00:00:00"),
            ("3.3.3.3", "ip_5", "b", "high", "botnet", "2024-03-01T02:00:00+02:00"),
            ("4.4.4.4", "ip_8", "a", "low", "benign", "2024-03-01T00:00:00.100Z"),
            ("4.4.4.4", "ip_9", "a", "high", "benign", "2024-03-01T01:00:00.9+01:00"),
            ("5.5.5.5", "ip_2", "a", "low", "benign", "2024-03-01T00:00:00.50Z"),
            ("5.5.5.5", "ip_1", "a", "low", "benign", "2024-03-01T00:00:00.5Z"),
            (None, "ip_7", "c", "low", "benign", "2024-03-05T00:00:00Z")]
    df = spark.createDataFrame(rows, "ip string, _id string, source string, risk_level string, "
                                     "threat_type string, last_seen string")
    got = {r["ip"]: r["_id"] for r in merge.latest_reputation(df).collect()}
    assert got == {"1.1.1.1": "ip_1", "2.2.2.2": "ip_3", "3.3.3.3": "ip_5", "4.4.4.4": "ip_9", "5.5.5.5": "ip_1"}
    again = merge.latest_reputation(df.unionByName(df).orderBy(F.desc("_id")))
    assert {r["ip"]: r["_id"] for r in again.collect()} == got


def _within(approx_value, exact_value, share=0.05):
    return abs(approx_value - exact_value) <= max(1, share * exact_value)


def test_approximate_kpis_within_bounds(spark, medium_dir):
    events = current_silver(spark, medium_dir)
    exact = {r["kpi_date"]: r for r in gold.executive_daily_kpis(events).collect()}
    approx = {r["kpi_date"]: r for r in gold.executive_daily_kpis(events, approx=True).collect()}
    assert exact.keys() == approx.keys()
    for day, e in exact.items():
        a = approx[day]
        for c in ("daily_active_users", "unique_visitors", "premium_active_users", "free_active_users",
                  "high_risk_ips", "users_with_suspicious_activity", "countries_served"):
            assert _within(a[c], e[c]), (day, c, a[c], e[c])
        assert a["total_requests"] == e["total_requests"]
        assert abs(a["premium_user_pct"] - e["premium_user_pct"]) <= 0.1 * e["premium_user_pct"] + 1e-9


def test_weekly_sketches_within_bounds(spark, medium_dir):
    events = current_silver(spark, medium_dir)
    exact = {r["week_start"]: r for r in gold.weekly_trends(events).collect()}
    est = sketches.weekly_distinct_from_sketches(sketches.daily_distinct_sketches(events)).collect()
    assert {r["week_start"] for r in est} == set(exact)
    for r in est:
        e = exact[r["week_start"]]
        assert _within(r["weekly_active_users"], e["weekly_active_users"])
        assert _within(r["weekly_unique_visitors"], e["weekly_unique_visitors"])


def test_approximate_health_and_geography_within_bounds(spark, medium_dir):
    events = current_silver(spark, medium_dir)
    checks = [(gold.system_health_hourly, ["health_hour"], ["active_users", "unique_ips"]),
              (gold.geographic_activity, ["activity_date", "user_country"],
               ["unique_users", "unique_ips", "risky_ips_count"])]
    for table, keys, columns in checks:
        exact = {tuple(r[k] for k in keys): r for r in table(events).collect()}
        approx = {tuple(r[k] for k in keys): r for r in table(events, approx=True).collect()}
        assert exact.keys() == approx.keys()
        for key, e in exact.items():
            for c in columns:
                assert _within(approx[key][c], e[c]), (key, c, approx[key][c], e[c])
            assert approx[key]["total_requests"] == e["total_requests"]


def test_approximate_percentiles_within_one_percent(spark, small_dir):
    events = current_silver(spark, small_dir)
    checks = [(gold.endpoint_performance, ["url_path", "http_method", "performance_hour"], ["p50_latency_ms", "p95_latency_ms", "p99_latency_ms"]),
              (gold.system_health_hourly, ["health_hour"], ["p95_response_time"]),
              (gold.geographic_activity, ["activity_date", "user_country"], ["p95_latency_ms"]),
              (gold.executive_daily_kpis, ["kpi_date"], ["p95_response_time"])]
    for table, keys, columns in checks:
        exact = {tuple(r[k] for k in keys): r for r in table(events).collect()}
        approx = table(events, approx=True).collect()
        assert len(approx) == len(exact)
        for row in approx:
            for c in columns:
                wanted = exact[tuple(row[k] for k in keys)][c]
                assert abs(row[c] - wanted) <= 0.01 * abs(wanted) + 1e-9, (c, row[c], wanted)
