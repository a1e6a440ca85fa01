"""Queries over the tables with nulls, repeated rows and repeated keys equal their reference SQL."""

import os

import pytest

from strata.operators.reference_sql import reference_sql
from strata.plans import queries
from tests.compare import assert_same_rows, duck

NAMES = ["silver_enriched_events", "silver_rejects", "raw_logs_validation_report", "unmatched_join_keys",
         "user_document_conflicts", "dedup_replayed_events", "merge_latest",
         "security_daily_summary", "top_malicious_ips", "user_security_alerts", "endpoint_performance",
         "system_health_hourly", "server_errors_analysis", "user_segment_analytics",
         "geographic_activity", "user_journey_metrics", "executive_daily_kpis",
         "user_value_estimation", "weekly_trends"]


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables_match_reference(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd tables next to the scale folders")
    result = getattr(queries, name)(spark, odd_dir)
    expected = duck(odd_dir).execute(reference_sql(name)).df()
    assert_same_rows(result, expected)
