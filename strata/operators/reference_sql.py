"""Reference SQL (DuckDB dialect) stating what each query returns.

Each `<name>.sql` file beside this module computes one query over the raw
tables `logs_web`, `users` and `ip_reputation`, or over other reference
queries it names.  `reference_sql(name)` inlines those as common table
expressions, giving one self-contained statement to check a Spark result
against an independent engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Which reference queries each statement reads, besides the raw tables.
DEPENDS_ON = {
    "normalize_event_time": ["event_time_parsed"],
    "cast_raw_columns": ["event_time_parsed"],
    "fill_defaults": ["event_time_parsed"],
    "silver_enriched_events": ["event_time_parsed"],
    "silver_rejects": ["event_time_parsed"],
    "filter_threat_events": ["silver_enriched_events"],
}
_SILVER_BASED = [
    "security_daily_summary", "top_malicious_ips", "user_security_alerts", "endpoint_performance",
    "system_health_hourly", "server_errors_analysis", "user_segment_analytics",
    "geographic_activity", "user_journey_metrics", "executive_daily_kpis",
    "user_value_estimation", "weekly_trends",
]
for _name in _SILVER_BASED:
    DEPENDS_ON[_name] = ["silver_enriched_events"]
for _name in ("layer_row_counts", "end_to_end_run", "gold_layer_run"):
    DEPENDS_ON[_name] = ["silver_enriched_events", *_SILVER_BASED]
DEPENDS_ON.update({
    "raw_logs_validation_report": ["event_time_parsed"],
    "user_sessions": ["event_time_parsed"],
    "weekly_retention_cohorts": ["silver_enriched_events"],
    "account_takeover_suspects": ["event_time_parsed"],
    "top_countries_by_traffic": ["geographic_activity"],
    "recent_security_alerts": ["user_security_alerts"],
    "latest_executive_kpis": ["executive_daily_kpis"],
    "slowest_endpoints": ["endpoint_performance"],
    "weekly_trends_wow": ["weekly_trends"],
    "merge_additive": ["silver_enriched_events"],
    "top_attacked_endpoints": ["silver_enriched_events"],
    "sink_full_refresh": ["silver_enriched_events"],
    "merge_partial_aggregates": ["silver_enriched_events"],
    "gold_reconciliation": ["silver_enriched_events", "security_daily_summary", "endpoint_performance",
                            "system_health_hourly", "user_segment_analytics", "executive_daily_kpis",
                            "weekly_trends", "user_journey_metrics", "user_value_estimation"],
})


def statement(name: str) -> str:
    """The body of one `.sql` file, without comments or a trailing semicolon."""
    lines = [ln for ln in (_HERE / f"{name}.sql").read_text().splitlines()
             if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _closure(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS_ON.get(name, []):
        _closure(dep, seen)
        if dep not in seen:
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """A self-contained DuckDB statement for query `name`."""
    deps = _closure(name, [])
    if not deps:
        return statement(name)
    ctes = ",\n".join(f"{d} AS (\n{statement(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement(name)}\n) AS result"
