"""The twelve gold tables over silver.

Each table is stated once, in parts that add up (see `strata.operators.rollups`):
it can be computed from all events at once, or merged from the states of several
batches that are never read again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import measures as m
from strata.operators.rollups import Rollup, from_events, from_states, merged, states

S = F.col

# Weights of the user-day risk score, and the score an alert must exceed.
SUSPICIOUS_WEIGHT = 10
CRITICAL_IP_WEIGHT = 20
HIGH_IP_WEIGHT = 10
DISTINCT_IP_WEIGHT = 2
ALERT_THRESHOLD = 50

# Value points: one per request, five per POST, and two more per request for premium users.
REQUEST_POINTS = 1
CONVERSION_POINTS = 5
PREMIUM_REQUEST_BONUS = 2

MIB, GIB = 1048576.0, 1073741824.0


def _errors():
    return m.count_if(S("status_code") >= 500)


def _latency():
    return F.sum("response_time_ms")


def _security_daily_summary() -> Rollup:
    keys = {"event_date": m.day(), "ip_risk_level": S("ip_risk_level"), "ip_threat_type": S("ip_threat_type")}
    return Rollup(
        keys,
        counters={
            "total_events": m.rows(),
            "suspicious_events": m.count_if(m.suspicious()),
            "error_events": m.count_if(S("status_code") >= 400),
            "auth_failures": m.count_if(S("status_code").isin(401, 403)),
            "premium_users_affected": m.count_if(S("user_is_premium")),
        },
        distinct={"unique_ips": ("ip_address", None), "unique_users_affected": ("user_id", None)},
        columns=[*keys, "total_events", "suspicious_events", "error_events", "auth_failures", "unique_ips",
                 "unique_users_affected", "premium_users_affected"])


def _top_malicious_ips() -> Rollup:
    keys = {"ip_address": S("ip_address"), "event_hour": m.hour(), "ip_risk_level": S("ip_risk_level"),
            "ip_threat_type": S("ip_threat_type"), "ip_source": S("ip_source")}
    return Rollup(
        keys, events=m.threat(),
        counters={
            "request_count": m.rows(),
            "suspicious_count": m.count_if(m.suspicious()),
            "not_found_attempts": m.count_if(S("status_code") == 404),
            "server_errors_caused": _errors(),
            "latency": _latency(),
        },
        distinct={"unique_urls_accessed": ("url_path", None), "unique_users_targeted": ("user_id", None)},
        columns=[*keys, "request_count", "suspicious_count", "not_found_attempts", "server_errors_caused",
                 "unique_urls_accessed", "unique_users_targeted", m.ratio("latency", "request_count").alias("avg_response_time")])


def _user_security_scores() -> Rollup:
    hour_of_day = F.hour("event_ts")
    keys = {"user_id": S("user_id"), "user_name": S("user_name"), "user_email": S("user_email"),
            "user_country": S("user_country"), "alert_date": m.day()}
    score = (S("suspicious_activities") * SUSPICIOUS_WEIGHT + S("critical") * CRITICAL_IP_WEIGHT
             + S("high") * HIGH_IP_WEIGHT + S("distinct_ips_used") * DISTINCT_IP_WEIGHT)
    return Rollup(
        keys,
        counters={
            "high_risk_ip_usage": m.count_if(m.high_risk()),
            "suspicious_activities": m.count_if(m.suspicious()),
            "failed_auth_attempts": m.count_if(S("status_code") == 401),
            "off_hours_activity": m.count_if((hour_of_day < 6) | (hour_of_day > 22)),
            "critical": m.count_if(S("ip_risk_level") == "critical"),
            "high": m.count_if(S("ip_risk_level") == "high"),
        },
        distinct={"distinct_ips_used": ("ip_address", None)},
        columns=[*keys, "high_risk_ip_usage", "suspicious_activities", "failed_auth_attempts", "distinct_ips_used",
                 "off_hours_activity", score.alias("calculated_risk_score")])


def _user_security_alerts(threshold: int = ALERT_THRESHOLD) -> Rollup:
    return replace(_user_security_scores(), having=S("calculated_risk_score") > threshold)


def _endpoint_performance() -> Rollup:
    keys = {"url_path": S("url_path"), "http_method": S("http_method"), "performance_hour": m.hour()}
    quantiles = {"p50_latency_ms": 0.5, "p95_latency_ms": 0.95, "p99_latency_ms": 0.99}
    return Rollup(
        keys, quantiles=quantiles, small_groups=True,
        counters={
            "total_requests": m.rows(),
            "success_count": m.count_if(m.status_between(200, 299)),
            "client_errors": m.count_if(m.status_between(400, 499)),
            "server_errors": _errors(),
            "available": m.count_if(S("status_code") < 500),
            "latency": _latency(),
            "total_bytes_sent": F.sum("bytes_sent"),
        },
        extremes={"max_latency_ms": (F.max, "response_time_ms")},
        columns=[*keys, "total_requests", "success_count", "client_errors", "server_errors",
                 m.ratio("available", "total_requests", 100.0).alias("availability_pct"), *quantiles,
                 m.ratio("latency", "total_requests").alias("avg_latency_ms"), "max_latency_ms", "total_bytes_sent",
                 m.ratio("total_bytes_sent", "total_requests").alias("avg_bytes_per_request")])


def _system_health_hourly() -> Rollup:
    return Rollup(
        {"health_hour": m.hour()}, quantiles={"p95_response_time": 0.95},
        counters={
            "total_requests": m.rows(),
            "http_200_ok": m.count_if(S("status_code") == 200),
            "http_4xx": m.count_if(m.status_between(400, 499)),
            "http_5xx": _errors(),
            "latency": _latency(),
            "bytes": F.sum("bytes_sent"),
            "suspicious_events": m.count_if(m.suspicious()),
            "high_risk_events": m.count_if(m.high_risk()),
        },
        distinct={"active_users": ("user_id", None), "unique_ips": ("ip_address", None)},
        columns=["health_hour", "total_requests", "active_users", "unique_ips", "http_200_ok", "http_4xx", "http_5xx",
                 m.ratio("http_5xx", "total_requests", 100.0).alias("error_rate_pct"),
                 m.ratio("latency", "total_requests").alias("avg_response_time"), "p95_response_time",
                 (S("bytes") / MIB).alias("total_mb_sent"), "suspicious_events", "high_risk_events"])


def _server_errors_analysis() -> Rollup:
    keys = {"error_hour": m.hour(), "url_path": S("url_path"), "http_method": S("http_method"), "status_code": S("status_code")}
    return Rollup(
        keys, events=S("status_code") >= 500,
        counters={"error_count": m.rows(), "latency": _latency()},
        extremes={"first_occurrence": (F.min, "event_ts"), "last_occurrence": (F.max, "event_ts")},
        distinct={"affected_users": ("user_id", None), "affected_ips": ("ip_address", None)},
        first=("sample_user_agents", "user_agent"),
        columns=[*keys, "error_count", "affected_users", "affected_ips", "sample_user_agents", "first_occurrence",
                 "last_occurrence", m.ratio("latency", "error_count").alias("avg_error_response_time")])


def _user_segment_analytics() -> Rollup:
    keys = {"analysis_date": m.day(), "user_is_premium": S("user_is_premium"), "user_country": S("user_country"), "user_role": S("user_role")}
    return Rollup(
        keys,
        counters={
            "total_requests": m.rows(),
            "interactive_actions": m.count_if(S("http_method") == "POST"),
            "latency": _latency(),
            "server_errors_encountered": _errors(),
            "successes": m.count_if(S("status_code") < 400),
            "suspicious_activities": m.count_if(m.suspicious()),
            "high_risk_sessions": m.count_if(m.high_risk()),
        },
        distinct={"unique_users": ("user_id", None), "unique_pages_visited": ("url_path", None)},
        columns=[*keys, "unique_users", "total_requests", "unique_pages_visited", "interactive_actions",
                 m.ratio("latency", "total_requests").alias("avg_perceived_latency"), "server_errors_encountered",
                 m.ratio("successes", "total_requests", 100.0).alias("success_rate_pct"), "suspicious_activities", "high_risk_sessions"])


def _geographic_activity() -> Rollup:
    return Rollup(
        {"activity_date": m.day(), "user_country": S("user_country")},
        events=(S("user_country") != "") & (S("user_country") != "XX"), quantiles={"p95_latency_ms": 0.95},
        counters={
            "total_requests": m.rows(),
            "premium_users": m.count_if(S("user_is_premium")),
            "free_users": m.count_if(~S("user_is_premium")),
            "latency": _latency(),
            "server_errors": _errors(),
            "successes": m.count_if(S("status_code") < 400),
            "suspicious_events": m.count_if(m.suspicious()),
            "high_risk_events": m.count_if(m.high_risk()),
        },
        distinct={"unique_users": ("user_id", None), "unique_ips": ("ip_address", None), "risky_ips_count": ("ip_address", m.high_risk())},
        columns=["activity_date", "user_country", "total_requests", "unique_users", "unique_ips", "premium_users", "free_users",
                 m.ratio("latency", "total_requests").alias("avg_latency_ms"), "p95_latency_ms", "server_errors",
                 m.ratio("successes", "total_requests", 100.0).alias("success_rate_pct"), "suspicious_events", "high_risk_events",
                 "risky_ips_count"])


def _user_journey_metrics() -> Rollup:
    keys = {name: S(name) for name in ("user_id", "user_name", "user_role", "user_is_premium")}
    return Rollup(
        keys,
        counters={
            "page_views": m.rows(),
            "actions_taken": m.count_if(S("http_method") == "POST"),
            "successful_loads": m.count_if(S("status_code") == 200),
            "not_found_errors": m.count_if(S("status_code") == 404),
            "server_errors_faced": _errors(),
            "latency": _latency(),
        },
        extremes={"session_start": (F.min, "event_ts"), "session_end": (F.max, "event_ts")},
        distinct={"unique_pages": ("url_path", None)},
        first=("navigation_path", "url_path"),
        columns=[*keys, F.to_date("session_start").alias("journey_date"), "page_views", "unique_pages", "session_start", "session_end",
                 m.minutes_between(S("session_start"), S("session_end")).alias("session_duration_minutes"), "navigation_path",
                 "actions_taken", "successful_loads", "not_found_errors", "server_errors_faced",
                 m.ratio("latency", "page_views").alias("avg_load_time")])


def _executive_daily_kpis() -> Rollup:
    premium = S("user_is_premium")
    return Rollup(
        {"kpi_date": m.day()}, quantiles={"p95_response_time": 0.95},
        counters={
            "total_requests": m.rows(),
            "premium_requests": m.count_if(premium),
            "bytes": F.sum("bytes_sent"),
            "successes": m.count_if(S("status_code") < 400),
            "latency": _latency(),
            "total_suspicious_events": m.count_if(m.suspicious()),
            "server_errors": _errors(),
        },
        distinct={
            "daily_active_users": ("user_id", None),
            "premium_active_users": ("user_id", premium),
            "free_active_users": ("user_id", ~premium),
            "users_with_suspicious_activity": ("user_id", m.suspicious()),
            "unique_visitors": ("ip_address", None),
            "high_risk_ips": ("ip_address", m.high_risk()),
            "countries_served": ("user_country", None),
        },
        columns=["kpi_date", "total_requests", "daily_active_users", "unique_visitors", "premium_active_users", "free_active_users",
                 m.ratio("premium_active_users", "daily_active_users", 100.0).alias("premium_user_pct"),
                 (S("bytes") / GIB).alias("total_gb_transferred"),
                 m.ratio("successes", "total_requests", 100.0).alias("overall_success_rate"),
                 m.ratio("latency", "total_requests").alias("avg_response_time"), "p95_response_time", "total_suspicious_events",
                 m.ratio("total_suspicious_events", "total_requests", 100.0).alias("suspicious_event_rate"), "high_risk_ips",
                 "users_with_suspicious_activity", "server_errors",
                 m.ratio("server_errors", "total_requests", 100.0).alias("error_rate_pct"), "countries_served"])


def _weekly_trends() -> Rollup:
    """The daily KPIs' measures over weeks, so the states of the days are also states of their weeks."""
    return replace(
        _executive_daily_kpis(), keys={"week_start": F.trunc("kpi_date", "week")}, quantiles={},
        columns=["week_start", S("daily_active_users").alias("weekly_active_users"), S("unique_visitors").alias("weekly_unique_visitors"),
                 "total_requests", (S("bytes") / GIB).alias("total_gb_transferred"),
                 m.ratio("latency", "total_requests").alias("avg_response_time"),
                 m.ratio("successes", "total_requests", 100.0).alias("success_rate"),
                 S("total_suspicious_events").alias("suspicious_events"), S("high_risk_ips").alias("risky_ips"),
                 S("premium_active_users").alias("premium_users"), "premium_requests", S("countries_served").alias("countries_active")])


def _user_value_estimation() -> Rollup:
    keys = {"value_date": m.day(), **{name: S(name) for name in ("user_id", "user_name", "user_is_premium", "user_country")}}
    points = (S("activity_score") * REQUEST_POINTS + S("conversion_actions") * CONVERSION_POINTS
              + F.when(S("user_is_premium"), S("activity_score") * PREMIUM_REQUEST_BONUS).otherwise(0))
    return Rollup(
        keys,
        counters={
            "activity_score": m.rows(),
            "conversion_actions": m.count_if(S("http_method") == "POST"),
            "successes": m.count_if(S("status_code") < 400),
            "latency": _latency(),
        },
        # The day is a group key, so every group covers one day.
        columns=[*keys, "activity_score", F.lit(1).cast("long").alias("days_active"), "conversion_actions",
                 points.cast("double").alias("estimated_value_points"),
                 m.ratio("successes", "activity_score", 100.0).alias("positive_experience_rate"),
                 m.ratio("latency", "activity_score").alias("avg_perceived_speed")])


#: How each table adds up.  Weeks are merged from the states of the daily KPIs.
ROLLUPS: dict[str, Callable[[], Rollup]] = {
    "security_daily_summary": _security_daily_summary,
    "top_malicious_ips": _top_malicious_ips,
    "user_security_alerts": _user_security_alerts,
    "endpoint_performance": _endpoint_performance,
    "system_health_hourly": _system_health_hourly,
    "server_errors_analysis": _server_errors_analysis,
    "user_segment_analytics": _user_segment_analytics,
    "geographic_activity": _geographic_activity,
    "user_journey_metrics": _user_journey_metrics,
    "executive_daily_kpis": _executive_daily_kpis,
    "user_value_estimation": _user_value_estimation,
    "weekly_trends": _weekly_trends,
}

#: The event columns that each table is made of, besides the event time.
EVENT_COLUMNS: dict[str, list[str]] = {
    "security_daily_summary": ["user_id", "ip_address", "status_code", "is_suspicious", "user_is_premium", "ip_risk_level", "ip_threat_type"],
    "top_malicious_ips": ["user_id", "ip_address", "url_path", "status_code", "response_time_ms", "is_suspicious",
                          "ip_risk_level", "ip_threat_type", "ip_source"],
    "user_security_alerts": ["user_id", "ip_address", "status_code", "is_suspicious", "user_name", "user_email", "user_country", "ip_risk_level"],
    "endpoint_performance": ["http_method", "url_path", "status_code", "bytes_sent", "response_time_ms"],
    "system_health_hourly": ["user_id", "ip_address", "status_code", "bytes_sent", "response_time_ms", "is_suspicious", "ip_risk_level"],
    "server_errors_analysis": ["event_id", "user_id", "ip_address", "http_method", "url_path", "status_code", "response_time_ms", "user_agent"],
    "user_segment_analytics": ["user_id", "http_method", "url_path", "status_code", "response_time_ms", "is_suspicious",
                               "user_role", "user_country", "user_is_premium", "ip_risk_level"],
    "geographic_activity": ["user_id", "ip_address", "status_code", "response_time_ms", "is_suspicious", "user_country",
                            "user_is_premium", "ip_risk_level"],
    "user_journey_metrics": ["event_id", "user_id", "http_method", "url_path", "status_code", "response_time_ms",
                             "user_name", "user_role", "user_is_premium"],
    "executive_daily_kpis": ["user_id", "ip_address", "status_code", "bytes_sent", "response_time_ms", "is_suspicious",
                             "user_country", "user_is_premium", "ip_risk_level"],
    "user_value_estimation": ["user_id", "http_method", "status_code", "response_time_ms", "user_name", "user_country", "user_is_premium"],
}
EVENT_COLUMNS["weekly_trends"] = EVENT_COLUMNS["executive_daily_kpis"]


def security_daily_summary(silver: DataFrame) -> DataFrame:
    """Daily event counts per IP risk level and threat type."""
    return from_events(_security_daily_summary(), silver)


def top_malicious_ips(silver: DataFrame) -> DataFrame:
    """Hourly activity of risky (medium and above) or suspicious client addresses; not ranked."""
    return from_events(_top_malicious_ips(), silver)


def user_security_scores(silver: DataFrame) -> DataFrame:
    """Every user-day with its risk measures and score, before the alert threshold."""
    return from_events(_user_security_scores(), silver)


def user_security_alerts(silver: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """User-days whose weighted risk score is strictly above the threshold."""
    return from_events(_user_security_alerts(threshold), silver)


def endpoint_performance(silver: DataFrame, approx: bool = False) -> DataFrame:
    """Hourly availability, latency percentiles and volume per endpoint and method.

    `approx` computes the percentiles from bounded quantile summaries."""
    return from_events(_endpoint_performance(), silver, approx)


def system_health_hourly(silver: DataFrame, approx: bool = False) -> DataFrame:
    """Hourly system-wide traffic, errors, latency and risk.

    `approx` makes the distinct counts and p95 approximate."""
    return from_events(_system_health_hourly(), silver, approx)


def server_errors_analysis(silver: DataFrame) -> DataFrame:
    """Server errors (status >= 500) per hour, endpoint and status, with reach and sample clients."""
    return from_events(_server_errors_analysis(), silver)


def user_segment_analytics(silver: DataFrame) -> DataFrame:
    """Daily activity of premium against free users by country and role."""
    return from_events(_user_segment_analytics(), silver)


def geographic_activity(silver: DataFrame, approx: bool = False) -> DataFrame:
    """Daily use, latency and risk per known user country (not '' and not 'XX').

    `approx` makes the distinct counts and p95 approximate."""
    return from_events(_geographic_activity(), silver, approx)


def user_journey_metrics(silver: DataFrame) -> DataFrame:
    """Each user's navigation over all history: span, first five pages and friction."""
    return from_events(_user_journey_metrics(), silver)


def daily_activity(silver: DataFrame) -> DataFrame:
    """Per day its counters, and each user, address, country and latency once, with what else is counted of them.

    Daily and weekly KPIs are sums over these rows; see `kpis_of_days` and `trends_of_weeks`.
    """
    return states(_executive_daily_kpis(), silver)


def kpis_of_days(activity: DataFrame) -> DataFrame:
    """Daily headline KPIs from `daily_activity`."""
    return from_states(_executive_daily_kpis(), activity)


def trends_of_weeks(activity: DataFrame) -> DataFrame:
    """Weekly KPIs from `daily_activity`; someone active on several days of a week counts once."""
    return from_states(_weekly_trends(), merged(_weekly_trends(), activity))


def executive_daily_kpis(silver: DataFrame, approx: bool = False) -> DataFrame:
    """Daily headline KPIs: users, visitors, premium share, volume, success, latency, risk.

    `approx` makes the distinct counts (and so the premium share) and p95
    approximate: one pass with fixed-size buffers, for very large days."""
    return from_events(_executive_daily_kpis(), silver, approx=True) if approx else kpis_of_days(daily_activity(silver))


def user_value_estimation(silver: DataFrame) -> DataFrame:
    """Daily engagement value points per user."""
    return from_events(_user_value_estimation(), silver)


def weekly_trends(silver: DataFrame) -> DataFrame:
    """Weekly KPIs for weeks starting on Monday."""
    return trends_of_weeks(daily_activity(silver))


# Every gold table by name, in the order the layer builds them.
GOLD_TABLES = {
    "security_daily_summary": security_daily_summary,
    "top_malicious_ips": top_malicious_ips,
    "user_security_alerts": user_security_alerts,
    "endpoint_performance": endpoint_performance,
    "system_health_hourly": system_health_hourly,
    "server_errors_analysis": server_errors_analysis,
    "user_segment_analytics": user_segment_analytics,
    "geographic_activity": geographic_activity,
    "user_journey_metrics": user_journey_metrics,
    "executive_daily_kpis": executive_daily_kpis,
    "user_value_estimation": user_value_estimation,
    "weekly_trends": weekly_trends,
}
