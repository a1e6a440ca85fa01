"""The silver step: raw logs + user documents + IP reputation -> typed, enriched events.

Identified log rows (those naming a user) whose event time and status code
parse become events; the others go to a rejects table with the reason.  Each
event is left-joined to its user document(s) by exact account id and to its
reputation document(s) by exact address; a missing side takes defaults.
Duplicate documents fan out, as in any left join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.measures import threat
from strata.functions.parsing import event_time, int32, label_or_default, text_or_empty
from strata.operators.cleaning import filter_identified_events
from strata.operators.joins import JoinPlan, left_join_dimension, plan_dimension_join
from strata.schemas import LOG_COLUMNS, REJECTED, SILVER_COLUMNS, SOURCE_FILE

# Defaults of the event table for a missing or empty dimension value.
USER_DEFAULTS = {"user_name": "Anonymous", "user_email": "", "user_role": "guest", "user_country": "XX"}
REPUTATION_DEFAULTS = {"ip_risk_level": "unknown", "ip_threat_type": "benign", "ip_source": ""}


def _with_parsed(logs: DataFrame) -> DataFrame:
    """Add the parsed event time and status code.

    They are plain columns, so their expressions are compiled with the rest of the stage.
    """
    return logs.withColumns({"_ts": event_time(F.col("event_ts")), "_status": int32(F.col("status_code"))})


def user_dimension(users: DataFrame) -> DataFrame:
    """User documents reduced to the join key and the five attributes events carry."""
    return users.select(
        F.col("_id").alias("_u_id"),
        F.col("username").alias("_u_name"),
        F.col("email").alias("_u_email"),
        F.col("role").alias("_u_role"),
        F.col("country").alias("_u_country"),
        F.col("is_premium").cast("string").try_cast("boolean").alias("_u_premium"),
    )


def reputation_dimension(reputation: DataFrame) -> DataFrame:
    """Reputation documents reduced to the join key and the three verdict fields."""
    return reputation.select(
        F.col("ip").alias("_r_ip"),
        F.col("risk_level").alias("_r_risk"),
        F.col("threat_type").alias("_r_threat"),
        F.col("source").alias("_r_source"),
    )


def _user_columns() -> list:
    return [
        label_or_default(F.col("_u_name"), USER_DEFAULTS["user_name"]).alias("user_name"),
        text_or_empty(F.col("_u_email")).alias("user_email"),
        label_or_default(F.col("_u_role"), USER_DEFAULTS["user_role"]).alias("user_role"),
        label_or_default(F.col("_u_country"), USER_DEFAULTS["user_country"]).alias("user_country"),
        F.coalesce(F.col("_u_premium"), F.lit(False)).alias("user_is_premium"),
    ]


def _reputation_columns() -> list:
    return [
        label_or_default(F.col("_r_risk"), REPUTATION_DEFAULTS["ip_risk_level"]).alias("ip_risk_level"),
        label_or_default(F.col("_r_threat"), REPUTATION_DEFAULTS["ip_threat_type"]).alias("ip_threat_type"),
        text_or_empty(F.col("_r_source")).alias("ip_source"),
    ]


def join_users(logs: DataFrame, users: DataFrame, plan: JoinPlan | None = None) -> DataFrame:
    """event_id, user_id and the five user attributes, defaults when unmatched."""
    dim = user_dimension(users)
    plan = plan or plan_dimension_join(logs, dim, "user_id")
    joined = left_join_dimension(logs.select("event_id", "user_id"), dim, "user_id", "_u_id", plan)
    return joined.select("event_id", "user_id", *_user_columns())


def join_ip_reputation(logs: DataFrame, reputation: DataFrame, plan: JoinPlan | None = None) -> DataFrame:
    """event_id, ip_address and the three reputation fields, defaults when unlisted."""
    dim = reputation_dimension(reputation)
    plan = plan or plan_dimension_join(logs, dim, "ip_address")
    joined = left_join_dimension(logs.select("event_id", "ip_address"), dim, "ip_address", "_r_ip", plan)
    return joined.select("event_id", "ip_address", *_reputation_columns())


def _valid() -> Column:
    return F.col("_ts").isNotNull() & F.col("_status").isNotNull()


def _event_columns(carry: tuple[str, ...]) -> list[Column]:
    """Typed event columns, before the joins."""
    return [
        *[F.col(c) for c in carry],
        text_or_empty(F.col("event_id")).alias("event_id"),
        F.col("_ts").alias("event_ts"),
        F.when(_valid(), F.col("user_id")).alias("user_id"),
        F.when(_valid(), F.col("ip_address")).alias("_ip_raw"),
        text_or_empty(F.col("http_method")).alias("http_method"),
        text_or_empty(F.col("url_path")).alias("url_path"),
        F.col("_status").alias("status_code"),
        F.coalesce(int32(F.col("bytes_sent")), F.lit(0)).alias("bytes_sent"),
        F.coalesce(int32(F.col("response_time_ms")), F.lit(0)).alias("response_time_ms"),
        text_or_empty(F.col("user_agent")).alias("user_agent"),
        F.coalesce(int32(F.col("is_suspicious")), F.lit(0)).alias("is_suspicious"),
    ]


def parsed_events(logs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Identified log rows whose time and status parse, typed, before the joins.

    `carry` names raw columns (such as the landing file) kept alongside.
    """
    return _with_parsed(filter_identified_events(logs)).where(_valid()).select(*_event_columns(carry))


def _join_plans(lines: DataFrame, users: DataFrame, reputation: DataFrame, user_plan: JoinPlan | None,
                ip_plan: JoinPlan | None) -> dict[str, JoinPlan]:
    """How both dimensions are joined; frequent keys are looked for in the raw lines, where nothing is parsed for it."""
    return {"user_plan": user_plan or plan_dimension_join(lines, user_dimension(users), "user_id"),
            "ip_plan": ip_plan or plan_dimension_join(lines, reputation_dimension(reputation), "ip_address")}


def enrich(events: DataFrame, users: DataFrame, reputation: DataFrame, *,
           user_plan: JoinPlan, ip_plan: JoinPlan, carry: tuple[str, ...] = ()) -> DataFrame:
    """Join parsed events to both dimensions and project the 19 silver columns (+ `carry`)."""
    user_dim = user_dimension(users)
    rep_dim = reputation_dimension(reputation)
    with_users = left_join_dimension(events, user_dim, "user_id", "_u_id", user_plan)
    with_both = left_join_dimension(with_users, rep_dim, "_ip_raw", "_r_ip", ip_plan)
    out = with_both.select(
        *[F.col(c) for c in ("event_id", "event_ts", "user_id")],
        text_or_empty(F.col("_ip_raw")).alias("ip_address"),
        *[F.col(c) for c in ("http_method", "url_path", "status_code", "bytes_sent",
                             "response_time_ms", "user_agent", "is_suspicious")],
        *_user_columns(),
        *_reputation_columns(),
        *[F.col(c) for c in carry],
    )
    return out.select(*SILVER_COLUMNS, *carry)


def silver_events(logs: DataFrame, users: DataFrame, reputation: DataFrame, *,
                  carry: tuple[str, ...] = (), user_plan: JoinPlan | None = None, ip_plan: JoinPlan | None = None) -> DataFrame:
    """The enriched event table (19 columns, + `carry`) from raw logs and the two document sets."""
    plans = _join_plans(filter_identified_events(logs), users, reputation, user_plan, ip_plan)
    return enrich(parsed_events(logs, carry), users, reputation, carry=carry, **plans)


def silver_lines(logs: DataFrame, users: DataFrame, reputation: DataFrame, *,
                 carry: tuple[str, ...] = (), user_plan: JoinPlan | None = None, ip_plan: JoinPlan | None = None) -> DataFrame:
    """Every identified log row, parsed once: the event columns (+ `carry`) and `rejected`.

    `rejected` is null for events.  Otherwise it has the row as it came and the
    reason; such a row has no join keys, so it stays one row.
    """
    source = F.col(SOURCE_FILE) if SOURCE_FILE in logs.columns else F.lit(None).cast("string")
    reason = F.concat_ws(",", F.when(F.col("_ts").isNull(), F.lit("event_ts")), F.when(F.col("_status").isNull(), F.lit("status_code")))
    rejected = F.when(~_valid(), F.struct(*LOG_COLUMNS, source.alias(SOURCE_FILE), reason.alias("reason")))
    identified = filter_identified_events(logs)
    plans = _join_plans(identified, users, reputation, user_plan, ip_plan)
    lines = _with_parsed(identified).select(*_event_columns(carry), rejected.alias(REJECTED))
    return enrich(lines, users, reputation, carry=(*carry, REJECTED), **plans)


def filter_threat_events(silver: DataFrame) -> DataFrame:
    """Events from a medium, high or critical risk address, or flagged suspicious."""
    return silver.where(threat())
