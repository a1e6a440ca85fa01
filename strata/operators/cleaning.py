"""Row-level cleaning of raw log text: parsing, integer casts, defaults, filters.

Each operator is a narrow transformation (no shuffle) over the raw log table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.parsing import event_time, int32, text_or_empty

NUMERIC_LOG_COLUMNS = ["status_code", "bytes_sent", "response_time_ms", "is_suspicious"]
# Log columns that are plain text in the event table.
TEXT_LOG_COLUMNS = ["event_id", "ip_address", "http_method", "url_path", "user_agent"]


def normalize_event_time(logs: DataFrame) -> DataFrame:
    """event_id, the event-time text as given, and the parsed UTC instant (or null)."""
    return logs.select(
        F.col("event_id"),
        F.col("event_ts").alias("event_ts_text"),
        event_time(F.col("event_ts")).alias("event_ts"),
    )


def cast_raw_columns(logs: DataFrame) -> DataFrame:
    """event_id and the four numeric text columns as 32-bit integers (null if not an integer)."""
    return logs.select(F.col("event_id"), *[int32(F.col(c)).alias(c) for c in NUMERIC_LOG_COLUMNS])


def fill_defaults(logs: DataFrame) -> DataFrame:
    """Text columns with null as ''; bytes, latency and flag as integers with 0 for unusable text."""
    return logs.select(
        *[text_or_empty(F.col(c)).alias(c) for c in TEXT_LOG_COLUMNS],
        *[F.coalesce(int32(F.col(c)), F.lit(0)).alias(c)
          for c in ("bytes_sent", "response_time_ms", "is_suspicious")],
    )


def filter_identified_events(logs: DataFrame) -> DataFrame:
    """Rows naming a user: user_id neither null nor ''. Nothing else is touched."""
    return logs.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
