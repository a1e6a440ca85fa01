"""Column lists and types of the bronze, silver and reject tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns of a landed log line, in file order.
LOG_COLUMNS = [
    "event_id", "event_ts", "user_id", "ip_address", "http_method", "url_path",
    "status_code", "bytes_sent", "response_time_ms", "user_agent", "is_suspicious",
]

# Landing file a log line arrived in; carried next to the log columns.
SOURCE_FILE = "source_file"

USER_FIELDS = [
    "_id", "username", "email", "role", "country", "created_at", "is_premium", "risk_score",
]

REPUTATION_FIELDS = ["ip", "source", "risk_level", "threat_type", "last_seen"]

LOG_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOG_COLUMNS])

# User documents as exported: text fields, a JSON boolean and a JSON number.
USER_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("is_premium", T.BooleanType()),
    T.StructField("risk_score", T.DoubleType()),
])

REPUTATION_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("threat_type", T.StringType()),
    T.StructField("last_seen", T.StringType()),
])

# The typed, enriched event table, in column order.
SILVER_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType(), False),
    T.StructField("event_ts", T.TimestampType(), False),
    T.StructField("user_id", T.StringType(), False),
    T.StructField("ip_address", T.StringType(), False),
    T.StructField("http_method", T.StringType(), False),
    T.StructField("url_path", T.StringType(), False),
    T.StructField("status_code", T.IntegerType(), False),
    T.StructField("bytes_sent", T.IntegerType(), False),
    T.StructField("response_time_ms", T.IntegerType(), False),
    T.StructField("user_agent", T.StringType(), False),
    T.StructField("is_suspicious", T.IntegerType(), False),
    T.StructField("user_name", T.StringType(), False),
    T.StructField("user_email", T.StringType(), False),
    T.StructField("user_role", T.StringType(), False),
    T.StructField("user_country", T.StringType(), False),
    T.StructField("user_is_premium", T.BooleanType(), False),
    T.StructField("ip_risk_level", T.StringType(), False),
    T.StructField("ip_threat_type", T.StringType(), False),
    T.StructField("ip_source", T.StringType(), False),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Partition column of persisted silver: the UTC date of event_ts.
EVENT_DATE = "event_date"

REJECT_COLUMNS = LOG_COLUMNS + [SOURCE_FILE, "reason"]
REJECT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REJECT_COLUMNS])

# Stored silver holds events and rejected lines in partitions of their own.
REJECTED, OUTCOME = "rejected", "outcome"
STORED_LINES_SCHEMA = T.StructType([
    *SILVER_SCHEMA.fields, T.StructField(SOURCE_FILE, T.StringType()), T.StructField(REJECTED, REJECT_SCHEMA),
    T.StructField(OUTCOME, T.StringType()), T.StructField(EVENT_DATE, T.DateType()),
])
