"""Strict parsing of raw log text into typed values, as JVM-side expressions.

Everything here is built from `pyspark.sql.functions`, so it stays inside
whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text forms (after outer spaces are removed):
#   ISO-8601 date and time joined by T or a space, optional fraction of a
#   second, optional Z or +hh:mm / -hh:mm offset (no offset means UTC)
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
#   day-first civil time, dd/MM/yyyy HH:mm:ss
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
#   compact yyyyMMddHHmmss
COMPACT_PATTERN = r"^[0-9]{14}\z"
#   epoch seconds, 1 to 10 digits
EPOCH_PATTERN = r"^[0-9]{1,10}\z"

# Base-10 integer text with optional sign; outer spaces are ignored.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def _int(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _utc_seconds(*parts: Column | str) -> Column:
    """Epoch seconds of a UTC time from the parts of yyyy-MM-ddTHH:mm:ss; null when it is impossible.

    The text names its zone, so the result doesn't depend on the session's.
    """
    text = F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts], F.lit("Z"))
    return F.unix_seconds(text.try_cast("timestamp"))


def _iso_seconds(t: Column) -> Column:
    """Epoch seconds of trimmed ISO-8601 text (offset applied), or null when its time or offset is impossible."""
    off_h, off_m = _int(t, -5, 2), _int(t, -2, 2)
    sign = F.substring(t, -6, 1)
    offset = F.when(~sign.isin("+", "-"), F.lit(0).cast("long")).when(
        (off_h <= 23) & (off_m <= 59), (F.when(sign == "+", 1).otherwise(-1) * (off_h * 3600 + off_m * 60)).cast("long"))
    return _utc_seconds(F.substring(t, 1, 10), "T", F.substring(t, 12, 8)) - offset


def iso_time(text: Column) -> Column:
    """Parse ISO-8601 text only (T or space, optional fraction, optional Z or offset)."""
    t = F.trim(text)
    return F.timestamp_seconds(F.when(t.rlike(ISO_PATTERN), _iso_seconds(t)))


def event_time(text: Column) -> Column:
    """Parse event-time text to a UTC timestamp in whole seconds, or null."""
    t = F.trim(text)
    part = lambda start, length: F.substring(t, start, length)
    seconds = (
        F.when(t.rlike(ISO_PATTERN), _iso_seconds(t))
        .when(t.rlike(DAY_FIRST_PATTERN), _utc_seconds(part(7, 4), "-", part(4, 2), "-", part(1, 2), "T", part(12, 8)))
        .when(t.rlike(COMPACT_PATTERN), _utc_seconds(part(1, 4), "-", part(5, 2), "-", part(7, 2), "T",
                                                     part(9, 2), ":", part(11, 2), ":", part(13, 2)))
        .when(t.rlike(EPOCH_PATTERN), t.try_cast("long"))
    )
    return F.timestamp_seconds(seconds)


def int32(text: Column) -> Column:
    """Parse base-10 integer text into a 32-bit int; null for anything else or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("int"))


def text_or_empty(text: Column) -> Column:
    """Null text becomes ''; other text is kept exactly (no trimming)."""
    return F.coalesce(text, F.lit(""))


def label_or_default(text: Column, default: str) -> Column:
    """Null or '' becomes the default label; other text is kept exactly."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))
