"""Timestamp parsing and duration expressions.

Ticket times arrive as text. They are parsed strictly, as UTC instants,
independent of the session time zone; any other form fails the job rather
than silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ticket time text: date, space or T, time, optional fraction of a
# second, optional Z or +HH:MM / -HH:MM offset.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"

MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(c: Column | str, what: str = "timestamp") -> Column:
    """Parse ticket time text into a timestamp; raise on any other non-null text.

    Text without an offset is read as UTC by appending ``Z`` before the cast, so
    the result does not depend on ``spark.sql.session.timeZone``.
    """
    raw = _col(c)
    has_offset = raw.endswith("Z") | F.substring(raw, -6, 1).isin("+", "-")
    zoned = F.when(has_offset, raw).otherwise(F.concat(raw, F.lit("Z")))
    parsed = zoned.try_cast("timestamp")
    bad = raw.isNotNull() & (parsed.isNull() | ~raw.rlike(TIMESTAMP_TEXT_PATTERN))
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unreadable {what} text: "), raw))).otherwise(parsed)


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero; null if either is null.

    Computed on epoch microseconds, so it ignores the session time zone and
    clock changes (1 h 59 min 59 s gives 1, minus 90 minutes gives -1).
    """
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    hours = F.when(micros >= 0, F.floor(micros / MICROS_PER_HOUR)).otherwise(-F.floor(-micros / MICROS_PER_HOUR))
    return hours.cast("bigint")


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("bigint") * MICROS_PER_DAY)
