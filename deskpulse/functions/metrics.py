"""Metric and label expressions of the two marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.text import plain_decimal_text

# Status groups of the support desk (exact, case-sensitive values).
OPEN_STATUSES = ("open", "pending")
RESOLVED_STATUSES = ("resolved", "closed")

# Label of the average when an investor raised no ticket, or none has a resolution time.
NO_DIRECT_TICKETS = "no direct tickets"
UNRESOLVED = "unresolved"

# Note on investor rows whose totals include tickets their relationship manager raised.
RM_ATTRIBUTION_NOTE = "includes rm-raised tickets attributed to all investors under this rm"

# Pre-close pressure: window length in days and rating thresholds on the ticket count.
PRE_CLOSE_WINDOW_DAYS = 28
MODERATE_PRESSURE_MIN = 5
HIGH_PRESSURE_ABOVE = 10
HIGH_PRESSURE = "high pressure"
MODERATE_PRESSURE = "moderate pressure"
LOW_PRESSURE = "low pressure"
UPCOMING = "upcoming"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer floor division of longs, for a positive divisor."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def rounded_mean(total: Column | str, n: Column | str, digits: int = 2) -> Column:
    """Mean ``total / n`` rounded to ``digits`` decimals, halves away from zero.

    Uses exact integer arithmetic on the sum and count, so no binary fraction
    can tip a half the wrong way; null when ``n`` is 0 or null.
    """
    total, n = _col(total).cast("bigint"), _col(n).cast("bigint")
    scale = 10**digits
    units = floor_div(F.abs(total) * (2 * scale) + n, n * 2)
    signed = F.when(total < 0, -units).otherwise(units)
    return F.when(n > 0, signed / F.lit(float(scale)))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false); 0 on no rows."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def is_open(status: Column | str) -> Column:
    return _col(status).isin(*OPEN_STATUSES)


def is_resolved(status: Column | str) -> Column:
    return _col(status).isin(*RESOLVED_STATUSES)


def average_label(direct_tickets: Column | str, avg_hours: Column | str) -> Column:
    """``no direct tickets``, ``unresolved`` or the average as plain text."""
    return (
        F.when(_col(direct_tickets) == 0, F.lit(NO_DIRECT_TICKETS))
        .when(_col(avg_hours).isNull(), F.lit(UNRESOLVED))
        .otherwise(plain_decimal_text(avg_hours))
    )


def attribution_note(rm_raised: Column | str) -> Column:
    return F.when(_col(rm_raised) > 0, F.lit(RM_ATTRIBUTION_NOTE))


def pressure_rating(
    close_status: Column | str,
    tickets: Column | str,
    moderate_min: int = MODERATE_PRESSURE_MIN,
    high_above: int = HIGH_PRESSURE_ABOVE,
) -> Column:
    """Rate upcoming closes by their pre-close ticket count; null for any other status."""
    n = _col(tickets)
    rating = (
        F.when(n > high_above, F.lit(HIGH_PRESSURE))
        .when(n >= moderate_min, F.lit(MODERATE_PRESSURE))
        .otherwise(F.lit(LOW_PRESSURE))
    )
    return F.when(_col(close_status) == UPCOMING, rating)
