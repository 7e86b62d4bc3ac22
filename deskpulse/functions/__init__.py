"""Column expressions: text cleaning, strict time parsing, metric labels."""

from deskpulse.functions.metrics import (
    attribution_note,
    average_label,
    count_where,
    is_open,
    is_resolved,
    pressure_rating,
    rounded_mean,
)
from deskpulse.functions.text import email_domain, plain_decimal_text, trim_lower, trim_ws
from deskpulse.functions.time import parse_utc_timestamp, utc_day, utc_midnight, whole_hours_between

__all__ = [
    "attribution_note",
    "average_label",
    "count_where",
    "email_domain",
    "is_open",
    "is_resolved",
    "parse_utc_timestamp",
    "plain_decimal_text",
    "pressure_rating",
    "rounded_mean",
    "trim_lower",
    "trim_ws",
    "utc_day",
    "utc_midnight",
    "whole_hours_between",
]
