"""Column expressions: trimming, strict time parsing, hours, rounding and labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskpulse.functions import (
    average_label,
    email_domain,
    parse_utc_timestamp,
    plain_decimal_text,
    pressure_rating,
    rounded_mean,
    trim_lower,
    trim_ws,
    utc_day,
    whole_hours_between,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_trim_removes_unicode_white_space_only(spark):
    assert one(spark, trim_ws, "\t  Ann ASH  \n") == "Ann ASH"
    assert one(spark, trim_lower, "  A@Example.COM\t") == "a@example.com"
    assert one(spark, trim_ws, None) is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-02-02 01:59:59", dt.datetime(2024, 2, 2, 1, 59, 59)),
        ("2024-02-02T01:59:59Z", dt.datetime(2024, 2, 2, 1, 59, 59)),
        ("2024-02-02 01:59:59.123456", dt.datetime(2024, 2, 2, 1, 59, 59, 123456)),
        ("2024-02-02 03:59:59+02:00", dt.datetime(2024, 2, 2, 1, 59, 59)),
        (None, None),
    ],
)
def test_time_text_forms(spark, text, expected):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert one(spark, parse_utc_timestamp, text) == expected


@pytest.mark.parametrize("text", ["01/02/2024", "2024", "2024-02-02", "2024-02-30 10:00:00", ""])
def test_other_time_text_fails(spark, text):
    with pytest.raises(Exception, match="unreadable"):
        one(spark, parse_utc_timestamp, text)


def test_parse_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.createDataFrame([("2024-07-01 00:30:00",)], "v string").select(parse_utc_timestamp("v").alias("t"))
        assert df.select(F.unix_timestamp("t")).first()[0] == int(dt.datetime(2024, 7, 1, 0, 30, tzinfo=dt.UTC).timestamp())
        assert df.select(utc_day("t")).first()[0] == dt.date(2024, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_whole_hours_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [("2024-01-01 00:00:00", "2024-01-01 01:59:59"), ("2024-01-01 12:00:00", "2024-01-01 10:30:00"), ("2024-01-01 00:00:00", None)],
        "a string, b string",
    )
    got = [r[0] for r in df.select(whole_hours_between(parse_utc_timestamp("a"), parse_utc_timestamp("b"))).collect()]
    assert got == [1, -1, None]


def test_rounded_mean_halves_away_from_zero(spark):
    df = spark.createDataFrame([(41, 40), (-41, 40), (3, 2), (1, 3), (0, 0), (-1, 1000)], "s long, n long")
    assert [r[0] for r in df.select(rounded_mean("s", "n")).collect()] == [1.03, -1.03, 1.5, 0.33, None, 0.0]


def test_plain_decimal_text_and_labels(spark):
    df = spark.createDataFrame([(12.0,), (1.5,), (-0.25,), (10000000.0,), (0.0,)], "v double")
    assert [r[0] for r in df.select(plain_decimal_text("v")).collect()] == ["12", "1.5", "-0.25", "10000000", "0"]
    labels = spark.createDataFrame([(0, None), (2, None), (3, 1.5)], "n long, a double").select(average_label("n", "a"))
    assert [r[0] for r in labels.collect()] == ["no direct tickets", "unresolved", "1.5"]


def test_pressure_rating_edges(spark):
    df = spark.createDataFrame(
        [("upcoming", 4), ("upcoming", 5), ("upcoming", 10), ("upcoming", 11), ("Upcoming", 20), (None, 20), ("completed", 20)],
        "s string, n long",
    )
    assert [r[0] for r in df.select(pressure_rating("s", "n")).collect()] == [
        "low pressure", "moderate pressure", "moderate pressure", "high pressure", None, None, None
    ]


def test_email_domain(spark):
    df = spark.createDataFrame([("a@b@c.com",), ("nobody",), (None,)], "e string")
    assert [r[0] for r in df.select(email_domain("e")).collect()] == ["c.com", None, None]
