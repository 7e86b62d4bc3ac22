"""Forecasting ticket volume before upcoming fund closes.

The pressure mart only counts tickets that exist, so a close whose window lies
beyond the newest ticket always rates low. The forecast keeps the observed part
of each upcoming close's window and fills each unobserved day with what days like it
brought so far. Tickets pile up before closes, so a day is judged by how many closes
follow within a window's length; a straight line through all observed days, or those of
the last ``history_days``, tells what that many closes bring.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.metrics import PRE_CLOSE_WINDOW_DAYS, pressure_rating
from deskpulse.functions.time import utc_day, utc_midnight
from deskpulse.operators.marts import daily_labelled_counts
from deskpulse.session import written_once


def close_pressure_forecast(
    stg_closes: DataFrame,
    resolved: DataFrame,
    window_days: int = PRE_CLOSE_WINDOW_DAYS,
    history_days: int | None = None,
) -> DataFrame:
    """Per upcoming close: observed window days and tickets, expected rate on the other days, forecast and its rating."""
    # One row per day with tickets (bounded by the calendar), written once, so that what follows doesn't scan the tickets again.
    daily = written_once(daily_labelled_counts(resolved).select("day", "n_all"), "labelled-days")
    first_day, last_day = daily.agg(F.min("day"), F.max("day")).first()
    dates = stg_closes.where("scheduled_close_date IS NOT NULL").groupBy(F.col("scheduled_close_date").alias("close_date")).agg(F.count(F.lit(1)).alias("closes"))
    window = dates.select("*", F.explode(F.sequence(F.lit(1), F.lit(window_days))).alias("offset"))
    window = window.select("close_date", "closes", F.date_sub("close_date", F.col("offset")).alias("day"))
    ahead = window.groupBy("day").agg(F.sum("closes").alias("closes_ahead"))

    level, per_close = 0.0, 0.0
    if last_day is not None:
        since = first_day if history_days is None else max(first_day, last_day - dt.timedelta(days=history_days - 1))
        days = daily.sparkSession.sql("SELECT explode(sequence(:since, :until)) AS day", {"since": since, "until": last_day})
        days = days.join(daily, "day", "left").join(ahead, "day", "left").fillna(0, ["n_all", "closes_ahead"])
        mean, slope, start = days.agg(F.avg("n_all"), F.regr_slope("n_all", "closes_ahead"), F.regr_intercept("n_all", "closes_ahead")).first()
        # Without a difference between days there is no line, only a mean.
        level, per_close = (mean, 0.0) if slope is None or slope != slope else (start, slope)

    observed = F.coalesce(F.col("day") <= F.lit(last_day), F.lit(False))
    expected = F.greatest(F.lit(level) + F.lit(per_close) * F.col("closes_ahead"), F.lit(0.0))
    per_date = (
        window.join(daily, "day", "left")
        .join(ahead, "day")
        .groupBy("close_date")
        .agg(
            F.count_if(observed).alias("observed_days"),
            F.coalesce(F.sum("n_all"), F.lit(0)).cast("bigint").alias("observed_tickets"),
            F.coalesce(F.sum(F.when(~observed, expected)), F.lit(0.0)).alias("expected_tickets"),
        )
    )
    upcoming = stg_closes.where(F.col("close_status") == "upcoming").select(
        "close_id", "fund_id", "partner_id", "scheduled_close_date", "close_status"
    )
    joined = upcoming.join(per_date, upcoming["scheduled_close_date"] == per_date["close_date"], "left")
    forecast = F.col("observed_tickets") + F.col("expected_tickets")
    missing_days = F.lit(window_days) - F.col("observed_days")
    return joined.select(
        "close_id",
        "fund_id",
        "partner_id",
        "scheduled_close_date",
        F.coalesce("observed_days", F.lit(0)).cast("bigint").alias("observed_days"),
        F.coalesce("observed_tickets", F.lit(0)).cast("bigint").alias("observed_tickets"),
        F.coalesce(F.when(missing_days > 0, F.col("expected_tickets") / missing_days), F.lit(0.0)).alias("expected_daily_rate"),
        F.round(forecast, 1).alias("forecast_tickets"),
        F.when(forecast.isNotNull(), pressure_rating("close_status", F.round(forecast, 0))).alias("forecast_rating"),
    )


def forecast_error(stg_closes: DataFrame, resolved: DataFrame, cutoff: dt.date, window_days: int = PRE_CLOSE_WINDOW_DAYS) -> DataFrame:
    """How far forecasts made on ``cutoff`` are from what came, in one row.

    Every close whose window ends within the tickets, but not before ``cutoff``, is forecast from the
    tickets before it. ``error`` is the sum of all misses as a share of all actual tickets, and
    ``constant_rate_error`` the same for a forecast that expects the mean day so far on every day.
    """
    labelled = daily_labelled_counts(resolved).select("day", "n_all")
    actual = written_once(labelled, "labelled-days")
    past = actual.where(F.col("day") < F.lit(cutoff))
    first_day, tickets = past.agg(F.min("day"), F.sum("n_all")).first()
    mean = (tickets or 0) / max(1, (cutoff - (first_day or cutoff)).days)
    last_day = actual.agg(F.max("day")).first()[0]
    judged = stg_closes.where(F.col("scheduled_close_date").between(F.lit(cutoff) + 1, F.date_add(F.lit(last_day), 1)))
    as_planned = stg_closes.withColumn("close_status", F.lit("upcoming"))
    forecast = close_pressure_forecast(as_planned, resolved.where(F.col("created_at") < utc_midnight(F.lit(cutoff))), window_days)
    window = judged.select("close_id", "scheduled_close_date", F.explode(F.sequence(F.lit(1), F.lit(window_days))).alias("before"))
    window = window.withColumn("day", F.date_sub("scheduled_close_date", F.col("before"))).join(actual, "day", "left")
    came = window.groupBy("close_id").agg(F.coalesce(F.sum("n_all"), F.lit(0)).alias("actual"))
    both = came.join(forecast.select("close_id", "observed_days", "observed_tickets", "forecast_tickets"), "close_id")
    constant = F.col("observed_tickets") + (F.lit(window_days) - F.col("observed_days")) * F.lit(mean)
    misses = [F.sum(F.abs(guess - F.col("actual"))) / F.nullif(F.sum("actual"), F.lit(0)) for guess in (F.col("forecast_tickets"), constant)]
    return both.agg(F.count(F.lit(1)).alias("closes"), misses[0].alias("error"), misses[1].alias("constant_rate_error"))


def forecast_backtest(stg_closes: DataFrame, resolved: DataFrame, days_back: tuple[int, ...] = (90, 180, 270)) -> DataFrame:
    """``forecast_error`` for forecasts made so many days before the newest ticket, with the day on which each is made."""
    newest = resolved.agg(F.max(utc_day("created_at"))).first()[0]
    cutoffs = [newest - dt.timedelta(days=d) for d in days_back] if newest else []
    rows = [(day, *forecast_error(stg_closes, resolved, day).first()) for day in cutoffs]
    return stg_closes.sparkSession.createDataFrame(rows, "made_on date, closes bigint, error double, constant_rate_error double")
