"""Fund names in ticket subjects, and how many labelled tickets name a fund before it closes.

Subjects are read once, whatever the number of names: each name is looked up by one
of its words, the one that the fewest names have, and only subjects with that word
are checked for the whole name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.metrics import PRE_CLOSE_WINDOW_DAYS, count_where
from deskpulse.functions.time import utc_day
from deskpulse.operators.joins import directory_join
from deskpulse.operators.staging import STAGING_CTES_SQL

# A run of letters and digits, or any other single character but white space.
_WORD = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}\s]"


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))


def _holds(text: Column, name: Column) -> Column:
    """Whether ``text`` has ``name`` with no letter or digit directly before or after it."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit(r"(?<![\p{L}\p{Nd}])"), quoted, F.lit(r"(?![\p{L}\p{Nd}])"))
    return text.contains(name) & F.regexp_like(text, alone)


def name_anchors(names: DataFrame) -> DataFrame:
    """Each distinct ``name`` with the ``anchor`` by which it is looked up: its word in the fewest names."""
    words = names.select("name", F.explode(_words(F.col("name"))).alias("word"))
    common = words.groupBy("word").agg(F.count(F.lit(1)).alias("names"))
    best = F.min(F.struct("names", (-F.length("word")).alias("shortness"), "word")).alias("best")
    return words.join(common, "word").groupBy("name").agg(best).select("name", F.col("best.word").alias("anchor"))


def mentions(texts: DataFrame, names: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and the ``name`` for every row of ``texts`` and name that its lower-case ``text`` mentions, once each."""
    words = texts.select("*", F.explode(_words(F.col("text"))).alias("word"))
    joined = directory_join(words, name_anchors(names), "word", "anchor", "inner", keep)
    return joined.where(_holds(F.col("text"), F.col("name"))).select(*keep, "name")


def fund_mention_pressure(stg_closes: DataFrame, stg_tickets: DataFrame, window_days: int = PRE_CLOSE_WINDOW_DAYS) -> DataFrame:
    """Per close, the labelled tickets of the days before it whose subject names its fund, and the urgent ones of them.

    Case doesn't matter. Closes without a date or name count nothing. Funds of one name share their mentions.
    """
    name = F.when(F.length("fund_name") > 0, F.lower("fund_name"))
    closes = stg_closes.select("close_id", "fund_id", "fund_name", "scheduled_close_date", name.alias("name"))
    texts = stg_tickets.where("partner_label IS NOT NULL AND subject IS NOT NULL")
    texts = texts.select(F.lower("subject").alias("text"), utc_day("created_at").alias("day"), "priority")
    found = mentions(texts, closes.where("name IS NOT NULL").select("name").distinct(), ["day", "priority"])
    daily = found.groupBy("name", "day").agg(F.count(F.lit(1)).alias("n"), count_where(F.col("priority") == "urgent").alias("n_urgent"))
    dates = closes.where("name IS NOT NULL AND scheduled_close_date IS NOT NULL").select("name", "scheduled_close_date").distinct()
    days = dates.select("*", F.explode(F.sequence(F.lit(1), F.lit(window_days))).alias("before"))
    days = days.select("name", "scheduled_close_date", F.date_sub("scheduled_close_date", F.col("before")).alias("day"))
    counts = days.join(daily, ["name", "day"]).groupBy("name", "scheduled_close_date").agg(F.sum("n").alias("n"), F.sum("n_urgent").alias("n_urgent"))
    return closes.join(counts, ["name", "scheduled_close_date"], "left").select(
        "close_id",
        "fund_id",
        "fund_name",
        "scheduled_close_date",
        F.coalesce("n", F.lit(0)).alias(f"fund_tickets_in_{window_days}d_pre_close"),
        F.coalesce("n_urgent", F.lit(0)).alias(f"urgent_fund_tickets_in_{window_days}d_pre_close"),
    )


# Reference SQL (DuckDB): every close against every ticket of its window.
FUND_MENTION_PRESSURE_SQL = rf"""WITH {STAGING_CTES_SQL},
named AS (
  SELECT *, '(^|[^\p{{L}}\p{{Nd}}])' || regexp_escape(lower(fund_name)) || '($|[^\p{{L}}\p{{Nd}}])' AS pattern
  FROM stg_fund_closes WHERE fund_name <> ''
),
hits AS (
  SELECT close_id, priority FROM named JOIN stg_tickets
    ON partner_label IS NOT NULL AND created_at < CAST(scheduled_close_date AS TIMESTAMP)
   AND created_at >= CAST(scheduled_close_date - INTERVAL 28 DAY AS TIMESTAMP)
   AND contains(lower(subject), lower(fund_name)) AND regexp_matches(lower(subject), pattern)
)
SELECT close_id, any_value(fund_id) AS fund_id, any_value(fund_name) AS fund_name, any_value(scheduled_close_date) AS scheduled_close_date,
       count(hits.close_id) AS fund_tickets_in_28d_pre_close,
       count(hits.close_id) FILTER (WHERE priority = 'urgent') AS urgent_fund_tickets_in_28d_pre_close
FROM stg_fund_closes LEFT JOIN hits USING (close_id) GROUP BY close_id"""
