"""Resolving free-text partner labels to the partners they name.

Labels are typed by the desk: full names, upper or lower case, a trailing
space, the first word alone (``Brackwater``), the first word plus initials
(``Brackwater WP``) or plus a shortened word (``Kestralon Cap``). Each distinct
label is compared only with partners sharing its first word (an equi-join on
that word, never labels x partners), scored, and resolved when exactly one
partner reaches the best score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.text import trim_lower
from deskpulse.operators.joins import broadcast_if_small

EXACT = "exact"
INITIALS = "initials"
SHORTENED = "shortened"
FIRST_WORD = "first word"
AMBIGUOUS = "ambiguous"
UNMATCHED = "unmatched"

# Partners are a small directory; broadcast them only up to this many rows.
PARTNER_BROADCAST_MAX_ROWS = 100_000


def _words(c: Column) -> Column:
    return F.split(F.regexp_replace(trim_lower(c), r"\s+", " "), " ")


def partner_label_resolution(stg_tickets: DataFrame, stg_partners: DataFrame) -> DataFrame:
    """Per distinct raw label: the partner it names (or why none), the match kind and ticket rows."""
    labels = (
        stg_tickets.where(F.col("partner_label").isNotNull())
        .groupBy("partner_label")
        .agg(F.count(F.lit(1)).alias("tickets"))
        .withColumn("lw", _words(F.col("partner_label")))
        .withColumn("first", F.col("lw")[0])
        .withColumn("rest", F.slice("lw", F.lit(2), F.size("lw")))
    )
    partners = broadcast_if_small(
        stg_partners.where(F.col("partner_name").isNotNull())
        .select("partner_id", "partner_name", _words(F.col("partner_name")).alias("pw"))
        .withColumn("pfirst", F.col("pw")[0])
        .withColumn("prest", F.slice("pw", F.lit(2), F.size("pw"))),
        PARTNER_BROADCAST_MAX_ROWS,
    )
    cand = labels.join(partners, labels["first"] == partners["pfirst"], "left")
    initials = F.array_join(F.transform("prest", lambda w: F.substring(w, 1, 1)), "")
    prefix_ok = F.zip_with("rest", F.slice("prest", 1, F.size("rest")), lambda a, b: b.startswith(a))
    shortened = (F.size("rest") > 0) & (F.size("rest") <= F.size("prest")) & F.forall(prefix_ok, lambda ok: ok)
    kind = (
        F.when(F.col("partner_id").isNull(), F.lit(None))
        .when(F.array_join("lw", " ") == F.array_join("pw", " "), F.lit(EXACT))
        .when((F.size("rest") == 1) & (F.col("rest")[0] == initials) & (F.size("prest") > 1), F.lit(INITIALS))
        .when(shortened, F.lit(SHORTENED))
        .when(F.size("rest") == 0, F.lit(FIRST_WORD))
    )
    score = (
        F.when(kind == EXACT, 4).when(kind == INITIALS, 3).when(kind == SHORTENED, 3).when(kind == FIRST_WORD, 1)
    )
    scored = cand.withColumn("kind", kind).withColumn("score", F.coalesce(score, F.lit(0)))
    # At most one row per partner sharing the first word, so each label group is small.
    best = scored.withColumn("best", F.max("score").over(Window.partitionBy("partner_label")))
    top = best.where((F.col("score") == F.col("best")))
    return top.groupBy("partner_label").agg(
        F.first("tickets").alias("tickets"),
        F.max("best").alias("best"),
        F.count_distinct("partner_id").alias("candidates"),
        F.min("partner_id").alias("any_id"),
        F.min("partner_name").alias("any_name"),
        F.min("kind").alias("any_kind"),
    ).select(
        "partner_label",
        trim_lower("partner_label").alias("normalised_label"),
        F.when((F.col("best") > 0) & (F.col("candidates") == 1), F.col("any_id")).alias("partner_id"),
        F.when((F.col("best") > 0) & (F.col("candidates") == 1), F.col("any_name")).alias("partner_name"),
        F.when(F.col("best") == 0, F.lit(UNMATCHED))
        .when(F.col("candidates") > 1, F.lit(AMBIGUOUS))
        .otherwise(F.col("any_kind"))
        .alias("match_kind"),
        F.when(F.col("best") > 0, F.col("candidates")).otherwise(F.lit(0)).cast("bigint").alias("candidates"),
        "tickets",
    )
