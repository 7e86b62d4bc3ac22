"""Approximate summaries for very large ticket volumes.

Distinct requesters use HyperLogLog++ (``approx_count_distinct``), percentiles
use Greenwald-Khanna summaries (``percentile_approx``); both are mergeable
partial aggregates, so no group is ever gathered into one task. Heavy hitters
take two passes: a frequent-items sketch proposes at most ``1 / support``
candidates, and only those candidates are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.joins import hot_keys

DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_requester_summary(resolved: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per requester type: exact ticket rows and an estimate of distinct requester emails."""
    return resolved.groupBy("requester_type").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct("requester_email", rsd).cast("double").alias("requesters_estimate"),
    )


def approx_resolution_percentiles(resolved: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of resolution hours per requester type."""
    q = F.percentile_approx("resolution_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        resolved.where(F.col("resolution_hours").isNotNull())
        .groupBy("requester_type")
        .agg(F.count(F.lit(1)).alias("resolved_rows"), q.alias("q"))
        .select(
            "requester_type",
            "resolved_rows",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_top_requesters(stg_tickets: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Requester emails holding at least ``share`` of the rows with an email, with their counts.

    Candidates come from a frequent-items pass at half the share (it never
    misses an email above that share); the candidates are then counted
    exactly, so the reported counts carry no error.
    """
    emails = stg_tickets.where(F.col("requester_email").isNotNull()).select("requester_email")
    candidates = hot_keys(emails, "requester_email", share / 2)
    total = emails.select(F.count(F.lit(1))).scalar()
    return (
        emails.where(F.col("requester_email").isin(candidates))
        .groupBy("requester_email")
        .agg(F.count(F.lit(1)).alias("tickets_estimate"))
        .where(F.col("tickets_estimate") >= total * F.lit(share))
    )
