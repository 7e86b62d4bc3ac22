"""Keeping one current version per ticket from exports that repeat tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Status order used to pick the later of two versions with equal resolution times.
_STATUS_PROGRESS = {"open": 0, "pending": 1, "resolved": 2, "closed": 3}


def _latest_versions(rows: DataFrame) -> DataFrame:
    """The latest of the rows of each ticket, with the sum of their ``versions``."""
    progress = F.coalesce(
        F.create_map(*[x for k, v in _STATUS_PROGRESS.items() for x in (F.lit(k), F.lit(v))])[F.col("status")],
        F.lit(-1),
    )
    cols = [c for c in rows.columns if c not in ("ticket_id", "versions")]
    ranked = F.struct(
        F.col("resolved_at").isNotNull().alias("k_resolved"),
        F.col("resolved_at").alias("k_resolved_at"),
        progress.alias("k_progress"),
        F.col("created_at").alias("k_created"),
        *[F.col(c) for c in cols],
    )
    # Rows without an id are told apart by their content.
    content = F.when(F.col("ticket_id").isNull(), F.xxhash64(*cols)).alias("content")
    latest = rows.groupBy("ticket_id", content).agg(F.max(ranked).alias("v"), F.sum("versions").alias("versions"))
    return latest.select("ticket_id", *[F.col(f"v.{c}").alias(c) for c in cols], "versions")


def current_ticket_state(stg_tickets: DataFrame) -> DataFrame:
    """One latest version per ticket_id, with the number of versions merged.

    A version with a resolution time is later than one without; then the later
    resolution time, the further status and the later creation time win. The
    pick is a ``max`` over a struct of those keys and the whole row, so it is
    deterministic and combines map-side (a ticket id is never a hot key).
    Rows without an id are kept; only those equal in all columns are merged.
    """
    return _latest_versions(stg_tickets.withColumn("versions", F.lit(1).cast("bigint")))


def upsert_tickets(current: DataFrame, new_export: DataFrame) -> DataFrame:
    """Merge a new staged export into a current-state table (same columns), keeping the latest versions.

    ``versions`` accumulates across merges.
    """
    return _latest_versions(current.unionByName(new_export.withColumn("versions", F.lit(1).cast("bigint"))))
