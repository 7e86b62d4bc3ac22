"""Requester resolution: who raised each ticket, found by exact email.

Priority is investor, then relationship manager, then unknown. Rather than
three branches glued with anti-joins on ticket ids, the directory of known
emails is built once (investor rows, plus RM rows whose email no investor
holds) and every ticket takes a single left join against it. The ticket side
is the large one; its hot sender addresses are salted (see ``joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.joins import DIRECTORY_BROADCAST_MAX_ROWS, directory_join
from deskpulse.operators.staging import STAGING_CTES_SQL

INVESTOR = "investor"
RELATIONSHIP_MANAGER = "relationship_manager"
UNKNOWN = "unknown"

STG_TICKET_COLUMNS = [
    "ticket_id",
    "requester_email",
    "requester_name",
    "subject",
    "status",
    "priority",
    "created_at",
    "resolved_at",
    "resolution_hours",
    "tags",
    "partner_label",
]
RESOLVED_COLUMNS = STG_TICKET_COLUMNS + [
    "matched_investor_id",
    "matched_entity_id",
    "matched_relationship_manager_id",
    "requester_type",
]

_DIR_EMAIL = "__directory_email"


def requester_directory(stg_investors: DataFrame, stg_rms: DataFrame) -> DataFrame:
    """Every known email with what it resolves to.

    Investor rows come first in priority: an RM whose email an investor also
    holds is left out, so such tickets resolve as investor tickets. For an RM
    ticket, ``matched_relationship_manager_id`` is the RM itself; for an
    investor ticket it is the investor's assigned RM.
    """
    investors = stg_investors.where(F.col("email").isNotNull()).select(
        F.col("email").alias(_DIR_EMAIL),
        F.col("investor_id").alias("matched_investor_id"),
        F.col("entity_id").alias("matched_entity_id"),
        F.col("relationship_manager_id").alias("matched_relationship_manager_id"),
        F.lit(INVESTOR).alias("requester_type"),
    )
    investor_emails = stg_investors.select(F.col("email").alias("__investor_email"))
    rms = (
        stg_rms.where(F.col("email").isNotNull())
        .join(investor_emails, F.col("email") == F.col("__investor_email"), "left_anti")
        .select(
            F.col("email").alias(_DIR_EMAIL),
            F.lit(None).cast("string").alias("matched_investor_id"),
            F.lit(None).cast("string").alias("matched_entity_id"),
            F.col("rm_id").alias("matched_relationship_manager_id"),
            F.lit(RELATIONSHIP_MANAGER).alias("requester_type"),
        )
    )
    return investors.unionByName(rms)


def tickets_resolved(
    stg_tickets: DataFrame,
    stg_investors: DataFrame,
    stg_rms: DataFrame,
    hot_emails: list | None = None,
    hot_share: float | None = None,
    max_broadcast_rows: int = DIRECTORY_BROADCAST_MAX_ROWS,
    directory_fits: bool | None = None,
) -> DataFrame:
    """One row per (ticket row, matching directory row); unmatched tickets once as ``unknown``.

    The email directory is broadcast when it has at most ``max_broadcast_rows``
    rows; otherwise the tickets' hot sender addresses are salted. ``hot_emails``
    gives them; when None they are found with one frequent-items pass, as those with
    at least ``hot_share`` of the tickets, by default an even share of a partition.
    ``directory_fits`` says whether the directory can be broadcast; when None its rows are counted.
    """
    directory = requester_directory(stg_investors, stg_rms)
    joined = directory_join(
        stg_tickets,
        directory,
        "requester_email",
        _DIR_EMAIL,
        "left",
        ["ticket_id", "created_at", "resolved_at", "status", "subject"],
        hot=hot_emails,
        max_broadcast_rows=max_broadcast_rows,
        hot_share=hot_share,
        small_fits=directory_fits,
    )
    return joined.select(
        *STG_TICKET_COLUMNS,
        "matched_investor_id",
        "matched_entity_id",
        "matched_relationship_manager_id",
        F.coalesce(F.col("requester_type"), F.lit(UNKNOWN)).alias("requester_type"),
    )


def unmatched_tickets(resolved: DataFrame) -> DataFrame:
    """Ticket rows whose requester matches no investor and no relationship manager."""
    return resolved.where(F.col("requester_type") == UNKNOWN).select(
        "ticket_id", "requester_email", "requester_name", "created_at", "partner_label"
    )


# Reference SQL (DuckDB): one directory of known emails, the best-ranked holders of each.
TICKETS_RESOLVED_CTE_SQL = """
known_emails AS (
  SELECT email, investor_id, entity_id, relationship_manager_id AS manager_id, 'investor' AS kind, 1 AS place
  FROM stg_investors
  UNION ALL
  SELECT email, NULL, NULL, rm_id, 'relationship_manager', 2 FROM stg_relationship_managers
),
best_holders AS (
  SELECT k.* FROM known_emails k
  JOIN (SELECT email, min(place) AS place FROM known_emails GROUP BY email) b ON k.email = b.email AND k.place = b.place
),
tickets_resolved AS (
  SELECT t.ticket_id, t.requester_email, t.requester_name, t.subject, t.status, t.priority, t.created_at,
         t.resolved_at, t.resolution_hours, t.tags, t.partner_label,
         h.investor_id AS matched_investor_id, h.entity_id AS matched_entity_id,
         h.manager_id AS matched_relationship_manager_id, coalesce(h.kind, 'unknown') AS requester_type
  FROM stg_tickets_h t LEFT JOIN best_holders h ON h.email = t.requester_email
)
"""

RESOLVED_CTES_SQL = f"{STAGING_CTES_SQL},{TICKETS_RESOLVED_CTE_SQL}"

TICKETS_RESOLVED_SQL = f"WITH {RESOLVED_CTES_SQL} SELECT * FROM tickets_resolved"

UNMATCHED_TICKETS_SQL = f"""WITH {RESOLVED_CTES_SQL}
SELECT ticket_id, requester_email, requester_name, created_at, partner_label
FROM tickets_resolved WHERE requester_type = 'unknown'"""
