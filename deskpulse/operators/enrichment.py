"""Investor enrichment: entity, the entity's partner and the optional RM.

Inner joins to entities and partners drop investors whose entity or partner is
missing; the RM join is a left join, so a dangling RM id is kept with a null
name and email. Each directory is broadcast after a size check; beyond that
size the investor side is salted on entities and RMs that hold a large share
of investors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.joins import DIRECTORY_BROADCAST_MAX_ROWS, directory_join, rows_at_most
from deskpulse.operators.staging import STAGING_CTES_SQL

# Broadcast the partner directory only up to this many rows.
PARTNER_BROADCAST_MAX_ROWS = 100_000

ENRICHED_COLUMNS = [
    "investor_id",
    "user_id",
    "email",
    "investor_name",
    "country",
    "investor_registered_at",
    "entity_id",
    "entity_name",
    "entity_type",
    "kyc_status",
    "partner_id",
    "partner_name",
    "partner_type",
    "relationship_manager_id",
    "relationship_manager_name",
    "relationship_manager_email",
]


def investors_enriched(
    stg_investors: DataFrame,
    stg_entities: DataFrame,
    stg_partners: DataFrame,
    stg_rms: DataFrame,
    hot: dict[str, list] | None = None,
    max_broadcast_rows: int = DIRECTORY_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """One row per investor with an existing entity whose partner exists, in model column order.

    ``hot`` may give the investors' hot entity and RM ids for the salted path;
    it is only used when a directory is too large to broadcast.
    """
    hot = hot or {}
    investors = stg_investors.select(
        "investor_id",
        "user_id",
        "email",
        F.col("full_name").alias("investor_name"),
        "country",
        F.col("created_at").alias("investor_registered_at"),
        F.col("entity_id").alias("inv_entity_id"),
        "relationship_manager_id",
    )
    entities = stg_entities.select(
        "entity_id", "entity_name", F.col("partner_id").alias("entity_partner_id"), "entity_type", "kyc_status"
    )
    partners = stg_partners.select("partner_id", "partner_name", "partner_type")
    rms = stg_rms.select(
        F.col("rm_id"),
        F.col("full_name").alias("relationship_manager_name"),
        F.col("email").alias("relationship_manager_email"),
    )
    # The three directory size checks run as one job.
    fits = rows_at_most(
        {
            "entities": (entities, max_broadcast_rows),
            "rms": (rms, max_broadcast_rows),
            "partners": (partners, PARTNER_BROADCAST_MAX_ROWS),
        }
    )
    if fits["partners"]:
        partners = F.broadcast(partners)
    seed = ["investor_id"]
    with_entity = directory_join(
        investors,
        entities,
        "inv_entity_id",
        "entity_id",
        "inner",
        seed,
        hot.get("entity_id"),
        max_broadcast_rows,
        small_fits=fits["entities"],
    )
    with_partner = with_entity.join(partners, with_entity["entity_partner_id"] == partners["partner_id"], "inner")
    with_rm = directory_join(
        with_partner,
        rms,
        "relationship_manager_id",
        "rm_id",
        "left",
        seed,
        hot.get("relationship_manager_id"),
        max_broadcast_rows,
        small_fits=fits["rms"],
    )
    return with_rm.select(*ENRICHED_COLUMNS)


INVESTORS_ENRICHED_CTE_SQL = """
investors_enriched AS (
  SELECT i.investor_id, i.user_id, i.email, i.full_name AS investor_name, i.country,
         i.created_at AS investor_registered_at, e.entity_id, e.entity_name, e.entity_type, e.kyc_status,
         p.partner_id, p.partner_name, p.partner_type, i.relationship_manager_id,
         r.full_name AS relationship_manager_name, r.email AS relationship_manager_email
  FROM stg_investors i
  JOIN stg_entities e ON i.entity_id = e.entity_id
  JOIN stg_partners p ON e.partner_id = p.partner_id
  LEFT JOIN stg_relationship_managers r ON i.relationship_manager_id = r.rm_id
)
"""

INVESTORS_ENRICHED_SQL = f"WITH {STAGING_CTES_SQL},{INVESTORS_ENRICHED_CTE_SQL} SELECT * FROM investors_enriched"
