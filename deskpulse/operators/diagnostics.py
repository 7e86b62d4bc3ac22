"""Diagnostics of identity and directory problems that the models hide.

Each one answers a question the build cannot: which ticket ids repeat, which
emails silently resolve to an investor, which investors the enrichment drops,
which RM ids dangle, and whose tickets reach no investor at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.identity import INVESTOR
from deskpulse.operators.joins import DIRECTORY_BROADCAST_MAX_ROWS, broadcast_if_small
from deskpulse.operators.marts import MODEL_CTES_SQL
from deskpulse.operators.marts import rm_ticket_counts

ENTITY_MISSING = "entity missing"
PARTNER_MISSING = "partner missing"


def row_fingerprint(columns: list[str]) -> F.Column:
    """A 96-bit fingerprint of a whole row (xxhash64 and murmur3 over every value and its null flag).

    The null flags keep rows that differ only in which column is null apart.
    Two rows of one ticket id sharing a fingerprint by chance is about a 1 in
    10^28 event.
    """
    parts = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*parts).alias("h64"), F.hash(*parts).alias("h32"))


def duplicate_ticket_ids(raw_tickets: DataFrame) -> DataFrame:
    """Ticket ids on two or more raw rows, with the number of distinct whole rows among them.

    Rows are reduced to (ticket id, row fingerprint) and counted map-side, so
    the shuffle carries a few bytes per row instead of whole tickets.
    """
    per_version = (
        raw_tickets.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id", row_fingerprint(raw_tickets.columns).alias("fp"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_version.groupBy("ticket_id")
        .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("occurrences") >= 2)
    )


def email_collision_report(stg_investors: DataFrame, stg_rms: DataFrame, stg_tickets: DataFrame) -> DataFrame:
    """Emails held by both an investor and an RM, with how many tickets resolve to the investor."""
    inv = stg_investors.where(F.col("email").isNotNull()).groupBy("email").agg(F.count(F.lit(1)).alias("investors"))
    rms = stg_rms.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("relationship_managers")
    )
    both = inv.join(rms, "email", "inner")
    # Ticket senders are skewed; the colliding emails are few, so they are
    # broadcast (after a size check) rather than shuffling tickets by sender.
    colliding = broadcast_if_small(both.select("email"), DIRECTORY_BROADCAST_MAX_ROWS)
    tickets = (
        stg_tickets.select(F.col("requester_email").alias("email"))
        .join(colliding, "email", "left_semi")
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    return both.join(tickets, "email", "left").select(
        "email",
        "investors",
        "relationship_managers",
        F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
    )


def orphan_investors(
    stg_investors: DataFrame, stg_entities: DataFrame, stg_partners: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Investors the enrichment drops, why, and their direct tickets (which still count in pressure)."""
    entities = stg_entities.select(F.col("entity_id").alias("e_id"), F.col("partner_id").alias("e_partner"))
    partners = stg_partners.select(F.col("partner_id").alias("p_id"))
    with_entity = stg_investors.select("investor_id", "entity_id").join(
        entities, F.col("entity_id") == F.col("e_id"), "left"
    )
    checked = with_entity.join(partners, F.col("e_partner") == F.col("p_id"), "left")
    orphans = checked.where(F.col("p_id").isNull()).select(
        "investor_id",
        "entity_id",
        F.when(F.col("e_id").isNull(), F.lit(ENTITY_MISSING)).otherwise(F.lit(PARTNER_MISSING)).alias("reason"),
    )
    direct = (
        resolved.where(F.col("requester_type") == INVESTOR)
        .groupBy(F.col("matched_investor_id").alias("investor_id"))
        .agg(F.count(F.lit(1)).alias("direct_tickets"))
    )
    return orphans.join(direct, "investor_id", "left").select(
        "investor_id", "entity_id", "reason", F.coalesce("direct_tickets", F.lit(0)).cast("bigint").alias("direct_tickets")
    )


def dangling_rm_references(stg_investors: DataFrame, stg_rms: DataFrame) -> DataFrame:
    """Investors whose RM id matches no RM (exact, case-sensitive)."""
    return (
        stg_investors.where(F.col("relationship_manager_id").isNotNull())
        .join(stg_rms.select("rm_id"), F.col("relationship_manager_id") == F.col("rm_id"), "left_anti")
        .select("investor_id", "relationship_manager_id")
    )


def rms_without_investors(resolved: DataFrame, enriched: DataFrame, stg_rms: DataFrame) -> DataFrame:
    """RMs who raised tickets but manage no enriched investor, so their tickets count for nobody."""
    counts = rm_ticket_counts(resolved).where(F.col("rm_key").isNotNull())
    managed = enriched.select(F.col("relationship_manager_id").alias("managed_rm")).where(
        F.col("managed_rm").isNotNull()
    )
    lonely = counts.join(managed, counts["rm_key"] == managed["managed_rm"], "left_anti")
    names = stg_rms.select("rm_id", "full_name")
    return lonely.join(names, lonely["rm_key"] == names["rm_id"], "left").select(
        F.col("rm_key").alias("rm_id"), "full_name", F.col("rm_raised_tickets").alias("rm_tickets")
    )


def grain_guards(
    stg_investors: DataFrame,
    enriched: DataFrame,
    mart: DataFrame,
    stg_closes: DataFrame,
    pressure: DataFrame,
) -> DataFrame:
    """Row counts of the investor relations against staged investors, and of pressure against closes.

    Reports only; a build never stops on it.
    """

    def count(df: DataFrame):
        return df.select(F.count(F.lit(1))).scalar()

    investors, closes = count(stg_investors), count(stg_closes)
    spark = stg_investors.sparkSession
    pairs = [
        ("investors_enriched", "stg_investors", investors, count(enriched)),
        ("investor_support_activity", "stg_investors", investors, count(mart)),
        ("fund_close_pressure", "stg_fund_closes", closes, count(pressure)),
    ]
    base = spark.range(1).select()
    rows = [
        base.select(
            F.lit(model).alias("model"),
            F.lit(parent).alias("parent"),
            parent_rows.alias("parent_rows"),
            model_rows.alias("model_rows"),
        )
        for model, parent, parent_rows, model_rows in pairs
    ]
    out = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return out.withColumn("equal", F.col("parent_rows") == F.col("model_rows"))


# --- reference SQL (DuckDB) -------------------------------------------------------

_RAW_TICKET_COLUMNS = (
    "ticket_id, requester_email, requester_name, subject, status, priority, created_at, resolved_at, tags, partner_label"
)

DUPLICATE_TICKET_IDS_SQL = f"""
SELECT ticket_id, count(*) AS occurrences, count(DISTINCT ({_RAW_TICKET_COLUMNS})) AS distinct_rows
FROM freshdesk_tickets WHERE ticket_id IS NOT NULL
GROUP BY ticket_id HAVING count(*) >= 2"""

EMAIL_COLLISION_REPORT_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT i.email, i.investors, r.relationship_managers,
       (SELECT count(*) FROM stg_tickets t WHERE t.requester_email = i.email) AS tickets
FROM (SELECT email, count(*) AS investors FROM stg_investors WHERE email IS NOT NULL GROUP BY email) i
JOIN (SELECT email, count(*) AS relationship_managers FROM stg_relationship_managers
      WHERE email IS NOT NULL GROUP BY email) r ON i.email = r.email"""

ORPHAN_INVESTORS_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT i.investor_id, i.entity_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM stg_entities e WHERE e.entity_id = i.entity_id) THEN 'entity missing'
            ELSE 'partner missing' END AS reason,
       (SELECT count(*) FROM tickets_resolved t
         WHERE t.requester_type = 'investor' AND t.matched_investor_id = i.investor_id) AS direct_tickets
FROM stg_investors i
WHERE NOT EXISTS (SELECT 1 FROM investors_enriched ie WHERE ie.investor_id = i.investor_id)"""

DANGLING_RM_REFERENCES_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT investor_id, relationship_manager_id FROM stg_investors i
WHERE relationship_manager_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_relationship_managers r WHERE r.rm_id = i.relationship_manager_id)"""

RMS_WITHOUT_INVESTORS_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT t.matched_relationship_manager_id AS rm_id,
       (SELECT min(r.full_name) FROM stg_relationship_managers r WHERE r.rm_id = t.matched_relationship_manager_id)
         AS full_name,
       count(*) AS rm_tickets
FROM tickets_resolved t
WHERE t.requester_type = 'relationship_manager' AND t.matched_relationship_manager_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM investors_enriched ie
                  WHERE ie.relationship_manager_id = t.matched_relationship_manager_id)
GROUP BY t.matched_relationship_manager_id"""

GRAIN_GUARDS_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT 'investors_enriched' AS model, 'stg_investors' AS parent, (SELECT count(*) FROM stg_investors) AS parent_rows,
       (SELECT count(*) FROM investors_enriched) AS model_rows,
       (SELECT count(*) FROM stg_investors) = (SELECT count(*) FROM investors_enriched) AS equal
UNION ALL
SELECT 'investor_support_activity', 'stg_investors', (SELECT count(*) FROM stg_investors),
       (SELECT count(*) FROM investor_support_activity),
       (SELECT count(*) FROM stg_investors) = (SELECT count(*) FROM investor_support_activity)
UNION ALL
SELECT 'fund_close_pressure', 'stg_fund_closes', (SELECT count(*) FROM stg_fund_closes),
       (SELECT count(*) FROM fund_close_pressure),
       (SELECT count(*) FROM stg_fund_closes) = (SELECT count(*) FROM fund_close_pressure)"""
