"""The staging and intermediate models as SQL views that read their tables anew each time.

A view made from a DataFrame keeps the list of files that the DataFrame found. Views
made from SQL text are planned again by every query, so rows that arrive later show up.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from deskpulse.functions.text import WHITESPACE
from deskpulse.functions.time import MICROS_PER_HOUR, TIMESTAMP_TEXT_PATTERN
from deskpulse.sources.schemas import ENTITIES, FUND_CLOSES, INVESTORS, PARTNERS, RAW_SCHEMAS, RELATIONSHIP_MANAGERS, TICKETS

# Published names of the eight view models.
VIEW_NAMES = {
    "stg_tickets": "stg_freshdesk_tickets",
    "stg_investors": "stg_platform_investors",
    "stg_relationship_managers": "stg_platform_relationship_managers",
    "stg_entities": "stg_platform_entities",
    "stg_partners": "stg_platform_partners",
    "stg_fund_closes": "stg_platform_fund_closes",
    "investors_enriched": "int_investors_enriched",
    "tickets_resolved": "int_tickets_requester_resolved",
}


def _text(value: str) -> str:
    return "'" + "".join(f"\\u{ord(c):04x}" if not c.isalnum() else c for c in value) + "'"


def _trimmed(column: str) -> str:
    return f"btrim({column}, {_text(WHITESPACE)})"


def _utc(column: str) -> str:
    """A ticket time read strictly as UTC; any other text fails the query."""
    zoned = f"CASE WHEN {column} LIKE '%Z' OR substring({column}, -6, 1) IN ('+', '-') THEN {column} ELSE concat({column}, 'Z') END"
    read = f"try_cast({zoned} AS timestamp)"
    readable = f"{column} IS NULL OR ({read} IS NOT NULL AND {column} RLIKE {_text(TIMESTAMP_TEXT_PATTERN)})"
    return f"CASE WHEN {readable} THEN {read} ELSE raise_error(concat('unreadable {column} text: ', {column})) END"


_VIEWS_SQL = {
    "stg_tickets": f"""
        SELECT *, (unix_micros(resolved_at) - unix_micros(created_at)) DIV {MICROS_PER_HOUR} AS resolution_hours
        FROM (SELECT ticket_id, lower({_trimmed('requester_email')}) AS requester_email, {_trimmed('requester_name')} AS requester_name,
                     subject, status, priority, {_utc('created_at')} AS created_at, {_utc('resolved_at')} AS resolved_at, tags, partner_label
              FROM {{{TICKETS}}})""",
    "stg_investors": f"""
        SELECT investor_id, user_id, lower({_trimmed('email')}) AS email, lower({_trimmed('full_name')}) AS full_name, entity_id, country,
               created_at, relationship_manager_id
        FROM {{{INVESTORS}}}""",
    "stg_relationship_managers": f"""
        SELECT rm_id, partner_id, {_trimmed('name')} AS full_name, lower({_trimmed('email')}) AS email FROM {{{RELATIONSHIP_MANAGERS}}}""",
    "stg_entities": f"""
        SELECT entity_id, lower({_trimmed('entity_name')}) AS entity_name, partner_id, entity_type, kyc_status FROM {{{ENTITIES}}}""",
    "stg_partners": f"SELECT partner_id, {_trimmed('partner_name')} AS partner_name, partner_type FROM {{{PARTNERS}}}",
    "stg_fund_closes": f"""
        SELECT close_id, fund_id, {_trimmed('fund_name')} AS fund_name, partner_id, close_number, scheduled_close_date, close_status,
               total_committed_aum
        FROM {{{FUND_CLOSES}}}""",
    "investors_enriched": """
        SELECT investor_id, user_id, i.email, i.full_name AS investor_name, country, created_at AS investor_registered_at, e.entity_id,
               entity_name, entity_type, kyc_status, p.partner_id, partner_name, partner_type, relationship_manager_id,
               m.full_name AS relationship_manager_name, m.email AS relationship_manager_email
        FROM stg_platform_investors i JOIN stg_platform_entities e ON e.entity_id = i.entity_id
        JOIN stg_platform_partners p ON p.partner_id = e.partner_id
        LEFT JOIN stg_platform_relationship_managers m ON m.rm_id = i.relationship_manager_id""",
    "tickets_resolved": """
        WITH known AS (
          SELECT email, investor_id, entity_id, relationship_manager_id, 'investor' AS kind FROM stg_platform_investors
          UNION ALL
          SELECT email, NULL, NULL, rm_id, 'relationship_manager' FROM stg_platform_relationship_managers m
          WHERE NOT EXISTS (SELECT 1 FROM stg_platform_investors i WHERE i.email = m.email)
        )
        SELECT t.ticket_id, requester_email, requester_name, subject, status, priority, created_at, resolved_at, resolution_hours, tags,
               partner_label, investor_id AS matched_investor_id, entity_id AS matched_entity_id,
               relationship_manager_id AS matched_relationship_manager_id, coalesce(kind, 'unknown') AS requester_type
        FROM stg_freshdesk_tickets t LEFT JOIN known ON email = requester_email""",
}


def _source(table: str, path: str) -> str:
    """The declared columns of the Parquet files that are in ``path`` when the view is read."""
    columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_SCHEMAS[table].fields)
    return f"(SELECT {columns} FROM parquet.`{path.replace('`', '``')}`)"


def create_view(spark: SparkSession, model: str, paths: dict[str, str]) -> None:
    """Register one view model for the session; the views that it reads must be there. ``paths`` locates the raw tables."""
    query = _VIEWS_SQL[model]
    for table, path in paths.items():
        query = query.replace(f"{{{table}}}", _source(table, path))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {VIEW_NAMES[model]} AS {query}")
