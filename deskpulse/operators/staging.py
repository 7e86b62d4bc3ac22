"""Staging models: one cleaning projection per raw table.

Each function is a narrow ``select`` over its raw table: no shuffle, fully
pipelined inside one whole-stage-codegen span, and column pruning reaches the
Parquet scan of whatever the caller reads downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.text import WHITESPACE_SQL, trim_lower, trim_ws
from deskpulse.functions.time import parse_utc_timestamp, whole_hours_between


def stg_tickets(raw_tickets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalise the requester email, trim the name, parse both times, derive resolution hours.

    Status, priority, subject, tags, partner label and any columns to ``keep`` pass
    unchanged. Unreadable time text fails the job.
    """
    created = parse_utc_timestamp("created_at", "created_at")
    resolved = parse_utc_timestamp("resolved_at", "resolved_at")
    return raw_tickets.select(
        F.col("ticket_id").cast("bigint").alias("ticket_id"),
        trim_lower("requester_email").alias("requester_email"),
        trim_ws("requester_name").alias("requester_name"),
        "subject",
        "status",
        "priority",
        created.alias("created_at"),
        resolved.alias("resolved_at"),
        "tags",
        "partner_label",
        *keep,
    ).withColumn("resolution_hours", whole_hours_between("created_at", "resolved_at"))


def stg_investors(raw_investors: DataFrame) -> DataFrame:
    """Trim and lower-case email and full name; other columns unchanged."""
    return raw_investors.select(
        "investor_id",
        "user_id",
        trim_lower("email").alias("email"),
        trim_lower("full_name").alias("full_name"),
        "entity_id",
        "country",
        "created_at",
        "relationship_manager_id",
    )


def stg_relationship_managers(raw_rms: DataFrame) -> DataFrame:
    """Trim the name into ``full_name`` keeping case; trim and lower-case the email."""
    return raw_rms.select(
        "rm_id",
        "partner_id",
        trim_ws("name").alias("full_name"),
        trim_lower("email").alias("email"),
    )


def stg_entities(raw_entities: DataFrame) -> DataFrame:
    """Trim and lower-case the entity name; type and KYC status stay as given."""
    return raw_entities.select(
        "entity_id",
        trim_lower("entity_name").alias("entity_name"),
        "partner_id",
        "entity_type",
        "kyc_status",
    )


def stg_partners(raw_partners: DataFrame) -> DataFrame:
    """Trim the partner name, keeping case."""
    return raw_partners.select("partner_id", trim_ws("partner_name").alias("partner_name"), "partner_type")


def stg_fund_closes(raw_closes: DataFrame) -> DataFrame:
    """Trim the fund name; other columns unchanged."""
    return raw_closes.select(
        "close_id",
        "fund_id",
        trim_ws("fund_name").alias("fund_name"),
        "partner_id",
        "close_number",
        "scheduled_close_date",
        "close_status",
        "total_committed_aum",
    )


# Reference SQL (DuckDB) for the six staging models, written as common table
# expressions over the raw tables, so that every downstream reference query can
# start from them.


def sql_trim(c: str) -> str:
    return f"trim({c}, {WHITESPACE_SQL})"


def sql_lower(c: str) -> str:
    # Unicode full lower-casing maps U+0130 to "i" plus a combining dot above.
    return f"lower(replace({c}, chr(304), 'i' || chr(775)))"


def _sql_utc_timestamp(c: str) -> str:
    zoned = f"{c} || CASE WHEN regexp_matches({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN '' ELSE '+00:00' END"
    return f"timezone('UTC', CAST({zoned} AS TIMESTAMPTZ))"


STAGING_CTES_SQL = f"""
stg_tickets AS (
  SELECT ticket_id,
         {sql_lower(sql_trim('requester_email'))} AS requester_email,
         {sql_trim('requester_name')} AS requester_name,
         subject, status, priority,
         {_sql_utc_timestamp('created_at')} AS created_at,
         {_sql_utc_timestamp('resolved_at')} AS resolved_at,
         tags, partner_label
  FROM freshdesk_tickets
),
stg_tickets_h AS (
  SELECT *, CAST(trunc((epoch_us(resolved_at) - epoch_us(created_at)) / 3600000000.0) AS BIGINT) AS resolution_hours
  FROM stg_tickets
),
stg_investors AS (
  SELECT investor_id, user_id, {sql_lower(sql_trim('email'))} AS email, {sql_lower(sql_trim('full_name'))} AS full_name,
         entity_id, country, created_at, relationship_manager_id
  FROM platform_investors
),
stg_relationship_managers AS (
  SELECT rm_id, partner_id, {sql_trim('name')} AS full_name, {sql_lower(sql_trim('email'))} AS email
  FROM platform_relationship_managers
),
stg_entities AS (
  SELECT entity_id, {sql_lower(sql_trim('entity_name'))} AS entity_name, partner_id, entity_type, kyc_status
  FROM platform_entities
),
stg_partners AS (
  SELECT partner_id, {sql_trim('partner_name')} AS partner_name, partner_type FROM platform_partners
),
stg_fund_closes AS (
  SELECT close_id, fund_id, {sql_trim('fund_name')} AS fund_name, partner_id, close_number,
         scheduled_close_date, close_status, total_committed_aum
  FROM platform_fund_closes
)
"""

STG_TICKETS_SQL = f"WITH {STAGING_CTES_SQL} SELECT * FROM stg_tickets_h"
STG_INVESTORS_SQL = f"WITH {STAGING_CTES_SQL} SELECT * FROM stg_investors"
STG_RELATIONSHIP_MANAGERS_SQL = f"WITH {STAGING_CTES_SQL} SELECT * FROM stg_relationship_managers"
STG_ENTITIES_SQL = f"WITH {STAGING_CTES_SQL} SELECT * FROM stg_entities"
STG_PARTNERS_SQL = f"WITH {STAGING_CTES_SQL} SELECT * FROM stg_partners"
STG_FUND_CLOSES_SQL = f"WITH {STAGING_CTES_SQL} SELECT * FROM stg_fund_closes"

# Every ticket state ever exported, one per ticket and export. The full export repeats tickets: of its rows the one resolved last counts,
# then the one furthest on, then the one created last.
TICKET_STATES_CTE_SQL = f"""ticket_states AS (
  SELECT *, TIMESTAMP '2026-01-01 00:00:00' AS exported_at, -1 AS export_row_id FROM freshdesk_tickets
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY {_sql_utc_timestamp('resolved_at')} DESC NULLS LAST,
    coalesce(list_position(['open', 'pending', 'resolved', 'closed'], status), 0) DESC, {_sql_utc_timestamp('created_at')} DESC,
    {sql_lower(sql_trim('requester_email'))} DESC NULLS LAST, {sql_trim('requester_name')} DESC NULLS LAST, subject DESC NULLS LAST,
    status DESC, priority DESC, tags DESC NULLS LAST, partner_label DESC NULLS LAST) = 1
  UNION ALL BY NAME
  SELECT * FROM ticket_exports QUALIFY row_number() OVER (PARTITION BY ticket_id, exported_at ORDER BY export_row_id DESC) = 1
)"""
