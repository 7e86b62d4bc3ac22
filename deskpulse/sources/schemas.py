"""Declared types of the six raw support-desk tables, in source column order."""

from __future__ import annotations

from pyspark.sql import types as T

TICKETS = "freshdesk_tickets"
INVESTORS = "platform_investors"
RELATIONSHIP_MANAGERS = "platform_relationship_managers"
ENTITIES = "platform_entities"
PARTNERS = "platform_partners"
FUND_CLOSES = "platform_fund_closes"

# Later nightly exports of changed tickets: the ticket columns, when they were exported and a rising row number.
TICKET_EXPORTS = "ticket_exports"

RAW_TABLE_NAMES = (TICKETS, INVESTORS, RELATIONSHIP_MANAGERS, ENTITIES, PARTNERS, FUND_CLOSES)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    # Every field is nullable so that bad rows reach the data checks.
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, TS = T.StringType(), T.LongType(), T.TimestampType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    TICKETS: _schema(
        ("ticket_id", L),
        ("requester_email", S),
        ("requester_name", S),
        ("subject", S),
        ("status", S),
        ("priority", S),
        ("created_at", S),
        ("resolved_at", S),
        ("tags", S),
        ("partner_label", S),
    ),
    INVESTORS: _schema(
        ("investor_id", S),
        ("user_id", L),
        ("email", S),
        ("full_name", S),
        ("entity_id", S),
        ("country", S),
        ("created_at", TS),
        ("relationship_manager_id", S),
    ),
    RELATIONSHIP_MANAGERS: _schema(("rm_id", S), ("partner_id", S), ("name", S), ("email", S)),
    ENTITIES: _schema(
        ("entity_id", S), ("entity_name", S), ("partner_id", S), ("entity_type", S), ("kyc_status", S)
    ),
    PARTNERS: _schema(("partner_id", S), ("partner_name", S), ("partner_type", S)),
    FUND_CLOSES: _schema(
        ("close_id", S),
        ("fund_id", S),
        ("fund_name", S),
        ("partner_id", S),
        ("close_number", L),
        ("scheduled_close_date", T.DateType()),
        ("close_status", S),
        ("total_committed_aum", T.DecimalType(18, 2)),
    ),
}
