"""The ten support-desk models wired together over one set of raw tables.

``SupportModels`` builds each relation lazily, once, and shares it between the
relations that need it, so a job that asks for one mart only plans the models
upstream of it. Hot-key detection (one frequent-items pass per large input)
and directory size checks also run only when a relation that needs them is
first asked for.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from deskpulse.operators import enrichment, identity, marts, staging
from deskpulse.session import written_once
from deskpulse.sources.tables import RawTables


class SupportModels:
    """Lazy staging, intermediate and mart relations of one set of raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    # staging
    @cached_property
    def stg_tickets(self) -> DataFrame:
        return staging.stg_tickets(self.raw.tickets)

    @cached_property
    def stg_investors(self) -> DataFrame:
        return staging.stg_investors(self.raw.investors)

    @cached_property
    def stg_relationship_managers(self) -> DataFrame:
        return staging.stg_relationship_managers(self.raw.relationship_managers)

    @cached_property
    def stg_entities(self) -> DataFrame:
        return staging.stg_entities(self.raw.entities)

    @cached_property
    def stg_partners(self) -> DataFrame:
        return staging.stg_partners(self.raw.partners)

    @cached_property
    def stg_fund_closes(self) -> DataFrame:
        return staging.stg_fund_closes(self.raw.fund_closes)

    # intermediate
    @cached_property
    def investors_enriched(self) -> DataFrame:
        return enrichment.investors_enriched(
            self.stg_investors,
            self.stg_entities,
            self.stg_partners,
            self.stg_relationship_managers,
        )

    @cached_property
    def tickets_resolved(self) -> DataFrame:
        return identity.tickets_resolved(
            self.stg_tickets,
            self.stg_investors,
            self.stg_relationship_managers,
        )

    # marts and their steps
    @cached_property
    def direct_ticket_metrics(self) -> DataFrame:
        return marts.direct_ticket_metrics(self.tickets_resolved)

    @cached_property
    def rm_ticket_attribution(self) -> DataFrame:
        return marts.rm_ticket_attribution(self.tickets_resolved, self.investors_enriched)

    @cached_property
    def _mart_tickets(self) -> DataFrame:
        return self.tickets_resolved

    def roll_up_tickets(self) -> None:
        """Count the tickets for both marts in one pass, and keep the counts; worth it where both are built."""
        if "_mart_tickets" not in vars(self):
            self._mart_tickets = written_once(marts.ticket_rollup(self.tickets_resolved), "ticket-rollup")

    @cached_property
    def investor_support_activity(self) -> DataFrame:
        return marts.investor_support_activity_from_rollup(
            self.investors_enriched, marts.requester_rollup(self._mart_tickets)
        )

    @cached_property
    def fund_close_pressure(self) -> DataFrame:
        return marts.fund_close_pressure(self.stg_fund_closes, self._mart_tickets)

    def relation(self, name: str) -> DataFrame:
        """A relation by its model name (``stg_tickets`` .. ``fund_close_pressure``)."""
        if name not in MODEL_NAMES:
            raise KeyError(name)
        return getattr(self, name)


MODEL_NAMES = (
    "stg_tickets",
    "stg_investors",
    "stg_relationship_managers",
    "stg_entities",
    "stg_partners",
    "stg_fund_closes",
    "investors_enriched",
    "tickets_resolved",
    "investor_support_activity",
    "fund_close_pressure",
)
