"""Dirty and edge inputs: each change to the golden case on its own."""

from __future__ import annotations

import pytest
from support_desk_rows import (
    GOLDEN_CLOSES,
    GOLDEN_ENTITIES,
    GOLDEN_INVESTORS,
    GOLDEN_PARTNERS,
    GOLDEN_RMS,
    GOLDEN_TICKETS,
    make_raw,
    rows_by,
)

from deskpulse.models import SupportModels
from deskpulse.operators import diagnostics, quality


def build(spark, tickets=GOLDEN_TICKETS, investors=GOLDEN_INVESTORS, closes=GOLDEN_CLOSES) -> SupportModels:
    return SupportModels(
        make_raw(spark, tickets, investors, GOLDEN_RMS, GOLDEN_ENTITIES, GOLDEN_PARTNERS, closes)
    )


def replace_ticket(tid, **changes):
    names = ["ticket_id", "requester_email", "requester_name", "subject", "status", "priority", "created_at", "resolved_at", "tags", "partner_label"]
    out = []
    for t in GOLDEN_TICKETS:
        if t[0] == tid:
            d = dict(zip(names, t))
            d.update(changes)
            t = tuple(d[n] for n in names)
        out.append(t)
    return out


def report(models: SupportModels) -> dict:
    return {(r["model"], r["column_name"], r["check_type"]): r["failures"] for r in quality.quality_report(models.relation).collect()}


def test_clean_golden_case_passes_all_checks(spark):
    m = build(spark)
    rep = report(m)
    assert len(rep) == 32
    assert all(v == 0 for v in rep.values()), {k: v for k, v in rep.items() if v}
    guards = rows_by(
        diagnostics.grain_guards(m.stg_investors, m.investors_enriched, m.investor_support_activity, m.stg_fund_closes, m.fund_close_pressure),
        "model",
    )
    assert guards["investors_enriched"]["equal"] is False  # 5 investors in, 4 out
    assert guards["investor_support_activity"]["model_rows"] == 4
    assert guards["fund_close_pressure"]["equal"] is True


def test_repeated_ticket_is_reported_as_duplicate(spark):
    m = build(spark, tickets=GOLDEN_TICKETS + [GOLDEN_TICKETS[0]])
    dups = quality.check_unique(m.relation).collect()
    assert [(r["model"], r["column_name"], r["value"], r["occurrences"]) for r in dups] == [
        ("stg_tickets", "ticket_id", "1", 2)
    ]
    dup_ids = diagnostics.duplicate_ticket_ids(m.raw.tickets).collect()
    assert [(r["ticket_id"], r["occurrences"], r["distinct_rows"]) for r in dup_ids] == [(1, 2, 1)]


def test_null_ticket_ids_are_kept_and_reported(spark):
    extra = [(None,) + GOLDEN_TICKETS[6][1:], (None,) + GOLDEN_TICKETS[5][1:]]
    m = build(spark, tickets=GOLDEN_TICKETS + extra)
    nn = {(r["model"], r["column_name"]): r["null_rows"] for r in quality.check_not_null(m.relation).collect()}
    assert nn == {("stg_tickets", "ticket_id"): 2}
    assert quality.check_unique(m.relation).count() == 0
    assert m.tickets_resolved.count() == 12


def test_null_email_is_unknown_and_reported(spark):
    m = build(spark, tickets=replace_ticket(7, requester_email=None))
    nn = {(r["model"], r["column_name"]): r["null_rows"] for r in quality.check_not_null(m.relation).collect()}
    assert nn == {("stg_tickets", "requester_email"): 1}
    t7 = [r for r in m.tickets_resolved.collect() if r["ticket_id"] == 7]
    assert [r["requester_type"] for r in t7] == ["unknown"]


def test_colliding_investor_emails_duplicate_tickets(spark):
    investors = [(i[0], i[1], "A@EXAMPLE.COM", *i[3:]) if i[0] == "I2" else i for i in GOLDEN_INVESTORS]
    m = build(spark, investors=investors)
    dups = [(r["model"], r["column_name"], r["value"], r["occurrences"]) for r in quality.check_unique(m.relation).collect()]
    assert ("stg_investors", "email", "a@example.com", 2) in dups
    assert m.tickets_resolved.count() == 13


@pytest.mark.parametrize("status", ["Open", None])
def test_stray_status_counts_in_neither_group(spark, status):
    m = build(spark, tickets=replace_ticket(3, status=status))
    i1 = rows_by(m.investor_support_activity, "investor_id")["I1"]
    assert (i1["direct_tickets"], i1["open_tickets"], i1["resolved_tickets"]) == (3, 0, 2)
    bad = [(r["value"], r["occurrences"]) for r in quality.check_accepted_values(m.relation).collect()]
    assert bad == ([("Open", 1)] if status else [])


def test_unreadable_time_text_fails(spark):
    m = build(spark, tickets=replace_ticket(1, created_at="01/02/2024"))
    with pytest.raises(Exception, match="unreadable created_at"):
        m.stg_tickets.collect()


def test_null_close_date_gives_zero_and_low(spark):
    closes = [c[:5] + (None,) + c[6:] if c[0] == "C1" else c for c in GOLDEN_CLOSES]
    c1 = rows_by(build(spark, closes=closes).fund_close_pressure, "close_id")["C1"]
    assert (c1["tickets_in_28d_pre_close"], c1["pre_close_pressure_rating"]) == (0, "low pressure")


def test_no_tickets_keeps_every_investor_and_close(spark):
    m = build(spark, tickets=[])
    mart = m.investor_support_activity.collect()
    assert len(mart) == 4 and all(r["total_tickets"] == 0 for r in mart)
    pressure = m.fund_close_pressure.collect()
    assert len(pressure) == 4 and all(r["tickets_in_28d_pre_close"] == 0 for r in pressure)


def test_diagnostics_on_golden_case(spark):
    m = build(spark)
    orphans = rows_by(diagnostics.orphan_investors(m.stg_investors, m.stg_entities, m.stg_partners, m.tickets_resolved), "investor_id")
    assert orphans == {"I4": {"investor_id": "I4", "entity_id": "E3", "reason": "partner missing", "direct_tickets": 1}}
    dangling = [tuple(r) for r in diagnostics.dangling_rm_references(m.stg_investors, m.stg_relationship_managers).collect()]
    assert dangling == [("I5", "RM9")]
    lonely = [tuple(r) for r in diagnostics.rms_without_investors(m.tickets_resolved, m.investors_enriched, m.stg_relationship_managers).collect()]
    assert lonely == [("RM3", "Roo Three", 1)]
    both = [tuple(r) for r in diagnostics.email_collision_report(m.stg_investors, m.stg_relationship_managers, m.stg_tickets).collect()]
    assert both == [("both@example.com", 1, 1, 1)]
