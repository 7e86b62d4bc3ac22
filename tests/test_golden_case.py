"""The golden case: every model on a hand-built set of tables with known answers."""

from __future__ import annotations

import datetime as dt

from support_desk_rows import rows_by

from deskpulse.models import SupportModels


def test_investors_enriched(golden):
    got = rows_by(SupportModels(golden).investors_enriched, "investor_id")
    assert set(got) == {"I1", "I2", "I3", "I5"}  # I4's entity has no partner
    assert got["I1"]["investor_name"] == "ann ash"
    assert got["I1"]["entity_name"] == "oak trust"
    assert got["I1"]["partner_name"] == "Alder Wealth"
    assert got["I1"]["relationship_manager_name"] == "Rae One"
    assert got["I1"]["relationship_manager_email"] == "r1@example.com"
    assert got["I3"]["relationship_manager_id"] is None
    assert got["I5"]["relationship_manager_id"] == "RM9"
    assert got["I5"]["relationship_manager_name"] is None


def test_tickets_resolved(golden):
    rows = SupportModels(golden).tickets_resolved.collect()
    assert len(rows) == 10
    got = {r["ticket_id"]: r for r in rows}
    expect = {
        1: ("investor", "I1", "E1", "RM1", 1),
        2: ("investor", "I1", "E1", "RM1", 2),
        3: ("investor", "I1", "E1", "RM1", None),
        4: ("relationship_manager", None, None, "RM1", None),
        5: ("relationship_manager", None, None, "RM1", 0),
        6: ("investor", "I3", "E2", None, None),
        7: ("unknown", None, None, None, None),
        8: ("investor", "I4", "E3", None, -1),
        9: ("investor", "I5", "E2", "RM9", 12),
        10: ("relationship_manager", None, None, "RM3", None),
    }
    for tid, (kind, inv, ent, rm, hours) in expect.items():
        r = got[tid]
        assert (
            r["requester_type"],
            r["matched_investor_id"],
            r["matched_entity_id"],
            r["matched_relationship_manager_id"],
            r["resolution_hours"],
        ) == (kind, inv, ent, rm, hours), tid


def test_investor_support_activity(golden):
    got = rows_by(SupportModels(golden).investor_support_activity, "investor_id")
    note = "includes rm-raised tickets attributed to all investors under this rm"
    i1 = got["I1"]
    assert (i1["direct_tickets"], i1["rm_raised_tickets"], i1["total_tickets"]) == (3, 2, 5)
    assert (i1["open_tickets"], i1["resolved_tickets"]) == (1, 2)
    assert (i1["urgent_priority_tickets"], i1["high_priority_tickets"]) == (1, 1)
    assert i1["first_ticket_created_at"] == dt.datetime(2024, 2, 2, 0, 0, 0)
    assert i1["last_ticket_created_at"] == dt.datetime(2024, 3, 1, 0, 0, 0)
    assert i1["avg_resolution_hours"] == 1.5 and i1["avg_resolution_hours_label"] == "1.5"
    assert i1["rm_attribution_note"] == note
    i2 = got["I2"]
    assert (i2["direct_tickets"], i2["rm_raised_tickets"], i2["total_tickets"]) == (0, 2, 2)
    assert i2["first_ticket_created_at"] is None and i2["avg_resolution_hours"] is None
    assert i2["avg_resolution_hours_label"] == "no direct tickets"
    i3 = got["I3"]
    assert (i3["direct_tickets"], i3["open_tickets"], i3["avg_resolution_hours_label"]) == (1, 1, "unresolved")
    assert i3["rm_attribution_note"] is None
    i5 = got["I5"]
    assert (i5["direct_tickets"], i5["resolved_tickets"]) == (1, 1)
    assert i5["avg_resolution_hours"] == 12.0 and i5["avg_resolution_hours_label"] == "12"
    assert set(got) == {"I1", "I2", "I3", "I5"}


def test_fund_close_pressure(golden):
    got = rows_by(SupportModels(golden).fund_close_pressure, "close_id")
    cols = [
        "tickets_in_28d_pre_close",
        "urgent_tickets_in_28d_pre_close",
        "high_priority_tickets_in_28d_pre_close",
        "investor_tickets_in_28d_pre_close",
        "rm_tickets_in_28d_pre_close",
        "pre_close_pressure_rating",
    ]
    expect = {
        "C1": (7, 2, 2, 4, 2, "moderate pressure"),
        "C2": (7, 2, 2, 4, 2, None),
        "C3": (1, 0, 0, 1, 0, "low pressure"),
        "C4": (0, 0, 0, 0, 0, "low pressure"),
    }
    for cid, values in expect.items():
        assert tuple(got[cid][c] for c in cols) == values, cid
    assert got["C1"]["fund_name"] == "Fund One"
