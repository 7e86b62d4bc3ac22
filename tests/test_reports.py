"""Reports and diagnostics against brute-force pandas versions on the odd tables.

The odd tables carry nulls, repeated rows, repeated keys and stray spellings.
Each report is recomputed row by row in pandas from the models it reads (the
models themselves are checked against reference SQL elsewhere).
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from deskpulse.functions.text import WHITESPACE
from deskpulse.models import SupportModels
from deskpulse.operators import diagnostics, reports
from deskpulse.sources.tables import read_raw_tables


def _clean(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def bag(rows) -> list[tuple]:
    out = [tuple(_clean(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_bag(df) -> list[tuple]:
    return bag(tuple(r) for r in df.collect())


def records(df) -> list[dict]:
    return [{k: _clean(v) for k, v in r.asDict().items()} for r in df.collect()]


@pytest.fixture(scope="module")
def odd(spark, data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("odd tables missing")
    m = SupportModels(read_raw_tables(spark, path))
    return {
        "m": m,
        "resolved": records(m.tickets_resolved),
        "stg": records(m.stg_tickets),
        "enriched": records(m.investors_enriched),
        "mart": records(m.investor_support_activity),
        "pressure": records(m.fund_close_pressure),
        "investors": records(m.stg_investors),
        "rms": records(m.stg_relationship_managers),
        "entities": records(m.stg_entities),
        "partners": records(m.stg_partners),
        "closes": records(m.stg_fund_closes),
        "raw": records(m.raw.tickets),
    }


OPEN, DONE = ("open", "pending"), ("resolved", "closed")


def test_top_investors(odd):
    mart = sorted(odd["mart"], key=lambda r: (-r["total_tickets"], r["investor_id"]))[:20]
    want = [(i + 1, r["investor_id"], r["investor_name"], r["direct_tickets"], r["rm_raised_tickets"], r["total_tickets"]) for i, r in enumerate(mart)]
    assert spark_bag(reports.top_investors(odd["m"].investor_support_activity)) == bag(want)


def test_segment_demand(odd):
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for r in odd["mart"]:
        for d in ("kyc_status", "partner_id", "entity_type", "country"):
            a = acc[(d, r[d])]
            a[0] += 1
            a[1] += r["total_tickets"] > 0
            a[2] += r["direct_tickets"]
            a[3] += r["rm_raised_tickets"]
    want = [(d, v, *a) for (d, v), a in acc.items()]
    assert spark_bag(reports.segment_demand(odd["m"].investor_support_activity)) == bag(want)


def test_pressure_calendar(odd):
    up = [r for r in odd["pressure"] if r["close_status"] == "upcoming"]
    up.sort(key=lambda r: (r["scheduled_close_date"] is None, r["scheduled_close_date"] or 0, r["close_id"]))
    want = [
        (i + 1, r["close_id"], r["fund_name"], r["partner_id"], r["scheduled_close_date"], r["tickets_in_28d_pre_close"], r["pre_close_pressure_rating"])
        for i, r in enumerate(up)
    ]
    assert spark_bag(reports.pressure_calendar(odd["m"].fund_close_pressure)) == bag(want)


def test_live_workload_and_sla(odd):
    m = odd["m"]
    want = [
        (r["ticket_id"], r["requester_type"], r["matched_investor_id"], r["matched_relationship_manager_id"], r["status"], r["priority"], r["created_at"])
        for r in odd["resolved"]
        if r["status"] in OPEN
    ]
    assert spark_bag(reports.live_workload(m.tickets_resolved)) == bag(want)
    want = [
        (r["ticket_id"], r["requester_type"], r["matched_investor_id"], r["priority"], r["status"], r["created_at"], r["resolution_hours"])
        for r in odd["resolved"]
        if r["resolution_hours"] is not None and r["resolution_hours"] > 72
    ]
    assert spark_bag(reports.resolution_sla_breaches(m.tickets_resolved)) == bag(want)


def _half_up(total, n):
    units = (abs(total) * 200 + n) // (2 * n)
    return (-units if total < 0 else units) / 100


def test_rm_workload_and_mart(odd):
    m = odd["m"]
    raised, opened, hours = Counter(), Counter(), defaultdict(list)
    for r in odd["resolved"]:
        if r["requester_type"] == "relationship_manager":
            k = r["matched_relationship_manager_id"]
            raised[k] += 1
            opened[k] += r["status"] in OPEN
            if r["resolution_hours"] is not None:
                hours[k].append(r["resolution_hours"])
    managed = Counter(r["relationship_manager_id"] for r in odd["enriched"] if r["relationship_manager_id"] is not None)
    want = [(r["rm_id"], r["full_name"], raised[r["rm_id"]], managed[r["rm_id"]]) for r in odd["rms"]]
    assert spark_bag(reports.rm_workload(m.tickets_resolved, m.investors_enriched, m.stg_relationship_managers)) == bag(want)
    want = [
        (
            r["rm_id"], r["full_name"], r["partner_id"], raised[r["rm_id"]], managed[r["rm_id"]], opened[r["rm_id"]],
            _half_up(sum(hours[r["rm_id"]]), len(hours[r["rm_id"]])) if hours[r["rm_id"]] else None,
        )
        for r in odd["rms"]
    ]
    assert spark_bag(reports.rm_support_mart(m.tickets_resolved, m.investors_enriched, m.stg_relationship_managers)) == bag(want)


def test_requester_summary_and_top_requesters(odd):
    m, rows = odd["m"], odd["resolved"]
    by_type = defaultdict(list)
    for r in rows:
        by_type[r["requester_type"]].append(r["requester_email"])
    want = []
    for t, emails in by_type.items():
        n, k = len(emails), len({e for e in emails if e is not None})
        want.append((t, n, k, n / k if k else None, n / len(rows)))
    assert spark_bag(reports.requester_summary(m.tickets_resolved)) == bag(want)
    counts = Counter((r["requester_email"], r["requester_type"]) for r in rows if r["requester_email"] is not None)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:10]
    want = [(i + 1, e, t, n) for i, ((e, t), n) in enumerate(top)]
    assert spark_bag(reports.top_requesters(m.tickets_resolved)) == bag(want)


def test_profiles(odd):
    m, stg, ent = odd["m"], odd["stg"], odd["enriched"]
    ln = sum(r["partner_label"] is None for r in stg)
    rn = sum(r["resolved_at"] is None for r in stg)
    mn = sum(r["relationship_manager_id"] is None for r in ent)
    want = [
        ("stg_tickets", "partner_label", len(stg), ln, ln / len(stg)),
        ("stg_tickets", "resolved_at", len(stg), rn, rn / len(stg)),
        ("investors_enriched", "relationship_manager_id", len(ent), mn, mn / len(ent)),
    ]
    assert spark_bag(reports.null_profile(m.stg_tickets, m.investors_enriched)) == bag(want)
    kyc = Counter(r["kyc_status"] for r in odd["entities"])
    want = [(k, n, n / len(odd["entities"])) for k, n in kyc.items()]
    assert spark_bag(reports.kyc_distribution(m.stg_entities)) == bag(want)


def test_labels_and_tags(odd):
    m, stg = odd["m"], odd["stg"]
    labels = Counter(r["partner_label"] for r in stg if r["partner_label"] is not None)
    want = [(lab.strip(WHITESPACE).lower(), lab, n) for lab, n in labels.items()]
    assert spark_bag(reports.partner_label_variants(m.stg_tickets)) == bag(want)
    tags = Counter()
    for r in stg:
        if r["tags"] is not None:
            for t in {p.strip(WHITESPACE) for p in r["tags"].split(",")} - {""}:
                tags[t] += 1
    assert spark_bag(reports.tag_ticket_counts(m.stg_tickets)) == bag(tags.items())


def test_partner_support_summary(odd):
    m = odd["m"]
    ent_partner = {e["entity_id"]: e["partner_id"] for e in odd["entities"]}
    rm_partner = {r["rm_id"]: r["partner_id"] for r in odd["rms"]}
    acc = defaultdict(lambda: [0, 0, 0, []])
    for r in odd["resolved"]:
        if r["requester_type"] == "investor":
            p = ent_partner.get(r["matched_entity_id"])
        elif r["requester_type"] == "relationship_manager":
            p = rm_partner.get(r["matched_relationship_manager_id"])
        else:
            p = None
        a = acc[p]
        a[0] += 1
        a[1] += r["status"] in OPEN
        a[2] += r["status"] in DONE
        if r["resolution_hours"] is not None:
            a[3].append(r["resolution_hours"])
    want = [(p, a[0], a[1], a[2], sum(a[3]) / len(a[3]) if a[3] else None) for p, a in acc.items()]
    got = reports.partner_support_summary(m.tickets_resolved, m.stg_entities, m.stg_relationship_managers)
    assert spark_bag(got) == bag(want)


def test_daily_and_weekly_volume(odd):
    import datetime as dt

    m, stg = odd["m"], odd["stg"]
    days = [r["created_at"].date() for r in stg]
    lo, hi = min(days), max(days)
    per_day = defaultdict(lambda: [0, 0, 0])
    for r in stg:
        a = per_day[r["created_at"].date()]
        a[0] += 1
        a[1] += r["priority"] == "urgent"
        a[2] += r["partner_label"] is not None
    closes = Counter(c["scheduled_close_date"] for c in odd["closes"] if c["scheduled_close_date"] is not None)
    want, d = [], lo
    while d <= hi:
        want.append((d, *per_day[d], closes[d]))
        d += dt.timedelta(days=1)
    assert spark_bag(reports.daily_ticket_volume(m.stg_tickets, m.stg_fund_closes)) == bag(want)

    def monday(x):
        return x - dt.timedelta(days=x.weekday())

    weekly = Counter(monday(x) for x in days)
    close_weeks = Counter(monday(c) for c in closes.elements())
    want, w = [], monday(lo)
    while w <= monday(hi):
        want.append((w, weekly[w], close_weeks[w], close_weeks[w + dt.timedelta(days=7)]))
        w += dt.timedelta(days=7)
    assert spark_bag(reports.weekly_volume_vs_closes(m.stg_tickets, m.stg_fund_closes)) == bag(want)


def test_kyc_ticket_demand_and_unknown_domains(odd):
    m = odd["m"]
    kyc_of = {e["entity_id"]: e["kyc_status"] for e in odd["entities"]}
    acc = defaultdict(lambda: [0, set(), 0])
    for r in odd["resolved"]:
        if r["requester_type"] == "investor":
            a = acc[kyc_of.get(r["matched_entity_id"])]
            a[0] += 1
            a[1].add(r["matched_investor_id"])
            a[2] += r["status"] in OPEN
    want = [(k, a[0], len(a[1]), a[2], a[0] / len(a[1])) for k, a in acc.items()]
    assert spark_bag(reports.kyc_ticket_demand(m.tickets_resolved, m.stg_entities)) == bag(want)

    def domain(e):
        return e.rsplit("@", 1)[1] if e is not None and "@" in e else None

    known = {domain(r["email"]) for r in odd["investors"] + odd["rms"]} - {None}
    acc = defaultdict(lambda: [0, set()])
    for r in odd["resolved"]:
        if r["requester_type"] == "unknown":
            a = acc[domain(r["requester_email"])]
            a[0] += 1
            if r["requester_email"] is not None:
                a[1].add(r["requester_email"])
    want = [(d, a[0], len(a[1]), d in known) for d, a in acc.items()]
    got = reports.unknown_requester_domains(m.tickets_resolved, m.stg_investors, m.stg_relationship_managers)
    assert spark_bag(got) == bag(want)


def test_diagnostics(odd):
    m = odd["m"]
    groups = defaultdict(list)
    for r in odd["raw"]:
        if r["ticket_id"] is not None:
            groups[r["ticket_id"]].append(tuple(r.values()))
    want = [(t, len(v), len(set(v))) for t, v in groups.items() if len(v) >= 2]
    assert spark_bag(diagnostics.duplicate_ticket_ids(m.raw.tickets)) == bag(want)

    inv = Counter(r["email"] for r in odd["investors"] if r["email"] is not None)
    rms = Counter(r["email"] for r in odd["rms"] if r["email"] is not None)
    tickets = Counter(r["requester_email"] for r in odd["stg"])
    want = [(e, inv[e], rms[e], tickets[e]) for e in inv if e in rms]
    got = diagnostics.email_collision_report(m.stg_investors, m.stg_relationship_managers, m.stg_tickets)
    assert spark_bag(got) == bag(want)

    entity_ids = {e["entity_id"]: e["partner_id"] for e in odd["entities"]}
    partner_ids = {p["partner_id"] for p in odd["partners"]}
    direct = Counter(r["matched_investor_id"] for r in odd["resolved"] if r["requester_type"] == "investor")
    want = []
    for i in odd["investors"]:
        if i["entity_id"] not in entity_ids:
            want.append((i["investor_id"], i["entity_id"], "entity missing", direct[i["investor_id"]]))
        elif entity_ids[i["entity_id"]] not in partner_ids:
            want.append((i["investor_id"], i["entity_id"], "partner missing", direct[i["investor_id"]]))
    got = diagnostics.orphan_investors(m.stg_investors, m.stg_entities, m.stg_partners, m.tickets_resolved)
    assert spark_bag(got) == bag(want)
    enriched_ids = {r["investor_id"] for r in odd["enriched"]}
    assert {w[0] for w in want} == {i["investor_id"] for i in odd["investors"]} - enriched_ids

    rm_ids = {r["rm_id"] for r in odd["rms"]}
    want = [(i["investor_id"], i["relationship_manager_id"]) for i in odd["investors"] if i["relationship_manager_id"] is not None and i["relationship_manager_id"] not in rm_ids]
    assert spark_bag(diagnostics.dangling_rm_references(m.stg_investors, m.stg_relationship_managers)) == bag(want)

    managed = {r["relationship_manager_id"] for r in odd["enriched"]}
    names = {r["rm_id"]: r["full_name"] for r in odd["rms"]}
    raised = Counter(r["matched_relationship_manager_id"] for r in odd["resolved"] if r["requester_type"] == "relationship_manager")
    want = [(k, names.get(k), n) for k, n in raised.items() if k not in managed]
    got = diagnostics.rms_without_investors(m.tickets_resolved, m.investors_enriched, m.stg_relationship_managers)
    assert spark_bag(got) == bag(want)


def test_ticket_arrival_heatmap(odd):
    counts = defaultdict(lambda: [0, 0])
    for r in odd["stg"]:
        ts = r["created_at"]
        a = counts[(ts.isoweekday(), ts.hour)]
        a[0] += 1
        a[1] += r["priority"] == "urgent"
    want = [(wd, h, a[0], a[1]) for (wd, h), a in counts.items()]
    assert spark_bag(reports.ticket_arrival_heatmap(odd["m"].stg_tickets)) == bag(want)


def test_rm_escalation_queue(odd):
    import statistics

    per_rm = defaultdict(lambda: [0, []])
    for r in odd["resolved"]:
        if r["requester_type"] == "relationship_manager":
            a = per_rm[r["matched_relationship_manager_id"]]
            a[0] += r["status"] in OPEN
            if r["resolution_hours"] is not None:
                a[1].append(r["resolution_hours"])
    opens = [a[0] for a in per_rm.values()]
    means = [sum(a[1]) / len(a[1]) for a in per_rm.values() if a[1]]
    open_limit = statistics.mean(opens) + 2 * statistics.pstdev(opens)
    hours_limit = statistics.mean(means) + 2 * statistics.pstdev(means)
    flagged = {}
    for rm, (n_open, hours) in per_rm.items():
        mean = sum(hours) / len(hours) if hours else None
        reasons = []
        if n_open > open_limit:
            reasons.append("open tickets far above peers")
        if mean is not None and mean > hours_limit:
            reasons.append("resolution far slower than peers")
        if reasons:
            flagged[rm] = ", ".join(reasons)
    assert flagged  # the busiest RM address stands out in these tables
    want = [
        (r["matched_relationship_manager_id"], flagged[r["matched_relationship_manager_id"]], r["ticket_id"])
        for r in odd["resolved"]
        if r["requester_type"] == "relationship_manager" and r["status"] in OPEN and r["matched_relationship_manager_id"] in flagged
    ]
    got = reports.rm_escalation_queue(odd["m"].tickets_resolved).select("rm_id", "reason", "ticket_id")
    assert spark_bag(got) == bag(want)
