"""Current ticket state, approximations, forecast and label resolution."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from support_desk_rows import GOLDEN_TICKETS
from pyspark.sql import functions as F

from deskpulse.models import SupportModels
from deskpulse.operators import approx, forecast, labels
from deskpulse.plans import incremental
from deskpulse.sources.schemas import RAW_SCHEMAS, TICKETS
from deskpulse.sources.tables import read_raw_tables


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_current_ticket_state_keeps_latest_version(spark, golden):
    snapshot = (4, "r1@example.com", "Requester 4", "Subject 4", "resolved", "urgent", "2024-02-10 09:00:00", "2024-02-12 09:00:00", "kyc", "Alder")
    rows = GOLDEN_TICKETS + [snapshot, GOLDEN_TICKETS[0]]
    m = SupportModels(golden.replace(tickets=spark.createDataFrame(rows, RAW_SCHEMAS[TICKETS])))
    state = {r["ticket_id"]: r for r in incremental.current_ticket_state(m.stg_tickets).collect()}
    assert len(state) == 10
    assert (state[4]["status"], state[4]["resolution_hours"], state[4]["versions"]) == ("resolved", 48, 2)
    assert state[1]["versions"] == 2 and state[2]["versions"] == 1
    # Merging the same export again changes no version, only the counts.
    again = {r["ticket_id"]: r for r in incremental.upsert_tickets(incremental.current_ticket_state(m.stg_tickets), m.stg_tickets).collect()}
    assert again[4]["status"] == "resolved" and again[4]["versions"] == 4

    unnamed = m.stg_tickets.withColumn("ticket_id", F.lit(None).cast(m.stg_tickets.schema["ticket_id"].dataType))
    state = incremental.upsert_tickets(incremental.current_ticket_state(unnamed), unnamed)
    assert state.drop("versions", "ticket_id").count() == unnamed.distinct().count()
    assert state.agg(F.sum("versions")).first()[0] == 2 * unnamed.count()


@pytest.fixture(scope="module")
def odd_models(spark, data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("odd tables missing")
    return SupportModels(read_raw_tables(spark, path))


def test_approximations_within_bounds(odd_models):
    m = odd_models
    rows = m.tickets_resolved.select("requester_type", "requester_email", "resolution_hours").collect()
    exact = defaultdict(set)
    for r in rows:
        if r["requester_email"] is not None:
            exact[r["requester_type"]].add(r["requester_email"])
    for r in approx.approx_requester_summary(m.tickets_resolved).collect():
        k = len(exact[r["requester_type"]])
        assert abs(r["requesters_estimate"] - k) <= 0.05 * k

    hours = defaultdict(list)
    for r in rows:
        if r["resolution_hours"] is not None:
            hours[r["requester_type"]].append(r["resolution_hours"])
    for r in approx.approx_resolution_percentiles(m.tickets_resolved).collect():
        values = sorted(hours[r["requester_type"]])
        n = len(values)
        assert r["resolved_rows"] == n
        slack = max(1, int(0.01 * n))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            allowed = set(values[max(0, target - 1 - slack) : min(n, target + slack)])
            assert got in allowed, (q, got)

    emails = Counter(r["requester_email"] for r in m.stg_tickets.select("requester_email").collect() if r["requester_email"] is not None)
    n = sum(emails.values())
    got = {r["requester_email"]: r["tickets_estimate"] for r in approx.approx_top_requesters(m.stg_tickets).collect()}
    assert {e for e, c in emails.items() if c >= 0.01 * n} <= set(got)
    assert all(emails[e] >= 0.005 * n and abs(c - emails[e]) <= 0.001 * n for e, c in got.items())


def test_forecast_keeps_observed_windows(odd_models):
    m = odd_models
    fc = {r["close_id"]: r for r in forecast.close_pressure_forecast(m.stg_fund_closes, m.tickets_resolved).collect()}
    pressure = {r["close_id"]: r for r in m.fund_close_pressure.collect()}
    upcoming = [c for c, r in pressure.items() if r["close_status"] == "upcoming"]
    assert set(fc) == set(upcoming)
    for cid, r in fc.items():
        if r["observed_days"] == 28:
            assert r["forecast_tickets"] == pressure[cid]["tickets_in_28d_pre_close"]
            assert r["forecast_rating"] == pressure[cid]["pre_close_pressure_rating"]
        elif r["scheduled_close_date"] is not None:
            assert r["forecast_tickets"] >= r["observed_tickets"]


def test_partner_label_resolution(spark):
    # Invented partner names and desk-typed labels, made up for the test.
    partners = spark.createDataFrame(
        [("P1", "Brackwater Wealth Partners", "x"), ("P2", "Brackwater Private Wealth", "x"), ("P3", " Kestralon Capital ", "x"), ("P4", "Ostrand Wealth Management", "x"), ("P5", "Ostrand Wealth Management", "x")],
        "partner_id string, partner_name string, partner_type string",
    )
    tickets = spark.createDataFrame(
        [(lab,) for lab in ["BRACKWATER WEALTH PARTNERS", "Brackwater WP", "Brackwater PW", "Brackwater", "Kestralon Cap", "kestralon", "Ostrand WM", "Nobody Ltd", "Kestralon Capital "]],
        "partner_label string",
    )
    got = {r["partner_label"]: (r["partner_id"], r["match_kind"]) for r in labels.partner_label_resolution(tickets, partners).collect()}
    assert got == {
        "BRACKWATER WEALTH PARTNERS": ("P1", "exact"),
        "Brackwater WP": ("P1", "initials"),
        "Brackwater PW": ("P2", "initials"),
        "Brackwater": (None, "ambiguous"),
        "Kestralon Cap": ("P3", "shortened"),
        "kestralon": ("P3", "first word"),
        "Ostrand WM": (None, "ambiguous"),
        "Nobody Ltd": (None, "unmatched"),
        "Kestralon Capital ": ("P3", "exact"),
    }


def test_forecast_beats_observed_counts_on_held_out_closes(spark, odd_models):
    m = odd_models
    cutoff = "2025-06-01 00:00:00"
    history = m.tickets_resolved.where(F.col("created_at") < F.lit(cutoff).cast("timestamp"))
    fc = {r["close_id"]: r for r in forecast.close_pressure_forecast(m.stg_fund_closes, history).collect()}
    actual = {r["close_id"]: r["tickets_in_28d_pre_close"] for r in m.fund_close_pressure.collect()}
    held_out = [
        cid for cid, r in fc.items()
        if r["scheduled_close_date"] is not None and r["observed_days"] < 28
        and str(r["scheduled_close_date"]) <= "2025-12-31"
    ]
    assert held_out
    forecast_error = sum(abs(fc[c]["forecast_tickets"] - actual[c]) for c in held_out)
    observed_error = sum(abs(fc[c]["observed_tickets"] - actual[c]) for c in held_out)
    assert forecast_error < observed_error


def test_forecast_beats_a_constant_rate(odd_models):
    """Forecasts from tickets before a day, held against the tickets that came after it."""
    for cutoff in (dt.date(2025, 3, 1), dt.date(2025, 9, 1)):
        closes, error, constant = forecast.forecast_error(odd_models.stg_fund_closes, odd_models.tickets_resolved, cutoff).first()
        assert closes > 5 and error < 0.2 and error < constant / 2


def test_forecast_without_tickets_or_closes(odd_models):
    none = odd_models.tickets_resolved.limit(0)
    assert {r.forecast_tickets for r in forecast.close_pressure_forecast(odd_models.stg_fund_closes, none).collect()} <= {0.0, None}
    assert forecast.close_pressure_forecast(odd_models.stg_fund_closes.limit(0), odd_models.tickets_resolved).collect() == []
