"""Small hand-built support-desk tables shared by the tests."""

from __future__ import annotations

import datetime as dt

from deskpulse.sources.schemas import (
    ENTITIES,
    FUND_CLOSES,
    INVESTORS,
    PARTNERS,
    RAW_SCHEMAS,
    RELATIONSHIP_MANAGERS,
    TICKETS,
)
from deskpulse.sources.tables import RawTables


def make_raw(spark, tickets, investors, rms, entities, partners, closes) -> RawTables:
    def df(rows, table):
        return spark.createDataFrame(rows, RAW_SCHEMAS[table])

    return RawTables(
        tickets=df(tickets, TICKETS),
        investors=df(investors, INVESTORS),
        relationship_managers=df(rms, RELATIONSHIP_MANAGERS),
        entities=df(entities, ENTITIES),
        partners=df(partners, PARTNERS),
        fund_closes=df(closes, FUND_CLOSES),
    )


REGISTERED = dt.datetime(2023, 5, 1, 12, 0, 0)

# Invented support-desk rows: the golden case. Emails, names and firms are made up for the test.
GOLDEN_PARTNERS = [("P1", " Alder Wealth ", "wealth_manager"), ("P2", "Birch Office", "family_office")]
GOLDEN_RMS = [
    ("RM1", "P1", " Rae One", " R1@Example.com"),
    ("RM2", "P2", "Ray Two", "both@example.com"),
    ("RM3", "P2", "Roo Three", "r3@example.com"),
]
GOLDEN_ENTITIES = [
    ("E1", " Oak TRUST ", "P1", "trust", "approved"),
    ("E2", "Elm Ltd", "P2", "company", "pending"),
    ("E3", "Lost Ltd", "P9", "company", "expired"),
]
GOLDEN_INVESTORS = [
    ("I1", 101, " A@Example.com ", " Ann ASH ", "E1", "GB", REGISTERED, "RM1"),
    ("I2", 102, "b@example.com", "Bo Beech", "E1", "GB", REGISTERED, "RM1"),
    ("I3", 103, "both@example.com", "Cy Cedar", "E2", "FR", REGISTERED, None),
    ("I4", 104, "d@example.com", "Di Damson", "E3", "DE", REGISTERED, None),
    ("I5", 105, "e@example.com", "Ed Elder", "E2", "GB", REGISTERED, "RM9"),
]


def golden_ticket(tid, email, status, priority, created, resolved, label, tags="kyc"):
    return (tid, email, f"Requester {tid}", f"Subject {tid}", status, priority, created, resolved, tags, label)


GOLDEN_TICKETS = [
    golden_ticket(1, "a@example.COM ", "resolved", "urgent", "2024-02-02 00:00:00", "2024-02-02 01:59:59", "Alder"),
    golden_ticket(2, "a@example.com", "closed", "high", "2024-02-29 23:59:59", "2024-03-01 01:59:59", "ALDER"),
    golden_ticket(3, "a@example.com", "open", "low", "2024-03-01 00:00:00", None, "Alder"),
    golden_ticket(4, "r1@example.com", "pending", "urgent", "2024-02-10 09:00:00", None, "Alder"),
    golden_ticket(5, "r1@example.com", "resolved", "high", "2024-02-11 10:59:00", "2024-02-11 11:01:00", None),
    golden_ticket(6, "both@example.com", "open", "medium", "2024-02-12 09:00:00", None, "Birch"),
    golden_ticket(7, "x@example.com", "open", "high", "2024-02-13 09:00:00", None, "Other"),
    golden_ticket(8, "d@example.com", "resolved", "low", "2024-02-14 12:00:00", "2024-02-14 10:30:00", "Other"),
    golden_ticket(9, "e@example.com", "closed", "medium", "2024-02-01 23:59:59", "2024-02-02 11:59:59", "Birch"),
    golden_ticket(10, "r3@example.com", "open", "low", "2024-02-15 09:00:00", None, "Birch"),
]
GOLDEN_CLOSES = [
    ("C1", "F1", " Fund One ", "P1", 1, dt.date(2024, 3, 1), "upcoming", None),
    ("C2", "F2", "Fund Two", "P2", 1, dt.date(2024, 3, 1), "completed", None),
    ("C3", "F1", "Fund One", "P1", 2, dt.date(2024, 2, 2), "upcoming", None),
    ("C4", "F2", "Fund Two", "P2", 2, dt.date(2024, 6, 1), "upcoming", None),
]


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
