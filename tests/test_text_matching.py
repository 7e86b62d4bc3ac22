"""Candidates for unknown senders, and fund names in subjects, on small invented cases."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from deskpulse.operators.backlog import ticket_backlog_history
from deskpulse.operators.candidates import one_edit_apart, unknown_requester_candidates
from deskpulse.operators.mentions import fund_mention_pressure, mentions


def _within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_one_edit_apart_equals_all_pairs(spark):
    rng = random.Random(2)
    texts = ["", *{"".join(rng.choices("aéb😀", k=rng.randint(1, 5))) for _ in range(150)}]
    left, right = texts[:70], texts[50:]
    got = one_edit_apart(
        spark.createDataFrame([(t,) for t in left], "requester_email string"), spark.createDataFrame([(t,) for t in right], "email string")
    )
    found = [tuple(r) for r in got.collect()]
    assert sorted(found) == sorted((a, b) for a, b in itertools.product(left, right) if _within_one_edit(a, b))


def test_forms_of_addresses_are_not_broadcast(spark):
    left, right = (spark.range(5).selectExpr(f"concat('sender', id, '@x.example') AS {c}") for c in ("requester_email", "email"))
    plan = one_edit_apart(left, right)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [form" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_candidates_of_aliases_and_typos(spark):
    # Addresses made up for the test.
    investors = spark.createDataFrame([("ann@x.example",), ("ann@x.example",), (None,)], "email string")
    rms = spark.createDataFrame([("ann@x.example",), ("bob@x.example",)], "email string")
    sent = [
        (" Ann+desk@X.example", 1), ("ann+desk@x.example", 1), ("ann+desk@x.example", 2), ("ann+@x.example", 3), ("an@x.example", 4),
        ("bobb@x.example", 5), ("nab@x.example", 6), ("bob@x.example", 7), ("bob@x+y.example", 8), (None, 9), ("b+a@b@x.example", 10),
    ]
    got = unknown_requester_candidates(spark.createDataFrame(sent, "requester_email string, ticket_id bigint"), investors, rms)
    assert sorted(map(tuple, got.collect())) == [
        ("an@x.example", "ann@x.example", "typo", "investor", 1),
        ("ann+@x.example", "ann@x.example", "alias", "investor", 1),
        ("ann+desk@x.example", "ann@x.example", "alias", "investor", 2),
        ("bobb@x.example", "bob@x.example", "typo", "relationship_manager", 1),
    ]


def test_names_are_found_whole_and_may_overlap(spark):
    names = ["elm growth fund i", "elm growth fund ii", "growth fund", "(a)", r"x\e.y", "élan", "&"]
    texts = [
        "elm growth fund ii report", "re:elm growth fund i, elm growth fund i", "elm growth fund iii", "elm  growth fund i", "big(a)", "(a) and (a)2", "(a)",
        r"of x\e.y!", "of xae.y", "délan", "l'élan", "a & b", "r&d", "", "growth fund2 growth fund",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = mentions(table, spark.createDataFrame([(n,) for n in names], "name string"), ["id"]).collect()
    assert sorted((r.id, r.name) for r in found) == sorted(
        [(0, names[1]), (0, names[2]), (1, names[0]), (1, names[2]), (2, names[2]), (3, names[2]), (5, "(a)"), (6, "(a)"), (7, names[4]), (10, "élan"), (11, "&"), (14, names[2])]
    )


def test_window_and_labels_of_fund_mentions(spark):
    day = dt.date(2025, 3, 29)
    closes = [("C1", "F1", "Elm Fund", day), ("C2", "F2", "ELM fund", day), ("C3", "F3", "Elm Fund", None), ("C4", "F4", None, day), ("C5", "F5", "", day)]
    closes = spark.createDataFrame(closes, "close_id string, fund_id string, fund_name string, scheduled_close_date date")
    at = [dt.datetime(2025, 3, 1), dt.datetime(2025, 2, 28, 23, 59, 59), dt.datetime(2025, 3, 28, 23, 59, 59), dt.datetime(2025, 3, 29)]
    tickets = [("elm FUND", "urgent" if i else "low", t, "Alder") for i, t in enumerate(at)] + [("Elm Fund", "low", at[0], None), (None, "low", at[0], "Alder")]
    tickets = spark.createDataFrame(tickets + tickets[:1], "subject string, priority string, created_at timestamp, partner_label string")
    counts = {r[0]: tuple(r[4:]) for r in fund_mention_pressure(closes, tickets).collect()}
    assert counts == {"C1": (3, 1), "C2": (3, 1), "C3": (0, 0), "C4": (0, 0), "C5": (0, 0)}


def test_backlog_of_late_and_repeated_exports(spark):
    def row(night, number, ticket, status, priority="urgent"):
        return dt.datetime(2026, 1, night, 2), number, ticket, status, priority

    rows = [
        row(4, 9, 1, "open"), row(2, 1, 1, "open"), row(3, 2, 1, "open"), row(3, 3, 1, "closed"), row(2, 4, 2, "pending", "low"),
        row(4, 5, 3, "Open"), row(5, 6, 2, "resolved"), row(5, 7, 2, "resolved"), row(5, 8, 3, "closed"),
    ]
    got = ticket_backlog_history(spark.createDataFrame(rows, "exported_at timestamp, export_row_id bigint, ticket_id bigint, status string, priority string"))
    assert [tuple(r)[1:] for r in got.orderBy("exported_at").collect()] == [(2, 1, 2, 0, 0), (1, 0, 0, 1, 0), (2, 1, 1, 0, 1), (1, 1, 0, 1, 0)]
