"""Ticket histories from exports in any order. All tickets are made up."""

import datetime as dt

from deskpulse.plans.history import TicketHistory, full_export_states, one_state_per_export, valid_periods
from deskpulse.session import run_folder
from deskpulse.sources.warehouse import Warehouse

_COLUMNS = """ticket_id bigint, requester_email string, requester_name string, subject string, status string, priority string,
created_at string, resolved_at string, tags string, partner_label string, exported_at timestamp, export_row_id bigint"""


def _seen(ticket, status, day, row):
    return (ticket, None, "Ann", None, status, "low", "2026-01-01 08:00:00", None, None, None, dt.datetime(2026, 1, day), row)


def test_a_late_export_parts_two_equal_states(spark):
    seen = [_seen(1, "open", 2, 1), _seen(1, "open", 4, 5), _seen(2, "open", 2, 2), _seen(2, "closed", 2, 3)]
    late = [_seen(1, "pending", 3, 9), _seen(1, "open", 4, 5)]

    def periods(rows):
        found = valid_periods(one_state_per_export(spark.createDataFrame(rows, _COLUMNS)))
        return sorted((r.ticket_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.status) for r in found.collect())

    assert periods(seen) == [(1, 2, None, "open"), (2, 2, None, "closed")]
    assert periods(seen + late) == [(1, 2, 3, "open"), (1, 3, 4, "pending"), (1, 4, None, "open"), (2, 2, None, "closed")]


def test_raw_rows_of_a_full_export_travel_once(spark):
    rows = [_seen(1, status, 1, 0)[:10] for status in ("closed", "open")] + [_seen(2, "open", 1, 0)[:10]]
    states = full_export_states(spark.createDataFrame(rows, _COLUMNS.split(", exported_at")[0]))
    assert sorted((r.ticket_id, r.status) for r in states.collect()) == [(1, "closed"), (2, "open")]
    plan = states._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.rpartition("Exchange")[2]


def test_exports_only_rewrite_the_tickets_that_they_name(spark):
    root = run_folder(spark, "history-tests")
    past = TicketHistory(Warehouse(spark, root))

    def stored():
        return spark.read.option("recursiveFileLookup", True).schema("ticket_id bigint").parquet(root).count()

    def add(*rows):
        return sorted((r.ticket_id or 0, r.valid_from.day, r.valid_to and r.valid_to.day, r.status) for r in past.add(spark.createDataFrame(rows, _COLUMNS)).collect())

    full = [_seen(i or None, "open", 1, 0)[:10] for i in range(50)]
    assert past.start(spark.createDataFrame(full, _COLUMNS.split(", exported_at")[0])).count() == 50
    before = stored()
    add(_seen(7, "open", 4, 5), _seen(99, "open", 4, 6))
    found = add(_seen(7, "closed", 3, 9), _seen(7, "pending", 3, 8))
    rest = [(i, 1, None, "open") for i in range(50) if i != 7]
    assert found == sorted([*rest, (7, 1, 3, "open"), (7, 3, 4, "closed"), (7, 4, None, "open"), (99, 4, None, "open")])
    after = stored()
    assert before == 50 and after - before < 15
    assert add(_seen(7, "pending", 3, 8), _seen(7, "open", 4, 5)) == found and stored() == after
