"""Marts kept up to date from ticket exports equal marts built anew, however the exports arrive."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from support_desk_rows import GOLDEN_TICKETS

from deskpulse.models import SupportModels
from deskpulse.plans.refresh import STATE, MartRefresh, latest_versions
from deskpulse.session import run_folder
from deskpulse.sources.schemas import RAW_SCHEMAS, TICKETS
from deskpulse.sources.tables import read_raw_tables
from deskpulse.sources.warehouse import Warehouse

EXPORTS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMAS[TICKETS].fields) + ", exported_at timestamp, export_row_id bigint"


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _ticket(tid, **changes):
    """A ticket of the golden case, or a new one like its first, with some columns changed."""
    row = next((t for t in GOLDEN_TICKETS if t[0] == tid), GOLDEN_TICKETS[0])
    values = dict(zip(RAW_SCHEMAS[TICKETS].fieldNames(), row, strict=True)) | {"ticket_id": tid} | changes
    return tuple(values.values())


def _exported(night, row, ticket):
    return (*ticket, dt.datetime(2026, 1, night, 2), row)


# Invented changes: a first ticket that moves to another investor, one that is reopened, a manager's ticket
# that becomes an investor's, a late export with an older state, a row sent twice, and new tickets.
NIGHTS = [
    _exported(2, 1, _ticket(1, requester_email="b@example.com")),
    _exported(2, 2, _ticket(2, status="open", resolved_at=None)),
    _exported(2, 3, _ticket(2, status="pending", resolved_at=None, partner_label=None)),
    _exported(3, 4, _ticket(4, requester_email=" D@example.com", status="resolved", resolved_at="2024-02-10 19:00:00")),
    _exported(2, 5, _ticket(4, requester_email="b@example.com")),
    _exported(3, 6, _ticket(20, created_at="2024-05-20 10:00:00", requester_email="r1@example.com")),
    _exported(4, 7, _ticket(20, created_at="2024-05-20 10:00:00", requester_email="a@example.com")),
    _exported(4, 7, _ticket(20, created_at="2024-05-20 10:00:00", requester_email="a@example.com")),
    _exported(4, 8, _ticket(3, requester_email="nobody@example.com")),
    _exported(4, 9, _ticket(1)),
]


def _warehouse(spark):
    for table in spark.catalog.listTables("analytics") if spark.catalog.databaseExists("analytics") else []:
        if not table.isTemporary:  # session views are listed in every namespace
            spark.sql(f"DROP TABLE analytics.{table.name}")
    return Warehouse(spark, run_folder(spark, "refresh-tests"))


def _merged(tickets, exports):
    last = {}
    for row in sorted(exports, key=lambda r: r[-2:]):
        last[row[0]] = row[:-2]
    return [t for t in tickets if t[0] not in last] + list(last.values())


def test_a_build_reads_the_tickets_once(spark, golden):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    tickets = spark.createDataFrame(spark.sparkContext.parallelize(GOLDEN_TICKETS).map(counted), RAW_SCHEMAS[TICKETS])
    MartRefresh(golden.replace(tickets=tickets), _warehouse(spark)).build()
    assert read.value == len(GOLDEN_TICKETS)


def test_refreshed_marts_equal_a_rebuild(spark, golden):
    """In two runs that share rows, neither in the order of export."""
    refresh = MartRefresh(golden, _warehouse(spark))
    refresh.build()
    rows = random.Random(1).sample(NIGHTS, len(NIGHTS))
    for batch in (rows[:5], rows[3:]):
        refresh.merge_exports(spark.createDataFrame(batch, EXPORTS))
    tickets = spark.createDataFrame(_merged(GOLDEN_TICKETS, NIGHTS), RAW_SCHEMAS[TICKETS])
    full = SupportModels(golden.replace(tickets=tickets))
    assert _bag(refresh.current_tickets()) == _bag(tickets)
    assert _bag(refresh.investor_mart()) == _bag(full.investor_support_activity)
    assert _bag(refresh.pressure_mart()) == _bag(full.fund_close_pressure)
    state = _bag(spark.table(f"analytics.{STATE}"))
    assert refresh.merge_exports(spark.createDataFrame(NIGHTS, EXPORTS)) == 0
    assert _bag(spark.table(f"analytics.{STATE}")) == state


def test_added_tickets_count_once_per_batch(spark, golden):
    old, new = [t for t in GOLDEN_TICKETS if t[0] <= 5], [*(t for t in GOLDEN_TICKETS if t[0] > 5), GOLDEN_TICKETS[0]]
    refresh = MartRefresh(golden.replace(tickets=spark.createDataFrame(old, RAW_SCHEMAS[TICKETS])), _warehouse(spark))
    refresh.build()
    assert refresh.add_tickets(spark.createDataFrame(new, RAW_SCHEMAS[TICKETS]), "December")
    assert not refresh.add_tickets(spark.createDataFrame(new, RAW_SCHEMAS[TICKETS]), "December")
    full = SupportModels(golden.replace(tickets=spark.createDataFrame(old + new, RAW_SCHEMAS[TICKETS])))
    assert _bag(refresh.investor_mart()) == _bag(full.investor_support_activity)
    assert _bag(refresh.pressure_mart()) == _bag(full.fund_close_pressure)


def test_a_refresh_that_stops_is_repeated_or_finished(spark, golden, monkeypatch):
    """Stopped before its tables are named together it has no effect; stopped after, the next run shows them."""
    refresh = MartRefresh(golden, _warehouse(spark))
    refresh.build()
    before = _bag(refresh.investor_mart())
    exports = spark.createDataFrame(NIGHTS, EXPORTS)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(refresh.warehouse, "replace_table", stop)
        refresh.merge_exports(exports)
    assert _bag(refresh.investor_mart()) == before
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(refresh, "_publish", _second_call(stop))
        refresh.merge_exports(exports)
    assert _bag(refresh.investor_mart()) == before
    assert refresh.merge_exports(exports) == 0
    full = SupportModels(golden.replace(tickets=spark.createDataFrame(_merged(GOLDEN_TICKETS, NIGHTS), RAW_SCHEMAS[TICKETS])))
    assert _bag(refresh.investor_mart()) == _bag(full.investor_support_activity)


def _second_call(stop):
    calls = []
    return lambda *a: stop() if calls else calls.append(a)


def test_unaffected_rows_are_carried_over(spark, golden):
    """A row that no change touches isn't computed again: a mark left in it stays."""
    refresh = MartRefresh(golden, _warehouse(spark))
    refresh.build()
    marked = refresh.investor_mart().withColumn("country", refresh.investor_mart()["investor_id"])
    parts = [p for p in refresh._parts() if p[0] != "mart_investor_support_activity"]
    path = refresh.warehouse.write_version(marked, "analytics", "mart_investor_support_activity")
    state = spark.createDataFrame([*parts, ("mart_investor_support_activity", path, None)], "part string, path string, batch string")
    refresh.warehouse.replace_table(state, "analytics", STATE)
    refresh.merge_exports(spark.createDataFrame([_exported(2, 1, _ticket(6, status="closed"))], EXPORTS))
    assert {r.investor_id: r.country == r.investor_id for r in refresh.investor_mart().collect()} == {"I1": True, "I2": True, "I3": False, "I5": True}


def test_latest_versions(spark):
    rows = [_exported(2, 9, _ticket(1, status="old")), _exported(3, 1, _ticket(1, status="new")), (None, *NIGHTS[0][1:])]
    assert [r.status for r in latest_versions(spark.createDataFrame(rows, EXPORTS)).collect()] == ["new"]


def test_refresh_of_odd_tables(spark, data_root):
    """Repeated rows, odd spellings and late exports of the given tables, in two runs."""
    raw = read_raw_tables(spark, f"{data_root}/odd")
    exports = spark.read.parquet(f"{data_root}/odd/ticket_exports.parquet")
    refresh = MartRefresh(raw, _warehouse(spark))
    refresh.build()
    refresh.merge_exports(exports.where("export_row_id % 3 = 0"))
    refresh.merge_exports(exports)
    full = SupportModels(raw.replace(tickets=refresh.current_tickets().checkpoint()))
    assert _bag(refresh.investor_mart()) == _bag(full.investor_support_activity)
    assert _bag(refresh.pressure_mart()) == _bag(full.fund_close_pressure)
