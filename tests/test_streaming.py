"""Streams over small ticket files: results equal the batch models, restarts lose and repeat nothing."""

from __future__ import annotations

import uuid

from support_desk_rows import GOLDEN_TICKETS
from pyspark.sql import functions as F

from deskpulse.models import SupportModels
from deskpulse.operators import diagnostics, reports
from deskpulse.operators.joins import SALT_COL
from deskpulse.session import shared_folder
from deskpulse.sources.schemas import INVESTORS, RAW_SCHEMAS, TICKETS
from deskpulse.sources.warehouse import Warehouse
from deskpulse.streaming import tickets as streaming


def _bag(df, cols=None):
    df = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in df.collect()), key=str)


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS[TICKETS]).coalesce(1).write.mode("append").parquet(folder)


def _waves(spark, run, golden_rows, go):
    """First half arrives (in reverse, so late rows come last), stream stops; rest arrives, stream restarts."""
    first, second = list(reversed(golden_rows[:6])), golden_rows[6:] + [golden_rows[0]]  # a repeated row too
    for part in (first[:3], first[3:]):
        _arrive(spark, f"{run}/in", part)
    go()
    _arrive(spark, f"{run}/in", second)
    return go(), golden_rows + [golden_rows[0]]


def test_stream_resolution_and_counts_equal_batch(spark, golden):
    run = f"{shared_folder(spark)}/tests/stream-{uuid.uuid4().hex}"
    m = SupportModels(golden)
    wh = Warehouse(spark, f"{run}/tables")

    def go():
        raw = streaming.ticket_stream(spark, f"{run}/in", files_per_batch=1)
        resolved = streaming.resolve_stream(raw, m.stg_investors, m.stg_relationship_managers)
        out = {
            "resolved": streaming.stream_tickets_resolved(resolved, f"{run}/sink", f"{run}/ck1"),
            "live": streaming.stream_live_workload(
                streaming.resolve_stream(streaming.ticket_stream(spark, f"{run}/in", files_per_batch=1), m.stg_investors, m.stg_relationship_managers),
                wh,
                f"{run}/ck2",
            ),
        }
        return out

    got, all_rows = _waves(spark, run, GOLDEN_TICKETS, go)
    batch = SupportModels(golden.replace(tickets=spark.createDataFrame(all_rows, RAW_SCHEMAS[TICKETS])))
    assert _bag(got["resolved"]) == _bag(batch.tickets_resolved)
    live = batch.tickets_resolved.where(F.col("status").isin("open", "pending")).groupBy("requester_type", "priority").count()
    assert _bag(got["live"]) == _bag(live)


def test_stream_daily_pre_close_and_duplicates(spark, golden):
    run = f"{shared_folder(spark)}/tests/stream-{uuid.uuid4().hex}"
    m = SupportModels(golden)
    wh = Warehouse(spark, f"{run}/tables")

    def go():
        staged = SupportModels(golden.replace(tickets=streaming.ticket_stream(spark, f"{run}/in", files_per_batch=1))).stg_tickets
        daily = streaming.stream_daily_ticket_volume(staged, wh, f"{run}/ck1")
        resolved = streaming.resolve_stream(streaming.ticket_stream(spark, f"{run}/in", files_per_batch=1), m.stg_investors, m.stg_relationship_managers)
        pressure = streaming.stream_pre_close_counts(resolved, m.stg_fund_closes, wh, f"{run}/ck2")
        dups = streaming.stream_duplicate_tickets(streaming.ticket_stream(spark, f"{run}/in", files_per_batch=1), f"{run}/changes", f"{run}/ck3")
        return daily, pressure, dups

    (daily, pressure, dups), all_rows = _waves(spark, run, GOLDEN_TICKETS, go)
    batch = SupportModels(golden.replace(tickets=spark.createDataFrame(all_rows, RAW_SCHEMAS[TICKETS])))
    want_daily = reports.daily_ticket_volume(batch.stg_tickets, batch.stg_fund_closes).where("tickets > 0")
    assert _bag(daily) == _bag(want_daily, ["day", "tickets", "urgent_tickets"])
    want_pressure = batch.fund_close_pressure.select(
        "close_id", "tickets_in_28d_pre_close", "urgent_tickets_in_28d_pre_close", "pre_close_pressure_rating"
    )
    assert _bag(pressure) == _bag(want_pressure)
    want_dups = diagnostics.duplicate_ticket_ids(batch.raw.tickets).select("ticket_id", "occurrences")
    assert _bag(dups) == _bag(want_dups) == [(1, 2)]


def test_busy_senders_are_spread_in_streams_with_large_directories(spark, golden):
    """Above the broadcast limit, with the same rows as the batch model. The busy sender is made up for the test."""
    run = f"{shared_folder(spark)}/tests/stream-{uuid.uuid4().hex}"
    m = SupportModels(golden)
    rows = GOLDEN_TICKETS + [(100 + i, " A@example.com", *GOLDEN_TICKETS[0][2:]) for i in range(200)]
    _arrive(spark, f"{run}/in", rows)
    assert "a@example.com" in streaming.busy_senders(spark, f"{run}/in")
    stream = streaming.ticket_stream(spark, f"{run}/in")
    resolved = streaming.resolve_stream(stream, m.stg_investors, m.stg_relationship_managers, f"{run}/in", max_broadcast_rows=1)
    plan = resolved._jdf.queryExecution().toString()
    assert SALT_COL in plan and "a@example.com" in plan
    got = streaming.stream_tickets_resolved(resolved, f"{run}/sink", f"{run}/ck")
    assert _bag(got) == _bag(SupportModels(golden.replace(tickets=spark.createDataFrame(rows, RAW_SCHEMAS[TICKETS]))).tickets_resolved)


def test_a_stream_counts_small_directories_once(spark, golden):
    """Rows stay those of the batch, also with investors without an address, ones that share one, and repeated tickets."""
    investors = [*golden.investors.collect(), ("I8", 108, None, "No Address", "E1", "GB", None, None), ("I9", 109, "a@example.com", "Same Address", "E2", "GB", None, "RM2")]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    held = spark.createDataFrame(spark.sparkContext.parallelize(investors).map(counted), RAW_SCHEMAS[INVESTORS])
    m = SupportModels(golden.replace(investors=held, tickets=golden.tickets.union(golden.tickets.limit(2))))
    resolved = streaming.resolve_stream(m.raw.tickets, m.stg_investors, m.stg_relationship_managers)
    assert read.value == len(investors)
    emails = len(investors) + golden.relationship_managers.count()
    for limit in (emails - 1, 1):  # too many emails, but a directory that fits; neither fits
        other = streaming.resolve_stream(m.raw.tickets, m.stg_investors, m.stg_relationship_managers, max_broadcast_rows=limit)
        assert sorted(map(str, other.collect())) == sorted(map(str, resolved.collect())) == sorted(map(str, m.tickets_resolved.collect()))
