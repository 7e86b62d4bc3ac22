"""Loading, publishing, building and rebuilding: atomic replacement and the build report."""

from __future__ import annotations

import os
import uuid

import pytest
from support_desk_rows import rows_by

from deskpulse.models import SupportModels
from deskpulse.plans import build, loading
from deskpulse.plans.views import VIEW_NAMES
from deskpulse.session import shared_folder
from deskpulse.sources.csv_exports import read_csv_export, write_csv_export
from deskpulse.sources.schemas import RAW_SCHEMAS, RAW_TABLE_NAMES, TICKETS
from deskpulse.sources.tables import read_raw_tables
from deskpulse.sources.warehouse import Warehouse
from deskpulse.streaming.tickets import latest_per_key


def _folder(spark, what):
    return f"{shared_folder(spark)}/tests/{what}-{uuid.uuid4().hex}"


def _versions(root, ns, table):
    path = os.path.join(root.removeprefix("file:"), ns, table)
    return sorted(os.listdir(path)) if os.path.isdir(path) else []


def test_load_replace_twice_keeps_one_copy(spark, golden):
    wh = Warehouse(spark, _folder(spark, "load"), retention_seconds=0)
    loading.load_replace(golden.by_name(), wh)
    report = rows_by(loading.load_replace(golden.by_name(), wh), "table_name")
    assert {k: v["rows"] for k, v in report.items()} == {
        "freshdesk_tickets": 10,
        "platform_investors": 5,
        "platform_relationship_managers": 3,
        "platform_entities": 3,
        "platform_partners": 2,
        "platform_fund_closes": 4,
    }
    assert len(_versions(wh.root, "raw", "freshdesk_tickets")) == 1
    assert sorted(tuple(r) for r in wh.table("raw", "platform_partners").collect()) == sorted(
        tuple(r) for r in golden.partners.collect()
    )


def test_load_report_counts_all_rows(spark, golden):
    rep = rows_by(loading.load_report(golden.by_name()), "table_name")
    assert rep["freshdesk_tickets"]["column_count"] == 10
    assert rep["platform_relationship_managers"]["column_names"] == "rm_id,partner_id,name,email"


def test_csv_export_round_trip_with_null_tokens(spark, golden):
    root = _folder(spark, "csv")
    # Made-up export rows: awkward text (quotes, commas, newlines, padding) and null tokens.
    tricky = golden.tickets.limit(0).unionByName(
        spark.createDataFrame(
            [
                (1, " a@x.com ", 'He said "hi", twice', "line one\nline two, with comma", "open", "low", "2024-01-01 00:00:00", "N/A", "", "NULL"),
                (2, "b@x.com", None, "plain", "open", "low", "2024-01-02 00:00:00", None, "kyc", "  Alder  "),
            ],
            golden.tickets.schema,
        )
    )
    write_csv_export(tricky.select(*reversed(tricky.columns)), f"{root}/{TICKETS}")
    back = {r["ticket_id"]: r for r in read_csv_export(spark, f"{root}/{TICKETS}", TICKETS).collect()}
    assert back[1]["requester_email"] == " a@x.com "
    assert back[1]["requester_name"] == 'He said "hi", twice'
    assert back[1]["subject"] == "line one\nline two, with comma"
    assert (back[1]["resolved_at"], back[1]["tags"], back[1]["partner_label"]) == (None, None, None)
    assert back[2]["partner_label"] == "  Alder  "


def test_csv_ingest_rejects_missing_column(spark, golden):
    root = _folder(spark, "csv-missing")
    write_csv_export(golden.partners.drop("partner_type"), f"{root}/platform_partners")
    with pytest.raises(ValueError, match="partner_type"):
        read_csv_export(spark, f"{root}/platform_partners", "platform_partners")


def test_csv_ingest_end_to_end(spark, golden):
    root = _folder(spark, "ingest")
    for name, df in golden.by_name().items():
        write_csv_export(df, f"{root}/csv/{name}")
    wh = Warehouse(spark, f"{root}/wh")
    rep = rows_by(loading.ingest_csv_exports(spark, f"{root}/csv", wh), "table_name")
    assert set(rep) == set(RAW_TABLE_NAMES)
    for name, df in golden.by_name().items():
        assert rep[name]["rows"] == df.count()
        assert sorted(map(tuple, wh.table("raw", name).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_publish_views_and_marts(spark, golden):
    m = SupportModels(golden)
    views = rows_by(build.publish_views(m), "view_name")
    assert views["int_tickets_requester_resolved"]["rows"] == 10
    assert views["int_investors_enriched"]["rows"] == 4
    assert spark.table("stg_platform_partners").count() == 2
    wh = Warehouse(spark, _folder(spark, "marts"), retention_seconds=0)
    build.publish_marts(m, wh)
    marts = rows_by(build.publish_marts(m, wh), "table_name")
    assert marts == {
        "mart_investor_support_activity": {"table_name": "mart_investor_support_activity", "rows": 4},
        "mart_fund_close_pressure": {"table_name": "mart_fund_close_pressure", "rows": 4},
    }
    assert len(_versions(wh.root, "analytics", "mart_fund_close_pressure")) == 1


def test_publishing_both_marts_reads_the_tickets_once(spark, golden):
    """Also when a publish is repeated, and with a ticket that comes twice and one without a sender, creation time and label."""
    rows = golden.tickets.collect()
    rows += [rows[0], (99, None, None, None, "open", "high", None, None, None, None)]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    tickets = spark.createDataFrame(spark.sparkContext.parallelize(rows).map(counted), RAW_SCHEMAS[TICKETS])
    warehouse, models = Warehouse(spark, _folder(spark, "once")), SupportModels(golden.replace(tickets=tickets))
    build.publish_marts(models, warehouse, "once")
    build.publish_marts(models, warehouse, "once")
    assert read.value == len(rows)
    alone = SupportModels(golden.replace(tickets=spark.createDataFrame(rows, RAW_SCHEMAS[TICKETS])))
    for model, table in build.MART_TABLES.items():
        assert sorted(map(str, warehouse.table("once", table).collect())) == sorted(map(str, alone.relation(model).collect()))


def test_warehouse_build_on_clean_and_dirty_input(spark, golden):
    wh = Warehouse(spark, _folder(spark, "build"))
    clean = rows_by(build.warehouse_build(SupportModels(golden), wh), "model")
    assert all(r["status"] == "built" and r["failed_checks"] == 0 for r in clean.values())
    assert clean["mart_investor_support_activity"]["rows"] == 4
    dirty_closes = golden.fund_closes.unionByName(golden.fund_closes.limit(1))  # repeated close_id
    dirty = rows_by(build.warehouse_build(SupportModels(golden.replace(fund_closes=dirty_closes)), wh), "model")
    assert dirty["stg_platform_fund_closes"]["failed_checks"] == 1
    assert dirty["mart_fund_close_pressure"] == {"model": "mart_fund_close_pressure", "status": "skipped", "rows": None, "failed_checks": None}
    assert dirty["mart_investor_support_activity"]["status"] == "built"
    # The skipped mart keeps the previous complete build's table.
    assert wh.table("analytics", "mart_fund_close_pressure").count() == 4


def test_rebuild_after_stop_equals_clean_build(spark, golden):
    wh = Warehouse(spark, _folder(spark, "rebuild"))
    m = SupportModels(golden)
    again = build.rebuild_after_stop(m, wh, stop_at="investor_support_activity")
    clean = build.warehouse_build(m, Warehouse(spark, _folder(spark, "clean")))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))
    assert len(_versions(wh.root, "analytics", "mart_investor_support_activity")) == 1
    got = sorted(map(tuple, wh.table("analytics", "mart_investor_support_activity").collect()), key=str)
    assert got == sorted(map(tuple, m.investor_support_activity.collect()), key=str)


def test_latest_per_key_ignores_replayed_batches(spark):
    log = spark.createDataFrame([(1, 1, 0), (1, 2, 1), (1, 2, 1), (2, 1, 1)], "k int, n int, batch_id int")
    assert sorted(map(tuple, latest_per_key(log, ["k"], ["n"]).collect())) == [(1, 2), (2, 1)]


@pytest.fixture(params=["golden", "odd"])
def stored(request, spark, golden):
    """Raw tables in a folder: the golden case, written for the test, or the odd tables."""
    if request.param == "odd":
        return f"{request.getfixturevalue('data_root')}/odd"
    folder = _folder(spark, "stored")
    for name, df in golden.by_name().items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_published_views_hold_the_models_rows(spark, stored):
    m = SupportModels(read_raw_tables(spark, stored))
    build.publish_views(m)
    for model, view in VIEW_NAMES.items():
        want, got = m.relation(model), spark.table(view)
        assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_views_show_rows_that_arrive_after_publishing(spark, golden):
    folder = _folder(spark, "growing")
    for name, df in golden.by_name().items():
        df.write.parquet(f"{folder}/{name}.parquet")
    build.publish_views(SupportModels(read_raw_tables(spark, folder)))
    views = ("stg_freshdesk_tickets", "int_tickets_requester_resolved", "stg_platform_entities")
    before = [spark.table(v).count() for v in views]
    golden.tickets.limit(3).write.mode("append").parquet(f"{folder}/freshdesk_tickets.parquet")
    assert [spark.table(v).count() for v in views] == [before[0] + 3, before[1] + 3, before[2]]


def test_a_publish_that_stops_leaves_both_marts_whole(spark, golden):
    """Stopped while the second mart is being written; a reader that began before gets all its rows afterwards."""
    warehouse = Warehouse(spark, _folder(spark, "stopped"))
    few = SupportModels(golden.replace(tickets=golden.tickets.where("ticket_id < 4")))
    build.publish_marts(few, warehouse, "stopped")
    tables = {t: warehouse.table("stopped", t) for t in build.MART_TABLES.values()}
    before = {t: sorted(map(str, df.collect())) for t, df in tables.items()}

    class Stopping(Warehouse):
        def write_version(self, df, namespace, name):
            if name == "mart_fund_close_pressure":
                super().write_version(df.limit(1), namespace, name)
                raise build.BuildStopped(name)
            return super().write_version(df, namespace, name)

    with pytest.raises(build.BuildStopped):
        build.publish_marts(SupportModels(golden), Stopping(spark, warehouse.root), "stopped")
    assert {t: sorted(map(str, warehouse.table("stopped", t).collect())) for t in tables} == before
    reader = warehouse.table("stopped", "mart_investor_support_activity").toLocalIterator()
    read = [next(reader)]
    build.publish_marts(SupportModels(golden), warehouse, "stopped")
    assert sorted(map(str, [*read, *reader])) == before["mart_investor_support_activity"]
    clean = SupportModels(golden)
    for model, table in build.MART_TABLES.items():
        assert sorted(map(str, warehouse.table("stopped", table).collect())) == sorted(map(str, clean.relation(model).collect()))
