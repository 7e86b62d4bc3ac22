"""Physical plans of the core models: no nested-loop or cartesian joins, no Python
UDFs, and column pruning down to the Parquet scans."""

from __future__ import annotations

import os

import pytest

from deskpulse import jobs
from deskpulse.models import MODEL_NAMES

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    path = os.path.join(data_root, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("sf0.001 missing")
    return path


@pytest.mark.parametrize("name", MODEL_NAMES + ("pressure_window_sweep", "quality_report", "partner_support_summary", "segment_demand"))
def test_no_forbidden_operators(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_scans_read_only_needed_columns(spark, folder):
    df = jobs.fund_close_pressure(spark, folder)
    text = plan_text(df)
    # The pressure mart needs no ticket subject, name, tags or email beyond the directory join key.
    ticket_scans = [line for line in text.splitlines() if "freshdesk_tickets" in line and "ReadSchema" in line]
    assert ticket_scans
    for line in ticket_scans:
        schema = line.split("ReadSchema:")[1]
        assert "subject" not in schema and "tags" not in schema and "requester_name" not in schema


def test_pre_close_window_is_an_equi_join(spark, folder):
    text = plan_text(jobs.pre_close_ticket_counts(spark, folder))
    assert "HashJoin" in text or "SortMergeJoin" in text
