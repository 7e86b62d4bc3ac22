"""Shared fixtures: a local Spark session, the data folder and the golden case."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from deskpulse.sources.tables import RawTables
from support_desk_rows import (
    GOLDEN_CLOSES,
    GOLDEN_ENTITIES,
    GOLDEN_INVESTORS,
    GOLDEN_PARTNERS,
    GOLDEN_RMS,
    GOLDEN_TICKETS,
    make_raw,
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("deskpulse-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="deskpulse-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd copy), from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def golden(spark) -> RawTables:
    return make_raw(
        spark, GOLDEN_TICKETS, GOLDEN_INVESTORS, GOLDEN_RMS, GOLDEN_ENTITIES, GOLDEN_PARTNERS, GOLDEN_CLOSES
    )
