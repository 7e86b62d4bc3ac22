"""Session helpers: the shared work folder and the UTC time zone.

Jobs that write tables, stream checkpoints or cut lineage do so under the
folder the cluster names in ``spark.checkpoint.dir``. Only when the session
names none (a local run or a test) does the library create its own.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    folder = sc.getConf().get(CHECKPOINT_DIR_KEY) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="deskpulse-")
        log.warning("%s is unset; using the local folder %s", CHECKPOINT_DIR_KEY, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_folder(spark)}/deskpulse/{purpose}/{uuid.uuid4().hex}"


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back: computed once, and safe from lost executors."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_utc(spark: SparkSession) -> None:
    """Report days and display times in UTC, as every job of the library does."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
