"""Session helpers: the shared folder comes from the session, every run gets a fresh folder."""

from __future__ import annotations

from deskpulse.session import CHECKPOINT_DIR_KEY, run_folder, shared_folder


def test_shared_folder_is_the_configured_checkpoint_dir(spark):
    configured = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY)
    assert shared_folder(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(shared_folder(spark) + "/deskpulse/job/")
