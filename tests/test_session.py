"""Work-folder and checkpoint settings."""

from __future__ import annotations

from procurelens.session import ensure_checkpoint_dir, new_run_dir, work_root


def test_work_root_prefers_the_library_setting(spark):
    assert work_root(spark) == spark.conf.get("spark.procurelens.work.dir").rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(work_root(spark) + "/job/")


def test_existing_checkpoint_folder_is_kept(spark):
    before = spark.sparkContext.getCheckpointDir()
    assert ensure_checkpoint_dir(spark) == before
