"""The work area lives under the session's checkpoint folder."""

from __future__ import annotations

from roadwatch.session import checkpoint_dir, work_area


def test_work_areas_are_fresh_folders_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = work_area(spark, "job"), work_area(spark, "job")
    assert first != second
    assert first.startswith(base + "/roadwatch/job/")
    assert second.startswith(base + "/roadwatch/job/")
