"""Reports of one window stay spread over tasks, however many there are."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from roadwatch.functions import rows as joins
from roadwatch.operators import arrival
from roadwatch.sources.tables import POSITION_REPORTS_SCHEMA, SPEED_CHECKS_SCHEMA
from roadwatch.streaming.jobs import SPEEDING_BY_CHECK_SCHEMA, speeding_vehicles_by_check_job


@pytest.fixture
def plain_joins(spark):
    """Joins that are not marked for broadcast move both sides; small files are read one by one."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.maxPartitionBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def tasks_of(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize("broadcast_keys", [0, 500_000])
def test_a_window_is_marked_by_several_tasks(spark, plain_joins, monkeypatch, broadcast_keys):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(joins, "KEY_SHARES", 50)
    reports = spark.range(0, 1000, 1, 4).selectExpr("id as recv_seq", "if(id = 900, 7200L, 3600L) as window_end")
    marked = arrival.mark_late(reports)
    assert {r.recv_seq for r in marked.where("late").collect()} == set(range(901, 1000))
    assert marked.count() == 1000
    assert tasks_of(marked.where("window_end = 3600")) > 1


def test_a_closing_window_of_one_check_is_merged_by_several_tasks(spark, plain_joins, tmp_path):
    checks = spark.createDataFrame([(1, 3600, 0, 9, 50, "made up")], SPEED_CHECKS_SCHEMA)
    job, tasks = speeding_vehicles_by_check_job(checks), []

    def merge(partials):
        tasks.append(tasks_of(partials))
        return job.merge(partials)

    watched = dataclasses.replace(job, merge=merge)
    for batch in range(2):
        reports = spark.createDataFrame([(10 + batch, 5 + batch, 60, 0, 1, 0, 3, 9, batch)], POSITION_REPORTS_SCHEMA)
        watched.process_batch(reports, batch, str(tmp_path))
    watched.flush(spark, str(tmp_path))
    assert tasks[-1] == 2
    emitted = watched.output(spark, str(tmp_path), "speeding", SPEEDING_BY_CHECK_SCHEMA).collect()
    assert [tuple(r) for r in emitted] == [(1, 10, 0, 2, "[ 5 - 6 ]")]
