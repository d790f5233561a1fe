"""Continuous jobs over stretches without a row they read, and with nothing to report.

All reports and checks are made up for the test.
"""

from __future__ import annotations

import tempfile

import pytest

from roadwatch.sources.tables import SPEED_CHECKS_SCHEMA
from roadwatch.streaming import jobs as streams
from tests.conftest import assert_same_rows
from tests.test_streaming import ARROW_SCHEMA, land, source

import pyarrow as pa


def report(seq: int, time: int, lane: int = 4, speed: int = 50, seg: int = 45) -> pa.Table:
    return pa.table({"time": [time], "vid": [1], "speed": [speed], "xway": [0], "lane": [lane],
                     "dir": [0], "seg": [seg], "pos": [0], "recv_seq": [seq]}, schema=ARROW_SCHEMA)


def run(spark, job, batches) -> str:
    work = tempfile.mkdtemp(prefix="stream-quiet-")
    land(f"{work}/landing", batches)
    job.run_to_end(source(spark, f"{work}/landing"), f"{work}/state", f"{work}/checkpoint")
    return f"{work}/state"


@pytest.mark.parametrize("quiet", [{0}, {1}, {2}, {0, 1, 2}])
def test_batches_without_an_exit_report(spark, quiet):
    times = [10, 3700, 20]
    batches = [report(i, t, lane=1 if i in quiet else 4) for i, t in enumerate(times)]
    job = streams.exit_lane_counts_job()
    state = run(spark, job, batches)
    expected = {(0,): [(3700, 0, 4, 1)], (1,): [(10, 0, 4, 2)], (2,): [(10, 0, 4, 1), (3700, 0, 4, 1)],
                (0, 1, 2): []}[tuple(sorted(quiet))]
    rows = job.output(spark, state, "counts", streams.EXIT_LANE_COUNTS_SCHEMA).collect()
    assert_same_rows(rows, expected)


def test_no_vehicle_speeds(spark):
    job = streams.speeding_vehicles_job(1800, 44, 50, 60)
    state = run(spark, job, [report(0, 10), report(1, 4000)])
    assert job.output(spark, state, "speeding", streams.SPEEDING_SCHEMA).collect() == []


@pytest.mark.parametrize("checks, expected", [
    ([(1, 0, 44, 50, 60, None), (2, 1800, 50, 44, 60, "reversed")], []),
    ([(1, 0, 44, 50, 60, None), (2, 1800, 44, 50, 60, None)], [(2, 4000, 0, 1, "[ 1 ]")]),
])
def test_checks_with_and_without_a_valid_one(spark, checks, expected):
    job = streams.speeding_vehicles_by_check_job(spark.createDataFrame(checks, SPEED_CHECKS_SCHEMA))
    state = run(spark, job, [report(0, 10, seg=3), report(1, 4000, speed=70), report(2, 4001, seg=3)])
    assert_same_rows(job.output(spark, state, "speeding", streams.SPEEDING_BY_CHECK_SCHEMA).collect(),
                     expected)
