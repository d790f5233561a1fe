"""Physical plans: pushed-down scans, hash aggregates, no Python in the hot path."""

from __future__ import annotations

import os

import pytest

from roadwatch.operators.exit_lanes import exit_lane_counts
from roadwatch.operators.segment_speed import fastest_vehicle, segment_avg_speed
from roadwatch.operators.speeding import speeding_vehicles


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def reports(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "position_reports.parquet"))


def test_exit_lane_counts_prunes_and_pushes_down(reports):
    plan = plan_text(exit_lane_counts(reports))
    assert ("PushedFilters: [IsNotNull(time), IsNotNull(xway), IsNotNull(lane), EqualTo(lane,4)]"
            in plan)
    assert "ReadSchema: struct<time:bigint,xway:int,lane:int>" in plan
    assert "SortAggregate" not in plan and "HashAggregate" in plan


@pytest.mark.parametrize("report_of", [
    lambda d: speeding_vehicles(d, 1800, 44, 50, 60),
    lambda d: segment_avg_speed(d, 47),
    lambda d: fastest_vehicle(d, 47),
])
def test_speed_reports_use_hash_aggregates_and_no_python(reports, report_of):
    plan = plan_text(report_of(reports))
    assert "SortAggregate" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("report_of,exchanges", [
    (exit_lane_counts, 1),
    (lambda d: segment_avg_speed(d, 47), 1),
    (lambda d: speeding_vehicles(d, 1800, 44, 50, 60), 2),
    (lambda d: fastest_vehicle(d, 47), 2),
])
def test_shuffles_per_report(reports, report_of, exchanges):
    plan = plan_text(report_of(reports))
    assert plan.count("Exchange hashpartitioning") == exchanges
