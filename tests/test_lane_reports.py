"""Invariants tying the lane reports together."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadwatch.operators.exit_lanes import (exit_lane_counts, exit_lane_counts_windowed,
                                            lane_report_counts)
from tests.conftest import normalize


@pytest.fixture(scope="module")
def reports(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "odd", "position_reports.parquet"))


def test_lane_four_rows_equal_the_exit_lane_report(reports):
    every_lane = lane_report_counts(reports).filter(F.col("lane") == 4)
    assert normalize(every_lane.collect()) == normalize(exit_lane_counts(reports).collect())


def test_lane_counts_cover_every_complete_row(reports):
    total = lane_report_counts(reports).agg(F.sum("n_reports")).first()[0]
    complete = reports.filter(F.col("time").isNotNull() & F.col("xway").isNotNull()
                              & F.col("lane").isNotNull()).count()
    assert total == complete


def test_quarter_hours_add_up_to_their_hour(reports):
    quarters = (exit_lane_counts_windowed(reports, 900)
                .groupBy(F.expr("window_start div 3600").alias("hour"), "xway")
                .agg(F.sum("n_reports").alias("n"), F.min("first_time").alias("first_time")))
    hourly = exit_lane_counts(reports).select(F.expr("first_time div 3600").alias("hour"), "xway",
                                              F.col("n_reports").alias("n"), "first_time")
    assert normalize(quarters.collect()) == normalize(hourly.collect())


@pytest.mark.parametrize("window", [0, -900])
def test_non_positive_windows_are_rejected(reports, window):
    with pytest.raises(ValueError):
        exit_lane_counts_windowed(reports, window)
