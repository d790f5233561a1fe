"""Reports that restate each other: the all-segment forms and the speeding rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadwatch.operators.segment_speed import (fastest_vehicle, fastest_vehicle_all,
                                               segment_avg_speed, segment_avg_speed_all)
from roadwatch.operators.speeding import (speeding_vehicle_rows, speeding_vehicles,
                                          summarize_speeding)
from tests.conftest import normalize


@pytest.fixture(scope="module")
def reports(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "odd", "position_reports.parquet"))


@pytest.mark.parametrize("segment", [0, 47, 99])
def test_all_segments_restricted_to_one_equal_that_segment(reports, segment):
    every = segment_avg_speed_all(reports).filter(F.col("seg") == segment)
    assert (normalize(every.select("vid", "xway", "avg_speed").collect())
            == normalize(segment_avg_speed(reports, segment).collect()))
    fastest = fastest_vehicle_all(reports).filter(F.col("seg") == segment)
    assert (normalize(fastest.select("vid", "xway", "avg_speed").collect())
            == normalize(fastest_vehicle(reports, segment).collect()))


def test_grouping_speeding_rows_gives_the_speeding_report(reports):
    rows = speeding_vehicle_rows(reports, 1800, 44, 50, 60)
    assert (normalize(summarize_speeding(rows).collect())
            == normalize(speeding_vehicles(reports, 1800, 44, 50, 60).collect()))
    assert rows.filter(F.col("avg_speed") <= 60).count() == 0
