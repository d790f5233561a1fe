"""Invariants of the reports, on generated and on real tables."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadwatch.operators.exit_lanes import (exit_lane_counts, exit_lane_vehicles,
                                            exit_lane_vehicles_approx)
from roadwatch.operators.segment_speed import fastest_vehicle, segment_avg_speed
from roadwatch.operators.speeding import speeding_vehicles
from roadwatch.sources.tables import POSITION_REPORTS_SCHEMA
from tests.conftest import normalize

report = st.tuples(
    st.integers(-4000, 12000),                     # time, negative ones included
    st.sampled_from([0, 1, 2, 7, 10, 1000000000001]),  # vid
    st.one_of(st.none(), st.integers(0, 120)),     # speed
    st.integers(-1, 3),                            # xway
    st.one_of(st.none(), st.integers(0, 4)),       # lane
    st.integers(0, 1),                             # dir
    st.integers(44, 50),                           # seg
    st.integers(0, 527999),                        # pos
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(report, min_size=0, max_size=40), parts=st.integers(1, 5))
def test_results_do_not_depend_on_row_order_or_partitioning(spark, rows, parts):
    with_seq = [r + (i,) for i, r in enumerate(rows)]
    df = spark.createDataFrame(with_seq, POSITION_REPORTS_SCHEMA)
    shuffled = spark.createDataFrame(list(reversed(with_seq)), POSITION_REPORTS_SCHEMA) \
        .repartition(parts)
    for report_of in (exit_lane_counts,
                      lambda d: speeding_vehicles(d, 1800, 44, 50, 60),
                      lambda d: segment_avg_speed(d, 47),
                      lambda d: fastest_vehicle(d, 47)):
        assert normalize(report_of(df).collect()) == normalize(report_of(shuffled).collect())


def test_invariants_on_tables(spark, data_dir):
    reports = spark.read.parquet(os.path.join(data_dir, "odd", "position_reports.parquet"))
    exit_rows = reports.filter((F.col("lane") == 4) & F.col("time").isNotNull()
                               & F.col("xway").isNotNull()).count()
    assert exit_lane_counts(reports).agg(F.sum("n_reports")).first()[0] == exit_rows
    averages = normalize(segment_avg_speed(reports, 47).collect())
    fastest = normalize(fastest_vehicle(reports, 47).collect())
    assert all(averages[row] >= 1 for row in fastest)
    speeding = speeding_vehicles(reports, 1800, 44, 50, 60).collect()
    assert all(r["n_vehicles"] == len(r["vids"].split(" - ")) for r in speeding)


def test_approximate_vehicles_within_ten_percent(spark, data_dir):
    reports = spark.read.parquet(os.path.join(data_dir, "sf0.01", "position_reports.parquet"))
    exact = {(r["window_start"], r["xway"]): r["n_vehicles"]
             for r in exit_lane_vehicles(reports).collect()}
    approx = {(r["window_start"], r["xway"]): r["est_vehicles"]
              for r in exit_lane_vehicles_approx(reports).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.1 * n


def test_export_counts_left_out_rows_in_the_same_pass(spark, data_dir):
    from pyspark.sql import Observation

    from roadwatch.operators.quality import count_incomplete_reports, export_report_lines
    reports = spark.read.parquet(os.path.join(data_dir, "odd", "position_reports.parquet"))
    observation = Observation("left_out")
    n_lines = export_report_lines(reports, observation).count()
    left_out = observation.get["n_left_out"]
    assert left_out == count_incomplete_reports(reports).first()[0] > 0
    assert n_lines + left_out == reports.count()
