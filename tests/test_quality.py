"""Data-quality jobs on hand-made reports, odd rows included."""

from __future__ import annotations

from roadwatch.operators.exit_lanes import exit_lane_vehicles
from roadwatch.operators.quality import dedup_reports, export_report_lines, report_range_violations
from roadwatch.sources.tables import POSITION_REPORTS_SCHEMA
from tests.conftest import assert_same_rows

ROWS = [
    (10, 7, 50, 0, 4, 0, 11, 58080, 5),
    (10, 7, 50, 0, 4, 0, 11, 58080, 5),        # written twice: the same recv_seq
    (10, 7, 50, 0, 4, 0, 11, 58080, 2),        # retransmitted earlier than the copies
    (10, 7, 50, 0, 4, 0, 11, None, 8),         # differs by a null position
    (10, 7, 50, 0, 4, 0, 11, None, 9),         # a null equals a null
    (10, 0, 30, 1, 4, 0, 3, 15840, 11),        # the shared id 0, same time,
    (10, 0, 31, 2, 4, 1, 3, 15840, 12),        # different fields: a separate report
    (20, 0, 255, 10, 5, 2, 100, 528000, 13),   # every range broken, seg matches pos
    (30, 3, None, 0, None, 0, 7, 99999, 14),   # nulls break only the null rules
]


def reports(spark):
    return spark.createDataFrame(ROWS, POSITION_REPORTS_SCHEMA)


def test_dedup_keeps_the_earliest_arrival_of_each_report(spark):
    assert_same_rows(dedup_reports(reports(spark)).collect(), [
        (10, 7, 50, 0, 4, 0, 11, 58080, 2), (10, 7, 50, 0, 4, 0, 11, None, 8),
        (10, 0, 30, 1, 4, 0, 3, 15840, 11), (10, 0, 31, 2, 4, 1, 3, 15840, 12),
        (20, 0, 255, 10, 5, 2, 100, 528000, 13), (30, 3, None, 0, None, 0, 7, 99999, 14)])


def test_range_violations_count_every_rule(spark):
    counts = dict(report_range_violations(reports(spark)).collect())
    assert counts == {"speed_range": 1, "xway_range": 1, "lane_range": 1, "dir_range": 1,
                      "seg_range": 1, "pos_range": 1, "seg_pos_mismatch": 1, "speed_null": 1,
                      "lane_null": 1, "pos_null": 2}


def test_export_leaves_out_rows_with_nulls(spark):
    lines = sorted(r["value"] for r in export_report_lines(reports(spark)).collect())
    assert lines == sorted(["10,7,50,0,4,0,11,58080"] * 3 + ["10,0,30,1,4,0,3,15840",
                                                             "10,0,31,2,4,1,3,15840",
                                                             "20,0,255,10,5,2,100,528000"])


def test_distinct_exit_vehicles_count_id_zero_once(spark):
    assert_same_rows(exit_lane_vehicles(reports(spark)).collect(),
                     [(0, 0, 1, 5), (0, 1, 1, 1), (0, 2, 1, 1)])
