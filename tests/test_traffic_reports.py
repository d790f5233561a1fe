"""Jams, peak traffic, section speeds and the traffic table on hand-written reports."""

from __future__ import annotations

from roadwatch.operators.congestion import congestion_episodes, traffic_jams
from roadwatch.operators.section_speed import section_speeding
from roadwatch.operators.trips import peak_traffic, vehicle_trips
from roadwatch.plans.traffic_table import SEGMENT_TRAFFIC_SCHEMA, write_segment_traffic
from tests.conftest import assert_same_rows

SCHEMA = "time long, vid long, speed int, xway int, dir int, seg int"


def test_jams_grow_along_the_road_and_through_time(spark):
    slow = [  # (time, vid, seg): a jam that moves upstream and back, so that its ends meet
        (0, 1, 10), (0, 2, 11), (300, 1, 10), (600, 3, 10), (600, 3, 9), (600, 3, 8), (300, 4, 8), (0, 4, 8),
        (900, 5, 11),           # touches only at a corner
        (-300, 6, 50), (299, None, 51), (0, 6, 50)]
    reports = [(t, v, 20, 0, 0, s) for t, v, s in slow] + [
        (0, 9, 20, 0, 1, 9), (0, 9, 20, 1, 0, 9),        # another direction, another expressway
        (0, 9, 40, 0, 0, 9), (300, 9, None, 0, 0, 9)]    # just fast enough; no speed
    assert_same_rows(traffic_jams(spark.createDataFrame(reports, SCHEMA)).collect(), [
        (0, 0, 0, 8, 900, 8, 11, 4, 8), (0, 0, 900, 11, 1200, 11, 11, 1, 1),
        (0, 0, -300, 50, 300, 50, 51, 1, 3), (0, 1, 0, 9, 300, 9, 9, 1, 1), (1, 0, 0, 9, 300, 9, 9, 1, 1)])


def test_a_jam_of_very_many_windows(spark):
    """A jam that zigzags over the road for days is one jam; every episode lies in one."""
    reports = spark.range(8_000).selectExpr(
        "(id div 8) * 300 as time", "id % 3 as vid", "if(id % 8 in (1, 5) and id div 8 % 50 <> id % 8, 90, 9) as speed",
        "0 as xway", "0 as dir", "cast(id % 8 as int) as seg")
    jams = traffic_jams(reports)
    assert [tuple(r)[:7] for r in jams.collect()] == [(0, 0, 0, 0, 300_000, 0, 7)]
    assert congestion_episodes(reports).count() > 40


def test_peak_counts_vehicles_between_their_reports(spark):
    reports = spark.createDataFrame([
        (3500, 1, 9, 0, 0, 1), (3600, 1, 9, 0, 0, 1), (3700, 1, 9, 0, 0, 1),   # over the hour's end
        (3550, 2, 9, 0, 0, 1), (3599, 2, 9, 0, 0, 1),
        (3701, 3, 9, 0, 0, 1), (3701, 3, 9, 0, 0, 1),                          # as the first one leaves
        (-1, 0, 9, 0, 1, 1)], SCHEMA)
    assert_same_rows(peak_traffic(vehicle_trips(reports)).collect(), [
        (0, 0, 0, 2, 3550), (3600, 0, 0, 1, 3600), (-3600, 0, 1, 1, -1)])


def test_section_speed_is_distance_by_time(spark):
    start = 44 * 5280
    reports = spark.createDataFrame([
        (0, 1, 0, 0, start), (100, 1, 0, 0, start + 8_800),                      # exactly 60 mph
        (0, 2, 0, 0, start), (0, 2, 0, 0, start + 5), (100, 2, 0, 0, start + 8_900),
        (100, 2, 0, 0, start + 8_806), (100, 2, 0, 0, start + 8_806),            # the shortest distance
        (221, 2, 0, 0, start + 9_000), (230, 2, 0, 0, start + 9_880),            # a passage of its own
        (0, 3, 0, 1, start), (10, 3, 0, 1, start + 8_800),                       # westbound
        (0, 4, 0, 0, start - 1), (10, 4, 0, 0, start + 8_800),                   # one report in the section
        (0, 5, 0, 0, start), (10, 5, 0, 0, None), (0, 5, 0, 0, start + 8_800)],
        "time long, vid long, xway int, dir int, pos int")
    assert_same_rows(section_speeding(reports, 44, 50, 60).collect(), [
        (2, 0, 0, 100, 8_801, 8_801 / 5280 * 36), (2, 0, 221, 230, 880, 880 / 5280 * 400)])


def test_traffic_table_and_what_it_leaves_out(spark, tmp_path):
    lines = [f"{t},{v},{s},0,1,0,9,50000" for t, v, s in  # 17 of 20 reports don't exceed 50
             [(i, i % 4, 50 - i) for i in range(17)] + [(20, 1, 80), (21, 1, 90), (22, 1, 100)]]
    lines += [lines[0], "-5,1,0,0,1,0,9,50000", "5,1,101,0,1,0,9,50000", "5,1,1,0,5,0,100,50000", "5,1,x,0,1,0,9,5"]
    rows = [("a", i, line) for i, line in enumerate(lines)]
    landed = spark.createDataFrame(rows + rows[:3], "file_name string, line_no long, value string")
    traffic, left_out = f"{tmp_path}/traffic", f"{tmp_path}/left_out"
    for _ in range(2):  # a second run replaces what the first wrote
        write_segment_traffic(landed, traffic, left_out)
    mean = (sum(range(34, 51)) + 270) / 20
    assert_same_rows(spark.read.schema(SEGMENT_TRAFFIC_SCHEMA).parquet(traffic).collect(), [
        (0, 0, 0, 9, 4, 20, mean, 50), (-3600, 0, 0, 9, 1, 1, 0.0, 0)])
    assert_same_rows(spark.read.parquet(left_out).select("line_no", "value", "reason").collect(), [
        (22, "5,1,101,0,1,0,9,50000", "speed_range"), (23, "5,1,1,0,5,0,100,50000", "lane_range"),
        (24, "5,1,x,0,1,0,9,5", "speed (field 3) is not a valid integer")])


def test_no_reports(spark):
    none = spark.createDataFrame([], SCHEMA + ", pos int")
    assert not traffic_jams(none).count() + peak_traffic(vehicle_trips(none)).count()
    assert not section_speeding(none, 44, 50, 60).count()
