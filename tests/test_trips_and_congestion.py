"""Trips and congestion episodes on hand-written reports and on a hot vehicle."""

from __future__ import annotations

import duckdb

from roadwatch.operators.congestion import congestion_episodes
from roadwatch.operators.trips import VEHICLE_TRIPS_SQL, vehicle_trips
from tests.conftest import assert_same_rows


SCHEMA = "time long, vid long, speed int, xway int, dir int, seg int"


def test_trips_end_after_a_long_silence(spark):
    reports = spark.createDataFrame([
        (0, 7, 50, 1, 0, 10), (0, 7, None, 1, 0, 9), (120, 7, 60, 1, 0, 11),   # exactly the gap
        (241, 7, 30, 1, 0, 13), (241, 7, 30, 1, 0, 12), (241, 7, 30, 1, 0, 12),  # one second more
        (241, 7, 90, 1, 1, 12), (-130, 7, None, 1, 0, 5), (300, None, 9, 1, 0, 1), (300, 7, 9, 1, 0, None)],
        SCHEMA)
    assert_same_rows(vehicle_trips(reports).collect(), [
        (7, 1, 0, -130, -130, 5, 5, 1, None), (7, 1, 0, 0, 120, 9, 11, 3, 55.0),
        (7, 1, 0, 241, 241, 12, 12, 3, 30.0), (7, 1, 1, 241, 241, 12, 12, 1, 90.0)])


def test_a_vehicle_with_a_third_of_all_reports(spark):
    """The shared id 0 reports all the time with pauses; few rows of it leave each task."""
    reports = spark.range(60_000, numPartitions=6).selectExpr(
        "id * 7 % 20000 + if(id * 7 % 20000 > 9000, 500, 0) as time", "if(id % 3 = 0, 0L, id) as vid",
        "cast(id % 90 as int) as speed", "1 as xway", "0 as dir", "cast(id % 100 as int) as seg")
    trips = vehicle_trips(reports)
    con = duckdb.connect()
    position_reports = reports.toPandas()
    con.register("position_reports", position_reports)
    assert_same_rows(trips.collect(), con.execute(VEHICLE_TRIPS_SQL).fetchall())
    assert trips.where("vid = 0").count() == 2


def test_episodes_are_runs_of_slow_windows(spark):
    slow = [(0, 39), (300, 10), (900, 39), (1500, 41), (1500, 38), (1800, 40), (2100, 39)]
    reports = [(t, 1, s, 0, 0, 47) for t, s in slow] + [(0, 1, 20, 0, 0, 48), (-1, 1, 20, 0, 0, 48),
                                                        (600, 1, None, 0, 0, 47)]
    assert_same_rows(congestion_episodes(spark.createDataFrame(reports, SCHEMA)).collect(), [
        (0, 0, 47, 0, 600, 2, 24.5), (0, 0, 47, 900, 1200, 1, 39.0), (0, 0, 47, 1500, 1800, 2, 39.5),
        (0, 0, 47, 2100, 2400, 1, 39.0), (0, 0, 48, -300, 300, 2, 20.0)])


def test_no_reports(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vehicle_trips(none).count() == congestion_episodes(none).count() == 0
