"""The four classic reports on fifteen hand-made reports.

The rows cover the window and range boundaries: a vehicle in both
directions, times 3599 and 3600, a mean of exactly the limit, a mean of
50.5, a vehicle changing expressway, ids 9 and 10 (numeric order), and a
tie for the fastest vehicle.
"""

from __future__ import annotations

import pytest

from roadwatch.operators.exit_lanes import exit_lane_counts
from roadwatch.operators.segment_speed import fastest_vehicle, segment_avg_speed
from roadwatch.operators.speeding import speeding_vehicles
from roadwatch.sources.tables import POSITION_REPORTS_SCHEMA
from tests.conftest import assert_same_rows

# time, vid, speed, xway, lane, dir, seg, pos (arrival order = recv_seq)
HAND_REPORTS = [
    (2, 2, 50, 0, 1, 0, 11, 58080),
    (5, 1, 60, 0, 1, 0, 10, 52800),
    (12, 10, 70, 0, 2, 0, 12, 63360),
    (20, 3, 90, 0, 1, 1, 11, 58100),
    (25, 4, 99, 0, 1, 0, 13, 68640),
    (30, 9, 50, 0, 1, 0, 11, 58200),
    (35, 1, 80, 1, 1, 0, 11, 58300),
    (40, 2, 50, 0, 4, 0, 11, 58400),
    (59, 9, 51, 0, 4, 0, 11, 58500),
    (60, 5, 90, 1, 4, 0, 11, 58600),
    (70, 2, 20, 0, 4, 1, 9, 47520),
    (3599, 6, 30, 1, 4, 0, 11, 58700),
    (3600, 6, 41, 1, 4, 0, 11, 58800),
    (3630, 6, 44, 0, 0, 0, 11, 58900),
    (10800, 7, 0, 0, 4, 0, 50, 264000),
]


@pytest.fixture(scope="module")
def hand(spark):
    rows = [r + (i + 1,) for i, r in enumerate(HAND_REPORTS)]
    return spark.createDataFrame(rows, POSITION_REPORTS_SCHEMA)


def test_exit_lane_counts(hand):
    assert_same_rows(exit_lane_counts(hand).collect(),
                     [(40, 0, 4, 3), (60, 1, 4, 2), (3600, 1, 4, 1), (10800, 0, 4, 1)])


def test_speeding_vehicles(hand):
    assert_same_rows(speeding_vehicles(hand, 60, 10, 12, 50).collect(),
                     [(5, 0, 3, "[ 1 - 9 - 10 ]"), (60, 1, 1, "[ 5 ]")])


def test_segment_avg_speed(hand):
    assert_same_rows(segment_avg_speed(hand, 11).collect(),
                     [(1, 1, 80), (2, 0, 50), (3, 0, 90), (5, 1, 90), (6, 1, 30), (6, 1, 42),
                      (9, 0, 50)])


def test_fastest_vehicle_breaks_ties_by_lowest_id(hand):
    assert_same_rows(fastest_vehicle(hand, 11).collect(), [(3, 0, 90), (6, 1, 42)])


def test_window_length_must_be_positive(hand):
    with pytest.raises(ValueError):
        speeding_vehicles(hand, 0, 10, 12, 50)


def test_reversed_segment_range_gives_no_rows(hand):
    assert speeding_vehicles(hand, 60, 12, 10, 50).count() == 0
