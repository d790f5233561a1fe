"""Speed checks: every valid check equals its own speeding report, invalid ones are listed.

The checks below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadwatch.operators import speeding
from roadwatch.sources.tables import POSITION_REPORTS_SCHEMA, SPEED_CHECKS_SCHEMA
from tests.conftest import assert_same_rows
from tests.test_hand_fixture import HAND_REPORTS

CHECKS = [
    (1, 60, 10, 12, 50, "segments 10-12"),
    (1, 60, 10, 12, 50, "segments 10-12"),            # repeated row counts once
    (2, 60, -2147483648, 2147483647, 50, "every segment"),
    (3, 0, 1, 2, 50, "no window"),
    (4, 60, 12, 10, 50, "reversed range"),
    (5, 60, 11, 11, None, None),
    (6, 3600, 11, 11, 40, " école  "),
]


@pytest.fixture(scope="module")
def hand(spark):
    return spark.createDataFrame([r + (i,) for i, r in enumerate(HAND_REPORTS)],
                                 POSITION_REPORTS_SCHEMA)


@pytest.fixture(scope="module")
def checks(spark):
    return spark.createDataFrame(CHECKS, SPEED_CHECKS_SCHEMA)


def brute_force(hand):
    rows = []
    for check_id, w, start, end, limit, _ in set(CHECKS):
        if w > 0 and limit is not None:
            rows += [(check_id,) + tuple(r)
                     for r in speeding.speeding_vehicles(hand, w, start, end, limit).collect()]
    return rows


@pytest.mark.parametrize("max_expanded", [1_000_000, 7])
def test_each_check_equals_its_own_report(spark, hand, checks, monkeypatch, max_expanded):
    monkeypatch.setattr(speeding, "MAX_EXPANDED_CHECK_SEGMENTS", max_expanded)
    assert_same_rows(speeding.speeding_vehicles_by_check(hand, checks).collect(), brute_force(hand))


def test_invalid_checks_are_listed_with_reasons(checks):
    invalid = {r["check_id"]: r["reason"] for r in speeding.invalid_speed_checks(checks).collect()}
    assert invalid == {3: "window_seconds is not positive", 5: "speed_limit is null"}


def test_reversed_range_is_valid_but_empty(checks):
    valid = speeding.valid_speed_checks(checks)
    assert valid.filter(F.col("check_id") == 4).count() == 1
