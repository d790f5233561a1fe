"""Report outputs: exact text, replacement of the target, empty input, two targets."""

from __future__ import annotations

import glob
import os
import tempfile

from roadwatch.operators.speeding import speeding_vehicles
from roadwatch.plans.reports import write_segment_speed_report
from roadwatch.sources.sinks import write_csv
from roadwatch.sources.tables import POSITION_REPORTS_SCHEMA
from tests.test_hand_fixture import HAND_REPORTS


def read_lines(folder):
    lines = []
    for part in glob.glob(os.path.join(folder, "part-*")):
        with open(part) as f:
            lines += f.read().splitlines()
    return sorted(lines)


def hand(spark, rows=HAND_REPORTS):
    return spark.createDataFrame([r + (i,) for i, r in enumerate(rows)], POSITION_REPORTS_SCHEMA)


def test_csv_text_is_exact_and_replaces_the_target(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="sink-"), "speeding")
    write_csv(speeding_vehicles(hand(spark), 60, 10, 12, 50), target)
    assert read_lines(target) == ["5,0,3,[ 1 - 9 - 10 ]", "60,1,1,[ 5 ]"]
    write_csv(speeding_vehicles(hand(spark), 60, 10, 12, 55), target)
    assert read_lines(target) == ["5,0,2,[ 1 - 10 ]", "60,1,1,[ 5 ]"]


def test_empty_input_writes_an_empty_target(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="sink-"), "speeding")
    empty = spark.createDataFrame([], POSITION_REPORTS_SCHEMA)
    write_csv(speeding_vehicles(empty, 60, 10, 12, 50), target)
    assert os.path.isdir(target) and read_lines(target) == []


def test_segment_report_writes_both_targets(spark):
    folder = tempfile.mkdtemp(prefix="sink-")
    write_segment_speed_report(hand(spark), 11, f"{folder}/averages", f"{folder}/fastest")
    assert read_lines(f"{folder}/averages") == sorted(
        ["1,1,80", "2,0,50", "3,0,90", "5,1,90", "6,1,30", "6,1,42", "9,0,50"])
    assert read_lines(f"{folder}/fastest") == ["3,0,90", "6,1,42"]
