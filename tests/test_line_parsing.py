"""Strict parsing of landed report lines, one odd line at a time.

All lines here are made up for the test.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from roadwatch.plans.ingest import quarantine_split, report_file_status
from roadwatch.sources import text
from roadwatch.sources.tables import REPORT_LINES_SCHEMA

LANDED = datetime.datetime(2024, 1, 1)


def lines_df(spark, values, file_name="landing/xway=0/reports-test.csv"):
    rows = [(file_name, i + 1, v, LANDED) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, REPORT_LINES_SCHEMA)


FULL_LINE_CASES = [
    ("1,2,50,0,4,0,11,5", True),
    ("1,2,50,0,4,0,11,5,9", True),            # a ninth field is ignored
    ("1,2,50,0,4,0,11,5\r", True),            # CR LF file
    (" 1 ,2,\t50,0,4,0,11,5", True),          # padding by spaces and tabs
    ("+1,002,50,0,4,0,11,5", True),           # sign and leading zeros
    ("-5,2,50,0,4,0,11,5", True),             # no range checks
    ("1,2,50,0,4,0,11", False),               # seven fields
    ("", False),                              # blank line
    ("time,vid,speed,xway,lane,dir,seg,pos", False),  # header
    ("1,2,55.5,0,4,0,11,5", False),           # decimal speed
    ("1,2,NaN,0,4,0,11,5", False),
    ("1,2,,0,4,0,11,5", False),               # empty field
    ("2147483648,2,50,0,4,0,11,5", False),    # time above 32 bits
    ("1,9223372036854775807,50,0,4,0,11,5", True),   # vid uses 64 bits
    ("1,9223372036854775808,50,0,4,0,11,5", False),
    ("１,2,50,0,4,0,11,5", False),        # full-width digit
    (" 1,2,50,0,4,0,11,5", False),       # leading no-break space
    ("1,2,x,0,4,0,11,5", False),
]


@pytest.mark.parametrize("line,valid", FULL_LINE_CASES)
def test_full_report_line(spark, line, valid):
    parsed = text.parse_lines(lines_df(spark, [line]), text.REPORT_LINE).first()
    assert (parsed["problem"] is None) == valid, parsed["problem"]
    if not valid:
        assert parsed["bad_value"] == line


EXIT_LINE_CASES = [
    ("1,1,50,0,4", True),                # five fields are enough
    ("1,1,x,0,4,0,11,5", True),          # speed is not read
    ("1,1,50,0", False),                 # too short
    ("x,1,50,0,1,0,11,5", False),        # bad time, even off the exit lane
    (",1,50,0,4,0,11,5", False),
    ("1,1,50,0, 4,0,11,5", True),        # padded lane counts as lane 4
]


@pytest.mark.parametrize("line,readable", EXIT_LINE_CASES)
def test_exit_lane_line(spark, line, readable):
    parsed = text.parse_lines(lines_df(spark, [line]), text.EXIT_LANE_LINE).first()
    assert (parsed["problem"] is None) == readable


@pytest.mark.parametrize("speed,value", [("55.5", 55.5), ("NaN", None), ("1e2", 100.0),
                                         (".5", 0.5), ("-3.", -3.0)])
def test_speeding_line_reads_decimal_speeds(spark, speed, value):
    parsed = text.parse_lines(lines_df(spark, [f"1,2,{speed},0,4,0,11,5"]),
                              text.SPEEDING_LINE).first()
    assert parsed["problem"] is None
    if value is None:
        assert parsed["speed"] != parsed["speed"]  # NaN
    else:
        assert parsed["speed"] == value


def test_file_status_and_quarantine_cover_every_line_once(spark):
    good = lines_df(spark, ["1,2,50,0,4,0,11,5", "2,2,50,0,4,0,11,5"], "a.csv")
    bad = lines_df(spark, ["1,2,50,0,4,0,11,5", "x", "3,2,50,0,4,0,11,5", ""], "b.csv")
    lines = good.unionByName(bad).unionByName(good)     # a.csv delivered twice
    status = {r["file_name"]: r for r in report_file_status(lines).collect()}
    a = status["a.csv"]
    assert (a["n_lines"], a["n_bad"], a["accepted"]) == (2, 0, True)
    assert status["a.csv"]["first_bad_line"] is None
    assert (status["b.csv"]["n_lines"], status["b.csv"]["n_bad"]) == (4, 2)
    assert status["b.csv"]["first_bad_line"] == 2 and not status["b.csv"]["accepted"]
    valid, invalid = quarantine_split(lines)
    assert valid.count() == 4 and invalid.count() == 2
    keys = valid.select("file_name", "line_no").union(invalid.select("file_name", "line_no"))
    assert keys.distinct().count() == keys.count() == 6
    assert invalid.filter(F.col("reason").isNull()).count() == 0


def test_loaded_files_are_not_loaded_again(spark):
    import tempfile

    from roadwatch.plans.ingest import load_report_files, loaded_rows
    good = lines_df(spark, ["1,2,50,0,4,0,11,5", "2,2,50,0,4,0,11,5"], "a.csv")
    bad = lines_df(spark, ["1,2,50,0,4,0,11,5", "x"], "b.csv")
    table = tempfile.mkdtemp(prefix="report-table-") + "/reports"
    load_report_files(spark, good.unionByName(bad), table)
    status = load_report_files(spark, good.unionByName(good), table)   # a.csv again
    assert status.filter(F.col("accepted")).count() == 1
    # What a load that stopped before listing its files has left does not count.
    (loaded_rows(spark, table).withColumn("load_id", F.lit("stopped"))
     .write.mode("append").partitionBy("load_id").parquet(f"{table}/rows"))
    rows = loaded_rows(spark, table)
    assert rows.count() == 2 and rows.select("file_name").distinct().count() == 1


def test_decimal_speeds_compare_exactly(spark):
    from roadwatch.operators.speeding import speeding_vehicles
    # Made-up lines: vehicle 1 averages exactly 60 (not above), vehicle 2 just above.
    values = ["1,1,60.1,0,1,0,45,5", "2,1,59.9,0,1,0,45,5",
              "1,2,60.000001,0,1,0,45,5", "2,2,60,0,1,0,45,5",
              "3,3,NaN,0,1,0,45,5", "4,3,90,0,1,0,45,5"]
    parsed = text.distinct_lines(text.parse_lines(lines_df(spark, values), text.SPEEDING_LINE))
    accepted = text.accepted_lines(parsed, text.file_status(parsed))
    rows = speeding_vehicles(accepted, 1800, 44, 50, 60).collect()
    assert [(r["n_vehicles"], r["vids"]) for r in rows] == [(1, "[ 2 ]")]
