"""Reading raw landed report files gives the lines as the line table holds them.

The file contents are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.functions import spark_partition_id

from roadwatch.operators.exit_lanes import exit_lane_counts
from roadwatch.plans import ingest
from roadwatch.sources import text


def write(folder, name, content):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(content)


def test_lines_numbers_and_endings(spark):
    folder = tempfile.mkdtemp(prefix="report-files-")
    write(folder, "a.csv", "1,2,50,0,4,0,11,5\n2,2,50,0,4,0,11,5\n")
    write(folder, "b.csv", "3,2,50,0,4,0,11,5\r\n\r\n4,2,50,0,4,0,11,5")   # CR LF, no final LF
    write(folder, "c.csv", "5,2,50,0,4,0,11,5\n\n")   # ends with a blank line
    lines = {(os.path.basename(r["file_name"]), r["line_no"], r["value"])
             for r in text.read_report_files(spark, folder).collect()}
    assert lines == {
        ("a.csv", 1, "1,2,50,0,4,0,11,5"), ("a.csv", 2, "2,2,50,0,4,0,11,5"),
        ("b.csv", 1, "3,2,50,0,4,0,11,5\r"), ("b.csv", 2, "\r"), ("b.csv", 3, "4,2,50,0,4,0,11,5"),
        ("c.csv", 1, "5,2,50,0,4,0,11,5"), ("c.csv", 2, ""),
    }


def test_text_jobs_run_on_raw_files(spark):
    folder = tempfile.mkdtemp(prefix="report-files-")
    write(folder, "a.csv", "10,1,50,0,4,0,11,5\n20,2,50,1,4,0,11,5\n")
    write(folder, "bad.csv", "x,1,50,0,4,0,11,5\n30,1,50,0,4,0,11,5\n")
    lines = text.read_report_files(spark, folder)
    parsed = text.distinct_lines(text.parse_lines(lines, text.EXIT_LANE_LINE))
    accepted = text.accepted_lines(parsed, text.file_status(parsed))
    counts = sorted(tuple(r) for r in exit_lane_counts(accepted).collect())
    assert counts == [(10, 0, 4, 1), (20, 1, 4, 1)]


def test_one_large_file_is_read_by_several_tasks(spark, tmp_path):
    """Made-up lines of very different lengths, some of them invalid or ended by a carriage return."""
    lines = [f"{i},{i},50,1,2,0,47,9" + ("x" * (i % 700) if i % 10 == 0 else "\r" if i % 7 == 0 else "")
             if i % 13 else "" for i in range(1, 5000)]
    (tmp_path / "large.csv").write_bytes(("\n".join(lines) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        found = text.read_report_files(spark, str(tmp_path / "large.csv"))
        assert spark.read.text(str(tmp_path / "large.csv")).select(spark_partition_id()).distinct().count() > 5
        assert {r.line_no: r.value for r in found.collect()} == dict(enumerate(lines, 1))
        loaded = ingest.load_large_file(spark, str(tmp_path / "large.csv"), str(tmp_path / "loaded"))
        valid = [i for i, line in enumerate(lines, 1) if line and "x" not in line]
        assert sorted(r.line_no for r in loaded.collect()) == valid
        bad = spark.read.parquet(str(tmp_path / "loaded" / "quarantine"))
        assert bad.count() == len(lines) - len(valid) and bad.where("reason is null").count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
