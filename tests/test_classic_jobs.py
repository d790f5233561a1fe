"""The classic jobs from landed text files to CSV outputs (made-up files)."""

from __future__ import annotations

import os
import tempfile

from roadwatch.plans import classic
from tests.test_hand_fixture import HAND_REPORTS
from tests.test_sinks import read_lines


def landed(folder: str) -> str:
    """The hand reports split over two files, plus a file with a header line."""
    rows = [",".join(str(v) for v in r) for r in HAND_REPORTS]
    with open(f"{folder}/landing/a.csv", "w") as f:
        f.write("\n".join(rows[:8]) + "\n")
    with open(f"{folder}/landing/b.csv", "w", newline="") as f:
        f.write("\r\n".join(rows[8:]) + "\r\n")
    with open(f"{folder}/landing/c.csv", "w") as f:
        f.write("time,vid,speed,xway,lane,dir,seg,pos\n1,1,99,0,4,0,11,5\n")
    return f"{folder}/landing"


def workdir() -> str:
    folder = tempfile.mkdtemp(prefix="classic-")
    os.makedirs(f"{folder}/landing")
    return folder


def test_exit_lane_job(spark):
    folder = workdir()
    classic.run_exit_lane_job(spark, landed(folder), f"{folder}/out")
    assert read_lines(f"{folder}/out") == sorted(["40,0,4,3", "60,1,4,2", "3600,1,4,1",
                                                  "10800,0,4,1"])
    rejected = spark.read.parquet(f"{folder}/out_rejected_files").collect()
    assert [(r["file_name"].rsplit("/", 1)[-1], r["line_no"]) for r in rejected] == [("c.csv", 1)]


def test_speeding_job(spark):
    folder = workdir()
    classic.run_speeding_job(spark, landed(folder), f"{folder}/out", 60, 10, 12, 50)
    assert read_lines(f"{folder}/out") == ["5,0,3,[ 1 - 9 - 10 ]", "60,1,1,[ 5 ]"]


def test_segment_job(spark):
    folder = workdir()
    classic.run_segment_job(spark, landed(folder), 11, f"{folder}/avg", f"{folder}/fast")
    assert read_lines(f"{folder}/fast") == ["3,0,90", "6,1,42"]
    assert len(read_lines(f"{folder}/avg")) == 7
