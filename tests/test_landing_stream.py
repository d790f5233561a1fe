"""The landing-folder job on a few small report files (made up for the test)."""

from __future__ import annotations

import os
import tempfile

from roadwatch.streaming.landing import start_exit_lane_counts
from tests.conftest import assert_same_rows


def land(folder: str, name: str, text: str, order: int) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


def test_landing_folder_counts_and_rejections(spark):
    work = tempfile.mkdtemp(prefix="landing-")
    landing = f"{work}/landing"
    land(landing, "a.csv", "10,1,50,0,4,0,11,5\n20,2,50,0,4,1,11,5\n30,3,50,1,2,0,11,5\n", 0)
    land(landing, "b.csv", "40,1,50,0,4,0,11,5\r\n50,1,50,0,4,0,11,5\r\n", 1)
    # A header line rejects the whole file.
    land(landing, "c.csv", "time,vid,speed,xway,lane,dir,seg,pos\n60,1,50,0,4,0,11,5\n", 2)
    land(landing, "d.csv", "3700,1,50,0,4,0,11,5\n\n", 3)      # ends with a blank line
    land(landing, "e.csv", "7300,1,50,0,4,0,11,5\n", 4)        # closes hour 1
    queries = start_exit_lane_counts(spark, landing, f"{work}/out", f"{work}/checkpoint",
                                     max_files_per_trigger=1)
    for query in queries:
        query.awaitTermination()
    counts = spark.read.parquet(f"{work}/out/counts").collect()
    assert_same_rows(counts, [(10, 0, 4, 4)])
    rejected = {(os.path.basename(r["file_path"]), r["line_no"], r["value"])
                for r in spark.read.parquet(f"{work}/out/rejected_files").collect()}
    assert rejected == {("c.csv", 1, "time,vid,speed,xway,lane,dir,seg,pos"), ("d.csv", 2, "")}


def test_counts_keep_their_state_in_few_partitions(spark):
    work = tempfile.mkdtemp(prefix="landing-")
    land(f"{work}/landing", "a.csv", "10,1,50,0,4,0,11,5\n", 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        counts, rejected = start_exit_lane_counts(spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    counts.awaitTermination(), rejected.awaitTermination()
    assert counts.lastProgress["stateOperators"][0]["numShufflePartitions"] <= 8
