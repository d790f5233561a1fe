"""Hot groups: one vehicle with a third of all reports, one arrival copied thousands of times.

The reports are generated for the test.
"""

from __future__ import annotations

import random
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadwatch.operators import arrival, quality
from roadwatch.operators.vehicle_speed import VEHICLE_WINDOW_SPEED_SQL, vehicle_window_speed
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def skewed_tables():
    rng = random.Random(7)
    rows = []
    seq = 0
    for i in range(9000):
        vid = 0 if i % 3 == 0 else rng.randrange(1, 400)     # vehicle 0: a third of all rows
        t = min(10799, max(0, i + rng.randrange(-30, 30)))
        if rng.random() < 0.01:
            t = max(0, t - rng.randrange(3600, 7200))          # a late arrival
        seq += 1
        rows.append((t, vid, rng.randrange(0, 101), rng.randrange(0, 10), rng.randrange(0, 5),
                     rng.randrange(0, 2), rng.randrange(0, 100), rng.randrange(0, 528000), seq))
    late_copy = (100, 5, 60, 1, 4, 0, 3, 15840, seq + 1)      # arrives after hour 0 closed
    rows += [late_copy] * 3000                                # ... and is copied 3000 times
    names = ["time", "vid", "speed", "xway", "lane", "dir", "seg", "pos", "recv_seq"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int32(),
             pa.int32(), pa.int64()]
    table = pa.table({n: pa.array([r[i] for r in rows], t)
                      for i, (n, t) in enumerate(zip(names, types))})
    folder = tempfile.mkdtemp(prefix="skewed-")
    pq.write_table(table, f"{folder}/position_reports.parquet")
    return folder


def test_late_reports_with_a_hot_copy_group(spark, skewed_tables, monkeypatch):
    monkeypatch.setattr(arrival, "COPIES_PER_TASK", 250)
    reports = spark.read.parquet(f"{skewed_tables}/position_reports.parquet")
    actual = arrival.late_reports(reports, arrivals_per_range=700).collect()
    expected = duck_on(skewed_tables).execute(arrival.LATE_REPORTS_SQL).fetchall()
    assert len(expected) >= 3000
    assert_same_rows(actual, expected)


def test_vehicle_aggregate_and_dedup_with_a_hot_vehicle(spark, skewed_tables):
    reports = spark.read.parquet(f"{skewed_tables}/position_reports.parquet")
    con = duck_on(skewed_tables)
    assert_same_rows(vehicle_window_speed(reports).collect(),
                     con.execute(VEHICLE_WINDOW_SPEED_SQL).fetchall())
    assert_same_rows(quality.dedup_reports(reports).collect(),
                     con.execute(quality.DEDUP_REPORTS_SQL).fetchall())


def duck_on(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW position_reports AS SELECT * FROM '{folder}/position_reports.parquet'")
    return con
