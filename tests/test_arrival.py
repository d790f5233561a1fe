"""Arrival order: running maxima over many ranges, and listing copies again."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadwatch.operators import arrival
from roadwatch.sources.tables import POSITION_REPORTS_SCHEMA
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("per_range", [997, 20_000])
def test_late_reports_over_many_arrival_ranges(spark, data_dir, per_range):
    tables = os.path.join(data_dir, "odd")
    reports = spark.read.parquet(f"{tables}/position_reports.parquet")
    actual = arrival.late_reports(reports, arrivals_per_range=per_range).collect()
    assert_same_rows(actual, duck(tables).execute(arrival.LATE_REPORTS_SQL).fetchall())


def test_running_maximum_per_key_and_with_carry(spark):
    rows = [("a", 1, 5), ("a", 2, 3), ("a", 3, 9), ("a", 4, 1), ("b", 1, 2), ("b", 5, 7),
            ("b", 6, 1), ("a", 7, 4)]
    df = spark.createDataFrame(rows, "k string, recv_seq long, time long")
    carried = spark.createDataFrame([("a", 4)], "k string, carried_max long")
    out = arrival.with_max_time_before(df, keys=("k",), carried=carried, arrivals_per_range=2)
    got = {(r["k"], r["recv_seq"]): r["max_time_before"] for r in out.collect()}
    assert got == {("a", 1): 4, ("a", 2): 5, ("a", 3): 5, ("a", 4): 9, ("a", 7): 9,
                   ("b", 1): None, ("b", 5): 2, ("b", 6): 7}


def test_copies_are_listed_again_in_chunks(spark):
    df = spark.createDataFrame([(1, 10), (2, 1), (3, 7)], "recv_seq long, copies long")
    out = arrival.expand_copies(df, copies_per_task=3)
    per_seq = out.groupBy("recv_seq").agg(F.count("*").alias("n")).collect()
    counts = {r["recv_seq"]: r["n"] for r in per_seq}
    assert counts == {1: 10, 2: 1, 3: 7}
    assert out.columns == ["recv_seq"]


def test_exact_copies_share_their_arrival(spark):
    # Two copies of one arrival (same recv_seq) do not see each other.
    rows = [(4000, 1, 50, 0, 4, 0, 11, 5, 1), (10, 1, 50, 0, 4, 0, 11, 5, 2),
            (10, 1, 50, 0, 4, 0, 11, 5, 2), (20, 2, 50, 0, 4, 0, 11, 5, 3)]
    reports = spark.createDataFrame(rows, POSITION_REPORTS_SCHEMA)
    late = arrival.late_reports(reports).collect()
    assert_same_rows(late, [(2, 10, 1, 4000), (2, 10, 1, 4000), (3, 20, 2, 4000)])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60),
                               st.integers(-50, 5000)),
                     min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1])),
       per_range=st.integers(1, 12), carry=st.one_of(st.none(), st.integers(-10, 3000)))
def test_running_maximum_equals_brute_force(spark, rows, per_range, carry):
    df = spark.createDataFrame(rows, "k string, recv_seq long, time long")
    carried = (None if carry is None
               else spark.createDataFrame([("a", carry)], "k string, carried_max long"))
    out = arrival.with_max_time_before(df, keys=("k",), carried=carried,
                                       arrivals_per_range=per_range)
    got = {(r["k"], r["recv_seq"]): r["max_time_before"] for r in out.collect()}
    for k, seq, _ in rows:
        earlier = [t for k2, s2, t in rows if k2 == k and s2 < seq]
        if k == "a" and carry is not None:
            earlier.append(carry)
        assert got[(k, seq)] == (max(earlier) if earlier else None)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30),
                               st.integers(-50, 500)), min_size=1, max_size=40),
       carry=st.one_of(st.none(), st.integers(-10, 300)))
def test_late_rows_equal_brute_force(spark, rows, carry):
    df = spark.createDataFrame(rows, "k string, recv_seq long, time long").withColumn(
        "window_end", (F.floor(F.col("time") / 100) + 1) * 100)
    carried = (None if carry is None
               else spark.createDataFrame([("a", carry)], "k string, carried_max long"))
    per_key = arrival.mark_late(df, keys=("k",), carried=carried)
    overall = arrival.mark_late(df, carried=carry)
    for out, same_key in ((per_key, True), (overall, False)):
        expected = []
        for k, seq, time in rows:
            earlier = [t for k2, s2, t in rows if s2 < seq and (k2 == k or not same_key)]
            if carry is not None and (k == "a" or not same_key):
                earlier.append(carry)
            expected.append((k, seq, time, any(t >= (time // 100 + 1) * 100 for t in earlier)))
        assert_same_rows(out.select("k", "recv_seq", "time", "late").collect(), expected)


def test_no_task_sorts_all_arrivals(spark):
    """Arrival numbers far apart, negative ones too; one task only sees the maxima of ranges."""
    numbers = [-2 ** 62, -2 ** 40, -1, 0, 1, 2 ** 18, 2 ** 36 + 5, 2 ** 62]
    df = spark.createDataFrame([(n, t) for t, n in enumerate(numbers)], "recv_seq long, time long")
    out = arrival.with_max_time_before(df)
    assert_same_rows(out.select("recv_seq", "max_time_before").collect(),
                     [(n, t - 1 if t else None) for t, n in enumerate(numbers)])
