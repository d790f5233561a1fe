"""Continuous jobs: results independent of micro-batching, stops and restarts.

Reports land as Parquet files in arrival order, one file per micro-batch.  Single
reports built here are made up for the test; the others are the odd tables cut into files.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadwatch.sources.tables import POSITION_REPORTS_SCHEMA
from roadwatch.streaming import jobs as streams
from tests.conftest import assert_same_rows, duck

ARROW_SCHEMA = pa.schema([("time", pa.int64()), ("vid", pa.int64()), ("speed", pa.int32()),
                          ("xway", pa.int32()), ("lane", pa.int32()), ("dir", pa.int32()),
                          ("seg", pa.int32()), ("pos", pa.int32()), ("recv_seq", pa.int64())])


def land(folder: str, batches: list[pa.Table], first_index: int = 0) -> None:
    """Write each table as one file, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, table in enumerate(batches, start=first_index):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def source(spark, folder):
    return (spark.readStream.schema(POSITION_REPORTS_SCHEMA)
            .option("maxFilesPerTrigger", 1).parquet(folder))


def split_by_arrival(table: pa.Table, n: int) -> list[pa.Table]:
    ordered = table.sort_by("recv_seq")
    size = -(-ordered.num_rows // n)
    return [ordered.slice(i * size, size) for i in range(n)]


def test_late_reports_are_dropped_per_arrival(spark):
    work = tempfile.mkdtemp(prefix="stream-late-")
    times = [10, 3700, 20, 30, 3650, 99999]
    batches = [pa.table({"time": [t], "vid": [1], "speed": [50], "xway": [0], "lane": [4],
                         "dir": [0], "seg": [11], "pos": [0], "recv_seq": [i]},
                        schema=ARROW_SCHEMA) for i, t in enumerate(times)]
    land(f"{work}/landing", batches)
    job = streams.exit_lane_counts_job()
    state = f"{work}/state"
    job.run_to_end(source(spark, f"{work}/landing"), state, f"{work}/checkpoint")
    out = job.output(spark, state, "counts", streams.EXIT_LANE_COUNTS_SCHEMA).collect()
    # 20 and 30 arrive after 3700 closed their hour; 3650's hour is still open.
    assert_same_rows(out, [(10, 0, 4, 1), (3650, 0, 4, 2), (99999, 0, 4, 1)])
    assert job.late_count(spark, state) == 2


def test_windows_are_emitted_only_when_closed(spark):
    work = tempfile.mkdtemp(prefix="stream-open-")
    batches = [pa.table({"time": [t], "vid": [1], "speed": [50], "xway": [0], "lane": [4],
                         "dir": [0], "seg": [11], "pos": [0], "recv_seq": [i]},
                        schema=ARROW_SCHEMA) for i, t in enumerate([10, 3700])]
    land(f"{work}/landing", batches)
    job = streams.exit_lane_counts_job()
    state = f"{work}/state"
    query = job.start(source(spark, f"{work}/landing"), state, f"{work}/checkpoint")
    query.awaitTermination()
    # Hour 1 has not closed: only hour 0 is out.
    assert_same_rows(job.output(spark, state, "counts", streams.EXIT_LANE_COUNTS_SCHEMA).collect(),
                     [(10, 0, 4, 1)])
    job.flush(spark, state)
    assert_same_rows(job.output(spark, state, "counts", streams.EXIT_LANE_COUNTS_SCHEMA).collect(),
                     [(10, 0, 4, 1), (3700, 0, 4, 1)])


def test_arrivals_after_a_flush_are_late(spark):
    work = tempfile.mkdtemp(prefix="stream-flushed-")
    row = lambda t, i: pa.table({"time": [t], "vid": [1], "speed": [50], "xway": [0], "lane": [4],
                                 "dir": [0], "seg": [11], "pos": [0], "recv_seq": [i]},
                                schema=ARROW_SCHEMA)
    land(f"{work}/landing", [row(10, 0)])
    job = streams.exit_lane_counts_job()
    state = f"{work}/state"
    job.run_to_end(source(spark, f"{work}/landing"), state, f"{work}/checkpoint")
    land(f"{work}/landing", [row(20, 1), row(99999, 2)], first_index=1)
    job.run_to_end(source(spark, f"{work}/landing"), state, f"{work}/checkpoint")
    assert_same_rows(job.output(spark, state, "counts", streams.EXIT_LANE_COUNTS_SCHEMA).collect(),
                     [(10, 0, 4, 1)])
    assert job.late_count(spark, state) == 2


STREAM_CASES = {
    "exit_lane_counts": (lambda spark, tables: streams.exit_lane_counts_job(), "counts",
                         streams.EXIT_LANE_COUNTS_SCHEMA, streams.EXIT_LANE_COUNTS_STREAM_SQL),
    "vehicle_window_speed": (lambda spark, tables: streams.vehicle_window_speed_job(), "vehicles",
                             streams.VEHICLE_WINDOW_SPEED_SCHEMA,
                             streams.VEHICLE_WINDOW_SPEED_STREAM_SQL),
    "speeding_vehicles": (lambda spark, tables: streams.speeding_vehicles_job(1800, 44, 50, 60),
                          "speeding", streams.SPEEDING_SCHEMA,
                          streams.SPEEDING_VEHICLES_STREAM_SQL),
    "exit_lane_counts_by_minute": (
        lambda spark, tables: streams.exit_lane_counts_job(60), "counts",
        streams.EXIT_LANE_COUNTS_SCHEMA,
        streams.EXIT_LANE_COUNTS_STREAM_SQL.replace("3600", "60")),
    "speeding_vehicles_by_check": (
        lambda spark, tables: streams.speeding_vehicles_by_check_job(
            spark.read.parquet(f"{tables}/speed_checks.parquet")),
        "speeding", streams.SPEEDING_BY_CHECK_SCHEMA,
        streams.SPEEDING_VEHICLES_BY_CHECK_STREAM_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_batching_and_restart_do_not_change_results(spark, data_dir, name):
    tables = os.path.join(data_dir, "odd")
    make_job, output, schema, sql = STREAM_CASES[name]
    chunks = split_by_arrival(pq.read_table(f"{tables}/position_reports.parquet"), 6)
    work = tempfile.mkdtemp(prefix=f"stream-{name}-")
    landing, state, checkpoint = f"{work}/landing", f"{work}/state", f"{work}/checkpoint"
    # First run sees half of the files, then stops.
    land(landing, chunks[:3])
    job = make_job(spark, tables)
    job.start(source(spark, landing), state, checkpoint).awaitTermination()
    # The rest lands; a new run resumes from the same checkpoint and state.
    land(landing, chunks[3:], first_index=3)
    job = make_job(spark, tables)
    job.run_to_end(source(spark, landing), state, checkpoint)
    actual = job.output(spark, state, output, schema).collect()
    assert_same_rows(actual, duck(tables).execute(sql).fetchall())


def test_segment_report_stream_matches_reference(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    chunks = split_by_arrival(pq.read_table(f"{tables}/position_reports.parquet"), 4)
    work = tempfile.mkdtemp(prefix="stream-segment-")
    land(f"{work}/landing", chunks)
    job = streams.segment_speed_report_job(47)
    state = f"{work}/state"
    job.run_to_end(source(spark, f"{work}/landing"), state, f"{work}/checkpoint")
    averages = job.output(spark, state, "averages", streams.SPEED_ROW_SCHEMA).collect()
    fastest = job.output(spark, state, "fastest", streams.SPEED_ROW_SCHEMA).collect()
    actual = ([("average",) + tuple(r) for r in averages]
              + [("fastest",) + tuple(r) for r in fastest])
    expected = duck(tables).execute(streams.SEGMENT_SPEED_REPORT_STREAM_SQL).fetchall()
    assert_same_rows(actual, expected)


def test_stream_of_time_ordered_arrivals_equals_batch(spark, data_dir):
    from roadwatch.operators.exit_lanes import exit_lane_counts
    from roadwatch.operators.speeding import speeding_vehicles
    tables = os.path.join(data_dir, "odd")
    table = pq.read_table(f"{tables}/position_reports.parquet").sort_by([("time", "ascending"),
                                                                         ("recv_seq", "ascending")])
    # Arrival order made equal to time order: no report can be late.
    ordered = table.set_column(table.schema.get_field_index("recv_seq"), "recv_seq",
                               pa.array(range(table.num_rows), pa.int64()))
    work = tempfile.mkdtemp(prefix="stream-ordered-")
    land(f"{work}/landing", split_by_arrival(ordered, 5))
    batch = spark.read.schema(POSITION_REPORTS_SCHEMA).parquet(f"{work}/landing")
    for make_job, output, schema, batch_of in [
            (streams.exit_lane_counts_job, "counts", streams.EXIT_LANE_COUNTS_SCHEMA,
             exit_lane_counts),
            (lambda: streams.speeding_vehicles_job(1800, 44, 50, 60), "speeding",
             streams.SPEEDING_SCHEMA, lambda d: speeding_vehicles(d, 1800, 44, 50, 60))]:
        job = make_job()
        state = tempfile.mkdtemp(prefix="state-", dir=work)
        job.run_to_end(source(spark, f"{work}/landing"), state, f"{state}/checkpoint")
        assert job.late_count(spark, state) == 0
        assert_same_rows(job.output(spark, state, output, schema).collect(),
                         batch_of(batch).collect())
