"""Continuous jobs from landed text: file order, rejected and redelivered files, restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from roadwatch.sources.tables import POSITION_REPORTS_SCHEMA, REPORT_LINES_SCHEMA
from roadwatch.streaming import jobs, landed_text
from tests.conftest import assert_same_rows, duck

JOBS = {
    "speeding": (landed_text.speeding_vehicles_text_job(1800, 44, 50, 60),
                 lambda spark, job, state: job.output(spark, state, "speeding", jobs.SPEEDING_SCHEMA),
                 landed_text.SPEEDING_VEHICLES_LINES_STREAM_SQL,
                 landed_text.speeding_vehicles_lines_stream),
    "segment": (landed_text.segment_speed_report_text_job(47), jobs.segment_report_output,
                landed_text.SEGMENT_SPEED_REPORT_LINES_STREAM_SQL,
                landed_text.segment_speed_report_lines_stream),
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_whole_table_equals_sql(spark, data_dir, name, tables):
    folder = os.path.join(data_dir, tables)
    _, _, sql, query = JOBS[name]
    assert_same_rows(query(spark, folder).collect(), duck(folder).execute(sql).fetchall())


@pytest.mark.parametrize("name", JOBS)
def test_batches_restart_and_redelivery_change_nothing(spark, data_dir, name):
    tables = os.path.join(data_dir, "sf0.001")
    job, output, sql, _ = JOBS[name]
    lines = pq.read_table(f"{tables}/report_lines.parquet")
    firsts = lines.group_by("file_name").aggregate([("landed_at", "min")])
    files = [n for _, n in sorted(zip(firsts["landed_at_min"].to_pylist(), firsts["file_name"].to_pylist()))]
    work = tempfile.mkdtemp(prefix="landed-text-")
    os.makedirs(f"{work}/landing")
    size = -(-len(files) // 5)
    # Five landings of several report files each; the second one is delivered again at the end.
    landings = [files[i:i + size] for i in range(0, len(files), size)]
    landings.append(landings[1])

    def land(start, stop):
        for i in range(start, stop):
            path = f"{work}/landing/part-{i}.parquet"
            pq.write_table(lines.filter(pc.is_in(lines["file_name"], pa.array(landings[i]))), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    def source():
        return (spark.readStream.schema(REPORT_LINES_SCHEMA).option("maxFilesPerTrigger", 1)
                .parquet(f"{work}/landing"))

    state = f"{work}/state"
    land(0, 3)
    job.start(source(), state, f"{work}/checkpoint").awaitTermination()
    land(3, len(landings))
    job.run_to_end(source(), state, f"{work}/checkpoint")
    con = duck(tables)
    assert_same_rows(output(spark, job, state).collect(), con.execute(sql).fetchall())
    readable = landed_text.READABLE_SPEEDS_SQL if name == "speeding" else landed_text.READABLE_SEGMENTS_SQL
    rejected = con.execute(f"WITH {landed_text.FIELDS_SQL}, {readable} SELECT file_name, min(line_no)"
                           " FROM checked WHERE bad GROUP BY file_name").fetchall()
    found = landed_text.rejected_files(spark, state).select("file_name", "line_no").collect()
    assert_same_rows(found, rejected)


def test_reads_do_not_grow_with_the_number_of_batches(spark, monkeypatch):
    """Made-up exit reports, one hour per four batches."""
    work = tempfile.mkdtemp(prefix="flat-reads-")
    job = jobs.exit_lane_counts_job()
    reads = []
    parquet = DataFrameReader.parquet

    def counted(reader, *paths, **options):
        frame = parquet(reader, *paths, **options)
        reads[-1] += len(frame.inputFiles())
        return frame

    monkeypatch.setattr(DataFrameReader, "parquet", counted)
    for batch in range(24):
        reads.append(0)
        report = (900 * batch, 1, 50, 0, 4, 0, 45, 0, batch)
        job.process_batch(spark.createDataFrame([report], POSITION_REPORTS_SCHEMA), batch, work)
    assert max(reads[16:]) == max(reads[8:16]) <= 10
    job.flush(spark, work)
    monkeypatch.undo()
    counts = job.output(spark, work, "counts", jobs.EXIT_LANE_COUNTS_SCHEMA).collect()
    assert_same_rows(counts, [(3600 * h, 0, 4, 4) for h in range(6)])
