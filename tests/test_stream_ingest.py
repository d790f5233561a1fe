"""Continuous ingest: every distinct line once, whatever the batching and restarts."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from roadwatch.plans.ingest import INGEST_REPORTS_QUARANTINE_SQL
from roadwatch.sources.tables import REPORT_LINES_SCHEMA
from roadwatch.streaming.ingest import ReportIngestStream
from tests.conftest import assert_same_rows, duck


def test_ingest_stream_loads_each_line_once(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    lines = pq.read_table(f"{tables}/report_lines.parquet")
    firsts = lines.group_by("file_name").aggregate([("landed_at", "min")])
    order = sorted(zip(firsts["landed_at_min"].to_pylist(), firsts["file_name"].to_pylist()))
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    files = [name for _, name in order]
    # The first file is delivered once more at the end, as a separate landing.
    deliveries = files + files[:1]

    def land(start, stop):
        for i in range(start, stop):
            path = f"{landing}/file-{i:05d}.parquet"
            pq.write_table(lines.filter(pc.equal(lines["file_name"], deliveries[i])), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    def source():
        return (spark.readStream.schema(REPORT_LINES_SCHEMA).option("maxFilesPerTrigger", 7)
                .parquet(landing))

    job = ReportIngestStream(f"{work}/reports")
    half = len(deliveries) // 2
    land(0, half)
    job.start(source(), f"{work}/checkpoint").awaitTermination()
    land(half, len(deliveries))
    job = ReportIngestStream(f"{work}/reports")
    job.start(source(), f"{work}/checkpoint").awaitTermination()

    assert_same_rows(job.typed_rows(spark).collect(),
                     duck(tables).execute(INGEST_REPORTS_QUARANTINE_SQL).fetchall())
    keys = (job.typed_rows(spark).select("file_name", "line_no")
            .union(job.quarantined(spark).select("file_name", "line_no")))
    distinct_lines = duck(tables).execute(
        "SELECT count(*) FROM (SELECT DISTINCT file_name, line_no FROM report_lines)").fetchone()[0]
    assert keys.count() == keys.distinct().count() == distinct_lines


def test_lines_of_one_file_over_several_batches(spark):
    """Two made-up report files, each cut over three landings, one landing sent twice."""
    clean = "1,2,3,4,1,0,5,6"
    work = tempfile.mkdtemp(prefix="stream-ingest-parts-")
    os.makedirs(f"{work}/landing")
    cuts = [(1, 2), (3, 4), (5, 6)]

    def land(number, lines):
        rows = [{"file_name": name, "line_no": n, "value": "x" if n == 4 else clean,
                 "landed_at": datetime.datetime(2024, 1, 1)} for name in ("a", "b") for n in lines]
        path = f"{work}/landing/part-{number}.parquet"
        schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()),
                            ("value", pa.string()), ("landed_at", pa.timestamp("us"))])
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
        os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))

    def run():
        source = (spark.readStream.schema(REPORT_LINES_SCHEMA).option("maxFilesPerTrigger", 1)
                  .parquet(f"{work}/landing"))
        job = ReportIngestStream(f"{work}/reports")
        job.start(source, f"{work}/checkpoint").awaitTermination()
        return job

    land(0, cuts[0])
    assert run().quarantined(spark).collect() == []
    for number, lines in enumerate([cuts[1], cuts[0], cuts[2]], 1):
        land(number, lines)
    job = run()
    found = lambda df: sorted((r["file_name"], r["line_no"]) for r in df.collect())
    assert found(job.typed_rows(spark)) == [(f, n) for f in "ab" for n in (1, 2, 3, 5, 6)]
    assert found(job.quarantined(spark)) == [("a", 4), ("b", 4)]
