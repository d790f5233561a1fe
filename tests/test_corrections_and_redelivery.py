"""Correcting published counts, and recognising files sent again under other names."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from roadwatch.plans import corrections
from roadwatch.sources.sinks import write_table
from roadwatch.sources.tables import POSITION_REPORTS_SCHEMA, REPORT_LINES_SCHEMA
from roadwatch.streaming import ingest
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("query, sql", [
    (corrections.exit_lane_count_corrections, corrections.EXIT_LANE_COUNT_CORRECTIONS_SQL),
    (ingest.ingest_reports_stream_redelivery, ingest.INGEST_REPORTS_STREAM_REDELIVERY_SQL)])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_query_equals_sql(spark, data_dir, query, sql, tables):
    folder = os.path.join(data_dir, tables)
    assert_same_rows(query(spark, folder).collect(), duck(folder).execute(sql).fetchall())


def test_a_second_correction_changes_nothing(spark):
    """Made-up reports: one hour is short, one was never published, one is right."""
    rows = [(10, 0), (20, 0), (30, 1), (3700, 0), (7300, 2)]
    reports = spark.createDataFrame([(t, 1, 50, x, 4, 0, 1, 1, i) for i, (t, x) in enumerate(rows)],
                                    POSITION_REPORTS_SCHEMA)
    table = f"{tempfile.mkdtemp(prefix='published-')}/counts"
    published = [(20, 0, 1, 0), (30, 1, 1, 0), (3700, 0, 1, 3600)]
    write_table(spark.createDataFrame(published, corrections.PUBLISHED_SCHEMA), table, ("window_start",))
    untouched = os.stat(f"{table}/window_start=3600").st_mtime_ns
    found = corrections.correct_published_counts(spark, reports, table).collect()
    assert_same_rows(found, [(0, 0, 20, 1, 10, 2), (7200, 2, None, 0, 7300, 1)])
    assert corrections.correct_published_counts(spark, reports, table).collect() == []
    assert os.stat(f"{table}/window_start=3600").st_mtime_ns == untouched
    assert_same_rows(spark.read.schema(corrections.PUBLISHED_SCHEMA).parquet(table).collect(),
                     [(10, 0, 2, 0), (30, 1, 1, 0), (3700, 0, 1, 3600), (7300, 2, 1, 7200)])


def test_resent_files_over_several_batches(spark):
    """Made-up files: copies in the same and in later batches, and files that differ a little."""
    a, b = "1,2,3,4,1,0,5,6", "2,2,3,4,1,0,5,6"
    batches = [{"f1": [a, b], "f0": [a, b], "swapped": [b, a]}, {"late": [a, b], "shorter": [a]},
               {"longer": [a, b, "x"], "f0": [a, b], "spaced": [a, b + " "]}]
    landed = {"f1": 1, "f0": 2}
    job = ingest.ResentFileIngestStream(f"{tempfile.mkdtemp(prefix='resent-')}/reports")
    for number in (0, 1, 1, 2):  # the second batch is run again, as after a failure
        rows = [(name, n, value, datetime.datetime(2024, 1, 1 + number, landed.get(name, 3)))
                for name, lines in batches[number].items() for n, value in enumerate(lines, 1)]
        frame = spark.createDataFrame(rows, "file_name string, line_no long, value string, landed_at timestamp")
        job.process_batch(frame.select(*REPORT_LINES_SCHEMA.fieldNames()), number)
    loaded = {(r["file_name"], r["line_no"]) for r in job.typed_rows(spark).collect()}
    assert loaded == {(f, n) for f in ("f1", "swapped", "longer", "spaced") for n in (1, 2)} | {("shorter", 1)}
    assert job.typed_rows(spark).count() == len(loaded)
    assert {tuple(r) for r in job.skipped_files(spark).collect()} == {("f0", "f1"), ("late", "f1")}
