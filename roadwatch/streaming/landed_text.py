"""Continuous reports straight from landed text files.

Reports have no arrival number of their own here: they arrive in the order in
which their files landed, and within a file in the order of its lines.  Each
micro-batch is read file by file, as the batch jobs over text do:

* a file that an earlier batch has seen is a redelivery and adds nothing;
* a file with a line the job cannot read is rejected whole, listed with its
  first such line, and closes no window;
* the others go on to the windows of :mod:`roadwatch.streaming.closing_windows`.

All lines of a report file must come in one micro-batch, and files in the
order in which they landed; a source that writes one Parquet file per landing
does both.  Then results don't depend on batching, stops and restarts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.plans import reports as std
from roadwatch.plans.ingest import FIELDS_SQL, READABLE_SEGMENTS_SQL, READABLE_SPEEDS_SQL
from roadwatch.session import work_area
from roadwatch.sources import text
from roadwatch.sources.sinks import path_exists, read_partitions, replace_partitions
from roadwatch.sources.tables import REPORT_LINES_SCHEMA, stream_table
from roadwatch.streaming import jobs
from roadwatch.streaming.closing_windows import WindowedStreamJob

ARRIVAL_ORDER = ("landed_at", "file_name", "line_no")
#: Names of files seen are listed in so many parts, by their hash.
FILE_BUCKETS = 256
SEEN_FILES_SCHEMA = "file_name string, bucket int, batch_id long"
REJECTED_FILES_SCHEMA = "file_name string, line_no long, n_lines long, n_bad long, value string, problem string"


def _new_lines(lines: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Lines of files that no earlier batch has seen; lists those files under ``path``."""
    spark = lines.sparkSession
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(FILE_BUCKETS)).cast("int")
    files = lines.select("file_name", bucket.alias("bucket")).distinct()
    touched = {row[0] for row in files.select("bucket").distinct().collect()}
    seen = read_partitions(spark, path, SEEN_FILES_SCHEMA, "bucket", touched)
    if seen is not None:
        seen = seen.filter(F.col("batch_id") < batch_id).select("file_name")
        files = files.join(seen, "file_name", "left_anti")
        lines = lines.join(seen, "file_name", "left_anti")
    replace_partitions(files.withColumn("batch_id", F.lit(batch_id)).checkpoint(eager=True), path,
                       ("bucket", "batch_id"))
    return lines


def accepted_reports(rule: text.LineRule) -> Callable[[DataFrame, int, str], DataFrame]:
    """A reader of micro-batches of landed lines: the reports of newly accepted files."""
    def read(lines: DataFrame, batch_id: int, state_dir: str) -> DataFrame:
        lines = _new_lines(lines, batch_id, os.path.join(state_dir, "files"))
        landed = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
        parsed = text.distinct_lines(text.parse_lines(lines, rule)).checkpoint(eager=True)
        status = text.file_status(parsed)
        replace_partitions(text.rejected_files(parsed, status).withColumn("batch_id", F.lit(batch_id)),
                           os.path.join(state_dir, "rejected_files"), ("batch_id",))
        return text.accepted_lines(parsed, status).join(landed, "file_name")
    return read


def rejected_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every file rejected so far with its first unreadable line."""
    path = os.path.join(state_dir, "rejected_files")
    if not path_exists(spark, path):
        return spark.createDataFrame([], REJECTED_FILES_SCHEMA)
    return spark.read.schema(REJECTED_FILES_SCHEMA).parquet(path)


def speeding_vehicles_text_job(window_seconds: int, start_segment: int, end_segment: int,
                               speed_limit: int) -> WindowedStreamJob:
    """Speeding vehicles from landed text, where a speed may be a decimal number."""
    return jobs.speeding_vehicles_job(window_seconds, start_segment, end_segment, speed_limit,
                                      order=ARRIVAL_ORDER, read=accepted_reports(text.SPEEDING_LINE))


def segment_speed_report_text_job(segment: int) -> WindowedStreamJob:
    """Hourly averages and fastest vehicles of one segment from landed text."""
    return jobs.segment_speed_report_job(segment, order=ARRIVAL_ORDER,
                                         read=accepted_reports(text.SEGMENT_LINE))


def _replay(spark: SparkSession, tables_dir: str, job: WindowedStreamJob, name: str) -> str:
    area = work_area(spark, name)
    state = os.path.join(area, "state")
    source = stream_table(spark, tables_dir, "report_lines", REPORT_LINES_SCHEMA)
    job.run_to_end(source, state, os.path.join(area, "checkpoint"))
    return state


def speeding_vehicles_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay landed text through the speeding job; returns what it emitted."""
    job = speeding_vehicles_text_job(std.SPEEDING_WINDOW, std.SPEEDING_START_SEGMENT,
                                     std.SPEEDING_END_SEGMENT, std.SPEEDING_LIMIT)
    state = _replay(spark, tables_dir, job, "speeding_vehicles_lines_stream")
    return job.output(spark, state, "speeding", jobs.SPEEDING_SCHEMA)


def segment_speed_report_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay landed text through the segment job; returns both outputs."""
    job = segment_speed_report_text_job(std.SEGMENT)
    state = _replay(spark, tables_dir, job, "segment_speed_report_lines_stream")
    return jobs.segment_report_output(spark, job, state)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Accepted lines as reports, numbered in the order of their arrival.
_ARRIVALS_SQL = """
landed AS (SELECT file_name, min(landed_at) AS landed_at FROM report_lines GROUP BY file_name),
reports AS (
  SELECT *, row_number() OVER (ORDER BY landed_at, file_name, line_no) AS recv_seq
  FROM checked JOIN good USING (file_name) JOIN landed USING (file_name))"""

SPEEDING_VEHICLES_LINES_STREAM_SQL = f"""
WITH {FIELDS_SQL}, {READABLE_SPEEDS_SQL}, {_ARRIVALS_SQL}, {jobs.kept_rows_sql(
    "SELECT * FROM reports WHERE dir = 0 AND seg BETWEEN 44 AND 50", "1800")},
per_vehicle AS (
  SELECT floor(time / 1800) AS w, vid, first(xway ORDER BY time, xway) AS xway,
         min(time) AS first_time, sum(dspeed) / count(*) AS avg_speed
  FROM kept GROUP BY 1, vid)
SELECT CAST(min(first_time) AS BIGINT) AS first_time, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY vid) || ' ]' AS vids
FROM per_vehicle WHERE avg_speed > 60 AND NOT isnan(avg_speed)
GROUP BY w, xway
"""

SEGMENT_SPEED_REPORT_LINES_STREAM_SQL = f"""
WITH {FIELDS_SQL}, {READABLE_SEGMENTS_SQL}, {_ARRIVALS_SQL}, {jobs.kept_rows_sql(
    "SELECT * FROM reports WHERE seg = 47", "3600")},
hours AS (
  SELECT floor(time / 3600) AS h, vid, first(xway ORDER BY time, xway) AS xway,
         CAST(sum(speed) AS BIGINT) // count(*) AS avg_speed
  FROM kept GROUP BY 1, vid)
SELECT 'average' AS output, vid, xway, avg_speed FROM hours
UNION ALL
SELECT 'fastest', vid, xway, avg_speed FROM hours
QUALIFY row_number() OVER (PARTITION BY h ORDER BY avg_speed DESC, vid) = 1
"""
