"""Jobs over landed report text: strict ingest, quarantine and end-to-end reports.

* ``ingest_report_files``: validate every landed file as a whole and load
  only whole valid files into the typed report table.
* ``ingest_reports_quarantine``: load every valid line, whatever its file's
  other lines, and quarantine the others with a reason.
* ``*_lines`` reports: the classic jobs run straight from text.  Each reads
  only the fields it needs; a file with any line it cannot read is rejected
  whole (and reported with its first such line), since a report built from
  part of a file would be silently incomplete.
"""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.operators import exit_lanes, speeding
from roadwatch.plans import reports as std
from roadwatch.session import work_area
from roadwatch.sources import text
from roadwatch.sources.sinks import path_exists, replace_partitions, write_csv, write_table
from roadwatch.sources.tables import REPORT_FIELDS, REPORT_SCHEMA, read_report_lines

TYPED_COLUMNS = ("file_name", "line_no") + REPORT_FIELDS
TYPED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                             T.StructField("line_no", T.LongType()), *REPORT_SCHEMA.fields])
LOADED_FILES_SCHEMA = "file_name string, n_lines long, load_id string"


# ---------------------------------------------------------------- file ingest

def report_file_status(lines: DataFrame) -> DataFrame:
    """Per landed file: n_lines, n_bad, first_bad_line and accepted."""
    parsed = text.distinct_lines(text.parse_lines(lines, text.REPORT_LINE))
    return text.file_status(parsed).select("file_name", "n_lines", "n_bad", "first_bad_line",
                                           "accepted")


def load_report_files(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Load whole valid files into the typed report table at ``table``.

    Typed rows go to ``table/rows`` under an id of this load, and then the
    names of its files to ``table/files``.  Only listed loads count (see
    :func:`loaded_rows`), so a load that stopped halfway leaves nothing behind
    and can be repeated.  A file already listed is not loaded again.  Returns
    the status of every file seen.
    """
    files_path = os.path.join(table, "files")
    load_id = uuid.uuid4().hex
    with parsed_once(lines, text.REPORT_LINE) as parsed:
        status = text.file_status(parsed).checkpoint(eager=True)
        new_files = status.filter(F.col("accepted")).select("file_name", "n_lines")
        if path_exists(spark, files_path):
            new_files = new_files.join(spark.read.schema(LOADED_FILES_SCHEMA).parquet(files_path)
                                       .select("file_name"),
                                       "file_name", "left_anti")
        new_files = new_files.checkpoint(eager=True)
        rows = parsed.join(new_files.select("file_name"), "file_name", "left_semi")
        (rows.select(*TYPED_COLUMNS).withColumn("load_id", F.lit(load_id))
         .write.mode("append").partitionBy("load_id").parquet(os.path.join(table, "rows")))
        new_files.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(files_path)
    return status.select("file_name", "n_lines", "n_bad", "first_bad_line", "accepted")


def loaded_rows(spark: SparkSession, table: str) -> DataFrame:
    """The typed rows of every finished load into ``table``."""
    loads = (spark.read.schema(LOADED_FILES_SCHEMA).parquet(os.path.join(table, "files"))
             .select("load_id").distinct())
    rows = spark.read.schema(T.StructType([*TYPED_SCHEMA.fields, T.StructField("load_id", T.StringType())])).parquet(
        os.path.join(table, "rows"))
    return rows.join(loads, "load_id", "left_semi").select(*TYPED_COLUMNS)


def ingest_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each landed file and load the accepted ones; returns the file status."""
    table = os.path.join(work_area(spark, "ingest_report_files"), "reports")
    return load_report_files(spark, read_report_lines(spark, tables_dir), table)


# ---------------------------------------------------------------- line ingest

@contextmanager
def parsed_once(lines: DataFrame, rule: text.LineRule, redelivered: bool = True):
    """The distinct parsed lines, kept while one job reads them several times.

    Lines that can't repeat (``redelivered`` is false) are not moved to be compared.

    A job that writes two outputs (rows and quarantine, or counts and
    rejected files) would otherwise scan, parse and deduplicate the text once
    per output.  The kept copy spills to disk when memory is short, and a
    lost executor's part is recomputed from the text.
    """
    parsed = text.parse_lines(lines, rule)
    if redelivered:
        parsed = text.distinct_lines(parsed)
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield parsed
    finally:
        parsed.unpersist()


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows of valid lines, quarantined invalid lines with a reason)."""
    valid = parsed.filter(F.col("problem").isNull()).select(*TYPED_COLUMNS)
    invalid = parsed.filter(F.col("problem").isNotNull()).select(
        "file_name", "line_no", F.col("bad_value").alias("value"), F.col("problem").alias("reason"))
    return valid, invalid


def quarantine_split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows of valid lines, quarantined invalid lines with a reason).

    Together they hold every distinct (file_name, line_no) exactly once.
    """
    return split_parsed(text.distinct_lines(text.parse_lines(lines, text.REPORT_LINE)))


def write_quarantine_ingest(lines: DataFrame, rows_target: str, quarantine_target: str,
                            load_id: str = "first", redelivered: bool = True) -> None:
    """Add valid lines to the typed table and invalid ones to the quarantine.

    Both go under ``load_id``; repeating a load under its id replaces what it
    wrote before.
    """
    with parsed_once(lines, text.REPORT_LINE, redelivered) as parsed:
        valid, invalid = split_parsed(parsed)
        replace_partitions(valid.withColumn("load_id", F.lit(load_id)), rows_target, ("load_id",))
        replace_partitions(invalid.withColumn("load_id", F.lit(load_id)), quarantine_target,
                           ("load_id",))


def ingest_reports_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every valid landed line; invalid lines go to a quarantine."""
    area = work_area(spark, "ingest_reports_quarantine")
    write_quarantine_ingest(read_report_lines(spark, tables_dir), f"{area}/rows",
                            f"{area}/quarantine")
    return spark.read.schema(TYPED_SCHEMA).parquet(f"{area}/rows").select(*TYPED_COLUMNS)


def load_large_file(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load one report file of any size, line by line, in parallel.

    Valid lines go to ``target/rows`` with their number in the file, invalid
    ones with a reason to ``target/quarantine``.  Loading the file again
    replaces both.  Returns the typed rows.
    """
    write_quarantine_ingest(text.read_report_files(spark, path), f"{target}/rows",
                            f"{target}/quarantine", redelivered=False)
    return spark.read.schema(TYPED_SCHEMA).parquet(f"{target}/rows").select("line_no", *REPORT_FIELDS)


# ---------------------------------------------------------------- reports from text

@contextmanager
def accepted_text(lines: DataFrame, rule: text.LineRule, rejected_target: str):
    """The lines of accepted files; rejected files are written to ``rejected_target``."""
    with parsed_once(lines, rule) as parsed:
        status = text.file_status(parsed)
        write_table(text.rejected_files(parsed, status), rejected_target)
        yield text.accepted_lines(parsed, status)


def exit_lane_counts_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly exit-lane counts from the raw text of whole readable files."""
    area = work_area(spark, "exit_lane_counts_lines")
    with accepted_text(read_report_lines(spark, tables_dir), text.EXIT_LANE_LINE,
                       f"{area}/rejected_files") as accepted:
        write_csv(exit_lanes.exit_lane_counts(accepted), f"{area}/counts")
    return spark.read.schema(std.EXIT_LANE_COUNTS_SCHEMA).csv(f"{area}/counts")


def _speeding_from_text(spark: SparkSession, lines: DataFrame, rule: text.LineRule,
                        job: str) -> DataFrame:
    area = work_area(spark, job)
    with accepted_text(lines, rule, f"{area}/rejected_files") as accepted:
        result = speeding.speeding_vehicles(accepted, std.SPEEDING_WINDOW,
                                            std.SPEEDING_START_SEGMENT,
                                            std.SPEEDING_END_SEGMENT, std.SPEEDING_LIMIT)
        write_csv(result, f"{area}/speeding")
    return spark.read.schema(std.SPEEDING_VEHICLES_SCHEMA).csv(f"{area}/speeding")


def speeding_vehicles_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeding vehicles from raw text, where a speed may be a decimal number."""
    return _speeding_from_text(spark, read_report_lines(spark, tables_dir), text.SPEEDING_LINE,
                               "speeding_vehicles_lines")


def speeding_vehicles_lines_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeding vehicles from camera files, never reporting one whose mean is just the limit.

    Speeds are summed as the decimal numbers written.  One that is not a
    multiple of 10^-9 below 10^9 makes its line, and so its file, unreadable.
    """
    return _speeding_from_text(spark, read_report_lines(spark, tables_dir, "camera_lines"),
                               text.EXACT_SPEEDING_LINE, "speeding_vehicles_lines_exact")


def segment_speed_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment 47's hourly averages and fastest vehicles from raw text."""
    area = work_area(spark, "segment_speed_report_lines")
    averages, fastest = f"{area}/averages", f"{area}/fastest"
    with accepted_text(read_report_lines(spark, tables_dir), text.SEGMENT_LINE,
                       f"{area}/rejected_files") as accepted:
        std.write_segment_speed_report(accepted, std.SEGMENT, averages, fastest)
    schema = std.SPEED_ROW_SCHEMA
    return (spark.read.schema(schema).csv(averages).select(F.lit("average").alias("output"), "*")
            .unionByName(spark.read.schema(schema).csv(fastest)
                         .select(F.lit("fastest").alias("output"), "*")))


# Reference SQL (DuckDB) over report_lines for the text jobs.
FIELDS_SQL = """
lines AS (SELECT DISTINCT file_name, line_no, value FROM report_lines),
split AS (
  SELECT file_name, line_no, string_split(value, ',') AS f,
         len(string_split(value, ',')) AS n FROM lines),
fields AS (
  SELECT file_name, line_no, n,
         CASE WHEN regexp_full_match(trim(f[1], ' \t\r\n'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[1], ' \t\r\n') AS INTEGER) END AS time,
         CASE WHEN regexp_full_match(trim(f[2], ' \t\r\n'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[2], ' \t\r\n') AS BIGINT) END AS vid,
         CASE WHEN regexp_full_match(trim(f[3], ' \t\r\n'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[3], ' \t\r\n') AS INTEGER) END AS speed,
         CASE WHEN regexp_full_match(trim(f[4], ' \t\r\n'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[4], ' \t\r\n') AS INTEGER) END AS xway,
         CASE WHEN regexp_full_match(trim(f[5], ' \t\r\n'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[5], ' \t\r\n') AS INTEGER) END AS lane,
         CASE WHEN regexp_full_match(trim(f[6], ' \t\r\n'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[6], ' \t\r\n') AS INTEGER) END AS dir,
         CASE WHEN regexp_full_match(trim(f[7], ' \t\r\n'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[7], ' \t\r\n') AS INTEGER) END AS seg,
         CASE WHEN regexp_full_match(trim(f[8], ' \t\r\n'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[8], ' \t\r\n') AS INTEGER) END AS pos
  FROM split)"""

INGEST_REPORT_FILES_SQL = f"""
WITH {FIELDS_SQL},
checked AS (
  SELECT *, NOT (n >= 8 AND time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL
                 AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL
                 AND seg IS NOT NULL AND pos IS NOT NULL) AS bad
  FROM fields)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE bad) AS n_bad,
       min(line_no) FILTER (WHERE bad) AS first_bad_line,
       count(*) FILTER (WHERE bad) = 0 AS accepted
FROM checked GROUP BY file_name
"""

INGEST_REPORTS_QUARANTINE_SQL = f"""
WITH {FIELDS_SQL}
SELECT file_name, line_no, CAST(time AS BIGINT) AS time, vid, speed, xway, lane, dir, seg, pos
FROM fields
WHERE n >= 8 AND time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL
  AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL
  AND pos IS NOT NULL
"""

EXIT_LANE_COUNTS_LINES_SQL = f"""
WITH {FIELDS_SQL},
checked AS (SELECT *, NOT (n >= 5 AND time IS NOT NULL AND xway IS NOT NULL
                           AND lane IS NOT NULL) AS bad FROM fields),
good AS (SELECT file_name FROM checked GROUP BY file_name HAVING count(*) FILTER (WHERE bad) = 0)
SELECT CAST(min(time) AS BIGINT) AS first_time, xway, 4 AS lane, count(*) AS n_reports
FROM checked JOIN good USING (file_name)
WHERE lane = 4
GROUP BY floor(time / 3600), xway
"""

# Lines and readable files of the segment job, and of the speeding job.
READABLE_SEGMENTS_SQL = """
checked AS (SELECT *, NOT (n >= 7 AND time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL
                           AND xway IS NOT NULL AND seg IS NOT NULL) AS bad FROM fields),
good AS (SELECT file_name FROM checked GROUP BY file_name HAVING count(*) FILTER (WHERE bad) = 0)"""

READABLE_SPEEDS_SQL = """
speeds AS (
  SELECT fields.*, CASE WHEN regexp_full_match(trim(s.f[3], ' \t\r\n'),
                        '[+-]?(NaN|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)')
                   THEN TRY_CAST(trim(s.f[3], ' \t\r\n') AS DOUBLE) END AS dspeed
  FROM fields JOIN split s USING (file_name, line_no)),
checked AS (SELECT *, NOT (n >= 7 AND time IS NOT NULL AND vid IS NOT NULL AND dspeed IS NOT NULL
                           AND xway IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL) AS bad
            FROM speeds),
good AS (SELECT file_name FROM checked GROUP BY file_name HAVING count(*) FILTER (WHERE bad) = 0)"""

SEGMENT_SPEED_REPORT_LINES_SQL = f"""
WITH {FIELDS_SQL},
{READABLE_SEGMENTS_SQL},
hours AS (
  SELECT floor(time / 3600) AS h, vid, first(xway ORDER BY time, xway) AS xway,
         CAST(sum(speed) AS BIGINT) // count(*) AS avg_speed
  FROM checked JOIN good USING (file_name)
  WHERE seg = 47 GROUP BY 1, vid)
SELECT 'average' AS output, vid, xway, avg_speed FROM hours
UNION ALL
SELECT 'fastest', vid, xway, avg_speed FROM hours
QUALIFY row_number() OVER (PARTITION BY h ORDER BY avg_speed DESC, vid) = 1
"""

SPEEDING_VEHICLES_LINES_SQL = f"""
WITH {FIELDS_SQL},
{READABLE_SPEEDS_SQL},
per_vehicle AS (
  SELECT floor(time / 1800) AS w, vid, first(xway ORDER BY time, xway) AS xway,
         min(time) AS first_time, sum(dspeed) / count(*) AS avg_speed
  FROM checked JOIN good USING (file_name)
  WHERE dir = 0 AND seg BETWEEN 44 AND 50
  GROUP BY 1, vid)
SELECT CAST(min(first_time) AS BIGINT) AS first_time, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY vid) || ' ]' AS vids
FROM per_vehicle WHERE avg_speed > 60 AND NOT isnan(avg_speed)
GROUP BY w, xway
"""

# Speeds as decimals: a vehicle passes only if their sum exceeds the limit times their count.
SPEEDING_VEHICLES_LINES_EXACT_SQL = f"""
WITH {FIELDS_SQL.replace("report_lines", "camera_lines")},
speeds AS (
  SELECT fields.*, trim(s.f[3], ' \t\r\n') AS written,
         regexp_full_match(written, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS number,
         CASE WHEN number THEN TRY_CAST(written AS DECIMAL(18, 9)) END AS exact
  FROM fields JOIN split s USING (file_name, line_no)),
checked AS (SELECT *, NOT (n >= 7 AND time IS NOT NULL AND vid IS NOT NULL AND xway IS NOT NULL
                           AND dir IS NOT NULL AND seg IS NOT NULL
                           AND (exact IS NOT NULL OR written IN ('NaN', '+NaN', '-NaN'))) AS bad
            FROM speeds),
good AS (SELECT file_name FROM checked GROUP BY file_name HAVING count(*) FILTER (WHERE bad) = 0),
per_vehicle AS (
  SELECT floor(time / 1800) AS w, vid, first(xway ORDER BY time, xway) AS xway,
         min(time) AS first_time
  FROM checked JOIN good USING (file_name)
  WHERE dir = 0 AND seg BETWEEN 44 AND 50
  GROUP BY 1, vid HAVING count(exact) = count(*) AND sum(exact) > 60 * count(*))
SELECT CAST(min(first_time) AS BIGINT) AS first_time, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY vid) || ' ]' AS vids
FROM per_vehicle GROUP BY w, xway
"""
