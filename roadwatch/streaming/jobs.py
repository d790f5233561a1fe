"""The continuous report jobs over arriving position reports.

Each job reads ``position_reports`` as a stream in arrival (``recv_seq``)
order, drops reports whose window had closed before they arrived, and
appends each window's rows once, when it closes.  The ``*_stream``
functions replay the whole table through a job, flush the windows left
open at the end, and return what was emitted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.rows import with_values
from roadwatch.functions.windows import HOUR_SECONDS
from roadwatch.operators import segment_speed, speeding
from roadwatch.operators.exit_lanes import EXIT_LANE
from roadwatch.operators.vehicle_speed import (EXACT_SPEED, VEHICLE_WINDOW_SPEED_COLUMNS,
                                               finish_vehicle_partials,
                                               merge_vehicle_partials, vehicle_partials)
from roadwatch.plans import reports as std
from roadwatch.session import work_area
from roadwatch.sources.sinks import write_table
from roadwatch.sources.tables import (POSITION_REPORTS_SCHEMA, read_speed_checks,
                                      stream_table)
from roadwatch.streaming.closing_windows import WindowedStreamJob

LONG, INT, DOUBLE, STRING = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


EXIT_LANE_COUNTS_SCHEMA = _schema(("first_time", LONG), ("xway", INT), ("lane", INT),
                                  ("n_reports", LONG))
VEHICLE_WINDOW_SPEED_SCHEMA = _schema(
    ("window_start", LONG), ("vid", LONG), ("first_time", LONG), ("xway", INT),
    ("n_reports", LONG), ("speed_sum", LONG), ("avg_speed", DOUBLE), ("avg_speed_trunc", LONG))
SPEEDING_SCHEMA = _schema(("first_time", LONG), ("xway", INT), ("n_vehicles", LONG),
                          ("vids", STRING))
SPEEDING_BY_CHECK_SCHEMA = _schema(("check_id", LONG), ("first_time", LONG), ("xway", INT),
                                   ("n_vehicles", LONG), ("vids", STRING))
SPEED_ROW_SCHEMA = _schema(("vid", LONG), ("xway", INT), ("avg_speed", LONG))
SEGMENT_REPORT_SCHEMA = _schema(("output", STRING), ("vid", LONG), ("xway", INT),
                                ("avg_speed", LONG))


# ---------------------------------------------------------------- job definitions

def exit_lane_counts_job(window_seconds: int = HOUR_SECONDS) -> WindowedStreamJob:
    """Exit-lane counts per hour and expressway, emitted as hours close."""
    def prepare(batch: DataFrame) -> DataFrame:
        return (with_values(batch.select("recv_seq", "time", "xway", "lane"))
                .filter(F.col("lane") == EXIT_LANE))

    def partial(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("window_end", "window_start", "xway")
                .agg(F.min("time").alias("first_time"), F.count(F.lit(1)).alias("n_reports")))

    def merge(partials: DataFrame) -> DataFrame:
        return (partials.groupBy("window_start", "xway")
                .agg(F.min("first_time").alias("first_time"),
                     F.sum("n_reports").cast("long").alias("n_reports")))

    def emit(merged: DataFrame) -> dict[str, DataFrame]:
        return {"counts": merged.select("first_time", "xway", F.lit(EXIT_LANE).alias("lane"),
                                        "n_reports")}

    return WindowedStreamJob(prepare, window_seconds, partial, merge, emit)


def _vehicle_job(prepare, window_seconds, emit, keys: tuple[str, ...] = (),
                 **options) -> WindowedStreamJob:
    """A job whose state is the per-vehicle window aggregate, merged across batches."""
    length = F.col(window_seconds) if isinstance(window_seconds, str) else window_seconds

    def partial(rows: DataFrame) -> DataFrame:
        return vehicle_partials(rows, length, keys=keys + ("window_end",))

    def merge(partials: DataFrame) -> DataFrame:
        return finish_vehicle_partials(merge_vehicle_partials(partials, keys), keys)

    return WindowedStreamJob(prepare, window_seconds, partial, merge, emit, **options)


def vehicle_window_speed_job(window_seconds: int = HOUR_SECONDS) -> WindowedStreamJob:
    """The per-vehicle window aggregate, emitted as windows close."""
    def prepare(batch: DataFrame) -> DataFrame:
        return with_values(batch.select("recv_seq", "time", "vid", "speed", "xway"))

    def emit(merged: DataFrame) -> dict[str, DataFrame]:
        return {"vehicles": merged.select(*VEHICLE_WINDOW_SPEED_COLUMNS)}

    return _vehicle_job(prepare, window_seconds, emit)


def speeding_vehicles_job(window_seconds: int, start_segment: int, end_segment: int,
                          speed_limit: int, order: tuple[str, ...] = ("recv_seq",),
                          read=None) -> WindowedStreamJob:
    """Speeding vehicles per window and expressway, emitted as windows close."""
    def prepare(batch: DataFrame) -> DataFrame:
        exact = tuple(c for c in (EXACT_SPEED,) if c in batch.columns)
        return speeding.eastbound_range_reports(batch, start_segment, end_segment,
                                                keep=order + exact)

    def emit(merged: DataFrame) -> dict[str, DataFrame]:
        speeds = speeding.above_limit(speed_limit, exact_decimal="n_inexact" in merged.columns)
        return {"speeding": speeding.summarize_speeding(merged.filter(speeds))}

    return _vehicle_job(prepare, window_seconds, emit, order=order, read=read)


def segment_speed_report_job(segment: int, order: tuple[str, ...] = ("recv_seq",),
                             read=None) -> WindowedStreamJob:
    """Per-vehicle hourly averages in one segment and the hourly fastest vehicle.

    A closing hour is emitted whole in one batch, so its fastest vehicle is
    picked from the same merged rows as its averages.
    """
    def prepare(batch: DataFrame) -> DataFrame:
        return (with_values(batch.select(*order, *segment_speed.SEGMENT_COLUMNS))
                .filter(F.col("seg") == int(segment)))

    def emit(merged: DataFrame) -> dict[str, DataFrame]:
        hours = merged.select("window_start", "vid", "xway",
                              F.col("avg_speed_trunc").alias("avg_speed"))
        return {"averages": hours.select(*segment_speed.SPEED_ROW_COLUMNS),
                "fastest": segment_speed.fastest_from_segment_hours(hours)}

    return _vehicle_job(prepare, HOUR_SECONDS, emit, order=order, read=read)


def speeding_vehicles_by_check_job(checks: DataFrame) -> WindowedStreamJob:
    """Every valid speed check, each with its own window and its own lateness.

    A report is paired with each check whose range holds its segment; a
    report late for one check (whose window closed) may count for another.
    """
    valid = speeding.valid_speed_checks(checks)
    keys = ("check_id", "window_seconds", "speed_limit")

    def prepare(batch: DataFrame) -> DataFrame:
        return speeding.reports_per_check(batch, valid, keep=("recv_seq",))

    def emit(merged: DataFrame) -> dict[str, DataFrame]:
        rows = merged.filter(speeding.above_limit(F.col("speed_limit")))
        return {"speeding": speeding.summarize_speeding(rows, keys=("check_id",))}

    return _vehicle_job(prepare, "window_seconds", emit, keys=keys, lateness_keys=("check_id",))


# ---------------------------------------------------------------- replays of the table

def _replay(spark: SparkSession, tables_dir: str, job: WindowedStreamJob, name: str) -> str:
    area = work_area(spark, name)
    source = stream_table(spark, tables_dir, "position_reports", POSITION_REPORTS_SCHEMA)
    job.run_to_end(source, os.path.join(area, "state"), os.path.join(area, "checkpoint"))
    return area


def exit_lane_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = exit_lane_counts_job()
    area = _replay(spark, tables_dir, job, "exit_lane_counts_stream")
    return job.output(spark, os.path.join(area, "state"), "counts", EXIT_LANE_COUNTS_SCHEMA)


def vehicle_window_speed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = vehicle_window_speed_job()
    area = _replay(spark, tables_dir, job, "vehicle_window_speed_stream")
    return job.output(spark, os.path.join(area, "state"), "vehicles",
                      VEHICLE_WINDOW_SPEED_SCHEMA)


def speeding_vehicles_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = speeding_vehicles_job(std.SPEEDING_WINDOW, std.SPEEDING_START_SEGMENT,
                                std.SPEEDING_END_SEGMENT, std.SPEEDING_LIMIT)
    area = _replay(spark, tables_dir, job, "speeding_vehicles_stream")
    return job.output(spark, os.path.join(area, "state"), "speeding", SPEEDING_SCHEMA)


def segment_speed_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = segment_speed_report_job(std.SEGMENT)
    area = _replay(spark, tables_dir, job, "segment_speed_report_stream")
    return segment_report_output(spark, job, os.path.join(area, "state"))


def segment_report_output(spark: SparkSession, job: WindowedStreamJob, state: str) -> DataFrame:
    """Both outputs of a :func:`segment_speed_report_job`, tagged by ``output``."""
    averages = job.output(spark, state, "averages", SPEED_ROW_SCHEMA)
    fastest = job.output(spark, state, "fastest", SPEED_ROW_SCHEMA)
    return (averages.select(F.lit("average").alias("output"), "*")
            .unionByName(fastest.select(F.lit("fastest").alias("output"), "*")))


def speeding_vehicles_by_check_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    checks = read_speed_checks(spark, tables_dir)
    job = speeding_vehicles_by_check_job(checks)
    area = _replay(spark, tables_dir, job, "speeding_vehicles_by_check_stream")
    write_table(speeding.invalid_speed_checks(checks), os.path.join(area, "invalid_checks"))
    return job.output(spark, os.path.join(area, "state"), "speeding", SPEEDING_BY_CHECK_SCHEMA)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def kept_rows_sql(filtered: str, window: str, partition: str = "") -> str:
    """Rows of ``filtered`` not dropped as late, for a window length expression."""
    part = f"PARTITION BY {partition} " if partition else ""
    key = f"{partition}, " if partition else ""
    return f"""
filtered AS ({filtered}),
arrivals AS (SELECT {key}recv_seq, max(time) AS t FROM filtered GROUP BY ALL),
before AS (
  SELECT {key}recv_seq, max(t) OVER ({part}ORDER BY recv_seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM arrivals),
kept AS (
  SELECT filtered.* FROM filtered JOIN before USING ({key}recv_seq)
  WHERE max_before IS NULL OR max_before < (floor(time / {window}) + 1) * {window})"""


EXIT_LANE_COUNTS_STREAM_SQL = "WITH " + kept_rows_sql(
    "SELECT * FROM position_reports WHERE lane = 4 AND time IS NOT NULL AND xway IS NOT NULL",
    "3600") + """
SELECT min(time) AS first_time, xway, 4 AS lane, count(*) AS n_reports
FROM kept GROUP BY floor(time / 3600), xway
"""

VEHICLE_WINDOW_SPEED_STREAM_SQL = "WITH " + kept_rows_sql(
    "SELECT * FROM position_reports WHERE time IS NOT NULL AND vid IS NOT NULL"
    " AND speed IS NOT NULL AND xway IS NOT NULL", "3600") + """
SELECT CAST(floor(time / 3600) AS BIGINT) * 3600 AS window_start, vid, min(time) AS first_time,
       first(xway ORDER BY time, xway) AS xway, count(*) AS n_reports,
       CAST(sum(speed) AS BIGINT) AS speed_sum, CAST(sum(speed) AS DOUBLE) / count(*) AS avg_speed,
       CAST(sum(speed) AS BIGINT) // count(*) AS avg_speed_trunc
FROM kept GROUP BY 1, vid
"""

SPEEDING_VEHICLES_STREAM_SQL = "WITH " + kept_rows_sql(
    "SELECT * FROM position_reports WHERE dir = 0 AND seg BETWEEN 44 AND 50"
    " AND time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL",
    "1800") + """,
per_vehicle AS (
  SELECT floor(time / 1800) AS w, vid, first(xway ORDER BY time, xway) AS xway,
         min(time) AS first_time
  FROM kept GROUP BY 1, vid HAVING sum(speed) > 60 * count(*))
SELECT min(first_time) AS first_time, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY vid) || ' ]' AS vids
FROM per_vehicle GROUP BY w, xway
"""

SEGMENT_SPEED_REPORT_STREAM_SQL = "WITH " + kept_rows_sql(
    "SELECT * FROM position_reports WHERE seg = 47 AND time IS NOT NULL AND vid IS NOT NULL"
    " AND speed IS NOT NULL AND xway IS NOT NULL", "3600") + """,
hours AS (
  SELECT floor(time / 3600) AS h, vid, first(xway ORDER BY time, xway) AS xway,
         CAST(sum(speed) AS BIGINT) // count(*) AS avg_speed
  FROM kept GROUP BY 1, vid)
SELECT 'average' AS output, vid, xway, avg_speed FROM hours
UNION ALL
SELECT 'fastest', vid, xway, avg_speed FROM hours
QUALIFY row_number() OVER (PARTITION BY h ORDER BY avg_speed DESC, vid) = 1
"""

SPEEDING_VEHICLES_BY_CHECK_STREAM_SQL = "WITH " + kept_rows_sql(
    """SELECT c.check_id, c.window_seconds AS ws, c.speed_limit, r.*
  FROM position_reports r
  JOIN (SELECT DISTINCT check_id, window_seconds, start_segment, end_segment, speed_limit
        FROM speed_checks WHERE window_seconds > 0 AND speed_limit IS NOT NULL) c
    ON r.seg BETWEEN c.start_segment AND c.end_segment
  WHERE r.dir = 0 AND r.time IS NOT NULL AND r.vid IS NOT NULL AND r.speed IS NOT NULL
    AND r.xway IS NOT NULL""", "ws", partition="check_id") + """,
per_vehicle AS (
  SELECT check_id, floor(time / ws) AS w, vid, first(xway ORDER BY time, xway) AS xway,
         min(time) AS first_time
  FROM kept GROUP BY check_id, 2, vid, speed_limit HAVING sum(speed) > speed_limit * count(*))
SELECT check_id, min(first_time) AS first_time, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY vid) || ' ]' AS vids
FROM per_vehicle GROUP BY check_id, w, xway
"""
