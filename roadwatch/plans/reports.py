"""Batch report jobs over a folder of report tables.

Each ``*_report`` function takes a session and the folder holding the
tables and returns the report as a DataFrame.  Reports whose job writes a
target (the classic text outputs, the deduplicated table, the export) write
it under a fresh folder of the session's work area and return what they
wrote, read back, so the returned rows are exactly the written ones.

For jobs with explicit input and output paths, see :func:`write_segment_speed_report`
here and the classic jobs in :mod:`roadwatch.plans.classic`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.rows import with_values
from roadwatch.operators import arrival, congestion, exit_lanes, quality, segment_speed, speeding
from roadwatch.operators import section_speed, trips
from roadwatch.operators.vehicle_speed import vehicle_window_speed
from roadwatch.session import work_area
from roadwatch.sources.sinks import read_csv, write_csv, write_table, write_text
from roadwatch.sources.tables import (POSITION_REPORTS_SCHEMA, read_position_reports,
                                      read_speed_checks)

# Standard parameters of the configured reports.
SEGMENT = 47            # segment of the per-vehicle speed report (a congested stretch)
SPEEDING_WINDOW = 1800  # seconds per speeding-vehicle window
SPEEDING_START_SEGMENT = 44
SPEEDING_END_SEGMENT = 50
SPEEDING_LIMIT = 60     # mph
EXIT_WINDOW = 900       # seconds per window of the windowed exit-lane count

EXIT_LANE_COUNTS_SCHEMA = T.StructType([
    T.StructField("first_time", T.LongType()), T.StructField("xway", T.IntegerType()),
    T.StructField("lane", T.IntegerType()), T.StructField("n_reports", T.LongType())])
SPEEDING_VEHICLES_SCHEMA = T.StructType([
    T.StructField("first_time", T.LongType()), T.StructField("xway", T.IntegerType()),
    T.StructField("n_vehicles", T.LongType()), T.StructField("vids", T.StringType())])
SPEED_ROW_SCHEMA = T.StructType([
    T.StructField("vid", T.LongType()), T.StructField("xway", T.IntegerType()),
    T.StructField("avg_speed", T.LongType())])


def _written_csv(spark: SparkSession, df: DataFrame, job: str, schema: T.StructType) -> DataFrame:
    target = work_area(spark, job)
    write_csv(df, target)
    return read_csv(spark, target, schema)


# ------------------------------------------------------------ classic reports

def exit_lane_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly exit-lane counts per expressway, written as text and read back."""
    counts = exit_lanes.exit_lane_counts(read_position_reports(spark, tables_dir))
    return _written_csv(spark, counts, "exit_lane_counts", EXIT_LANE_COUNTS_SCHEMA)


def speeding_vehicles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeding eastbound vehicles, segments 44-50, 30-minute windows, above 60 mph."""
    result = speeding.speeding_vehicles(read_position_reports(spark, tables_dir),
                                        SPEEDING_WINDOW, SPEEDING_START_SEGMENT,
                                        SPEEDING_END_SEGMENT, SPEEDING_LIMIT)
    return _written_csv(spark, result, "speeding_vehicles", SPEEDING_VEHICLES_SCHEMA)


def segment_avg_speed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly truncated average speed of each vehicle in segment 47."""
    result = segment_speed.segment_avg_speed(read_position_reports(spark, tables_dir), SEGMENT)
    return _written_csv(spark, result, "segment_avg_speed", SPEED_ROW_SCHEMA)


def fastest_vehicle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fastest vehicle of each hour in segment 47."""
    result = segment_speed.fastest_vehicle(read_position_reports(spark, tables_dir), SEGMENT)
    return _written_csv(spark, result, "fastest_vehicle", SPEED_ROW_SCHEMA)


def write_segment_speed_report(reports: DataFrame, segment: int, averages_target: str,
                               fastest_target: str) -> None:
    """Write the per-vehicle averages and the hourly fastest vehicle to two targets.

    The per-vehicle hours are computed once and checkpointed to the shared
    checkpoint folder, so both outputs come from one read of the input and a
    lost executor does not send the second write back to the raw reports.
    Either write failing raises, failing the job.
    """
    hours = segment_speed.segment_vehicle_hours(reports, segment).checkpoint(eager=True)
    write_csv(hours.select(*segment_speed.SPEED_ROW_COLUMNS), averages_target)
    write_csv(segment_speed.fastest_from_segment_hours(hours), fastest_target)


def segment_speed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both outputs of the segment job for segment 47, tagged 'average' and 'fastest'."""
    area = work_area(spark, "segment_speed_report")
    averages, fastest = f"{area}/averages", f"{area}/fastest"
    write_segment_speed_report(read_position_reports(spark, tables_dir), SEGMENT,
                               averages, fastest)
    averages_rows = read_csv(spark, averages, SPEED_ROW_SCHEMA)
    fastest_rows = read_csv(spark, fastest, SPEED_ROW_SCHEMA)
    return (averages_rows.select(F.lit("average").alias("output"), "*")
            .unionByName(fastest_rows.select(F.lit("fastest").alias("output"), "*")))


# ------------------------------------------------------------ wider reports

def vehicle_window_speed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_window_speed(read_position_reports(spark, tables_dir))


def segment_avg_speed_all_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_speed.segment_avg_speed_all(read_position_reports(spark, tables_dir))


def fastest_vehicle_all_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_speed.fastest_vehicle_all(read_position_reports(spark, tables_dir))


def lane_report_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exit_lanes.lane_report_counts(read_position_reports(spark, tables_dir))


def exit_lane_counts_windowed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exit_lanes.exit_lane_counts_windowed(read_position_reports(spark, tables_dir),
                                                EXIT_WINDOW)


def exit_lane_vehicles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exit_lanes.exit_lane_vehicles(read_position_reports(spark, tables_dir))


def exit_lane_vehicles_approx_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exit_lanes.exit_lane_vehicles_approx(read_position_reports(spark, tables_dir))


def speeding_vehicle_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return speeding.speeding_vehicle_rows(read_position_reports(spark, tables_dir),
                                          SPEEDING_WINDOW, SPEEDING_START_SEGMENT,
                                          SPEEDING_END_SEGMENT, SPEEDING_LIMIT)


def speeding_vehicles_by_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid speed check; invalid checks are written, with reasons, beside."""
    checks = read_speed_checks(spark, tables_dir)
    write_table(speeding.invalid_speed_checks(checks),
                work_area(spark, "speeding_vehicles_by_check") + "/invalid_checks")
    return speeding.speeding_vehicles_by_check(read_position_reports(spark, tables_dir), checks)


def vehicle_trips_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's trips, cut where it was silent for more than two minutes."""
    return trips.vehicle_trips(read_position_reports(spark, tables_dir))


def congestion_episodes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a segment's mean speed stayed below 40 mph, in steps of five minutes."""
    return congestion.congestion_episodes(read_position_reports(spark, tables_dir))


def traffic_jams_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jams: where mean speeds below 40 mph spread along the road and through time."""
    return congestion.traffic_jams(read_position_reports(spark, tables_dir))


def section_speeding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eastbound vehicles that covered segments 44-50 faster than 60 mph."""
    return section_speed.section_speeding(read_position_reports(spark, tables_dir),
                                          SPEEDING_START_SEGMENT, SPEEDING_END_SEGMENT, SPEEDING_LIMIT)


def peak_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most vehicles at once on each expressway and direction, hour by hour."""
    return trips.peak_traffic(trips.vehicle_trips(read_position_reports(spark, tables_dir)))


SECTION_SPEEDING_SQL = section_speed.section_speeding_sql(
    SPEEDING_START_SEGMENT, SPEEDING_END_SEGMENT, SPEEDING_LIMIT)


# ------------------------------------------------------------ filtered report streams

def exit_reports_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exit-lane reports the exit-lane count reads: time, xway, lane."""
    return (with_values(read_position_reports(spark, tables_dir).select("time", "xway", "lane"))
            .filter(F.col("lane") == exit_lanes.EXIT_LANE))


def eastbound_range_reports_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eastbound reports in segments 44-50 that the speeding report reads."""
    return speeding.eastbound_range_reports(read_position_reports(spark, tables_dir),
                                            SPEEDING_START_SEGMENT, SPEEDING_END_SEGMENT)


def segment_reports_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segment-47 reports that the segment speed report reads."""
    return (read_position_reports(spark, tables_dir)
            .select(*segment_speed.SEGMENT_COLUMNS).transform(with_values)
            .filter(F.col("seg") == SEGMENT))


# Reference SQL (DuckDB) for the filtered report streams.
EXIT_REPORTS_SQL = """
SELECT time, xway, lane FROM position_reports
WHERE lane = 4 AND time IS NOT NULL AND xway IS NOT NULL
"""

EASTBOUND_RANGE_REPORTS_SQL = """
SELECT time, vid, speed, xway, dir, seg FROM position_reports
WHERE dir = 0 AND seg BETWEEN 44 AND 50
  AND time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL
"""

SEGMENT_REPORTS_SQL = """
SELECT time, vid, speed, xway, seg FROM position_reports
WHERE seg = 47 AND time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL
"""


# ------------------------------------------------------------ quality jobs

def dedup_reports_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated deliveries removed; the table is written and read back."""
    target = work_area(spark, "dedup_reports")
    write_table(quality.dedup_reports(read_position_reports(spark, tables_dir)), target)
    return spark.read.schema(POSITION_REPORTS_SCHEMA).parquet(target)


def report_range_violations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.report_range_violations(read_position_reports(spark, tables_dir))


def export_reports_csv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports written as text lines; rows with nulls are counted and left out."""
    reports = read_position_reports(spark, tables_dir)
    area = work_area(spark, "export_reports_csv")
    left_out = Observation("export_left_out")
    write_text(quality.export_report_lines(reports, left_out), f"{area}/lines")
    write_table(spark.createDataFrame([(left_out.get["n_left_out"],)], "n_left_out long"),
                f"{area}/left_out")
    return spark.read.text(f"{area}/lines")


def late_reports_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival.late_reports(read_position_reports(spark, tables_dir))
