"""Lane usage reports: how many reports each expressway's lanes carry.

The exit-lane count is the first of the classic reports: per hour and
expressway, the number of reports from lane 4 (the exit ramp) and the time
of the earliest one.  It counts reports, not vehicles, and both directions
count.  The other functions here widen it to every lane, to any window
length, and to distinct vehicles.

Each is one filter and one hash aggregate.  The filter and the column
pruning reach the Parquet scan; the aggregate combines map-side, so the
shuffle carries at most one row per task, window and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.rows import with_values
from roadwatch.functions.windows import HOUR_SECONDS, check_window_seconds, window_start

EXIT_LANE = 4  # lane 4 is the exit ramp

# Relative standard deviation asked of the distinct-vehicle sketch.  Small
# groups need the finer sketch: one collision among six vehicles is 17% off.
APPROX_VEHICLES_RSD = 0.005


def _lane_reports(reports: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return with_values(reports.select("time", "xway", "lane", *extra))


def lane_report_counts(reports: DataFrame, window_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Per window, expressway and lane: earliest report time and report count.

    Columns: first_time, xway, lane, n_reports.
    """
    window_seconds = check_window_seconds(window_seconds)
    return (_lane_reports(reports)
            .groupBy(window_start(F.col("time"), window_seconds).alias("window_start"),
                     "xway", "lane")
            .agg(F.min("time").alias("first_time"), F.count(F.lit(1)).alias("n_reports"))
            .select("first_time", "xway", "lane", "n_reports"))


def exit_lane_counts_windowed(reports: DataFrame, window_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Exit-lane reports per window and expressway, for any window length.

    Columns: window_start, first_time, xway, n_reports.
    """
    window_seconds = check_window_seconds(window_seconds)
    return (_lane_reports(reports)
            .filter(F.col("lane") == EXIT_LANE)
            .groupBy(window_start(F.col("time"), window_seconds).alias("window_start"), "xway")
            .agg(F.min("time").alias("first_time"), F.count(F.lit(1)).alias("n_reports"))
            .select("window_start", "first_time", "xway", "n_reports"))


def exit_lane_counts(reports: DataFrame, window_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Per hour and expressway: time of the earliest exit-lane report and their number.

    Columns: first_time, xway, lane (always 4), n_reports.  The time is the
    earliest report's, not the hour's start; hours without exit reports give
    no row.
    """
    return (exit_lane_counts_windowed(reports, window_seconds)
            .select("first_time", "xway", F.lit(EXIT_LANE).alias("lane"), "n_reports"))


def exit_lane_vehicles(reports: DataFrame, window_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Per hour and expressway: distinct exit-lane vehicles and exit-lane reports.

    Columns: window_start, xway, n_vehicles, n_reports.  The shared default
    id 0 counts as one vehicle.  Spark plans the distinct count as a
    two-level aggregate: first on (window, xway, vid), which collapses
    repeated vehicles map-side, then on (window, xway).
    """
    window_seconds = check_window_seconds(window_seconds)
    return (_lane_reports(reports, ("vid",))
            .filter(F.col("lane") == EXIT_LANE)
            .groupBy(window_start(F.col("time"), window_seconds).alias("window_start"), "xway")
            .agg(F.countDistinct("vid").alias("n_vehicles"), F.count(F.lit(1)).alias("n_reports"))
            .select("window_start", "xway", "n_vehicles", "n_reports"))


def exit_lane_vehicles_approx(reports: DataFrame, window_seconds: int = HOUR_SECONDS,
                              rsd: float = APPROX_VEHICLES_RSD) -> DataFrame:
    """Estimated distinct exit-lane vehicles per hour and expressway.

    Columns: window_start, xway, est_vehicles.  A HyperLogLog++ sketch per
    group replaces the exact distinct count: sketches merge map-side, so no
    shuffle by vehicle is needed and memory per group stays fixed however
    many vehicles there are.
    """
    window_seconds = check_window_seconds(window_seconds)
    return (_lane_reports(reports, ("vid",))
            .filter(F.col("lane") == EXIT_LANE)
            .groupBy(window_start(F.col("time"), window_seconds).alias("window_start"), "xway")
            .agg(F.approx_count_distinct("vid", rsd).cast("double").alias("est_vehicles"))
            .select("window_start", "xway", "est_vehicles"))


# Reference SQL (DuckDB) over position_reports for the lane reports.
EXIT_LANE_COUNTS_SQL = """
SELECT min(time) AS first_time, xway, 4 AS lane, count(*) AS n_reports
FROM position_reports
WHERE lane = 4 AND time IS NOT NULL AND xway IS NOT NULL
GROUP BY floor(time / 3600), xway
"""

LANE_REPORT_COUNTS_SQL = """
SELECT min(time) AS first_time, xway, lane, count(*) AS n_reports
FROM position_reports
WHERE time IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL
GROUP BY floor(time / 3600), xway, lane
"""

EXIT_LANE_COUNTS_WINDOWED_SQL = """
SELECT CAST(floor(time / 900) AS BIGINT) * 900 AS window_start, min(time) AS first_time,
       xway, count(*) AS n_reports
FROM position_reports
WHERE lane = 4 AND time IS NOT NULL AND xway IS NOT NULL
GROUP BY 1, xway
"""

EXIT_LANE_VEHICLES_SQL = """
SELECT CAST(floor(time / 3600) AS BIGINT) * 3600 AS window_start, xway,
       count(DISTINCT vid) AS n_vehicles, count(*) AS n_reports
FROM position_reports
WHERE lane = 4 AND time IS NOT NULL AND xway IS NOT NULL AND vid IS NOT NULL
GROUP BY 1, xway
"""
