"""The per-vehicle window aggregate that the speed reports share.

Per tumbling window and vehicle: the number of reports, the speed sum, the
exact and the truncated mean, the earliest report time and the expressway of
the earliest report.  A vehicle is grouped by id alone, never by expressway:
one that changes expressway inside a window gets one average, credited to
the expressway of its earliest report (the lowest xway on equal times).

All aggregates are algebraic (count, sum, min of a packed long), so Spark
plans a hash aggregate with a map-side partial step: a vehicle id that holds
a large share of all reports (the shared default id 0) leaves each map task
as one partial row and never crowds a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.rows import with_values
from roadwatch.functions.windows import (HOUR_SECONDS, check_window_seconds,
                                         first_report_key, first_time_of,
                                         first_xway_of, window_start)

VEHICLE_COLUMNS = ("time", "vid", "speed", "xway")
# Optional exact decimal form of a decimal speed (see roadwatch.sources.text).
EXACT_SPEED = "speed_exact"

VEHICLE_WINDOW_SPEED_COLUMNS = ("window_start", "vid", "first_time", "xway", "n_reports",
                                "speed_sum", "avg_speed", "avg_speed_trunc")


def vehicle_partials(reports: DataFrame, window_seconds: int | Column = HOUR_SECONDS,
                     keys: tuple[str, ...] = ()) -> DataFrame:
    """Mergeable per-vehicle aggregates: n_reports, speed_sum and first_key.

    Partials with the same keys, window and vehicle merge with
    :func:`merge_vehicle_partials`.
    """
    if not isinstance(window_seconds, Column):
        window_seconds = check_window_seconds(window_seconds)
    sums = [F.count(F.lit(1)).alias("n_reports"), F.sum("speed").alias("speed_sum"),
            F.min(first_report_key(F.col("time"), F.col("window_start"),
                                   F.col("xway"))).alias("first_key")]
    if EXACT_SPEED in reports.columns:
        # Decimal speeds also sum exactly where each one has an exact form.
        sums += [F.sum(EXACT_SPEED).alias("speed_sum_exact"),
                 F.count(F.when(F.col(EXACT_SPEED).isNull(), 1)).alias("n_inexact")]
    return (reports
            .withColumn("window_start", window_start(F.col("time"), window_seconds))
            .groupBy(*keys, "window_start", "vid")
            .agg(*sums))


def merge_vehicle_partials(partials: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Combine partial rows of the same keys, window and vehicle."""
    sums = [F.sum("n_reports").alias("n_reports"), F.sum("speed_sum").alias("speed_sum"),
            F.min("first_key").alias("first_key")]
    if "speed_sum_exact" in partials.columns:
        sums += [F.sum("speed_sum_exact").alias("speed_sum_exact"),
                 F.sum("n_inexact").alias("n_inexact")]
    return partials.groupBy(*keys, "window_start", "vid").agg(*sums)


def finish_vehicle_partials(partials: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Turn merged partials into first_time, xway and the two averages."""
    integral = dict(partials.dtypes)["speed_sum"] in ("bigint", "int")
    trunc = F.expr("speed_sum div n_reports") if integral else F.lit(None).cast("bigint")
    return partials.select(
        *keys,
        "window_start", "vid",
        first_time_of(F.col("first_key"), F.col("window_start")).alias("first_time"),
        first_xway_of(F.col("first_key")).alias("xway"),
        "n_reports", "speed_sum",
        (F.col("speed_sum").cast("double") / F.col("n_reports")).alias("avg_speed"),
        trunc.alias("avg_speed_trunc"),
        *[c for c in ("speed_sum_exact", "n_inexact") if c in partials.columns])


def vehicle_window_aggregate(reports: DataFrame, window_seconds: int | Column = HOUR_SECONDS,
                             keys: tuple[str, ...] = ()) -> DataFrame:
    """Group reports by ``keys``, window and vehicle.

    ``reports`` must already be filtered and free of nulls in the columns it
    reads.  ``window_seconds`` is a length or a per-row column.  Returns
    ``keys``, ``window_start``, ``vid``, ``first_time``, ``xway``,
    ``n_reports``, ``speed_sum``, ``avg_speed`` (exact) and
    ``avg_speed_trunc`` (rounded toward zero; null for a decimal speed sum).
    """
    return finish_vehicle_partials(vehicle_partials(reports, window_seconds, keys), keys)


def vehicle_window_speed(reports: DataFrame, window_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Per window and vehicle over all reports with time, vid, speed and xway set.

    Rows with a null in one of those columns are ignored; repeated rows all
    count, and out-of-range values are used as they are.
    """
    clean = with_values(reports.select(*VEHICLE_COLUMNS))
    return vehicle_window_aggregate(clean, window_seconds).select(*VEHICLE_WINDOW_SPEED_COLUMNS)


# Reference SQL (DuckDB) for vehicle_window_speed with one-hour windows.
VEHICLE_WINDOW_SPEED_SQL = """
SELECT CAST(floor(time / 3600) AS BIGINT) * 3600 AS window_start, vid,
       min(time) AS first_time,
       first(xway ORDER BY time, xway) AS xway,
       count(*) AS n_reports,
       CAST(sum(speed) AS BIGINT) AS speed_sum,
       CAST(sum(speed) AS DOUBLE) / count(*) AS avg_speed,
       CAST(sum(speed) AS BIGINT) // count(*) AS avg_speed_trunc
FROM position_reports
WHERE time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL
GROUP BY 1, 2
"""
