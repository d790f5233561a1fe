"""Average-speed enforcement: how fast vehicles covered a road section.

Speeds come from the distance between a vehicle's first and last position and
the time between them, not from the speeds it reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.rows import with_values
from roadwatch.functions.windows import (check_window_seconds, first_report_key, first_time_of,
                                         first_xway_of, window_start)
from roadwatch.operators.quality import SEGMENT_FEET
from roadwatch.operators.speeding import EASTBOUND
from roadwatch.operators.trips import GAP_SECONDS, numbered_trips

VEHICLE = ("vid", "xway")


def section_speeding(reports: DataFrame, start_segment: int, end_segment: int, limit: int,
                     gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per eastbound passage of the section that was faster than ``limit`` mph.

    The section runs from the start of ``start_segment`` to the end of
    ``end_segment``, by position.  A vehicle's reports there form one passage
    as long as each comes at most ``gap_seconds`` after the one before.  If a
    vehicle reported several positions at the first or last time, those that
    make the distance shortest count.  Reports with a null are ignored.

    As with trips, reports are aggregated per vehicle and slot of
    ``gap_seconds`` before anything is ordered by time.
    """
    gap_seconds = check_window_seconds(gap_seconds)
    slot, time = F.col("slot"), F.col("time")
    kept = (with_values(reports.select("time", "dir", "pos", *VEHICLE))
            .where((F.col("dir") == EASTBOUND) & (F.col("pos") >= start_segment * SEGMENT_FEET)
                   & (F.col("pos") < (end_segment + 1) * SEGMENT_FEET)))
    # With reversed positions, the least key is the first time at its largest position, and the
    # largest key the last time at its smallest.
    key = first_report_key(time, slot, -1 - F.col("pos"))
    slots = kept.withColumn("slot", window_start(time, gap_seconds)).groupBy(*VEHICLE, "slot").agg(
        F.min(key).alias("first"), F.max(key).alias("last"))
    slots = slots.select(*VEHICLE, first_time_of(F.col("first"), slot).alias("start_time"),
                         first_time_of(F.col("last"), slot).alias("end_time"),
                         (-1 - first_xway_of(F.col("first"))).alias("start_pos"),
                         (-1 - first_xway_of(F.col("last"))).alias("end_pos"))
    seconds, feet = F.col("end_time") - F.col("start_time"), F.col("distance_feet").cast("long")
    return (numbered_trips(slots, VEHICLE, gap_seconds).groupBy(*VEHICLE, "trip").agg(
        (F.max_by("end_pos", "end_time") - F.min_by("start_pos", "start_time")).alias("distance_feet"),
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"))
        .where((seconds > 0) & (feet * 3600 > seconds * (int(limit) * SEGMENT_FEET)))
        .select(*VEHICLE, "start_time", "end_time", "distance_feet",
                (feet * 3600 / (seconds * SEGMENT_FEET)).alias("avg_speed")))


def section_speeding_sql(start_segment: int, end_segment: int, limit: int) -> str:
    """Reference SQL (DuckDB): every report ordered by time."""
    return f"""
WITH kept AS (
  SELECT * FROM position_reports
  WHERE dir = 0 AND pos >= {start_segment} * 5280 AND pos < ({end_segment} + 1) * 5280
    AND time IS NOT NULL AND vid IS NOT NULL AND xway IS NOT NULL),
marked AS (
  SELECT *, coalesce(time - lag(time) OVER (PARTITION BY vid, xway ORDER BY time)
                     > {GAP_SECONDS}, false) AS new FROM kept),
passages AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY vid, xway ORDER BY time
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS passage
  FROM marked),
ends AS (
  SELECT vid, xway, min(time) AS start_time, max(time) AS end_time,
         first(pos ORDER BY time DESC, pos) - first(pos ORDER BY time, pos DESC) AS distance_feet
  FROM passages GROUP BY vid, xway, passage)
SELECT *, distance_feet / 5280 / ((end_time - start_time) / 3600) AS avg_speed FROM ends
WHERE end_time > start_time AND distance_feet * 3600 > {limit} * 5280 * (end_time - start_time)
"""
