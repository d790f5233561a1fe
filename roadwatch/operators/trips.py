"""Trips of vehicles: their reports, cut wherever a vehicle was silent for long.

A sorted pass over all reports of a vehicle would put the shared default id 0
into one task.  Reports of the same ``gap_seconds`` long slot always belong to
one trip, so slots are aggregated first, with a map-side partial step.  Only
one row per vehicle and slot is then ordered by time to find the gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.rows import with_values
from roadwatch.functions.windows import (HOUR_SECONDS, check_window_seconds, first_report_key,
                                         first_time_of, first_xway_of, window_start)

GAP_SECONDS = 120
VEHICLE = ("vid", "xway", "dir")


def numbered_trips(slots: DataFrame, keys: tuple[str, ...], gap_seconds: int) -> DataFrame:
    """Add ``trip`` to slots (start_time, end_time): it rises after more than ``gap_seconds`` of silence."""
    in_order = Window.partitionBy(*keys).orderBy("start_time")
    silent = F.col("start_time") - F.lag("end_time").over(in_order)
    return slots.withColumn("new", (F.coalesce(silent, F.lit(0)) > gap_seconds).cast("int")).withColumn(
        "trip", F.sum("new").over(in_order))


def vehicle_trips(reports: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per trip: where and when it began and ended, and its mean speed.

    Reports of one vehicle, expressway and direction form a trip as long as
    each comes at most ``gap_seconds`` after the one before.  ``start_seg``
    and ``end_seg`` are the segments at the first and last time, the smallest
    if several were reported.  Reports without a speed count but don't enter
    ``avg_speed``; those with another null are ignored.
    """
    gap_seconds = check_window_seconds(gap_seconds)
    kept = with_values(reports.select("time", "speed", "seg", *VEHICLE), "time", "seg", *VEHICLE)
    slot, time = F.col("slot"), F.col("time")
    # The latest time with the smallest segment is the largest key of time and reversed segment.
    slots = kept.withColumn("slot", window_start(time, gap_seconds)).groupBy(*VEHICLE, "slot").agg(
        F.min(first_report_key(time, slot, F.col("seg"))).alias("first"),
        F.max(first_report_key(time, slot, -1 - F.col("seg"))).alias("last"),
        F.count("*").alias("n_reports"), F.sum("speed").alias("speed_sum"),
        F.count("speed").alias("n_speeds"))
    slots = slots.select(
        *VEHICLE, first_time_of(F.col("first"), slot).alias("start_time"),
        first_time_of(F.col("last"), slot).alias("end_time"),
        first_xway_of(F.col("first")).alias("start_seg"),
        (-1 - first_xway_of(F.col("last"))).alias("end_seg"), "n_reports", "speed_sum", "n_speeds")
    return numbered_trips(slots, VEHICLE, gap_seconds).groupBy(*VEHICLE, "trip").agg(
        F.min_by("start_seg", "start_time").alias("start_seg"),
        F.max_by("end_seg", "end_time").alias("end_seg"),
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.sum("n_reports").alias("n_reports"),
        F.try_divide(F.sum("speed_sum").cast("double"), F.sum("n_speeds")).alias("avg_speed")).select(
        *VEHICLE, "start_time", "end_time", "start_seg", "end_seg", "n_reports", "avg_speed")


def peak_traffic(trips: DataFrame) -> DataFrame:
    """Per hour, expressway and direction: the most vehicles on the road at once, and since when.

    ``trips`` are those of :func:`vehicle_trips`.  A vehicle is on the road at
    every second from its trip's start to its end, and counts in each hour it
    touches.  Vehicles that come and go are added up per second before they are
    ordered, so no task sorts more than the 3,600 seconds of an hour.
    ``peak_time`` is the earliest second with the largest number.
    """
    road = ("window_start", "xway", "dir")
    hours = trips.select("xway", "dir", "start_time", "end_time", F.explode(F.sequence(
        window_start(F.col("start_time"), HOUR_SECONDS), window_start(F.col("end_time"), HOUR_SECONDS),
        F.lit(HOUR_SECONDS).cast("long"))).alias("window_start"))
    came = F.struct(F.greatest("start_time", "window_start").alias("second"), F.lit(1).alias("change"))
    gone = F.struct((F.col("end_time") + 1).alias("second"), F.lit(-1).alias("change"))
    changes = (hours.select(*road, F.inline(F.array(came, gone)))
               .where(F.col("second") < F.col("window_start") + HOUR_SECONDS)
               .groupBy(*road, "second").agg(F.sum("change").alias("change")))
    present = changes.withColumn("n_vehicles", F.sum("change").over(
        Window.partitionBy(*road).orderBy("second")))
    peak = F.max(F.struct("n_vehicles", (-F.col("second")).alias("earliness")))
    return present.groupBy(*road).agg(peak.alias("peak")).select(
        *road, "peak.n_vehicles", (-F.col("peak.earliness")).alias("peak_time"))


# Reference SQL (DuckDB): every report ordered by time.
VEHICLE_TRIPS_SQL = f"""
WITH marked AS (
  SELECT *, coalesce(time - lag(time) OVER (PARTITION BY vid, xway, dir ORDER BY time)
                     > {GAP_SECONDS}, false) AS new
  FROM position_reports
  WHERE time IS NOT NULL AND vid IS NOT NULL AND xway IS NOT NULL AND dir IS NOT NULL
    AND seg IS NOT NULL),
trips AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY vid, xway, dir ORDER BY time
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip
  FROM marked)
SELECT vid, xway, dir, min(time) AS start_time, max(time) AS end_time,
       first(seg ORDER BY time, seg) AS start_seg, first(seg ORDER BY time DESC, seg) AS end_seg,
       count(*) AS n_reports, sum(speed)::DOUBLE / nullif(count(speed), 0) AS avg_speed
FROM trips GROUP BY vid, xway, dir, trip
"""

# Reference SQL (DuckDB): vehicles counted at every second at which an hour or a trip starts.
PEAK_TRAFFIC_SQL = f"""
WITH trips AS ({VEHICLE_TRIPS_SQL}),
hours AS (
  SELECT *, unnest(generate_series(CAST(floor(start_time / {HOUR_SECONDS}) AS BIGINT),
                                   CAST(floor(end_time / {HOUR_SECONDS}) AS BIGINT))) AS h FROM trips),
seconds AS (SELECT DISTINCT h, xway, dir, greatest(start_time, h * {HOUR_SECONDS}) AS s FROM hours),
present AS (
  SELECT h, xway, dir, s, count(*) AS n FROM seconds JOIN hours USING (h, xway, dir)
  WHERE s BETWEEN start_time AND end_time GROUP BY ALL)
SELECT h * {HOUR_SECONDS} AS window_start, xway, dir, max(n) AS n_vehicles,
       first(s ORDER BY n DESC, s) AS peak_time
FROM present GROUP BY h, xway, dir
"""
