"""Volume and speeds of traffic per hour and road segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.windows import HOUR_SECONDS, window_start
from roadwatch.sources.tables import REPORT_FIELDS

PLACE_AND_HOUR = ("window_start", "xway", "dir", "seg")


def segment_traffic(reports: DataFrame) -> DataFrame:
    """One row per hour, expressway, direction and segment with reports.

    ``reports`` hold no nulls and whole speeds of a small range.  Reports equal
    in all eight fields count once.  ``speed_85`` is the smallest reported
    speed that at least 85 % of the reports don't exceed.

    Speeds and vehicles are counted apart, both with a partial step before rows
    move: a segment's speeds are few, and so are a vehicle's rows in an hour.
    Both read the same exchange of distinct reports.
    """
    distinct = reports.select(*REPORT_FIELDS).distinct().withColumn(
        "window_start", window_start(F.col("time"), HOUR_SECONDS))
    speeds = distinct.groupBy(*PLACE_AND_HOUR).agg(
        F.count("*").alias("n_reports"), F.avg("speed").alias("avg_speed"),
        F.expr("percentile_disc(0.85) WITHIN GROUP (ORDER BY speed)").cast("int").alias("speed_85"))
    vehicles = distinct.groupBy(*PLACE_AND_HOUR).agg(F.count_distinct("vid").alias("n_vehicles"))
    return vehicles.join(speeds, list(PLACE_AND_HOUR))
