"""Per-vehicle segment speeds and the fastest vehicle of each hour.

The segment report averages each vehicle's speed per hour inside one road
segment, over all directions, lanes and expressways, and truncates the mean
toward zero (50.5 gives 50).  The fastest-vehicle report keeps, per hour,
the vehicle with the highest truncated average; on a tie the lowest vehicle
id wins, so there is exactly one row per hour.

The hour is not an output column, so equal rows from different hours both
appear; results are multisets and are never deduplicated.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.rows import with_values
from roadwatch.functions.windows import HOUR_SECONDS
from roadwatch.operators.vehicle_speed import vehicle_window_aggregate

SEGMENT_COLUMNS = ("time", "vid", "speed", "xway", "seg")
SPEED_ROW_COLUMNS = ("vid", "xway", "avg_speed")

# Rank of a (truncated average, vehicle) pair, as one decimal: the average
# scaled past every vehicle id, plus the id mirrored so a lower id ranks
# higher.  2^63 - 1 - vid lies in [0, 2^64), below the scale of 10^20.
_RANK_SCALE = 10 ** 20
_LONG_MAX = (1 << 63) - 1


def _speed_rank(avg_speed: str = "avg_speed", vid: str = "vid"):
    scale = F.lit(Decimal(_RANK_SCALE)).cast("decimal(38,0)")
    scaled = F.col(avg_speed).cast("decimal(38,0)") * scale
    mirrored = F.lit(Decimal(_LONG_MAX)).cast("decimal(38,0)") - F.col(vid).cast("decimal(38,0)")
    return (scaled + mirrored).cast("decimal(38,0)")


def top_speed_per_group(rows: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
    """Per group, the row with the largest ``avg_speed``; the lowest ``vid`` on ties.

    Written as an aggregate (``max_by`` over a decimal rank) rather than a
    ranking window: the aggregate keeps only the best row per group in each
    task before the shuffle, while a window would sort every row of a group
    in one task.
    """
    ranked = rows.withColumn("speed_rank", _speed_rank())
    return (ranked.groupBy(*group_cols)
            .agg(F.max_by("vid", "speed_rank").alias("vid"),
                 F.max_by("xway", "speed_rank").alias("xway"),
                 F.max_by("avg_speed", "speed_rank").alias("avg_speed")))


def segment_vehicle_hours(reports: DataFrame, segment: int | None = None,
                          window_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Per hour, segment and vehicle: the truncated average speed.

    With ``segment`` set, only that segment's reports are read.  Columns:
    seg, window_start, vid, xway, avg_speed.
    """
    clean = with_values(reports.select(*SEGMENT_COLUMNS))
    if segment is not None:
        clean = clean.filter(F.col("seg") == int(segment))
    per_vehicle = vehicle_window_aggregate(clean, window_seconds, keys=("seg",))
    return per_vehicle.select("seg", "window_start", "vid", "xway",
                              F.col("avg_speed_trunc").alias("avg_speed"))


def segment_avg_speed(reports: DataFrame, segment: int) -> DataFrame:
    """Each vehicle's truncated average speed per hour in one segment.

    Columns: vid, xway, avg_speed.
    """
    return segment_vehicle_hours(reports, segment).select(*SPEED_ROW_COLUMNS)


def segment_avg_speed_all(reports: DataFrame) -> DataFrame:
    """Every segment at once (out-of-range segment values included).

    Columns: seg, window_start, vid, xway, avg_speed.
    """
    return segment_vehicle_hours(reports)


def fastest_vehicle_all(reports: DataFrame) -> DataFrame:
    """Per segment and hour, the vehicle with the highest truncated average.

    Columns: seg, window_start, vid, xway, avg_speed.
    """
    return (top_speed_per_group(segment_vehicle_hours(reports), ("seg", "window_start"))
            .select("seg", "window_start", "vid", "xway", "avg_speed"))


def fastest_from_segment_hours(hours: DataFrame) -> DataFrame:
    """The fastest vehicle per hour from :func:`segment_vehicle_hours` rows of one segment."""
    return top_speed_per_group(hours, ("window_start",)).select(*SPEED_ROW_COLUMNS)


def fastest_vehicle(reports: DataFrame, segment: int) -> DataFrame:
    """Per hour, the vehicle with the highest truncated average in one segment.

    Columns: vid, xway, avg_speed.
    """
    return fastest_from_segment_hours(segment_vehicle_hours(reports, segment))


def tag_segment_report(hours: DataFrame) -> DataFrame:
    """Both segment outputs from one set of per-vehicle hours, tagged by ``output``.

    Columns: output ('average' or 'fastest'), vid, xway, avg_speed.
    """
    averages = hours.select(F.lit("average").alias("output"), *SPEED_ROW_COLUMNS)
    fastest = fastest_from_segment_hours(hours).select(F.lit("fastest").alias("output"),
                                                       *SPEED_ROW_COLUMNS)
    return averages.unionByName(fastest)


def segment_speed_report(reports: DataFrame, segment: int) -> DataFrame:
    """The per-vehicle averages and the hourly fastest vehicle of one segment.

    Both come from the same per-vehicle aggregate; Spark reuses its shuffle
    output for the second branch, so the input is scanned once.
    """
    return tag_segment_report(segment_vehicle_hours(reports, segment))


# Reference SQL (DuckDB) for the segment reports, for segment 47.
SEGMENT_VEHICLE_HOURS_SQL = """
SELECT seg, CAST(floor(time / 3600) AS BIGINT) * 3600 AS window_start, vid,
       first(xway ORDER BY time, xway) AS xway,
       CAST(sum(speed) AS BIGINT) // count(*) AS avg_speed
FROM position_reports
WHERE time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL
  AND seg IS NOT NULL
GROUP BY seg, 2, vid
"""

SEGMENT_AVG_SPEED_SQL = f"""
SELECT vid, xway, avg_speed FROM ({SEGMENT_VEHICLE_HOURS_SQL}) WHERE seg = 47
"""

SEGMENT_AVG_SPEED_ALL_SQL = SEGMENT_VEHICLE_HOURS_SQL

FASTEST_VEHICLE_ALL_SQL = f"""
SELECT seg, window_start, vid, xway, avg_speed FROM ({SEGMENT_VEHICLE_HOURS_SQL})
QUALIFY row_number() OVER (PARTITION BY seg, window_start ORDER BY avg_speed DESC, vid) = 1
"""

FASTEST_VEHICLE_SQL = f"""
SELECT vid, xway, avg_speed FROM ({FASTEST_VEHICLE_ALL_SQL}) WHERE seg = 47
"""

SEGMENT_SPEED_REPORT_SQL = f"""
SELECT 'average' AS output, * FROM ({SEGMENT_AVG_SPEED_SQL})
UNION ALL
SELECT 'fastest' AS output, * FROM ({FASTEST_VEHICLE_SQL})
"""
