"""Speeding vehicles over a stretch of road.

For each tumbling window, the eastbound reports inside an inclusive segment
range are averaged per vehicle (grouped by vehicle alone, credited to the
expressway of its earliest report).  A vehicle speeds when its exact mean is
strictly above the limit: 60.0 is not above 60, 60.5 is.  Per window and
expressway the report gives the earliest time among the speeding vehicles'
reports, their number and their ids as ``[ 9 - 10 ]``.

Plan: filter (pushed into the scan), per-vehicle hash aggregate, threshold,
then a second aggregate per window and expressway over the much smaller
per-vehicle rows.  The id list is the report's own output, one string per
window and expressway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.formatting import vehicle_list
from roadwatch.functions.rows import with_values
from roadwatch.functions.windows import check_window_seconds
from roadwatch.operators.vehicle_speed import EXACT_SPEED, vehicle_window_aggregate

EASTBOUND = 0  # direction 0 is eastbound

SPEEDING_COLUMNS = ("time", "vid", "speed", "xway", "dir", "seg")
SPEEDING_ROW_COLUMNS = ("window_start", "vid", "xway", "first_time", "n_reports", "avg_speed")

# Largest number of (check, segment block) rows expanded for the join of
# reports to speed checks; wider ranges use wider blocks.
MAX_EXPANDED_CHECK_SEGMENTS = 1_000_000
# Expanded check rows (about 40 bytes each) small enough to broadcast.
BROADCAST_CHECK_BLOCKS = 100_000


def above_limit(speed_limit, exact_decimal: bool = False) -> F.Column:
    """True when a vehicle's mean speed is strictly above ``speed_limit``.

    Integer speed sums compare exactly as ``sum > limit * n``.  With
    ``exact_decimal``, decimal speeds that all have an exact form compare
    their exact decimal sum the same way.  Otherwise the mean is compared,
    and a NaN mean never passes (Spark orders NaN above every number, so
    ``NaN > limit`` alone would be true).
    """
    limit = speed_limit if isinstance(speed_limit, F.Column) else F.lit(int(speed_limit))
    bound = limit.cast("long") * F.col("n_reports")
    exact = F.col("speed_sum") > bound
    by_mean = (F.col("avg_speed") > limit) & ~F.isnan(F.col("avg_speed"))
    result = F.when(F.col("avg_speed_trunc").isNotNull(), exact)
    if exact_decimal:
        result = result.when(F.col("n_inexact") == 0,
                             F.col("speed_sum_exact") > bound.cast("decimal(28,9)"))
    return result.otherwise(by_mean)


def eastbound_range_reports(reports: DataFrame, start_segment: int, end_segment: int,
                            direction: int = EASTBOUND, keep: tuple[str, ...] = ()) -> DataFrame:
    """Reports heading ``direction`` with ``start_segment <= seg <= end_segment``.

    Rows with a null among the columns the report reads are dropped.  A
    range with its start above its end keeps nothing.  ``keep`` names
    further columns to carry along.
    """
    start_segment, end_segment = int(start_segment), int(end_segment)
    return (with_values(reports.select(*keep, *SPEEDING_COLUMNS), *SPEEDING_COLUMNS)
            .filter((F.col("dir") == int(direction))
                    & (F.col("seg") >= start_segment) & (F.col("seg") <= end_segment)))


def speeding_vehicle_rows(reports: DataFrame, window_seconds: int, start_segment: int,
                          end_segment: int, speed_limit: int) -> DataFrame:
    """One row per window and speeding vehicle.

    Columns: window_start, vid, xway, first_time, n_reports, avg_speed.
    """
    window_seconds = check_window_seconds(window_seconds)
    exact = EXACT_SPEED in reports.columns
    kept = eastbound_range_reports(reports, start_segment, end_segment,
                                   keep=(EXACT_SPEED,) if exact else ())
    per_vehicle = vehicle_window_aggregate(kept, window_seconds)
    return (per_vehicle.filter(above_limit(speed_limit, exact_decimal=exact))
            .select(*SPEEDING_ROW_COLUMNS))


def summarize_speeding(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Group speeding-vehicle rows by ``keys``, window and expressway.

    Columns: ``keys``, first_time, xway, n_vehicles, vids.
    """
    return (rows.groupBy(*keys, "window_start", "xway")
            .agg(F.min("first_time").alias("first_time"),
                 F.count(F.lit(1)).alias("n_vehicles"),
                 F.collect_list("vid").alias("vid_array"))
            .select(*keys, "first_time", "xway", "n_vehicles",
                    vehicle_list(F.col("vid_array")).alias("vids")))


def speeding_vehicles(reports: DataFrame, window_seconds: int, start_segment: int,
                      end_segment: int, speed_limit: int) -> DataFrame:
    """Per window and expressway: earliest time, number and ids of speeding vehicles.

    Columns: first_time, xway, n_vehicles, vids.
    """
    rows = speeding_vehicle_rows(reports, window_seconds, start_segment, end_segment,
                                 speed_limit)
    return summarize_speeding(rows)


# ---------------------------------------------------------------- speed checks

def distinct_speed_checks(checks: DataFrame) -> DataFrame:
    """Configured checks, identical repeated rows once."""
    return checks.select("check_id", "window_seconds", "start_segment", "end_segment",
                         "speed_limit", "label").distinct()


def _check_problem() -> F.Column:
    return (F.when(F.col("window_seconds").isNull(), F.lit("window_seconds is null"))
            .when(F.col("window_seconds") <= 0, F.lit("window_seconds is not positive"))
            .when(F.col("speed_limit").isNull(), F.lit("speed_limit is null"))
            .when(F.col("start_segment").isNull() | F.col("end_segment").isNull(),
                  F.lit("segment range is incomplete")))


def valid_speed_checks(checks: DataFrame) -> DataFrame:
    """Checks that can run: a positive window and a limit.  A start segment
    above the end segment is valid and simply matches nothing."""
    return distinct_speed_checks(checks).filter(_check_problem().isNull()).drop("label")


def invalid_speed_checks(checks: DataFrame) -> DataFrame:
    """Checks that cannot run, each with the reason, instead of failing the job."""
    return (distinct_speed_checks(checks)
            .withColumn("reason", _check_problem())
            .filter(F.col("reason").isNotNull()))


def reports_per_check(reports: DataFrame, checks: DataFrame,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Pair each eastbound report with every valid check whose range holds its segment.

    A range join written as an equi-join: segments are cut into blocks of
    ``block`` consecutive values, each check is expanded to the blocks its
    range touches, each report joins the checks of its own block, and the
    exact range test runs after the join.  ``block`` is 1 (one row per
    check and segment) unless the ranges are so wide that the expanded side
    would pass ``MAX_EXPANDED_CHECK_SEGMENTS`` rows; it is then widened to
    keep that side bounded.  The expanded side is broadcast when its
    measured size allows, and shuffled on the block otherwise.
    """
    eastbound = (with_values(reports.select(*keep, *SPEEDING_COLUMNS), *SPEEDING_COLUMNS)
                 .filter(F.col("dir") == EASTBOUND))
    ranged = checks.filter(F.col("start_segment") <= F.col("end_segment"))
    span = ranged.agg(F.sum(F.col("end_segment").cast("long") - F.col("start_segment") + 1)
                      .alias("span")).first()["span"] or 0
    block = max(1, -(-span // MAX_EXPANDED_CHECK_SEGMENTS))

    def block_of(col: str) -> F.Column:
        c = F.col(col).cast("long")
        return (c - F.pmod(c, F.lit(block))) / block

    per_block = ranged.select(
        "check_id", "window_seconds", "speed_limit",
        F.col("start_segment").alias("check_start"), F.col("end_segment").alias("check_end"),
        F.explode(F.sequence(block_of("start_segment").cast("long"),
                             block_of("end_segment").cast("long"))).alias("seg_block"))
    n_blocks = per_block.count()
    if n_blocks <= BROADCAST_CHECK_BLOCKS:
        per_block = F.broadcast(per_block)
    paired = (eastbound.withColumn("seg_block", block_of("seg").cast("long"))
              .join(per_block, "seg_block")
              .filter(F.col("seg").between(F.col("check_start"), F.col("check_end"))))
    return paired.drop("seg_block", "check_start", "check_end")


def speeding_vehicles_by_check(reports: DataFrame, checks: DataFrame) -> DataFrame:
    """The speeding-vehicle report for every valid speed check in one job.

    Each check brings its own window length, segment range and limit.
    Columns: check_id, first_time, xway, n_vehicles, vids.
    """
    paired = reports_per_check(reports, valid_speed_checks(checks))
    per_vehicle = vehicle_window_aggregate(
        paired, F.col("window_seconds"), keys=("check_id", "window_seconds", "speed_limit"))
    rows = per_vehicle.filter(above_limit(F.col("speed_limit")))
    return summarize_speeding(rows, keys=("check_id",))


# Reference SQL (DuckDB): window 1800 s, segments 44-50, limit 60.
SPEEDING_VEHICLE_ROWS_SQL = """
SELECT CAST(floor(time / 1800) AS BIGINT) * 1800 AS window_start, vid,
       first(xway ORDER BY time, xway) AS xway, min(time) AS first_time,
       count(*) AS n_reports, CAST(sum(speed) AS DOUBLE) / count(*) AS avg_speed
FROM position_reports
WHERE dir = 0 AND seg BETWEEN 44 AND 50
  AND time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL
GROUP BY 1, vid
HAVING sum(speed) > 60 * count(*)
"""

SPEEDING_VEHICLES_SQL = f"""
SELECT min(first_time) AS first_time, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY vid) || ' ]' AS vids
FROM ({SPEEDING_VEHICLE_ROWS_SQL})
GROUP BY window_start, xway
"""

SPEEDING_VEHICLES_BY_CHECK_SQL = """
WITH checks AS (
  SELECT DISTINCT check_id, window_seconds, start_segment, end_segment, speed_limit
  FROM speed_checks WHERE window_seconds > 0 AND speed_limit IS NOT NULL),
per_vehicle AS (
  SELECT c.check_id, CAST(floor(r.time / c.window_seconds) AS BIGINT) AS w, r.vid,
         first(r.xway ORDER BY r.time, r.xway) AS xway, min(r.time) AS first_time
  FROM position_reports r JOIN checks c
    ON r.seg BETWEEN c.start_segment AND c.end_segment
  WHERE r.dir = 0 AND r.time IS NOT NULL AND r.vid IS NOT NULL AND r.speed IS NOT NULL
    AND r.xway IS NOT NULL
  GROUP BY c.check_id, 2, r.vid, c.speed_limit
  HAVING sum(r.speed) > c.speed_limit * count(*))
SELECT check_id, min(first_time) AS first_time, xway, count(*) AS n_vehicles,
       '[ ' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY vid) || ' ]' AS vids
FROM per_vehicle GROUP BY check_id, w, xway
"""
