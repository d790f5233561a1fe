"""Congestion: unbroken periods of slow traffic in a segment, and jams along the road.

All reports are aggregated per segment and window first.  Runs of windows, and
the jams they join up to, are then found among these few rows, so a busy
segment costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.rows import with_values
from roadwatch.functions.windows import check_window_seconds, window_start
from roadwatch.operators.linking import connected_components
from roadwatch.sources.sinks import work_table

EPISODE_WINDOW = 300  # seconds
SLOW_BELOW = 40       # mph
PLACE = ("xway", "dir", "seg")


def _in_runs(slow: DataFrame, window_seconds: int) -> DataFrame:
    """Add ``run``, equal for consecutive windows of a place: there, start times rise as fast as row numbers."""
    number = F.row_number().over(Window.partitionBy(*PLACE).orderBy("start"))
    return slow.withColumn("run", F.col("start") - window_seconds * number.cast("long"))


def congestion_episodes(reports: DataFrame, window_seconds: int = EPISODE_WINDOW,
                        slow_below: int = SLOW_BELOW) -> DataFrame:
    """One row per longest run of consecutive slow windows of a segment and direction.

    A window is slow if it has reports and their exact mean speed is strictly
    below ``slow_below``.  ``start_time`` is the start of the first window,
    ``end_time`` the end of the last, and ``avg_speed`` the mean of all
    reports in between.  Reports with a null are ignored.
    """
    window_seconds = check_window_seconds(window_seconds)
    slow = (with_values(reports.select("time", "speed", *PLACE))
            .withColumn("start", window_start(F.col("time"), window_seconds))
            .groupBy(*PLACE, "start").agg(F.count("*").alias("n"), F.sum("speed").alias("speed_sum"))
            .where(F.col("speed_sum") < int(slow_below) * F.col("n")))
    return (_in_runs(slow, window_seconds)
            .groupBy(*PLACE, "run").agg(
                F.min("start").alias("start_time"),
                (F.max("start") + window_seconds).alias("end_time"),
                F.sum("n").alias("n_reports"),
                (F.sum("speed_sum").cast("double") / F.sum("n")).alias("avg_speed")).drop("run"))


def traffic_jams(reports: DataFrame, window_seconds: int = EPISODE_WINDOW,
                 slow_below: int = SLOW_BELOW) -> DataFrame:
    """One row per jam: slow windows that hang together along the road and through time.

    Slow windows are those of :func:`congestion_episodes`.  Two of one
    expressway and direction touch if they are the same period in neighbouring
    segments, or consecutive periods of one segment.  ``start_seg`` is the
    smallest segment that was slow at ``start_time``.  Reports without a vehicle
    id count in ``n_reports`` only; those with another null are ignored.
    """
    window_seconds = check_window_seconds(window_seconds)
    road = ("xway", "dir")
    # A vehicle's reports in a window become one row, which serves both the speeds and the vehicles.
    seen = work_table(
        with_values(reports.select("time", "speed", "vid", *PLACE), "time", "speed", *PLACE)
        .withColumn("start", window_start(F.col("time"), window_seconds))
        .groupBy(*PLACE, "start", "vid").agg(F.count("*").alias("n"), F.sum("speed").alias("speed_sum")),
        "vehicle_windows")
    slow = (seen.groupBy(*PLACE, "start").agg(F.sum("n").alias("n"), F.sum("speed_sum").alias("speed_sum"))
            .where(F.col("speed_sum") < int(slow_below) * F.col("n")))
    # Stored with their numbers, which another run of the same step might deal differently.
    slow = work_table(slow.select(*PLACE, "start", "n", F.monotonically_increasing_id().alias("id")),
                      "slow_windows")
    runs = _in_runs(slow, window_seconds).withColumn(
        "node", F.min("id").over(Window.partitionBy(*PLACE, "run")))
    along = Window.partitionBy(*road, "start").orderBy("seg")
    runs = work_table(runs.select(
        *PLACE, "start", "n", "node",
        F.when(F.lag("seg").over(along) == F.col("seg") - 1, F.lag("node").over(along)).alias("beside")),
        "slow_runs")
    jams = connected_components(runs.where("beside is not null").select(
        F.col("node").alias("a"), F.col("beside").alias("b")))
    windows = runs.join(jams, "node", "left").withColumn("jam", F.coalesce("component", "node"))
    vehicles = (seen.join(windows.select(*PLACE, "start", "jam"), [*PLACE, "start"])
                .select("jam", "vid").distinct().groupBy("jam").agg(F.count("vid").alias("n_vehicles")))
    first = F.min(F.struct("start", "seg"))
    return (windows.groupBy("jam", *road).agg(
        first["start"].alias("start_time"), first["seg"].alias("start_seg"),
        (F.max("start") + window_seconds).alias("end_time"),
        F.min("seg").alias("min_seg"), F.max("seg").alias("max_seg"), F.sum("n").alias("n_reports"))
        .join(vehicles, "jam")
        .select(*road, "start_time", "start_seg", "end_time", "min_seg", "max_seg", "n_vehicles", "n_reports"))


# Reference SQL (DuckDB): a new episode starts where the window before was not slow.
CONGESTION_EPISODES_SQL = f"""
WITH slow AS (
  SELECT xway, dir, seg, CAST(floor(time / {EPISODE_WINDOW}) AS BIGINT) AS w, count(*) AS n,
         sum(speed) AS total
  FROM position_reports
  WHERE time IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL AND dir IS NOT NULL
    AND seg IS NOT NULL
  GROUP BY ALL HAVING sum(speed) < {SLOW_BELOW} * count(*)),
marked AS (
  SELECT *, coalesce(lag(w) OVER p <> w - 1, true) AS new FROM slow
  WINDOW p AS (PARTITION BY xway, dir, seg ORDER BY w)),
episodes AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY xway, dir, seg ORDER BY w) AS episode FROM marked)
SELECT xway, dir, seg, min(w) * {EPISODE_WINDOW} AS start_time,
       (max(w) + 1) * {EPISODE_WINDOW} AS end_time, CAST(sum(n) AS BIGINT) AS n_reports,
       sum(total)::DOUBLE / sum(n) AS avg_speed
FROM episodes GROUP BY xway, dir, seg, episode
"""

# Reference SQL (DuckDB): every slow window takes the least number that it can reach.
TRAFFIC_JAMS_SQL = f"""
WITH RECURSIVE reports AS (
  SELECT *, CAST(floor(time / {EPISODE_WINDOW}) AS BIGINT) AS w FROM position_reports
  WHERE time IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL AND dir IS NOT NULL
    AND seg IS NOT NULL),
slow AS (
  SELECT xway, dir, seg, w, row_number() OVER (ORDER BY xway, dir, seg, w) AS id FROM reports
  GROUP BY xway, dir, seg, w HAVING sum(speed) < {SLOW_BELOW} * count(*)),
touching AS (
  SELECT a.id AS a, b.id AS b FROM slow a JOIN slow b
  ON a.xway = b.xway AND a.dir = b.dir AND abs(a.seg - b.seg) + abs(a.w - b.w) = 1),
reached AS (
  SELECT id, id AS jam FROM slow
  UNION
  SELECT t.b, r.jam FROM reached r JOIN touching t ON t.a = r.id WHERE r.jam < t.b),
jams AS (SELECT id, min(jam) AS jam FROM reached GROUP BY id)
SELECT xway, dir, min(w) * {EPISODE_WINDOW} AS start_time, first(seg ORDER BY w, seg) AS start_seg,
       (max(w) + 1) * {EPISODE_WINDOW} AS end_time, min(seg) AS min_seg, max(seg) AS max_seg,
       count(DISTINCT vid) AS n_vehicles, count(*) AS n_reports
FROM reports JOIN slow USING (xway, dir, seg, w) JOIN jams USING (id) GROUP BY jam, xway, dir
"""
