"""Correct published exit-lane counts that miss late reports.

The continuous job publishes an hour's counts when the hour closes and drops
what comes later.  Once all reports are in, the complete counts tell which
published ones are short.  The published table is partitioned by hour; only
hours with a difference are rewritten, so a second run writes nothing and a
run that stopped halfway can be repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.windows import HOUR_SECONDS, window_start
from roadwatch.operators.exit_lanes import EXIT_LANE_COUNTS_SQL, exit_lane_counts
from roadwatch.session import work_area
from roadwatch.sources.sinks import replace_partitions, write_table
from roadwatch.sources.tables import POSITION_REPORTS_SCHEMA, read_position_reports, stream_table
from roadwatch.streaming import jobs

PUBLISHED_SCHEMA = "first_time long, xway int, n_reports long, window_start long"


def hourly_counts(counts: DataFrame) -> DataFrame:
    """Exit-lane counts with the hour that each belongs to."""
    return counts.select("first_time", "xway", "n_reports",
                         window_start(F.col("first_time"), HOUR_SECONDS).alias("window_start"))


def count_corrections(published: DataFrame, complete: DataFrame) -> DataFrame:
    """Hours and expressways whose published count is not the complete one.

    Both tables are :func:`hourly_counts`.  Where nothing was published, its
    time is null and its count 0.
    """
    before = published.select("window_start", "xway", F.col("first_time").alias("published_first_time"),
                              F.col("n_reports").alias("published_reports"))
    return (complete.join(before, ["window_start", "xway"], "left")
            .withColumn("published_reports", F.coalesce("published_reports", F.lit(0).cast("long")))
            .where("published_reports <> n_reports")
            .select("window_start", "xway", "published_first_time", "published_reports", "first_time",
                    "n_reports"))


def correct_published_counts(spark: SparkSession, reports: DataFrame, table: str) -> DataFrame:
    """Bring the published counts at ``table`` up to ``reports``; returns what was corrected."""
    published = spark.read.schema(PUBLISHED_SCHEMA).parquet(table)
    corrections = count_corrections(published, hourly_counts(exit_lane_counts(reports))).checkpoint(eager=True)
    changed = corrections.select("first_time", "xway", "n_reports", "window_start")
    unchanged = (published.join(changed.select("window_start").distinct(), "window_start", "left_semi")
                 .join(changed, ["window_start", "xway"], "left_anti"))
    hours = changed.unionByName(unchanged).checkpoint(eager=True)  # read before they are replaced
    if not hours.isEmpty():
        replace_partitions(hours, table, ("window_start",))
    return corrections


def exit_lane_count_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish exit-lane counts as reports arrive, then correct them for late reports."""
    area = work_area(spark, "exit_lane_count_corrections")
    job, state = jobs.exit_lane_counts_job(), os.path.join(area, "state")
    source = stream_table(spark, tables_dir, "position_reports", POSITION_REPORTS_SCHEMA)
    job.run_to_end(source, state, os.path.join(area, "checkpoint"))
    published = os.path.join(area, "published")
    write_table(hourly_counts(job.output(spark, state, "counts", jobs.EXIT_LANE_COUNTS_SCHEMA)),
                published, ("window_start",))
    return correct_published_counts(spark, read_position_reports(spark, tables_dir), published)


# Reference SQL (DuckDB).
EXIT_LANE_COUNT_CORRECTIONS_SQL = f"""
WITH published AS ({jobs.EXIT_LANE_COUNTS_STREAM_SQL}), complete AS ({EXIT_LANE_COUNTS_SQL})
SELECT CAST(floor(c.first_time / 3600) AS BIGINT) * 3600 AS window_start, c.xway,
       p.first_time AS published_first_time, coalesce(p.n_reports, 0) AS published_reports,
       c.first_time, c.n_reports
FROM complete c LEFT JOIN published p
  ON floor(p.first_time / 3600) = floor(c.first_time / 3600) AND p.xway = c.xway
WHERE coalesce(p.n_reports, 0) <> c.n_reports
"""
