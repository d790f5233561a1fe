"""From landed report text to a published table of traffic per hour and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.formatting import report_line
from roadwatch.operators.quality import broken_range
from roadwatch.operators.segment_traffic import segment_traffic
from roadwatch.plans.ingest import INGEST_REPORTS_QUARANTINE_SQL, parsed_once, split_parsed
from roadwatch.session import work_area
from roadwatch.sources import text
from roadwatch.sources.sinks import write_table
from roadwatch.sources.tables import REPORT_FIELDS, read_report_lines

SEGMENT_TRAFFIC_SCHEMA = T.StructType([
    T.StructField("window_start", T.LongType()), T.StructField("xway", T.IntegerType()),
    T.StructField("dir", T.IntegerType()), T.StructField("seg", T.IntegerType()),
    T.StructField("n_vehicles", T.LongType()), T.StructField("n_reports", T.LongType()),
    T.StructField("avg_speed", T.DoubleType()), T.StructField("speed_85", T.IntegerType())])


def write_segment_traffic(lines: DataFrame, traffic_target: str, quarantine_target: str) -> None:
    """Write the traffic table, and beside it the lines it leaves out, each with a reason.

    Left out are lines that can't be read, and reports with a value outside its
    documented range; the reason names the first such range.  Both targets are
    replaced.
    """
    with parsed_once(lines, text.REPORT_LINE) as parsed:
        readable, unreadable = split_parsed(parsed)
        checked = readable.withColumn("reason", broken_range())
        outside = checked.where("reason is not null").select(
            "file_name", "line_no", report_line(*[F.col(c) for c in REPORT_FIELDS]).alias("value"), "reason")
        write_table(unreadable.unionByName(outside), quarantine_target)
        write_table(segment_traffic(checked.where("reason is null")), traffic_target)


def segment_traffic_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly volume, mean speed and 85th-percentile speed of every segment, from raw text."""
    area = work_area(spark, "segment_traffic_lines")
    write_segment_traffic(read_report_lines(spark, tables_dir), f"{area}/traffic", f"{area}/quarantine")
    return spark.read.schema(SEGMENT_TRAFFIC_SCHEMA).parquet(f"{area}/traffic")


# Reference SQL (DuckDB): speeds ranked within each hour and segment.
SEGMENT_TRAFFIC_LINES_SQL = f"""
WITH reports AS (
  SELECT DISTINCT time, vid, speed, xway, lane, dir, seg, pos FROM ({INGEST_REPORTS_QUARANTINE_SQL})
  WHERE speed BETWEEN 0 AND 100 AND xway BETWEEN 0 AND 9 AND lane BETWEEN 0 AND 4
    AND dir BETWEEN 0 AND 1 AND seg BETWEEN 0 AND 99 AND pos BETWEEN 0 AND 527999),
ranked AS (
  SELECT *, CAST(floor(time / 3600) AS BIGINT) * 3600 AS window_start,
         row_number() OVER p AS n, count(*) OVER (PARTITION BY floor(time / 3600), xway, dir, seg) AS total
  FROM reports WINDOW p AS (PARTITION BY floor(time / 3600), xway, dir, seg ORDER BY speed))
SELECT window_start, xway, dir, seg, count(DISTINCT vid) AS n_vehicles, count(*) AS n_reports,
       sum(speed)::DOUBLE / count(*) AS avg_speed,
       min(speed) FILTER (WHERE 100 * n >= 85 * total) AS speed_85
FROM ranked GROUP BY window_start, xway, dir, seg
"""
