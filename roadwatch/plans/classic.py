"""The three classic report jobs, from landed text files to CSV outputs.

Each takes the folder (or file) of landed report files and the output
paths as arguments:

* :func:`run_exit_lane_job` - hourly exit-lane counts per expressway;
* :func:`run_speeding_job` - speeding eastbound vehicles in a segment range;
* :func:`run_segment_job` - hourly per-vehicle averages in one segment and
  the hourly fastest vehicle, to two outputs.

Every parameter is required.  Lines are read strictly, and a file holding a
line the job cannot read is rejected whole and listed, with its first such
line, under ``rejected_path`` (by default beside the first output).
Outputs are headerless comma-separated rows and replace their targets.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from roadwatch.operators import exit_lanes, speeding
from roadwatch.plans.ingest import accepted_text
from roadwatch.plans.reports import write_segment_speed_report
from roadwatch.sources import text
from roadwatch.sources.sinks import write_csv


def _rejected(output_path: str, rejected_path: str | None) -> str:
    return rejected_path or output_path.rstrip("/") + "_rejected_files"


def run_exit_lane_job(spark: SparkSession, input_path: str, output_path: str,
                      rejected_path: str | None = None) -> None:
    lines = text.read_report_files(spark, input_path)
    with accepted_text(lines, text.EXIT_LANE_LINE, _rejected(output_path, rejected_path)) as ok:
        write_csv(exit_lanes.exit_lane_counts(ok), output_path)


def run_speeding_job(spark: SparkSession, input_path: str, output_path: str,
                     window_seconds: int, start_segment: int, end_segment: int,
                     speed_limit: int, rejected_path: str | None = None) -> None:
    lines = text.read_report_files(spark, input_path)
    with accepted_text(lines, text.SPEEDING_LINE, _rejected(output_path, rejected_path)) as ok:
        write_csv(speeding.speeding_vehicles(ok, window_seconds, start_segment, end_segment,
                                             speed_limit), output_path)


def run_segment_job(spark: SparkSession, input_path: str, segment: int, averages_path: str,
                    fastest_path: str, rejected_path: str | None = None) -> None:
    lines = text.read_report_files(spark, input_path)
    with accepted_text(lines, text.SEGMENT_LINE, _rejected(averages_path, rejected_path)) as ok:
        write_segment_speed_report(ok, segment, averages_path, fastest_path)
