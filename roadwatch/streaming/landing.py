"""Exit-lane counts straight from a landing folder of report files.

Collectors land report files (headerless lines of comma-separated
integers) into a folder.  This job reads each file whole as it lands, so a
file is one row and validating it is a per-row expression: a file with any
line the job cannot read is rejected whole (a count from part of a file
would be silently incomplete) and reported with its first unreadable line.
Lines of accepted files feed an hourly event-time count with a zero-delay
watermark; each hour's rows are appended once the stream has passed the
hour's end.

This is Spark's own stateful streaming (watermark, window, append mode,
checkpoint).  A report is late when a report of an earlier micro-batch had
already passed its hour; Spark's file source never re-reads a file it has
seen, so a file landed again under the same name adds nothing.

An open hour is one row of state per expressway, so the state lies in few
partitions.  Every micro-batch runs a task for each, and each task reports to
the driver on all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.functions.fields import field_text, split_fields, strict_integer
from roadwatch.functions.windows import HOUR_SECONDS
from roadwatch.operators.exit_lanes import EXIT_LANE
from roadwatch.sources import text

#: Partitions of the counts' state; a checkpoint keeps the number it was made with.
STATE_PARTITIONS = 8


def landed_files(spark: SparkSession, landing_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of whole landed files: ``file_path`` and ``content``."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing_dir)
    return files.select(F.col("_metadata.file_path").alias("file_path"),
                        F.col("value").alias("content"))


def checked_files(files: DataFrame) -> DataFrame:
    """Add ``lines`` and ``first_bad_line`` (0 when the file is accepted)."""
    return (files.withColumn("lines", text.file_lines(F.col("content")))
            .withColumn("first_bad_line", text.first_unreadable_line(F.col("lines"),
                                                                     text.EXIT_LANE_LINE)))


def rejected_landed_files(checked: DataFrame) -> DataFrame:
    """Each rejected file with its first unreadable line's number and text."""
    return (checked.filter(F.col("first_bad_line") > 0)
            .select("file_path", F.col("first_bad_line").alias("line_no"),
                    F.element_at("lines", F.col("first_bad_line").cast("int")).alias("value")))


def exit_lane_counts_from_files(checked: DataFrame,
                                window_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Hourly exit-lane counts over the lines of accepted files, closed by the watermark."""
    fields = split_fields(F.col("line"))
    reports = (checked.filter(F.col("first_bad_line") == 0)
               .select(F.explode("lines").alias("line"))
               .select(strict_integer(field_text(fields, 0)).cast("long").alias("time"),
                       strict_integer(field_text(fields, 3)).alias("xway"),
                       strict_integer(field_text(fields, 4)).alias("lane"))
               .filter(F.col("lane") == EXIT_LANE)
               .withColumn("event_time", F.timestamp_seconds("time"))
               .withWatermark("event_time", "0 seconds"))
    return (reports.groupBy(F.window("event_time", f"{window_seconds} seconds"), "xway")
            .agg(F.min("time").alias("first_time"), F.count(F.lit(1)).alias("n_reports"))
            .select("first_time", "xway", F.lit(EXIT_LANE).alias("lane"), "n_reports"))


def start_exit_lane_counts(spark: SparkSession, landing_dir: str, output_dir: str,
                           checkpoint_dir: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the counts and the rejected-file report; both append Parquet files."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    # A query copies the session's settings when it starts.
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), STATE_PARTITIONS))
    try:
        return _start_queries(spark, landing_dir, output_dir, checkpoint_dir, available_now,
                              max_files_per_trigger)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def _start_queries(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                   available_now: bool, max_files_per_trigger: int | None) -> list[StreamingQuery]:
    checked = checked_files(landed_files(spark, landing_dir, max_files_per_trigger))
    queries = []
    for name, df in (("counts", exit_lane_counts_from_files(checked)),
                     ("rejected_files", rejected_landed_files(checked))):
        writer = (df.writeStream.outputMode("append").format("parquet")
                  .option("path", os.path.join(output_dir, name))
                  .option("checkpointLocation", os.path.join(checkpoint_dir, name)))
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries
