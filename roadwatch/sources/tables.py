"""The typed report tables.

``position_reports`` holds one row per report as the collector received it:
the eight integers of a position report plus ``recv_seq``, the collector's
arrival sequence number.  ``report_lines`` holds the raw text of landed
report files, one row per line.  ``speed_checks`` holds parameter sets for
the speeding-vehicle report.  Tables are Parquet, one per name, in a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadwatch.sources.sinks import is_folder

# The eight fields of a position report, in their order on a text line.
REPORT_FIELDS = ("time", "vid", "speed", "xway", "lane", "dir", "seg", "pos")

REPORT_SCHEMA = T.StructType([
    T.StructField("time", T.LongType()),    # event time, whole seconds
    T.StructField("vid", T.LongType()),     # vehicle (transponder) id
    T.StructField("speed", T.IntegerType()),  # mph, documented 0-100
    T.StructField("xway", T.IntegerType()),   # expressway, documented 0-9
    T.StructField("lane", T.IntegerType()),   # 0 entry, 1-3 travel, 4 exit
    T.StructField("dir", T.IntegerType()),    # 0 eastbound, 1 westbound
    T.StructField("seg", T.IntegerType()),    # mile segment, documented 0-99
    T.StructField("pos", T.IntegerType()),    # feet from the western end
])

POSITION_REPORTS_SCHEMA = T.StructType(
    REPORT_SCHEMA.fields + [T.StructField("recv_seq", T.LongType())])

REPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

SPEED_CHECKS_SCHEMA = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("window_seconds", T.IntegerType()),
    T.StructField("start_segment", T.IntegerType()),
    T.StructField("end_segment", T.IntegerType()),
    T.StructField("speed_limit", T.IntegerType()),
    T.StructField("label", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table, with its declared schema when given.

    A declared schema fixes column names and types instead of taking them
    from whatever files are present; later selects and filters still prune
    and push down into the scan.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def read_position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position reports with the fixed schema: the eight report integers and recv_seq."""
    return read_table(spark, tables_dir, "position_reports", POSITION_REPORTS_SCHEMA)


def read_report_lines(spark: SparkSession, tables_dir: str,
                      name: str = "report_lines") -> DataFrame:
    """Landed text of one kind of sender; ``camera_lines`` is laid out alike."""
    return read_table(spark, tables_dir, name, REPORT_LINES_SCHEMA)


def read_speed_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "speed_checks", SPEED_CHECKS_SCHEMA)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder as a stream of its files.

    A table stored as a single file is matched by a glob with the folder as
    base path, so the same call works for a single file and for a folder of
    landed part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("basePath", tables_dir).parquet(path + "*")
