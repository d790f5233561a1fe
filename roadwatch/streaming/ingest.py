"""Continuous ingest of landed report lines.

As report files land, their valid lines are appended to the typed report
table and the others to a quarantine with a reason.  The lines of one report
file may be spread over several micro-batches.  Each batch:

1. parses its lines and removes repeated (file_name, line_no) rows;
2. skips lines that earlier batches loaded, so a redelivered file adds
   nothing; only the parts of that list are read that hold the batch's files;
3. writes typed rows, quarantined lines and the list of its lines, each to
   the ``batch_id=k`` partition of its table, replacing only that
   partition.

A batch that Spark runs again after a failure therefore rewrites the same
files, and the final tables hold every distinct line once, whatever the
batching, stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.plans.ingest import INGEST_REPORTS_QUARANTINE_SQL, TYPED_COLUMNS, TYPED_SCHEMA
from roadwatch.session import work_area
from roadwatch.sources import text
from roadwatch.sources.sinks import path_exists, read_partitions, replace_partitions
from roadwatch.sources.tables import REPORT_LINES_SCHEMA, stream_table


#: Loaded lines are listed in so many parts, by a hash of the file name.
FILE_BUCKETS = 256
LOADED_LINES_SCHEMA = "file_name string, line_no long, bucket int, batch_id long"
QUARANTINE_SCHEMA = "file_name string, line_no long, value string, reason string"


class ReportIngestStream:
    """Typed rows, quarantine and list of loaded lines under one target folder."""

    def __init__(self, target: str):
        self.target = target
        self.rows = os.path.join(target, "rows")
        self.quarantine = os.path.join(target, "quarantine")
        self.lines = os.path.join(target, "lines")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = text.distinct_lines(text.parse_lines(batch, text.REPORT_LINE))
        bucket = F.pmod(F.xxhash64("file_name"), F.lit(FILE_BUCKETS)).cast("int")
        if path_exists(spark, self.lines):
            touched = [r[0] for r in batch.select(bucket).distinct().collect()]
            loaded = (spark.read.schema(LOADED_LINES_SCHEMA).parquet(self.lines)
                      .filter(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
                      .select("file_name", "line_no"))
            parsed = parsed.join(loaded, ["file_name", "line_no"], "left_anti")
        parsed = parsed.withColumn("batch_id", F.lit(batch_id)).checkpoint(eager=True)
        valid = parsed.filter(F.col("problem").isNull()).select(*TYPED_COLUMNS, "batch_id")
        quarantined = parsed.filter(F.col("problem").isNotNull()).select(
            "file_name", "line_no", F.col("bad_value").alias("value"),
            F.col("problem").alias("reason"), "batch_id")
        loaded_lines = parsed.select("file_name", "line_no", bucket.alias("bucket"), "batch_id")
        replace_partitions(valid, self.rows, ("batch_id",))
        replace_partitions(quarantined, self.quarantine, ("batch_id",))
        replace_partitions(loaded_lines, self.lines, ("bucket", "batch_id"))

    def start(self, source: DataFrame, checkpoint_location: str,
              available_now: bool = True) -> StreamingQuery:
        writer = (source.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint_location))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def typed_rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TYPED_SCHEMA).parquet(self.rows).select(*TYPED_COLUMNS)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine)


#: What tells a file's content: its number of lines and four sums over their hashes.
CONTENT = ("n_lines", "sum_0", "sum_1", "sum_2", "sum_3")
CONTENTS_SCHEMA = ("file_name string, n_lines long, sum_0 long, sum_1 long, sum_2 long, sum_3 long, "
                   "bucket int, batch_id long")
SKIPPED_FILES_SCHEMA = "file_name string, repeats string, batch_id long"


def file_contents(lines: DataFrame) -> DataFrame:
    """Per file: when it landed and a fingerprint of its numbered lines (``CONTENT``).

    Each distinct line is hashed with its number, and the hashes are combined
    by exclusive or, so a file is never sorted or gathered in one task.
    """
    landed = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    hashed = lines.select("file_name", F.sha2(F.concat_ws(":", "line_no", "value"), 256)
                          .alias("line_hash")).distinct()
    sums = [F.bit_xor(F.xxhash64(F.lit(i), "line_hash")).alias(f"sum_{i}") for i in range(4)]
    return (hashed.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"), *sums)
            .join(landed, "file_name"))


class ResentFileIngestStream(ReportIngestStream):
    """Continuous ingest that loads a file sent again under another name only once.

    Of the files with the same lines under the same numbers, the first to land
    is loaded and the others are listed with the file they repeat.  All lines
    of a file must come in one micro-batch, and files in the order in which
    they landed.
    """

    def __init__(self, target: str):
        super().__init__(target)
        self.contents = os.path.join(target, "contents")
        self.skipped = os.path.join(target, "skipped_files")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = (file_contents(batch)
                 .withColumn("bucket", F.pmod("sum_0", F.lit(FILE_BUCKETS)).cast("int"))
                 .checkpoint(eager=True))
        # The first to land of each content in this batch; one of an earlier batch goes before it.
        first = files.groupBy("bucket", *CONTENT).agg(
            F.min(F.struct("landed_at", "file_name"))["file_name"].alias("first_file"))
        touched = {row[0] for row in files.select("bucket").distinct().collect()}
        earlier = read_partitions(spark, self.contents, CONTENTS_SCHEMA, "bucket", touched)
        if earlier is not None:
            known = (earlier.filter(F.col("batch_id") < batch_id)
                     .select(*CONTENT, F.col("file_name").alias("known_file")))
            first = (first.join(known, list(CONTENT), "left")
                     .withColumn("first_file", F.coalesce("known_file", "first_file"))
                     .withColumn("is_new", F.col("known_file").isNull()).drop("known_file"))
        else:
            first = first.withColumn("is_new", F.lit(True))
        files = files.join(first.drop("bucket"), list(CONTENT)).checkpoint(eager=True)
        loaded = files.filter(F.col("is_new") & (F.col("file_name") == F.col("first_file")))
        skipped = files.filter(F.col("file_name") != F.col("first_file"))
        super().process_batch(batch.join(loaded.select("file_name"), "file_name", "left_semi"), batch_id)
        replace_partitions(skipped.select("file_name", F.col("first_file").alias("repeats"))
                           .withColumn("batch_id", F.lit(batch_id)), self.skipped, ("batch_id",))
        replace_partitions(loaded.select("file_name", *CONTENT, "bucket")
                           .withColumn("batch_id", F.lit(batch_id)), self.contents, ("bucket", "batch_id"))

    def skipped_files(self, spark: SparkSession) -> DataFrame:
        """Every file not loaded, and the file that it ``repeats``."""
        return spark.read.schema(SKIPPED_FILES_SCHEMA).parquet(self.skipped).select("file_name", "repeats")


def ingest_reports_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay landed lines through the continuous ingest; returns the typed rows."""
    target, checkpoint = _work_folders(spark, "ingest_reports_stream")
    return _replay(spark, tables_dir, "report_lines", ReportIngestStream(target), checkpoint)


def ingest_reports_stream_redelivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay lines with files sent again under other names; returns the typed rows."""
    target, checkpoint = _work_folders(spark, "ingest_reports_stream_redelivery")
    return _replay(spark, tables_dir, "resent_lines", ResentFileIngestStream(target), checkpoint)


def _work_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    area = work_area(spark, name)
    return os.path.join(area, "reports"), os.path.join(area, "checkpoint")


def _replay(spark: SparkSession, tables_dir: str, table: str, job: ReportIngestStream,
            checkpoint: str) -> DataFrame:
    query = job.start(stream_table(spark, tables_dir, table, REPORT_LINES_SCHEMA), checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return job.typed_rows(spark)


# Reference SQL (DuckDB): contents are compared as whole lists of numbered lines.
INGEST_REPORTS_STREAM_REDELIVERY_SQL = f"""
WITH rows AS ({INGEST_REPORTS_QUARANTINE_SQL.replace("report_lines", "resent_lines")}),
files AS (
  SELECT file_name, min(landed_at) AS landed_at,
         list(DISTINCT {{'line_no': line_no, 'value': value}}) AS content
  FROM resent_lines GROUP BY file_name),
first_files AS (
  SELECT file_name FROM files
  QUALIFY row_number() OVER (PARTITION BY list_sort(content) ORDER BY landed_at, file_name) = 1)
SELECT rows.* FROM rows JOIN first_files USING (file_name)
"""
