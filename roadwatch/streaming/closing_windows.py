"""Windowed stream jobs with exact zero-lateness semantics.

A report is late, and dropped, when some earlier arrival (smaller
``recv_seq``) that passed the same filter had already reached the end of
the report's window.  Spark's own watermark moves only between
micro-batches, so whether a report counts would depend on how arrivals were
cut into batches.  These jobs apply the rule per arrival instead, so the
result is the same for any batching, stop and restart:

* each micro-batch finds its late arrivals from the smallest ``recv_seq`` of
  every window (:func:`roadwatch.operators.arrival.mark_late`) and the largest
  time carried over from earlier batches;
* accepted rows are reduced to mergeable partial aggregates per window and
  key, stored in a state folder partitioned by blocks of window ends;
* windows whose end the stream has now passed are merged from their
  partials and emitted, once, to the outputs;
* at the end of a finite input, :meth:`WindowedStreamJob.flush` emits the
  windows still open.

Every write of batch ``k`` replaces only the ``batch_id=k`` partitions it
owns, and batch ``k`` reads only state of batches before it, so a batch
that Spark runs again after a failure rewrites the same files.  Spark's own
checkpoint records which batches are done.

State is read by folder: a batch reads the latest record of progress and the
partials of the windows it closes, so what it reads does not grow with the
number of batches before it.  Partials of closed windows are not read again.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.functions.rows import join_per_key
from roadwatch.functions.windows import window_start
from roadwatch.operators.arrival import mark_late
from roadwatch.sources.sinks import partition_values, path_exists, replace_partitions

# Batch id under which the end-of-input flush is recorded; it sorts after
# every real micro-batch.
FLUSH_BATCH_ID = (1 << 62)
# Largest time: recorded by the flush, so any later arrival is late.
END_OF_TIME = (1 << 62)
# Partials are stored in folders by blocks of window ends this long, so that
# finding the windows that close reads few folders without making one folder
# per (possibly one-minute) window.
END_BLOCK_SECONDS = 3600


def _end_block(window_end: Column) -> Column:
    return F.floor(window_end.cast("double") / END_BLOCK_SECONDS).cast("long")


@dataclass(frozen=True)
class WindowedStreamJob:
    """A windowed report run continuously over arriving reports.

    ``prepare`` filters a micro-batch to the rows the job reads (no nulls in
    them) and must keep ``time`` and the columns of ``order``, in whose order
    reports arrive.  ``window_seconds`` is a
    length or the name of a per-row column (one length per speed check).
    ``partial`` turns accepted rows, carrying ``window_start`` and
    ``window_end``, into mergeable rows keyed by ``window_end`` and the job's
    keys; ``merge`` combines partials of closed windows; ``emit`` turns merged
    rows into one DataFrame per named output.  With ``lateness_keys``,
    lateness is judged separately per key value, which must have one window
    length.  ``read``, called with a micro-batch, its id and the state folder,
    turns batches of something else into reports.
    """

    prepare: Callable[[DataFrame], DataFrame]
    window_seconds: int | str
    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    emit: Callable[[DataFrame], dict[str, DataFrame]]
    lateness_keys: tuple[str, ...] = ()
    order: tuple[str, ...] = ("recv_seq",)
    read: Callable[[DataFrame, int, str], DataFrame] | None = None

    # ---------------------------------------------------------------- layout

    @staticmethod
    def paths(state_dir: str) -> dict[str, str]:
        return {name: os.path.join(state_dir, name)
                for name in ("progress", "partials", "outputs", "late")}

    def _window_length(self) -> Column:
        if isinstance(self.window_seconds, str):
            return F.col(self.window_seconds).cast("long")
        return F.lit(int(self.window_seconds)).cast("long")

    # ---------------------------------------------------------------- state

    def _progress_before(self, spark: SparkSession, state_dir: str, batch_id: int):
        """Largest time seen before ``batch_id``: a number, or per key a DataFrame.

        Each batch records the running maximum so far, so the latest record
        (and that of a flush, which closes every window) is enough.
        """
        path = self.paths(state_dir)["progress"]
        recorded = partition_values(spark, path, "batch_id")
        needed = [b for b in recorded if b < batch_id][-1:] + [b for b in recorded if b == FLUSH_BATCH_ID]
        if not needed:
            return None
        seen = spark.read.parquet(*[os.path.join(path, f"batch_id={b}") for b in needed])
        if self.lateness_keys:
            return seen.groupBy(*self.lateness_keys).agg(F.max("max_time").alias("carried_max"))
        return seen.agg(F.max("max_time")).first()[0]

    # ---------------------------------------------------------------- batches

    def process_batch(self, batch: DataFrame, batch_id: int, state_dir: str) -> None:
        """Apply one micro-batch: drop late rows, store partials, emit closed windows."""
        # The filtered rows are read several times (partials, late count, new maxima): keep them
        # for the batch; a lost executor's part is recomputed from the batch's files.
        if self.read is not None:
            batch = self.read(batch, batch_id, state_dir)
        rows = self.prepare(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process_rows(rows, batch_id, state_dir)
        finally:
            rows.unpersist()

    def _process_rows(self, rows: DataFrame, batch_id: int, state_dir: str) -> None:
        if rows.count() == 0:  # nothing arrives late, closes a window or moves time on
            return
        spark = rows.sparkSession
        paths = self.paths(state_dir)
        keys = list(self.lateness_keys)
        carried = self._progress_before(spark, state_dir, batch_id)
        length = self._window_length()
        placed = (rows.withColumn("window_start", window_start(F.col("time"), length))
                  .withColumn("window_end", F.col("window_start") + length))
        tagged = mark_late(placed, keys=self.lateness_keys, carried=carried, order=self.order)
        partials = (self.partial(tagged.filter(~F.col("late")))
                    .withColumn("end_block", _end_block(F.col("window_end")))
                    .withColumn("batch_id", F.lit(batch_id)))
        replace_partitions(partials, paths["partials"], ("end_block", "batch_id"))
        late = tagged.agg(F.count(F.when(F.col("late"), 1)).alias("n_late"))
        replace_partitions(late.withColumn("batch_id", F.lit(batch_id)), paths["late"], ("batch_id",))

        # The largest time per key, late reports included: a small aggregate of the batch.
        new_max = rows.groupBy(*keys).agg(F.max("time").alias("batch_max")).checkpoint(eager=True)
        if keys:
            bounds = (new_max.join(carried, keys, "full") if isinstance(carried, DataFrame)
                      else new_max.withColumn("carried_max", F.lit(None).cast("long")))
        else:
            bounds = new_max.withColumn("carried_max", F.lit(carried).cast("long"))
        bounds = bounds.withColumn("max_time", F.greatest("batch_max", "carried_max"))
        self._emit_closed(spark, state_dir, batch_id, bounds)
        replace_partitions(bounds.select(*keys, "max_time").withColumn("batch_id", F.lit(batch_id)),
                           paths["progress"], ("batch_id",))

    def _emit_closed(self, spark: SparkSession, state_dir: str, batch_id: int,
                     bounds: DataFrame) -> None:
        """Merge and write the windows that close within ``bounds``.

        A window closes when the largest time seen reaches its end; those
        closing now have ``carried_max < window_end <= max_time``.
        """
        paths = self.paths(state_dir)
        keys = list(self.lateness_keys)
        limits = bounds.select(*keys, F.coalesce("carried_max", F.lit(-END_OF_TIME)).alias("low"),
                               F.col("max_time").alias("high"))
        overall = limits.agg(F.min("low").alias("low"), F.max("high").alias("high")).first()
        if overall["high"] is None:
            return
        low, high = overall["low"], overall["high"]
        partials = self._partials_between(spark, state_dir, low, high)
        if partials is None:
            return
        partials = partials.filter(F.col("batch_id") <= batch_id)
        if keys:
            partials = (join_per_key(partials, limits.checkpoint(eager=True), keys)
                        .filter((F.col("window_end") > F.col("low"))
                                & (F.col("window_end") <= F.col("high")))
                        .drop("low", "high"))
        closed = self.merge(partials.drop("batch_id", "end_block"))
        for name, out in self.emit(closed).items():
            replace_partitions(out.withColumn("batch_id", F.lit(batch_id)),
                               os.path.join(paths["outputs"], name), ("batch_id",))

    def _partials_between(self, spark: SparkSession, state_dir: str, low: int,
                          high: int) -> DataFrame | None:
        """Partials of the windows with ``low < window_end <= high``, if there are any."""
        path = self.paths(state_dir)["partials"]
        length = 1 if isinstance(self.window_seconds, str) else int(self.window_seconds)
        first_end, last_end = (low // length + 1) * length, high // length * length
        blocks = [b for b in partition_values(spark, path, "end_block")
                  if first_end // END_BLOCK_SECONDS <= b <= last_end // END_BLOCK_SECONDS]
        if first_end > last_end or not blocks:
            return None
        return (spark.read.option("basePath", path)
                .parquet(*[os.path.join(path, f"end_block={b}") for b in blocks])
                .filter((F.col("window_end") > low) & (F.col("window_end") <= high)))

    def flush(self, spark: SparkSession, state_dir: str) -> None:
        """End of input: emit every window still open, then close the stream for good.

        Only for a finite input; afterwards every arrival counts as late.
        """
        paths = self.paths(state_dir)
        keys = list(self.lateness_keys)
        if not path_exists(spark, paths["progress"]):
            return
        seen = spark.read.parquet(paths["progress"]).filter(F.col("batch_id") < FLUSH_BATCH_ID)
        bounds = (seen.groupBy(*keys).agg(F.max("max_time").alias("carried_max"))
                  .withColumn("max_time", F.lit(END_OF_TIME).cast("long")))
        self._emit_closed(spark, state_dir, FLUSH_BATCH_ID, bounds)
        replace_partitions(bounds.select(*keys, "max_time")
                           .withColumn("batch_id", F.lit(FLUSH_BATCH_ID)),
                           paths["progress"], ("batch_id",))

    # ---------------------------------------------------------------- running

    def start(self, source: DataFrame, state_dir: str, checkpoint_location: str,
              available_now: bool = True) -> StreamingQuery:
        """Start the job on a streaming DataFrame of what it reads."""
        writer = (source.writeStream
                  .foreachBatch(lambda df, batch_id: self.process_batch(df, batch_id, state_dir))
                  .option("checkpointLocation", checkpoint_location))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_to_end(self, source: DataFrame, state_dir: str, checkpoint_location: str) -> None:
        """Process everything available, then flush: a finite replay of a stream."""
        query = self.start(source, state_dir, checkpoint_location)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        self.flush(source.sparkSession, state_dir)

    def output(self, spark: SparkSession, state_dir: str, name: str, schema) -> DataFrame:
        """Everything emitted so far to output ``name`` (without its batch id)."""
        path = os.path.join(self.paths(state_dir)["outputs"], name)
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        # Windows may all have closed without a row to emit, so no file need hold the schema.
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def late_count(self, spark: SparkSession, state_dir: str) -> int:
        """Number of late (dropped) reports so far."""
        path = self.paths(state_dir)["late"]
        if not path_exists(spark, path):
            return 0
        return spark.read.parquet(path).agg(F.sum("n_late")).first()[0] or 0
