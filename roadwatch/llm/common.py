"""Helpers the corpus operators share: text columns, work tables and Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.sources.sinks import work_table
from roadwatch.sources.tables import read_table

#: The six ASCII white-space characters, and a pattern for a run of them.
WHITESPACE = "\t\n\x0b\x0c\r "
WHITESPACE_RUN = r"[\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Text bytes that one step of a Python task works on at a time.
SLICE_BYTES = 16 << 20
#: Rows of a few numbers each that may be broadcast, some 20 MB.
BROADCAST_ROWS = 500_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` is several times faster than ``translate`` and does the same
    unless the text has an upper-case letter beyond A-Z.
    """
    beyond = text.rlike(r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]")
    return F.when(beyond, F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """Narrow ``rows``, marked for broadcast if they are counted and few enough.

    A join then leaves the other side, such as whole texts, where it is.  With
    more rows Spark moves both sides.
    """
    few = rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(rows) if few else rows


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most`` bytes of text, or one row.

    After the last one, memory that Arrow has free goes back to the system, as
    Python workers outlive their tasks.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if batch.nbytes <= most:
            yield batch
            continue
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        yield batch.slice(start)
    batch = None
    pa.default_memory_pool().release_unused()
