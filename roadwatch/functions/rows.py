"""Helpers for selecting and joining rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys of a few numbers each that may be broadcast, some 20 MB.
BROADCAST_KEYS = 500_000
# Tasks that the rows of one key are dealt over when there are more keys.
KEY_SHARES = 16


def all_present(*columns: str) -> Column:
    """True when none of ``columns`` is null.

    Unlike ``DataFrame.dropna``, a NaN counts as present: it is a value that
    a report must see (a NaN speed makes its vehicle's mean NaN), not a gap.
    """
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns], F.lit(True))


def with_values(df: DataFrame, *columns: str) -> DataFrame:
    """The rows of ``df`` with no null in ``columns`` (all columns when none are named)."""
    return df.filter(all_present(*(columns or df.columns)))


def join_per_key(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``table``, a stored table with one row per ``keys``, to many rows per key.

    A plain join gathers all rows of a key in one task, and so does every
    later grouping by these and further columns.  Here few keys are broadcast,
    and the rows stay where they are; with more, each key's rows are dealt over
    several tasks.
    """
    if table.count() <= BROADCAST_KEYS:
        return rows.join(F.broadcast(table), keys, how)
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(KEY_SHARES)).cast("int")
    copies = table.withColumn("key_share", F.explode(F.sequence(F.lit(0), F.lit(KEY_SHARES - 1))))
    return rows.withColumn("key_share", share).join(copies, [*keys, "key_share"], how).drop("key_share")
