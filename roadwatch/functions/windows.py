"""Tumbling event-time windows over whole-second report times.

A window of ``w`` seconds covers ``[w*k, w*k + w)``, aligned to time 0.  The
alignment is a floor, so a negative time falls into a negative window.  The
window start is kept as a plain long so that windows work the same in batch
jobs and inside streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600  # the fixed window of the hourly reports

# Offset that maps a 32-bit signed xway onto [0, 2^32) so it sorts as unsigned.
_XWAY_BIAS = 1 << 31
_LOW_32_BITS = (1 << 32) - 1


def check_window_seconds(window_seconds: int) -> int:
    """Return ``window_seconds`` as an int, rejecting lengths below one second."""
    if isinstance(window_seconds, bool) or int(window_seconds) != window_seconds:
        raise ValueError(f"window_seconds must be a whole number, got {window_seconds!r}")
    window_seconds = int(window_seconds)
    if window_seconds <= 0:
        raise ValueError(f"window_seconds must be positive, got {window_seconds}")
    if window_seconds >= 1 << 31:
        raise ValueError(f"window_seconds must fit in 32 bits, got {window_seconds}")
    return window_seconds


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def window_start(time: Column, window_seconds) -> Column:
    """Start of the tumbling window holding ``time`` (a long, in seconds).

    ``window_seconds`` may be an int or a column (one length per row, as when
    several speed checks with different windows run in one job).
    """
    length = _as_column(window_seconds).cast("long")
    return time.cast("long") - F.pmod(time.cast("long"), length)


def first_report_key(time: Column, start: Column, xway: Column) -> Column:
    """Pack (time within the window, xway) into one long.

    The minimum of this key over a group is its earliest report, and among
    reports at that time the lowest xway.  Packing both into a long keeps the
    aggregate a hash aggregate with map-side partial results; a struct-valued
    ``min`` would force a sort-based aggregate over every input row.  The
    offset within a window is below 2^31, so the key never overflows.
    """
    offset = (time.cast("long") - start.cast("long"))
    return F.shiftleft(offset, 32) + (xway.cast("long") + F.lit(_XWAY_BIAS))


def first_time_of(key: Column, start: Column) -> Column:
    """The earliest report time encoded in a :func:`first_report_key`."""
    return start.cast("long") + F.shiftright(key, 32)


def first_xway_of(key: Column) -> Column:
    """The xway of the earliest report encoded in a :func:`first_report_key`."""
    return (key.bitwiseAND(F.lit(_LOW_32_BITS)) - F.lit(_XWAY_BIAS)).cast("int")
