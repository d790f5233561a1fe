"""Output formats of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vehicle_list(vids: Column) -> Column:
    """Render vehicle ids as ``[ 1 - 9 - 10 ]``, in ascending numeric order.

    One id gives ``[ 5 ]``.  Sorting happens on the numbers, before they
    become text, so 9 comes before 10.
    """
    as_text = F.sort_array(vids).cast("array<string>")
    return F.concat(F.lit("[ "), F.array_join(as_text, " - "), F.lit(" ]"))


def report_line(*fields: Column) -> Column:
    """Join integer fields into a comma-separated report line.

    Integers cast to text print as plain decimals: a minus sign when
    negative, no padding and no plus sign.
    """
    return F.concat_ws(",", *[f.cast("string") for f in fields])
