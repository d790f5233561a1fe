"""Arrival order: which reports came after their window had closed.

A stream with zero allowed lateness closes a window as soon as it has seen
a report at or beyond the window's end, and drops every report for that
window that arrives afterwards.  The question "was this report late?" is
therefore: is the largest time among all earlier arrivals (smaller
``recv_seq``) at or beyond the end of this report's window?

That running maximum over arrival order is computed without sending every
row to one task:

1. Rows with the same ``recv_seq`` are copies of one arrival; they collapse
   first (map-side), keeping their number, so even a huge group of copies
   becomes one row.  The collapsed arrivals are stored in the shared
   checkpoint folder, since the next steps read them twice.
2. Arrivals are cut into ranges of equally many ``recv_seq`` numbers, so a
   range never holds more arrivals than numbers, whatever the input's size.
3. Inside a range, a window function sorted by ``recv_seq`` gives the running
   maximum of the earlier rows of the same range.
4. The maxima of whole ranges are a far smaller table of the same kind.  Their
   running maximum is found in the same way and joined to the ranges' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.rows import join_per_key
from roadwatch.functions.windows import HOUR_SECONDS, check_window_seconds, window_start
from roadwatch.sources.sinks import work_table

# Consecutive arrival numbers whose rows one task sorts when computing running maxima.
ARRIVALS_PER_RANGE = 1 << 18
# Times that ranges are cut into ranges again; at most 2^64 / 2^(3 * 18) = 1,024 are left then.
RANGE_LEVELS = 3
# Rows one task writes when the copies of one arrival are listed again.
COPIES_PER_TASK = 1_000_000


def collapse_copies(rows: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per distinct value of ``columns`` with its number of ``copies``."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def expand_copies(rows: DataFrame, copies_col: str = "copies",
                  copies_per_task: int | None = None) -> DataFrame:
    """List each row ``copies_col`` times (and drop that column).

    Copies are first cut into chunks of ``copies_per_task`` (by default
    ``COPIES_PER_TASK``) that are spread over tasks, so a row standing for
    very many copies is not expanded by a single task.
    """
    copies_per_task = copies_per_task or COPIES_PER_TASK
    n = F.col(copies_col)
    chunked = (rows
               .withColumn("copy_chunk", F.explode(F.sequence(
                   F.lit(0).cast("long"), F.expr(f"({copies_col} - 1) div {copies_per_task}"))))
               .withColumn("chunk_copies", F.least(
                   F.lit(copies_per_task).cast("long"),
                   n - F.col("copy_chunk") * F.lit(copies_per_task))))
    spread = chunked.repartition(*[c for c in rows.columns if c != copies_col], "copy_chunk")
    return (spread
            .withColumn("copy", F.explode(F.array_repeat(F.lit(True),
                                                         F.col("chunk_copies").cast("int"))))
            .drop(copies_col, "copy_chunk", "chunk_copies", "copy"))


def _with_earlier_max(rows: DataFrame, keys: tuple[str, ...], number: str, value: str,
                      per_range: int, levels: int) -> DataFrame:
    """Add ``earlier_max``: the largest ``value`` among rows of the same keys with a smaller ``number``."""
    if not levels:
        earlier = Window.partitionBy(*keys).orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("earlier_max", F.max(value).over(earlier))
    part = f"range_{levels}"
    ranged = rows.withColumn(part, F.expr(
        f"{number} div {per_range} - if({number} % {per_range} < 0, 1, 0)"))
    totals = ranged.groupBy(*keys, part).agg(F.max(value).alias("range_max"))
    before = _with_earlier_max(totals, keys, part, "range_max", per_range, levels - 1).select(
        *keys, part, F.col("earlier_max").alias("before_range"))
    earlier = Window.partitionBy(*keys, part).orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("within_range", F.max(value).over(earlier))
            .join(before, [*keys, part], "left")
            .withColumn("earlier_max", F.greatest("before_range", "within_range"))
            .drop(part, "before_range", "within_range"))


def with_max_time_before(rows: DataFrame, *, seq_col: str = "recv_seq", time_col: str = "time",
                         keys: tuple[str, ...] = (), carried: DataFrame | int | None = None,
                         arrivals_per_range: int = ARRIVALS_PER_RANGE) -> DataFrame:
    """Add ``max_time_before``: the largest ``time_col`` among earlier arrivals.

    Earlier means a smaller ``seq_col`` with the same ``keys``.  ``rows``
    must hold one row per (keys, seq) - see :func:`collapse_copies`.
    ``carried``, when given, is the maximum already seen before these rows
    (earlier micro-batches of a stream): a number, or with ``keys`` a
    DataFrame of ``keys`` and ``carried_max``.
    The column is null when nothing came before.
    """
    tagged = _with_earlier_max(work_table(rows, "arrivals"), keys, seq_col, time_col,
                               arrivals_per_range, RANGE_LEVELS)
    before = [F.col("earlier_max")]
    if isinstance(carried, DataFrame):
        tagged = tagged.join(carried.select(*keys, "carried_max"), list(keys), "left")
        before.append(F.col("carried_max"))
    else:
        before.append(F.lit(carried).cast("long"))
    return tagged.withColumn("max_time_before", F.greatest(*before)).drop("earlier_max", "carried_max")


def mark_late(rows: DataFrame, *, keys: tuple[str, ...] = (),
              carried: DataFrame | int | None = None,
              order: tuple[str, ...] = ("recv_seq",)) -> DataFrame:
    """Add ``late``: an earlier arrival had reached the row's ``window_end``.

    Such an arrival lies in a later window of the same ``keys``, so a row is
    late exactly when some later window holds a smaller ``recv_seq``.  Only a
    table of one row per window is sorted for that, never the rows, and a
    window's rows are not gathered in one task either.  Rows that arrive in the
    order of several columns name them in ``order``.  ``carried`` is the largest
    time seen before these rows, as in :func:`with_max_time_before`.
    """
    later = (Window.partitionBy(*keys).orderBy(F.desc("window_end"))
             .rowsBetween(Window.unboundedPreceding, -1))
    *coarse, last = order
    firsts = rows.groupBy(*keys, "window_end", *coarse).agg(F.min(last).alias(last))
    seq = F.struct(*order) if coarse else F.col(last)
    if coarse:  # a minimum of structs sorts its rows, so it gets few of them
        firsts = firsts.groupBy(*keys, "window_end").agg(F.min(seq).alias("first_seq"))
    else:
        firsts = firsts.withColumnRenamed(last, "first_seq")
    windows = (firsts
               .withColumn("closed_by", F.min("first_seq").over(later)))
    if isinstance(carried, DataFrame):
        windows = windows.join(carried.select(*keys, "carried_max"), list(keys), "left")
    else:
        windows = windows.withColumn("carried_max", F.lit(carried).cast("long"))
    windows = windows.select(*keys, "window_end", "closed_by",
                             (F.col("carried_max") >= F.col("window_end")).alias("was_closed"))
    late = F.col("was_closed") | (seq > F.col("closed_by"))
    return (join_per_key(rows, work_table(windows, "windows"), [*keys, "window_end"], "left")
            .withColumn("late", F.coalesce(late, F.lit(False))).drop("closed_by", "was_closed"))


def late_flag(window_seconds, time_col: str = "time") -> F.Column:
    """True when an earlier arrival had reached the end of this row's window."""
    end = window_start(F.col(time_col), window_seconds) + (
        window_seconds if isinstance(window_seconds, F.Column) else F.lit(window_seconds))
    return F.coalesce(F.col("max_time_before") >= end, F.lit(False))


def late_reports(reports: DataFrame, window_seconds: int = HOUR_SECONDS,
                 arrivals_per_range: int = ARRIVALS_PER_RANGE) -> DataFrame:
    """Reports a zero-lateness stream of ``window_seconds`` windows would drop.

    All rows count as arrivals, with no filter.  Exact copies are each
    listed.  Columns: recv_seq, time, vid, max_time_before.
    """
    window_seconds = check_window_seconds(window_seconds)
    rows = reports.select("recv_seq", "time", "vid")
    arrivals = collapse_copies(rows, ["recv_seq", "time", "vid"])
    tagged = with_max_time_before(arrivals, arrivals_per_range=arrivals_per_range)
    late = tagged.filter(late_flag(window_seconds))
    return expand_copies(late).select("recv_seq", "time", "vid", "max_time_before")


# Reference SQL (DuckDB) for late_reports with one-hour windows.
LATE_REPORTS_SQL = """
WITH seqs AS (SELECT recv_seq, max(time) AS t FROM position_reports GROUP BY recv_seq),
before AS (
  SELECT recv_seq, max(t) OVER (ORDER BY recv_seq ROWS BETWEEN UNBOUNDED PRECEDING
                                AND 1 PRECEDING) AS max_time_before
  FROM seqs)
SELECT p.recv_seq, p.time, p.vid, b.max_time_before
FROM position_reports p JOIN before b USING (recv_seq)
WHERE b.max_time_before >= (CAST(floor(p.time / 3600) AS BIGINT) + 1) * 3600
"""
