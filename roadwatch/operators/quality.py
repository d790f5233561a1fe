"""Data-quality jobs over the landed report table.

The collector retransmits some reports and writes some rows twice, fields
can be null or out of their documented ranges, and the segment can disagree
with the position.  These jobs remove repeated deliveries, count the rows
breaking each documented rule, and write reports back out as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roadwatch.functions.formatting import report_line
from roadwatch.functions.rows import with_values
from roadwatch.sources.tables import REPORT_FIELDS

SEGMENT_FEET = 5280  # one segment is a mile


def dedup_reports(reports: DataFrame) -> DataFrame:
    """One row per distinct report, keeping its earliest arrival.

    Rows agreeing on all eight report fields (a null equals a null) are one
    report; the smallest ``recv_seq`` among them is kept.  Exact copies and
    retransmissions collapse, reports differing in any field stay apart.
    The aggregate is a hash aggregate with a map-side step, so a report
    repeated very often costs one partial row per task.
    """
    return (reports.groupBy(*REPORT_FIELDS)
            .agg(F.min("recv_seq").alias("recv_seq"))
            .select(*REPORT_FIELDS, "recv_seq"))


def _outside(column: str, low: int, high: int) -> F.Column:
    c = F.col(column)
    return (c < low) | (c > high)


# The documented range rules, in report order: (rule, condition).
def range_rules() -> list[tuple[str, F.Column]]:
    return [
        ("speed_range", _outside("speed", 0, 100)),
        ("xway_range", _outside("xway", 0, 9)),
        ("lane_range", _outside("lane", 0, 4)),
        ("dir_range", _outside("dir", 0, 1)),
        ("seg_range", _outside("seg", 0, 99)),
        ("pos_range", _outside("pos", 0, 527999)),
        ("seg_pos_mismatch", F.col("seg") != F.expr(f"pos div {SEGMENT_FEET}")),
        ("speed_null", F.col("speed").isNull()),
        ("lane_null", F.col("lane").isNull()),
        ("pos_null", F.col("pos").isNull()),
    ]


def broken_range() -> F.Column:
    """The first documented range that a report breaks, or null if it keeps to all of them."""
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in range_rules()
                        if name.endswith("_range")])


def report_range_violations(reports: DataFrame) -> DataFrame:
    """Rows breaking each documented rule: one row per rule, always all ten.

    A null never breaks a range or mismatch rule (the comparison is null,
    which ``count`` skips).  One pass computes every count; the ten counts
    are then turned into rows.
    """
    rules = range_rules()
    counts = reports.agg(*[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in rules])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, n_rows)")


def _incomplete() -> F.Column:
    any_null = F.lit(False)
    for c in REPORT_FIELDS:
        any_null = any_null | F.col(c).isNull()
    return any_null


def export_report_lines(reports: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Reports as text in the input format: eight comma-separated integers.

    Rows with a null among the eight fields cannot be written in that format
    and give no line; repeated rows are all kept.  Column: value.  With an
    ``observation``, the number of rows left out (``n_left_out``) is
    gathered while the lines are written, in the same pass.
    """
    fields = reports.select(*REPORT_FIELDS)
    if observation is not None:
        fields = fields.observe(observation,
                                F.count(F.when(_incomplete(), F.lit(1))).alias("n_left_out"))
    complete = with_values(fields)
    return complete.select(report_line(*[F.col(c) for c in REPORT_FIELDS]).alias("value"))


def count_incomplete_reports(reports: DataFrame) -> DataFrame:
    """Number of rows with a null among the eight report fields (left out of exports)."""
    return reports.agg(F.count(F.when(_incomplete(), F.lit(1))).alias("n_left_out"))


# Reference SQL (DuckDB) for the quality jobs.
DEDUP_REPORTS_SQL = """
SELECT time, vid, speed, xway, lane, dir, seg, pos, min(recv_seq) AS recv_seq
FROM position_reports GROUP BY ALL
"""

REPORT_RANGE_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT count(*) FILTER (WHERE speed NOT BETWEEN 0 AND 100) AS speed_range,
         count(*) FILTER (WHERE xway NOT BETWEEN 0 AND 9) AS xway_range,
         count(*) FILTER (WHERE lane NOT BETWEEN 0 AND 4) AS lane_range,
         count(*) FILTER (WHERE dir NOT BETWEEN 0 AND 1) AS dir_range,
         count(*) FILTER (WHERE seg NOT BETWEEN 0 AND 99) AS seg_range,
         count(*) FILTER (WHERE pos NOT BETWEEN 0 AND 527999) AS pos_range,
         count(*) FILTER (WHERE seg <> pos // 5280) AS seg_pos_mismatch,
         count(*) FILTER (WHERE speed IS NULL) AS speed_null,
         count(*) FILTER (WHERE lane IS NULL) AS lane_null,
         count(*) FILTER (WHERE pos IS NULL) AS pos_null
  FROM position_reports)
UNPIVOT (n_rows FOR rule IN (speed_range, xway_range, lane_range, dir_range, seg_range,
                             pos_range, seg_pos_mismatch, speed_null, lane_null, pos_null))
"""

EXPORT_REPORTS_CSV_SQL = """
SELECT concat_ws(',', time, vid, speed, xway, lane, dir, seg, pos) AS value
FROM position_reports
WHERE time IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL AND xway IS NOT NULL
  AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
"""
