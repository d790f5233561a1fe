"""Landed report files as text: strict line parsing and whole-file validation.

A landed file is all rows of one ``file_name`` in ``report_lines``; a file
delivered twice repeats its rows exactly, so rows equal in (file_name,
line_no) count once.  A line is split at every comma and each job reads only
the fields it needs, so a bad value in an unread field goes unchecked.  A
job that needs a field it cannot read fails the whole file, never just the
line.

Parsing happens before any shuffle, so only the narrow parsed columns (and
the raw text of bad lines, for the quarantine) cross the network.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.fields import (exact_decimal, field_text, split_fields,
                                        strict_decimal, strict_integer)
from roadwatch.functions.rows import BROADCAST_KEYS


@dataclass(frozen=True)
class LineRule:
    """Which fields a job reads from a line, and how.

    ``integer_fields`` and ``decimal_fields`` hold (name, 0-based index,
    output type); integers must fit ``parse_type`` (32 bits, or 64 for the
    vehicle id) and are then widened to the output type.  With
    ``exact_below``, a decimal other than NaN must have an exact form (see
    :func:`~roadwatch.functions.fields.exact_decimal`) and be smaller in size.
    """

    min_fields: int
    integer_fields: tuple[tuple[str, int, str, str], ...]
    decimal_fields: tuple[tuple[str, int], ...] = ()
    exact_below: int | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        named = [(i, n) for n, i, _, _ in self.integer_fields] + [
            (i, n) for n, i in self.decimal_fields]
        exact = tuple(f"{n}_exact" for _, n in sorted(named) if n in dict(self.decimal_fields))
        return tuple(n for _, n in sorted(named)) + exact


def _int(name: str, index: int, output_type: str = "int") -> tuple[str, int, str, str]:
    return (name, index, "int", output_type)


# The full report: all eight fields, as the typed report table stores them.
REPORT_LINE = LineRule(8, (
    _int("time", 0, "bigint"), ("vid", 1, "bigint", "bigint"), _int("speed", 2),
    _int("xway", 3), _int("lane", 4), _int("dir", 5), _int("seg", 6), _int("pos", 7)))

# The exit-lane job reads time, xway and lane (fields 1, 4 and 5).
EXIT_LANE_LINE = LineRule(5, (_int("time", 0, "bigint"), _int("xway", 3), _int("lane", 4)))

# The speeding job reads time, vid, speed, xway, dir and seg; speed may be decimal.
SPEEDING_LINE = LineRule(7, (
    _int("time", 0, "bigint"), ("vid", 1, "bigint", "bigint"), _int("xway", 3),
    _int("dir", 5), _int("seg", 6)), (("speed", 2),))

# The same for senders that measure speed in decimals, all of which must count exactly.
EXACT_SPEEDING_LINE = replace(SPEEDING_LINE, exact_below=10 ** 9)

# The segment job reads time, vid, speed, xway and seg, all integers.
SEGMENT_LINE = LineRule(7, (
    _int("time", 0, "bigint"), ("vid", 1, "bigint", "bigint"), _int("speed", 2),
    _int("xway", 3), _int("seg", 6)))


def parse_lines(lines: DataFrame, rule: LineRule) -> DataFrame:
    """Parse each line by ``rule``.

    Returns file_name, line_no, the rule's fields (null when unreadable),
    ``problem`` (null for a readable line, else the first reason it is not)
    and ``bad_value`` (the raw line, kept only for unreadable lines).
    """
    fields = split_fields(F.col("value"))
    parsed: list[Column] = []
    checks: list[tuple[Column, str]] = [
        (F.size(fields) < rule.min_fields, f"fewer than {rule.min_fields} fields")]
    for name, index, parse_type, output_type in rule.integer_fields:
        parsed.append(strict_integer(field_text(fields, index), parse_type)
                      .cast(output_type).alias(name))
        checks.append((F.col(name).isNull(), f"{name} (field {index + 1}) is not a valid integer"))
    for name, index in rule.decimal_fields:
        parsed.append(strict_decimal(field_text(fields, index)).alias(name))
        parsed.append(exact_decimal(field_text(fields, index)).alias(f"{name}_exact"))
        checks.append((F.col(name).isNull(), f"{name} (field {index + 1}) is not a valid number"))
        if rule.exact_below:
            exact = F.coalesce(F.abs(F.col(f"{name}_exact")) < rule.exact_below, F.lit(False))
            checks.append((~exact & ~F.isnan(name), f"{name} (field {index + 1}) is too large or too fine"))
    # The first failing check in line order is the reported problem.
    problem = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        problem = F.when(cond, F.lit(reason)).otherwise(problem)
    return (lines.select("file_name", "line_no", "value", *parsed)
            .withColumn("problem", problem)
            .select("file_name", "line_no", *rule.columns, "problem",
                    F.when(F.col("problem").isNotNull(), F.col("value")).alias("bad_value")))


def distinct_lines(parsed: DataFrame) -> DataFrame:
    """Each (file_name, line_no) once.

    Redelivered rows are exact copies, so their parsed columns are equal and
    a plain ``distinct`` (a hash aggregate, combined map-side) removes them.
    """
    return parsed.distinct()


def file_status(parsed: DataFrame) -> DataFrame:
    """Per file: distinct lines, unreadable lines, the first unreadable line, accepted.

    ``parsed`` must hold each line once (see :func:`distinct_lines`).
    """
    bad = F.col("problem").isNotNull()
    return (parsed.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(bad, F.lit(1))).alias("n_bad"),
                 F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"))
            .withColumn("accepted", F.col("n_bad") == 0))


def accepted_lines(parsed: DataFrame, status: DataFrame) -> DataFrame:
    """The lines of files without any unreadable line.

    A semi join on the file name: the status side has one row per file, so
    adaptive execution broadcasts it when it is small and otherwise shuffles
    both sides, splitting a very large file's lines over several tasks.
    """
    good_files = status.filter(F.col("accepted")).select("file_name")
    return parsed.join(good_files, "file_name", "left_semi").drop("problem", "bad_value")


def rejected_files(parsed: DataFrame, status: DataFrame) -> DataFrame:
    """Each rejected file with its first unreadable line: number, text and reason."""
    first_bad = status.filter(~F.col("accepted")).select(
        "file_name", F.col("first_bad_line").alias("line_no"), "n_lines", "n_bad")
    bad_lines = parsed.filter(F.col("problem").isNotNull()).select(
        "file_name", "line_no", F.col("bad_value").alias("value"), "problem")
    return first_bad.join(bad_lines, ["file_name", "line_no"], "left")


# ---------------------------------------------------------------- whole files

def file_lines(content: Column) -> Column:
    """The lines of a whole file's text, as the line reader would split them.

    One final line feed ends the last line rather than starting an empty
    one; a carriage return before it stays part of the line.
    """
    return F.split(F.regexp_replace(content, r"\n\z", ""), "\n", -1)


def line_is_readable(line: Column, rule: LineRule) -> Column:
    """True when ``line`` has enough fields and every field ``rule`` reads is valid."""
    fields = split_fields(line)
    ok = F.size(fields) >= rule.min_fields
    for _, index, parse_type, _ in rule.integer_fields:
        ok = ok & strict_integer(field_text(fields, index), parse_type).isNotNull()
    for _, index in rule.decimal_fields:
        ok = ok & strict_decimal(field_text(fields, index)).isNotNull()
    return ok


def first_unreadable_line(lines: Column, rule: LineRule) -> Column:
    """1-based number of the first line ``rule`` cannot read, or 0 when all are readable."""
    return F.array_position(F.transform(lines, lambda line: ~line_is_readable(line, rule)), True)


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed report file, or a folder of them, into report lines.

    Returns file_name, line_no (1-based), value and landed_at (the file's
    modification time), the layout of the ``report_lines`` table, so every
    text job runs the same on raw files.  A line ends at a line feed and
    nowhere else.

    A file of any size is read in parts by several tasks.  Each part's lines
    are counted first, which tells how many lines stand before every part; a
    line's number follows from its place within its part.  The lines themselves
    stay where they are read, unless there are very many files.
    """
    part = F.col("_metadata.file_block_start")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), part.alias("part"), "value",
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.monotonically_increasing_id().alias("row"))  # rises by one from line to line of a part
    parts = lines.groupBy("file_name", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file_name", "part", (F.coalesce(F.sum("n").over(before), F.lit(0))
                                               - F.col("first") + 1).alias("move"))
    if len(lines.inputFiles()) <= BROADCAST_KEYS:
        parts = F.broadcast(parts)
    return lines.join(parts, ["file_name", "part"]).select(
        "file_name", (F.col("row") + F.col("move")).alias("line_no"), "value", "landed_at")
