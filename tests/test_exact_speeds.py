"""Decimal speeds count exactly, however they are written.  All lines are made up."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roadwatch.functions.fields import exact_decimal
from roadwatch.operators.speeding import speeding_vehicles
from roadwatch.sources import text
from roadwatch.sources.tables import REPORT_LINES_SCHEMA

EXACT = {
    "60": "60", "60.": "60", ".5": "0.5", "-0060.500": "-60.5", "6.01e1": "60.1", "625e-1": "62.5",
    "6250000000000e-11": "62.5", "0.000000000000625E14": "62.5", "0e99999999999": "0", "0.0": "0",
    "1e-9": "0.000000001", "1e-10": None, "60.1234567891": None, "60.12345678900": "60.123456789",
    "99999999999999": "99999999999999", "1e14": None, "1e99999999999": None, "NaN": None, "x": None, "": None}


def test_exact_decimals(spark):
    rows = spark.createDataFrame([(t,) for t in EXACT], "t string").select("t", exact_decimal(F.col("t")))
    assert {r[0]: r[1] for r in rows.collect()} == {
        t: None if v is None else Decimal(v) for t, v in EXACT.items()}


@pytest.mark.parametrize("speeds, speeding", [
    (["60.1", "60.2", "59.7"], False), (["601e-1", "6.02e1", ".597E2"], False),
    (["60.1", "60.2", "59.701"], True), (["625e-1", "575e-1"] * 3 + ["6e1"], False),
    (["60.000000001"], True), (["99", "NaN"], False)])
@pytest.mark.parametrize("rule", [text.SPEEDING_LINE, text.EXACT_SPEEDING_LINE], ids=["any", "exact"])
def test_a_mean_at_the_limit_is_not_speeding(spark, speeds, speeding, rule):
    lines = [("a", i, f"{i},5,{speed},0,1,0,45,9", datetime.datetime(2024, 1, 1))
             for i, speed in enumerate(speeds)]
    parsed = text.parse_lines(spark.createDataFrame(lines, REPORT_LINES_SCHEMA), rule)
    assert parsed.where("problem is not null").isEmpty()
    assert (speeding_vehicles(parsed, 1800, 44, 50, 60).count() == 1) == speeding


@pytest.mark.parametrize("speed, readable", [
    ("999999999.999999999", True), ("1e9", False), ("1e-10", False), ("-1e9", False), ("NaN", True)])
def test_speeds_that_cannot_count_exactly_are_unreadable(spark, speed, readable):
    line = [("a", 1, f"1,5,{speed},0,1,0,45,9", datetime.datetime(2024, 1, 1))]
    parsed = text.parse_lines(spark.createDataFrame(line, REPORT_LINES_SCHEMA), text.EXACT_SPEEDING_LINE)
    assert (parsed.first().problem is None) == readable
