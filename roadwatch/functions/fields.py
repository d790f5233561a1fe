"""Strict parsing of comma-separated report lines.

A landed line is split at every comma.  Each field is trimmed of spaces,
tabs, carriage returns and line feeds (nothing else, so a no-break space
makes a field invalid).  A valid integer is an optional sign followed by
ASCII digits, and must fit the target type; a valid decimal additionally
allows a fraction and an exponent, or is ``NaN``.  Everything else (empty
fields, words, full-width digits) is invalid and parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of every field: space, tab, CR, LF.
FIELD_TRIM_CHARS = " \t\r\n"

# An optional sign and ASCII digits, nothing else (\z: true end of input).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# An optional sign, then NaN or digits with an optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?(NaN|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def split_fields(line: Column) -> Column:
    """Split a line at every comma, keeping empty and trailing fields."""
    return F.split(line, ",", -1)


def field_text(fields: Column, index: int) -> Column:
    """The trimmed text of field ``index`` (0-based); null past the end."""
    return F.btrim(F.get(fields, index), F.lit(FIELD_TRIM_CHARS))


def strict_integer(text: Column, spark_type: str = "int") -> Column:
    """Parse ``text`` as an integer of ``spark_type``; null when invalid.

    Values outside the type's range are invalid, not wrapped or clipped.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(spark_type))


# Exact decimals are whole multiples of 10^-9 below 10^14.
EXACT_TYPE, EXACT_SCALE, EXACT_INTEGER_DIGITS = "decimal(23,9)", 9, 14


def exact_decimal(text: Column) -> Column:
    """``text`` as an exact decimal, in any notation; null if it has no exact form here.

    A number is its digits times a power of ten.  Without zeros at either end,
    the digits and the power tell whether it fits, however long the text is.
    """
    fraction = F.regexp_extract(text, r"\.([0-9]*)", 1)
    digits = F.ltrim(F.regexp_replace(F.regexp_extract(text, r"^[+-]?([0-9.]*)", 1), r"\.", ""), F.lit("0"))
    significant = F.rtrim(digits, F.lit("0"))
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1)
    exponent = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    power = exponent - F.length(fraction) + F.length(digits) - F.length(significant)
    fits = (power >= -EXACT_SCALE) & (F.length(significant) + power <= EXACT_INTEGER_DIGITS)
    number = text.rlike(DECIMAL_PATTERN) & ~text.endswith("NaN")
    return F.when(number & (significant == ""), F.lit(0).cast(EXACT_TYPE)).when(
        number & fits, text.try_cast(EXACT_TYPE))


def strict_decimal(text: Column) -> Column:
    """Parse ``text`` as a double (sign, fraction, exponent or NaN); null when invalid."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
