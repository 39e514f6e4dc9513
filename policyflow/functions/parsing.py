"""Column expressions that repair and parse feed text.

Each function maps a text column to a typed column with Spark built-ins only,
so the cleaning stays inside whole-stage code generation. A value that does
not follow its rule becomes null rather than raising, which keeps ANSI mode on
for everything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date written month/day/year with one or two digit month and day.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
US_DATE_FORMAT = "M/d/yyyy"
# A date written year-month-day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal or scientific number, optionally signed.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An optionally signed whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# The first run of ASCII digits.
DIGIT_RUN_PATTERN = r"[0-9]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_digit_run(c: str | Column) -> Column:
    """First run of ASCII digits, leading zeros kept; null when there is none."""
    digits = F.regexp_extract(_col(c), DIGIT_RUN_PATTERN, 0)
    return F.when(digits != "", digits)


def has_digit(c: str | Column) -> Column:
    """True when the text holds an ASCII digit; false for null."""
    return F.coalesce(_col(c).rlike("[0-9]"), F.lit(False))


def is_us_date(c: str | Column) -> Column:
    """True when the whole text is a real M/d/yyyy calendar date."""
    return parse_us_date(c).isNotNull()


def parse_us_date(c: str | Column) -> Column:
    """M/d/yyyy text to a date; anything else, including impossible dates, to null."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, US_DATE_FORMAT))


def parse_iso_date(c: str | Column) -> Column:
    """yyyy-MM-dd text to a date; anything else, including impossible dates, to null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_amount(c: str | Column) -> Column:
    """Plain decimal or scientific text to a double; '$12.50' or '1,200.5' to null."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_integer(c: str | Column) -> Column:
    """Optionally signed whole-number text to an int; null when not one or out of range."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def normalized_key(c: str | Column) -> Column:
    """Text with surrounding spaces removed and lower-cased, for loose matching."""
    return F.lower(F.trim(_col(c)))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating two nulls as equal."""
    return ~a.eqNullSafe(b)
