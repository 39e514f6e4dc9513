"""Row-level cleaning of the text feed: narrow transformations, no shuffle.

`clean_feed` repairs ids, drops lines without one, parses dates, amounts and
ages, and fills the documented defaults in one projection, so Catalyst
collapses it into a single whole-stage-codegen span over the scan. The smaller
helpers are the same steps as reusable DataFrame functions.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow import layout
from policyflow.functions import parsing

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """Raised when a feed lacks columns a step needs and skipping is not allowed."""


def missing_columns(df: DataFrame, expected: Iterable[str] = layout.DATA_COLUMNS) -> list[str]:
    """Expected columns absent from `df`, in expected order; names compare exactly."""
    present = set(df.columns)
    return [c for c in expected if c not in present]


def _text(df: DataFrame, column: str) -> Column:
    if column in df.columns:
        return F.col(f"`{column}`")
    return F.lit(None).cast("string")


def cleaned_value(df: DataFrame, column: str) -> Column:
    """The cleaned value of one data column of a text feed, named after it."""
    text = _text(df, column)
    if column == "id":
        value = parsing.first_digit_run(text)
    elif column in layout.DATE_COLUMNS:
        value = parsing.parse_us_date(text)
    elif column in layout.AMOUNT_COLUMNS:
        value = parsing.parse_amount(text)
    elif column == layout.AGE_COLUMN:
        value = F.coalesce(parsing.parse_integer(text), F.lit(0))
    elif column in layout.UNKNOWN_DEFAULT_COLUMNS:
        value = F.coalesce(text, F.lit(layout.UNKNOWN))
    else:
        value = text
    return value.alias(column)


def clean_feed(raw: DataFrame, *, on_missing: str = "null") -> DataFrame:
    """Clean a text feed: the final pipeline's row rules.

    Keeps lines whose id holds an ASCII digit and replaces the id by its first
    digit run. The four date columns become dates when the whole text is a real
    M/d/yyyy date, the five amounts doubles when the text is a plain decimal or
    scientific number, and insured_age the integer it spells or 0. Null gender,
    claim status, payment status and payment method become 'Unknown'. Every
    other value passes unchanged. Lineage columns present in `raw` come first;
    columns outside the known layout are carried after the data columns.

    Absent data columns are reported in the log and read as null
    (`on_missing="null"`), or raise `MissingColumnsError` (`on_missing="error"`).
    """
    absent = missing_columns(raw)
    if absent:
        if on_missing == "error":
            raise MissingColumnsError(f"feed lacks columns: {absent}")
        if on_missing != "null":
            raise ValueError("on_missing must be 'null' or 'error'")
        log.warning("feed lacks columns %s; they are read as null", absent)
    lineage = [F.col(c) for c in layout.LINEAGE_COLUMNS if c in raw.columns]
    known = set(layout.LINEAGE_COLUMNS) | set(layout.DATA_COLUMNS)
    extras = [F.col(f"`{c}`") for c in raw.columns if c not in known]
    return raw.filter(parsing.has_digit(F.col("id"))).select(
        *lineage, *[cleaned_value(raw, c) for c in layout.DATA_COLUMNS], *extras
    )


def fill_dates(df: DataFrame, columns: Iterable[str], default: str = layout.UNKNOWN_DATE) -> DataFrame:
    """Replace null dates by a typed date literal."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(default).cast("date")) for c in columns})


def matching_columns(df: DataFrame, text: str) -> list[str]:
    """Columns whose name contains `text` (case-sensitive), in the frame's order."""
    return [c for c in df.columns if text in c]


def select_matching(df: DataFrame, text: str, keep: Iterable[str] = ()) -> DataFrame:
    """Select `keep` and then every column whose name contains `text`."""
    keep = list(keep)
    return df.select(*keep, *[c for c in matching_columns(df, text) if c not in keep])


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is not null."""
    return df.filter(F.col(column).isNotNull())


def drop_unknown(df: DataFrame, column: str, sentinel: str = layout.UNKNOWN) -> DataFrame:
    """Drop rows where `column` is null or exactly `sentinel` (case-sensitive, no trimming)."""
    return df.filter(F.col(column) != F.lit(sentinel))


def keep_positive(df: DataFrame, column: str = "payment_amount") -> DataFrame:
    """Keep rows whose `column` is not null and above zero."""
    return df.filter(F.col(column) > 0)


# DuckDB statement of the same row rules, used to test `clean_feed`.
_DUCK_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)
_DUCK_AMOUNT = (
    "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST({c} AS DOUBLE) END"
)
_DUCK_AGE = "COALESCE(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END, 0)"


def _duck_clean_value(column: str) -> str:
    q = f'"{column}"'
    if column == "id":
        expr = f"regexp_extract({q}, '[0-9]+')"
    elif column in layout.DATE_COLUMNS:
        expr = _DUCK_DATE.format(c=q)
    elif column in layout.AMOUNT_COLUMNS:
        expr = _DUCK_AMOUNT.format(c=q)
    elif column == layout.AGE_COLUMN:
        expr = _DUCK_AGE.format(c=q)
    elif column in layout.UNKNOWN_DEFAULT_COLUMNS:
        expr = f"COALESCE({q}, 'Unknown')"
    else:
        expr = q
    return f"{expr} AS {q}"


CLEAN_FEED_SQL = (
    "SELECT feed_seq, "
    + ", ".join(_duck_clean_value(c) for c in layout.DATA_COLUMNS)
    + " FROM insurance_feed WHERE regexp_matches(id, '[0-9]')"
)

# The cleaned feed with its lineage columns, as a CTE for other statements.
CLEAN_FEED_LINEAGE_SQL = (
    "SELECT feed_seq, source_file, line_no, received_at, "
    + ", ".join(_duck_clean_value(c) for c in layout.DATA_COLUMNS)
    + " FROM insurance_feed WHERE regexp_matches(id, '[0-9]')"
)


def with_clean_feed(sql: str) -> str:
    """Prefix a statement with the cleaned feed (lineage included) as CTE `clean_feed`."""
    return f"WITH clean_feed AS ({CLEAN_FEED_LINEAGE_SQL}) {sql}"
