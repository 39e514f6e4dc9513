"""A second reading of rejected dates and amounts, in notations that the cleaning does not accept.

Saved values are written back into the feed text in the notation that the
cleaning reads. The tables, and the quarantine of what stays rejected, then
come from the same code as in any other load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow import layout
from policyflow.functions import parsing
from policyflow.plans import loads, quality

# A number with an optional sign and dollar sign, and with or without commas between groups of three digits.
MONEY_PATTERN = (
    r"^([+-]?\$?|\$[+-])([0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?|[0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
)


def reread_date(text: Column) -> Column:
    """M/d/yyyy or yyyy-MM-dd text to a date, spaces around it ignored; anything else to null."""
    return F.coalesce(parsing.parse_us_date(F.trim(text)), parsing.parse_iso_date(F.trim(text)))


def _plain_number(text: Column) -> Column:
    return F.when(F.trim(text).rlike(MONEY_PATTERN), F.regexp_replace(F.trim(text), "[$,]", ""))


def reread_amount(text: Column) -> Column:
    """Text such as '$1,200.50' to a double, spaces around it ignored; anything else to null."""
    return parsing.parse_amount(_plain_number(text))


def repaired_feed(raw: DataFrame) -> DataFrame:
    """`raw` with every date and amount that only the second reading understands in the usual notation."""
    repaired = {}
    for c in layout.DATE_COLUMNS:
        text = F.col(c)
        again = F.date_format(reread_date(text), parsing.US_DATE_FORMAT)
        repaired[c] = F.when(parsing.parse_us_date(text).isNull(), F.coalesce(again, text)).otherwise(text)
    for c in layout.AMOUNT_COLUMNS:
        text = F.col(c)
        repaired[c] = F.when(parsing.parse_amount(text).isNull(), F.coalesce(_plain_number(text), text)).otherwise(text)
    return raw.withColumns({c: value for c, value in repaired.items() if c in raw.columns})


def rejected_rows_replay(raw: DataFrame, target: str) -> DataFrame:
    """Rebuild `target`'s tables and quarantine with the values saved; one row per rejected date or amount."""
    loads.refresh_with_quarantine(raw.sparkSession, repaired_feed(raw), target)
    reason, text = F.col("reason"), F.col("raw_value")
    read = quality.rejected_rows(raw).where(reason.startswith("bad_date:") | reason.startswith("bad_amount:")).select(
        "feed_seq",
        "reason",
        "raw_value",
        F.when(reason.startswith("bad_date:"), reread_date(text)).alias("date_value"),
        F.when(reason.startswith("bad_amount:"), reread_amount(text)).alias("amount_value"),
    )
    saved = F.col("date_value").isNotNull() | F.col("amount_value").isNotNull()
    return read.select("feed_seq", "reason", "raw_value", saved.alias("repaired"), "date_value", "amount_value")


# DuckDB statement of the rows returned.
REJECTED_ROWS_REPLAY_SQL = (
    "WITH r AS (SELECT feed_seq, reason, raw_value, trim(raw_value, ' ') AS v FROM "
    f"({quality.REJECTED_ROWS_SQL}) WHERE reason LIKE 'bad_date:%' OR reason LIKE 'bad_amount:%'), "
    "p AS (SELECT *, CASE WHEN reason LIKE 'bad_amount:%' THEN NULL "
    "WHEN regexp_full_match(v, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(v, '%m/%d/%Y') AS DATE) "
    "WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v, '%Y-%m-%d') AS DATE) END AS d, "
    "CASE WHEN reason LIKE 'bad_amount:%' AND regexp_full_match(v, '([+-]?[$]?|[$][+-])([0-9]+|[0-9]{1,3}(,[0-9]{3})+|[0-9]*[.][0-9]+|"
    "[0-9]+[.]|[0-9]{1,3}(,[0-9]{3})+[.][0-9]*)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(replace(replace(v, '$', ''), ',', '') AS DOUBLE) END AS a FROM r) "
    "SELECT feed_seq, reason, raw_value, d IS NOT NULL OR a IS NOT NULL AS repaired, d AS date_value, a AS amount_value FROM p"
)
