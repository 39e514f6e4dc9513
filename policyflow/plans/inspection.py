"""Views of the cleaned feed: id repair, key counts, dedup by key, preview and profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow import layout
from policyflow.functions import parsing
from policyflow.operators import cleaning, keys, profiling
from policyflow.operators.cleaning import with_clean_feed


def repaired_ids(raw: DataFrame) -> DataFrame:
    """Every feed line: its id as delivered, the repaired id and whether the line is kept."""
    repaired = parsing.first_digit_run("id")
    return raw.select("feed_seq", F.col("id").alias("raw_id"), repaired.alias("id"), repaired.isNotNull().alias("kept"))


def count_policies(clean: DataFrame) -> DataFrame:
    """Distinct policy numbers of the cleaned feed, nulls counting as one value."""
    return keys.count_keys(clean, "policy_number", "policies")


def positive_payments(clean: DataFrame) -> DataFrame:
    """Cleaned lines with a parsed payment amount above zero."""
    return cleaning.keep_positive(clean, "payment_amount").select(
        "feed_seq", "policy_number", "payment_status", "payment_date", "payment_amount", "payment_method"
    )


def distinct_feed_rows(clean: DataFrame) -> DataFrame:
    """Cleaned feed with whole-line repeats removed; each line keeps its first position."""
    return keys.distinct_rows(clean, layout.DATA_COLUMNS, first="first_seq")


def dedupe_by_agent_email(clean: DataFrame) -> DataFrame:
    """First cleaned line of each agent email (nulls one value)."""
    cols = ["feed_seq", "agent_email", "policy_number", "agent_name", "agent_phone"]
    return keys.dedupe(clean.select(*cols), ["agent_email"])


def dedupe_by_policy_claim_date(clean: DataFrame) -> DataFrame:
    """First cleaned line of each (policy number, parsed claim date)."""
    cols = ["feed_seq", "policy_number", "claim_date", "claim_status", "claim_amount"]
    return keys.dedupe(clean.select(*cols), ["policy_number", "claim_date"])


def feed_preview(clean: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` cleaned lines in source order."""
    return profiling.preview(clean.select(*layout.CLEAN_COLUMNS), n=n)


def feed_profile(clean: DataFrame) -> DataFrame:
    """Position, type and non-null count of every cleaned-feed column."""
    return profiling.profile(clean.select(*layout.CLEAN_COLUMNS)).select(
        "column_name", F.col("position").cast("int").alias("position"), "data_type", "non_null"
    )


def clean_feed_view(clean: DataFrame) -> DataFrame:
    """The cleaned feed with exactly its documented columns (lineage except feed_seq dropped)."""
    return clean.select(*layout.CLEAN_COLUMNS)


REPAIRED_IDS_SQL = (
    "SELECT feed_seq, id AS raw_id, NULLIF(regexp_extract(id, '[0-9]+'), '') AS id, "
    "NULLIF(regexp_extract(id, '[0-9]+'), '') IS NOT NULL AS kept FROM insurance_feed"
)
COUNT_POLICIES_SQL = with_clean_feed("SELECT count(*) AS policies FROM (SELECT DISTINCT policy_number FROM clean_feed)")
POSITIVE_PAYMENTS_SQL = with_clean_feed(
    "SELECT feed_seq, policy_number, payment_status, payment_date, payment_amount, payment_method "
    "FROM clean_feed WHERE payment_amount > 0"
)
DISTINCT_FEED_ROWS_SQL = with_clean_feed(
    f"SELECT min(feed_seq) AS first_seq, {', '.join(f'"{c}"' for c in layout.DATA_COLUMNS)} FROM clean_feed "
    f"GROUP BY ALL"
)
DEDUPE_BY_AGENT_EMAIL_SQL = with_clean_feed(
    "SELECT feed_seq, agent_email, policy_number, agent_name, agent_phone FROM (SELECT *, row_number() OVER "
    "(PARTITION BY agent_email ORDER BY feed_seq) AS rn FROM clean_feed) WHERE rn = 1"
)
DEDUPE_BY_POLICY_CLAIM_DATE_SQL = with_clean_feed(
    "SELECT feed_seq, policy_number, claim_date, claim_status, claim_amount FROM (SELECT *, row_number() OVER "
    "(PARTITION BY policy_number, claim_date ORDER BY feed_seq) AS rn FROM clean_feed) WHERE rn = 1"
)
FEED_PREVIEW_SQL = f"SELECT * FROM ({cleaning.CLEAN_FEED_SQL}) ORDER BY feed_seq LIMIT 5"
