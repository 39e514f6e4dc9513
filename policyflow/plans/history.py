"""Versioned histories of policies: address, dates and entity ids (slowly changing dimensions, type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.layout import ORDER_COLUMN
from policyflow.operators.cleaning import with_clean_feed
from policyflow.operators.sequences import ROWS_PER_BUCKET, bucket_width, mark_changes, number_within_key
from policyflow.session import written
from policyflow.stores.parquet_store import ParquetStore

# What each history follows.
ADDRESS_COLUMNS = ["insured_address"]
POLICY_COLUMNS = ["policy_start_date", "policy_end_date", "insured_id", "agent_id", "premium_id"]


def versions(clean: DataFrame, tracked: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One row per version of each policy's `tracked` columns, walking its lines in source order.

    A version starts at a policy's first line and wherever any tracked column
    differs from the previous line's (a return to earlier values is a new
    version). It is valid from its first line's position up to the next
    version's first line; the last version is current.

    The starts are written once and numbered from there, so the feed is
    walked a single time.
    """
    lines = clean.where(F.col("policy_number").isNotNull())
    ranges = bucket_width(lines, ORDER_COLUMN, rows_per_bucket)
    states = lines.select("policy_number", ORDER_COLUMN, F.struct(*tracked).alias("state"))
    changed = mark_changes(states, "policy_number", ORDER_COLUMN, "state", ranges).where("changed").drop("changed")
    starts = written(changed, "version-starts")
    numbered = number_within_key(starts, "policy_number", ORDER_COLUMN, ranges, "version", "valid_to_seq")
    return numbered.select(
        "policy_number",
        "version",
        *[F.col(f"state.{c}").alias(c) for c in tracked],
        F.col(ORDER_COLUMN).alias("valid_from_seq"),
        "valid_to_seq",
        F.col("valid_to_seq").isNull().alias("is_current"),
    )


def write_history(clean: DataFrame, tracked: Sequence[str], store: ParquetStore, table: str) -> DataFrame:
    """Replace history table `table` in `store` and return it; the same feed always gives the same table."""
    store.overwrite(versions(clean, tracked), table)
    return store.read(table)


def _history_sql(tracked: Sequence[str]) -> str:
    """DuckDB statement of `versions`."""
    order = "OVER (PARTITION BY policy_number ORDER BY feed_seq)"
    differs = " OR ".join(f"lag({c}) {order} IS DISTINCT FROM {c}" for c in tracked)
    return with_clean_feed(
        f", l AS (SELECT *, row_number() {order} = 1 OR {differs} AS starts FROM clean_feed WHERE policy_number IS NOT NULL) "
        f"SELECT policy_number, CAST(row_number() {order} AS INTEGER) AS version, {', '.join(tracked)}, "
        f"feed_seq AS valid_from_seq, lead(feed_seq) {order} AS valid_to_seq, lead(feed_seq) {order} IS NULL AS is_current "
        "FROM l WHERE starts"
    )


INSURED_ADDRESS_HISTORY_SQL = _history_sql(ADDRESS_COLUMNS)
POLICY_HISTORY_SCD2_SQL = _history_sql(POLICY_COLUMNS)
