"""A full refresh that accounts for every delivered file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow import layout
from policyflow.functions import parsing
from policyflow.operators import cleaning
from policyflow.plans import final_load, loads
from policyflow.session import written
from policyflow.stores.parquet_store import ParquetStore

AUDIT = "file_load_audit"
COUNTS = [
    "lines",
    "dropped_lines",
    "defaulted_values",
    "policy_rows",
    "insured_rows",
    "premium_rows",
    "agent_rows",
    "claim_rows",
    "payment_rows",
]


def _defaulted() -> Column:
    """How many values of a line the load fills in."""
    missing = [F.col(c).isNull() for c in layout.UNKNOWN_DEFAULT_COLUMNS]
    missing += [parsing.parse_us_date(c).isNull() for c in ("policy_start_date", "policy_end_date")]
    missing += [parsing.parse_integer(layout.AGE_COLUMN).isNull()]
    return sum((m.cast("int") for m in missing), F.lit(0))


def audit_files(raw: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per source_file: its lines, what was dropped or filled in, and the rows each target table took from it.

    `firsts` holds every policy's first line with its source_file.
    """
    kept = parsing.has_digit("id")
    claim = parsing.parse_us_date("claim_date").isNotNull()
    paid = F.col("payment_status") != layout.UNKNOWN
    by_line = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~kept).alias("dropped_lines"),
        F.coalesce(F.sum(F.when(kept, _defaulted())), F.lit(0)).alias("defaulted_values"),
        F.count_if(kept).alias("policy_rows"),
        F.count_if(kept & claim).alias("claim_rows"),
        F.count_if(kept & paid).alias("payment_rows"),
    )
    known_agent = cleaning.drop_unknown(firsts, "agent_name").groupBy("source_file").agg(F.count(F.lit(1)).alias("agent_rows"))
    by_policy = firsts.groupBy("source_file").agg(F.count(F.lit(1)).alias("insured_rows")).withColumn("premium_rows", F.col("insured_rows"))
    parts = by_line.unionByName(by_policy, allowMissingColumns=True).unionByName(known_agent, allowMissingColumns=True)
    return parts.groupBy("source_file").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])


def file_load_audit(raw: DataFrame, target: str) -> DataFrame:
    """Rebuild the six final-load tables in `target` with the audit of all files beside them, under one commit."""
    clean = cleaning.clean_feed(raw)
    columns = final_load.INSURED_COLUMNS + final_load.PREMIUM_COLUMNS + final_load.AGENT_COLUMNS
    firsts = written(final_load.first_lines(clean, [*columns, "source_file"]), "first-lines")
    store = ParquetStore(raw.sparkSession, target)
    loads.full_refresh(final_load.normalize(clean, firsts) | {AUDIT: audit_files(raw, firsts)}, store)
    return store.read(AUDIT)


# DuckDB statement of the audit: every line marked with what the load does to it.
FILE_LOAD_AUDIT_SQL = cleaning.with_clean_feed(
    ", f AS (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY feed_seq) = 1 AS first FROM clean_feed), "
    "m AS (SELECT r.source_file, f.feed_seq IS NOT NULL AS kept, COALESCE(f.first, false) AS first, f.agent_name, f.claim_date, f.payment_status, "
    "(r.insured_gender IS NULL)::INT + (r.claim_status IS NULL)::INT + (r.payment_status IS NULL)::INT + (r.payment_method IS NULL)::INT "
    "+ (f.policy_start_date IS NULL)::INT + (f.policy_end_date IS NULL)::INT "
    "+ (NOT COALESCE(regexp_full_match(r.insured_age, '[+-]?[0-9]+') AND TRY_CAST(r.insured_age AS INTEGER) IS NOT NULL, false))::INT AS filled "
    "FROM insurance_feed r LEFT JOIN f ON r.feed_seq = f.feed_seq) "
    "SELECT source_file, count(*) AS lines, count(*) FILTER (NOT kept) AS dropped_lines, "
    "CAST(COALESCE(sum(filled) FILTER (kept), 0) AS BIGINT) AS defaulted_values, count(*) FILTER (kept) AS policy_rows, "
    "count(*) FILTER (first) AS insured_rows, count(*) FILTER (first) AS premium_rows, "
    "count(*) FILTER (first AND agent_name <> 'Unknown') AS agent_rows, count(*) FILTER (claim_date IS NOT NULL) AS claim_rows, "
    "count(*) FILTER (payment_status <> 'Unknown') AS payment_rows FROM m GROUP BY source_file"
)
