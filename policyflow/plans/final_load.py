"""The six tables of the final load, built from the cleaned feed.

`policy`, `claims` and `payments` are row-wise projections and filters of the
cleaned feed. `insured`, `premium` and `agents` take each policy's first line;
`first_lines` computes that once, with one partially aggregated shuffle on
`policy_number`, and the three tables are projections of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from policyflow.operators import cleaning, keys
from policyflow.operators.cleaning import with_clean_feed

INSURED_COLUMNS = [
    "insured_name",
    "insured_gender",
    "insured_age",
    "insured_address",
    "insured_city",
    "insured_state",
    "insured_postal_code",
    "insured_country",
]
PREMIUM_COLUMNS = ["premium_amount", "deductible_amount", "coverage_limit"]
AGENT_COLUMNS = ["agent_name", "agent_email", "agent_phone"]
POLICY_COLUMNS = ["policy_start_date", "policy_end_date", "policy_type", "insurance_company"]
CLAIM_COLUMNS = ["claim_status", "claim_date", "claim_amount", "claim_description"]

# Load order: the parent first, as the target tables expect.
TABLE_ORDER = ["policy", "agents", "premium", "payments", "insured", "claims"]


def policy_table(clean: DataFrame) -> DataFrame:
    """One row per cleaned line, duplicates kept; unknown policy dates become 1900-01-01."""
    out = clean.select("policy_number", *POLICY_COLUMNS)
    return cleaning.fill_dates(out, ["policy_start_date", "policy_end_date"])


def first_lines(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each policy's first cleaned line (nulls one group) with `columns`.

    By default it carries the insured, premium and agent fields, so a full
    load derives three tables from one aggregate; a single table asks for its
    own columns only, which keeps the scan to those columns.
    """
    columns = columns or INSURED_COLUMNS + PREMIUM_COLUMNS + AGENT_COLUMNS
    return keys.first_per_key(clean, ["policy_number"], columns)


def insured_table(firsts: DataFrame) -> DataFrame:
    """Insured fields of each policy's first line."""
    return firsts.select("policy_number", *INSURED_COLUMNS)


def premium_table(firsts: DataFrame) -> DataFrame:
    """Premium, deductible and limit of each policy's first line."""
    return firsts.select("policy_number", *PREMIUM_COLUMNS)


def agents_table(firsts: DataFrame) -> DataFrame:
    """Agent of each policy's first line, kept when that line names a known agent.

    The filter runs after the grouping: a policy whose first line lacks an
    agent stays out even when a later line names one.
    """
    return cleaning.drop_unknown(firsts.select("policy_number", *AGENT_COLUMNS), "agent_name")


def claims_table(clean: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    """Every cleaned line whose claim date parsed, duplicates kept; `lineage` columns come first."""
    return cleaning.drop_missing(clean, "claim_date").select(*lineage, "policy_number", *CLAIM_COLUMNS)


def payments_table(clean: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    """Cleaned lines whose payment status is not exactly 'Unknown', with every column named like payment.

    `lineage` columns come first.
    """
    paid = cleaning.drop_unknown(clean, "payment_status")
    return cleaning.select_matching(paid, "payment", [*lineage, "policy_number"])


def normalize(clean: DataFrame, firsts: DataFrame | None = None) -> dict[str, DataFrame]:
    """All six tables of the final load over one cleaned feed, in load order.

    A load that has written `first_lines(clean)` passes it as `firsts`, so
    that the three tables taken from it do not each repeat the aggregate.
    """
    firsts = first_lines(clean) if firsts is None else firsts
    tables = {
        "policy": policy_table(clean),
        "agents": agents_table(firsts),
        "premium": premium_table(firsts),
        "payments": payments_table(clean),
        "insured": insured_table(firsts),
        "claims": claims_table(clean),
    }
    return {name: tables[name] for name in TABLE_ORDER}


def _first_line_sql(columns: list[str]) -> str:
    cols = ", ".join(["policy_number", *columns])
    return with_clean_feed(
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY policy_number ORDER BY feed_seq) AS rn "
        "FROM clean_feed) WHERE rn = 1"
    )


POLICY_TABLE_SQL = with_clean_feed(
    "SELECT policy_number, COALESCE(policy_start_date, DATE '1900-01-01') AS policy_start_date, "
    "COALESCE(policy_end_date, DATE '1900-01-01') AS policy_end_date, policy_type, insurance_company FROM clean_feed"
)
INSURED_TABLE_SQL = _first_line_sql(INSURED_COLUMNS)
PREMIUM_TABLE_SQL = _first_line_sql(PREMIUM_COLUMNS)
AGENTS_TABLE_SQL = (
    f"SELECT * FROM ({_first_line_sql(AGENT_COLUMNS)}) WHERE agent_name IS NOT NULL AND agent_name <> 'Unknown'"
)
CLAIMS_TABLE_SQL = with_clean_feed(
    "SELECT policy_number, claim_status, claim_date, claim_amount, claim_description FROM clean_feed "
    "WHERE claim_date IS NOT NULL"
)
PAYMENTS_TABLE_SQL = with_clean_feed(
    "SELECT policy_number, payment_status, payment_date, payment_amount, payment_method, prepayment_flag "
    "FROM clean_feed WHERE payment_status <> 'Unknown'"
)
CLEAN_FEED_SQL = cleaning.CLEAN_FEED_SQL
