"""The plain, deduplicated, entity-id and channel layouts of the six target tables.

* plain: bare projections of the cleaned feed, one row per line.
* deduplicated: whole-line repeats removed, then one row per natural key.
* channel: the entity-id layout with birth date and agent channel.
* entity-id: `policy` points at insured, agent and premium ids; each table is
  keyed on its id and takes the first line of each non-null id.

Each layout is a list of `TableSpec`s; the same projection code serves all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.operators import keys
from policyflow.operators.cleaning import with_clean_feed
from policyflow.operators.specs import SplitResult, TableSpec, split_tables

PLAIN_SPECS = [
    TableSpec("policy", ("policy_number", "policy_start_date", "policy_end_date", "policy_type", "insurance_company")),
    TableSpec(
        "insured",
        (
            "insured_id",
            "policy_number",
            "insured_name",
            "insured_gender",
            "insured_age",
            "insured_address",
            "insured_city",
            "insured_state",
            "insured_postal_code",
            "insured_country",
        ),
    ),
    TableSpec("premium", ("policy_number", "premium_amount", "deductible_amount", "coverage_limit")),
    TableSpec("payments", ("policy_number", "payment_status", "payment_date", "payment_amount", "payment_method")),
    TableSpec("claims", ("policy_number", "claim_status", "claim_date", "claim_amount", "claim_description")),
    TableSpec("agents", ("policy_number", "agent_name", "agent_email", "agent_phone")),
]

# Natural key of each table in the deduplicated layout.
DEDUPED_KEYS = {
    "policy": ("policy_number",),
    "insured": ("insured_id",),
    "premium": ("policy_number",),
    "payments": ("policy_number", "payment_date"),
    "claims": ("policy_number", "claim_date"),
    "agents": ("agent_email",),
}

DEDUPED_SPECS = [
    TableSpec(s.name, s.columns, key=DEDUPED_KEYS[s.name])
    for s in PLAIN_SPECS
]

ENTITY_SPECS = [
    TableSpec(
        "policy",
        ("policy_number", "policy_start_date", "policy_end_date", "insured_id", "agent_id", "premium_id"),
        key=("policy_number",),
    ),
    TableSpec(
        "insured",
        ("insured_id", "first_name", "last_name", "insured_gender", "insured_age", "insured_address"),
        key=("insured_id",),
    ),
    TableSpec("premium", ("premium_id", "premium_amount", "deductible_amount", "coverage_limit"), key=("premium_id",)),
    TableSpec(
        "payments",
        ("policy_number", "payment_status", "payment_date", "payment_amount", "payment_method"),
        key=("policy_number",),
        parent_key="policy_number",
    ),
    TableSpec(
        "claims",
        ("policy_number", "claim_status", "claim_date", "claim_amount"),
        key=("policy_number",),
        parent_key="policy_number",
    ),
    TableSpec("agents", ("agent_id", "agent_name", "agent_email"), key=("agent_id",)),
]

# The channel layout keeps birth date and agent channel: column names there and in the feed, the key first.
CHANNEL_TABLES = {
    "policy": {
        "policy_number": "policy_number",
        "start_date": "policy_start_date",
        "end_date": "policy_end_date",
        "insured_id": "insured_id",
        "agent_id": "agent_id",
        "premium_id": "premium_id",
    },
    "insured": {
        "insured_id": "insured_id",
        "first_name": "first_name",
        "last_name": "last_name",
        "gender": "insured_gender",
        "dob": "dob",
        "address": "insured_address",
    },
    "premium": {
        "premium_id": "premium_id",
        "premium_amount": "premium_amount",
        "deductible_amount": "deductible_amount",
        "coverage_limit": "coverage_limit",
    },
    "payments": {
        "policy_id": "policy_number",
        "payment_status": "payment_status",
        "payment_date": "payment_date",
        "payment_amount": "payment_amount",
        "payment_method": "payment_method",
    },
    "claims": {
        "policy_id": "policy_number",
        "claim_status": "claim_status",
        "claim_date": "claim_date",
        "claim_amount": "claim_amount",
    },
    "agents": {"agent_id": "agent_id", "agent_name": "agent_name", "agent_channel": "agent_channel"},
}

ENTITY_SPEC = {s.name: s for s in ENTITY_SPECS}
DEDUPED_SPEC = {s.name: s for s in DEDUPED_SPECS}


def plain_tables(clean: DataFrame, on_missing: str = "skip") -> SplitResult:
    """The six bare projections; a table whose columns are absent is skipped and reported."""
    return split_tables(clean, PLAIN_SPECS, on_missing)


def deduped_table(clean: DataFrame, name: str) -> DataFrame:
    """One row per natural key of table `name`, from the key's first cleaned line.

    Removing whole-line repeats first cannot change the answer: a repeat has a
    later position and the same key, so it never wins. It is therefore not run.
    """
    spec = DEDUPED_SPEC[name]
    return keys.first_per_key(clean, spec.key, spec.columns).select(*spec.columns)


def entity_table(clean: DataFrame, name: str) -> DataFrame:
    """First line of each non-null id of table `name`, plus every line with a null id."""
    spec = ENTITY_SPEC[name]
    key = spec.key[0]
    return keys.first_per_nonnull_key(clean.select(key, "feed_seq", *[c for c in spec.columns if c != key]), key).select(
        *spec.columns
    )


def channel_table(clean: DataFrame, name: str) -> DataFrame:
    """First line of each non-null key of channel-layout table `name`, plus every line with a null key."""
    columns = CHANNEL_TABLES[name]
    lines = clean.select("feed_seq", *[F.col(source).alias(column) for column, source in columns.items()])
    return keys.first_per_nonnull_key(lines, next(iter(columns))).select(*columns)


def _first_by_key_sql(columns: tuple[str, ...], key: tuple[str, ...]) -> str:
    return with_clean_feed(
        f"SELECT {', '.join(columns)} FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(key)} "
        "ORDER BY feed_seq) AS rn FROM clean_feed) WHERE rn = 1"
    )


def _entity_sql(columns: tuple[str, ...], key: str) -> str:
    return with_clean_feed(
        f"SELECT {', '.join(columns)} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY feed_seq) AS rn FROM clean_feed) WHERE rn = 1 OR {key} IS NULL"
    )


DEDUPED_POLICY_TABLE_SQL = _first_by_key_sql(DEDUPED_SPEC["policy"].columns, DEDUPED_KEYS["policy"])
DEDUPED_INSURED_TABLE_SQL = _first_by_key_sql(DEDUPED_SPEC["insured"].columns, DEDUPED_KEYS["insured"])
DEDUPED_PREMIUM_TABLE_SQL = _first_by_key_sql(DEDUPED_SPEC["premium"].columns, DEDUPED_KEYS["premium"])
DEDUPED_PAYMENTS_TABLE_SQL = _first_by_key_sql(DEDUPED_SPEC["payments"].columns, DEDUPED_KEYS["payments"])
DEDUPED_CLAIMS_TABLE_SQL = _first_by_key_sql(DEDUPED_SPEC["claims"].columns, DEDUPED_KEYS["claims"])
DEDUPED_AGENTS_TABLE_SQL = _first_by_key_sql(DEDUPED_SPEC["agents"].columns, DEDUPED_KEYS["agents"])

ENTITY_POLICY_TABLE_SQL = _entity_sql(ENTITY_SPEC["policy"].columns, "policy_number")
ENTITY_INSURED_TABLE_SQL = _entity_sql(ENTITY_SPEC["insured"].columns, "insured_id")
ENTITY_PREMIUM_TABLE_SQL = _entity_sql(ENTITY_SPEC["premium"].columns, "premium_id")
ENTITY_AGENTS_TABLE_SQL = _entity_sql(ENTITY_SPEC["agents"].columns, "agent_id")
