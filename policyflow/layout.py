"""Column layout of the wide insurance feed.

A feed line mixes policy, insured, premium, agent, claim and payment fields.
Every data column arrives as text; the lists below fix the order the cleaned
feed keeps and the types the cleaning gives each column.
"""

from __future__ import annotations

# Lineage columns added when a file is read: source order, file and line.
ORDER_COLUMN = "feed_seq"
LINEAGE_COLUMNS = ["feed_seq", "source_file", "line_no", "received_at"]

# The 28 core data columns, in feed order.
CORE_COLUMNS = [
    "id",
    "policy_number",
    "policy_start_date",
    "policy_end_date",
    "policy_type",
    "insurance_company",
    "insured_name",
    "insured_gender",
    "insured_age",
    "insured_address",
    "insured_city",
    "insured_state",
    "insured_postal_code",
    "insured_country",
    "premium_amount",
    "deductible_amount",
    "coverage_limit",
    "agent_name",
    "agent_email",
    "agent_phone",
    "claim_status",
    "claim_date",
    "claim_amount",
    "claim_description",
    "payment_status",
    "payment_date",
    "payment_amount",
    "payment_method",
]

# Entity-id columns sent by newer extracts only.
ENTITY_COLUMNS = [
    "insured_id",
    "agent_id",
    "premium_id",
    "first_name",
    "last_name",
    "dob",
    "agent_channel",
]

# Columns that only some files carry.
EXTRA_COLUMNS = ["prepayment_flag", "Payment_ref"]

# All 37 data columns: what two identical lines must agree on.
DATA_COLUMNS = CORE_COLUMNS + ENTITY_COLUMNS + EXTRA_COLUMNS

# Columns parsed as M/d/yyyy dates.
DATE_COLUMNS = ["policy_start_date", "policy_end_date", "claim_date", "payment_date"]

# Columns parsed as decimal or scientific numbers.
AMOUNT_COLUMNS = [
    "premium_amount",
    "deductible_amount",
    "coverage_limit",
    "claim_amount",
    "payment_amount",
]

AGE_COLUMN = "insured_age"

# Null text in these columns becomes the word below.
UNKNOWN = "Unknown"
UNKNOWN_DEFAULT_COLUMNS = ["insured_gender", "claim_status", "payment_status", "payment_method"]

# Stand-in for an unknown policy date in the loaded policy table.
UNKNOWN_DATE = "1900-01-01"


def cleaned_type(column: str) -> str:
    """Spark SQL type name a data column has after cleaning."""
    if column == ORDER_COLUMN:
        return "bigint"
    if column in DATE_COLUMNS:
        return "date"
    if column in AMOUNT_COLUMNS:
        return "double"
    if column == AGE_COLUMN:
        return "int"
    return "string"


CLEAN_COLUMNS = [ORDER_COLUMN] + DATA_COLUMNS
