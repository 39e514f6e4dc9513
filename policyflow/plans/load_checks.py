"""Reports to read before and after a load: what it would lose, what it skips, and which references it breaks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.operators.aggregates import count_rows, money_sum
from policyflow.operators.cleaning import with_clean_feed
from policyflow.plans.final_load import CLAIMS_TABLE_SQL, PAYMENTS_TABLE_SQL, POLICY_TABLE_SQL

#: References between the stored tables: child table, column, parent table.
REFERENCES = (
    ("store_policy", "insured_id", "store_insured"),
    ("store_policy", "agent_id", "store_agents"),
    ("store_policy", "premium_id", "store_premium"),
    ("store_payments", "policy_number", "store_policy"),
    ("store_claims", "policy_number", "store_policy"),
)

#: Targets of the incremental load: name, key column, stored table.
TARGETS = (
    ("policy", "policy_number", "store_policy"),
    ("payments", "policy_number", "store_payments"),
    ("claims", "policy_number", "store_claims"),
    ("insured", "insured_id", "store_insured"),
    ("premium", "premium_id", "store_premium"),
    ("agents", "agent_id", "store_agents"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def store_reference_check(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Stored references whose parent row is missing, with the number of child rows that hold them.

    Children are counted per value before they meet the parents, so a policy with very many rows is one row there.
    Null references are not broken.
    """
    parts = []
    for child, column, parent in REFERENCES:
        held = stores[child].where(F.col(column).isNotNull()).groupBy(column).agg(count_rows().alias("rows"))
        broken = held.join(stores[parent].select(column), column, "left_anti")
        parts.append(
            broken.select(
                F.lit(child).alias("child_table"), F.lit(column).alias("column_name"), F.col(column).alias("missing_value"), "rows"
            )
        )
    return _union(parts)


def incremental_skip_report(clean: DataFrame, stores: Mapping[str, DataFrame]) -> DataFrame:
    """Keys for which an incremental load skips lines: all lines of a stored key, else all but the first."""
    parts = []
    for table, key, store in TARGETS:
        lines = clean.where(F.col(key).isNotNull()).groupBy(key).agg(count_rows().alias("lines"))
        known = stores[store].select(key, F.lit(True).alias("stored")).distinct()
        found = lines.join(known, key, "left").withColumn("stored", F.coalesce("stored", F.lit(False)))
        skipped = F.when(F.col("stored"), F.col("lines")).otherwise(F.col("lines") - 1)
        parts.append(found.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "stored", skipped.alias("skipped")))
    return _union(parts).where("skipped > 0")


def refresh_loss_report(loaded: Mapping[str, DataFrame], stores: Mapping[str, DataFrame]) -> DataFrame:
    """Stored policies, payments and claims that a full refresh would not bring back, per policy number.

    `loaded` has the tables that the refresh builds. A policy is compared by its number, a payment or claim by all stored
    columns; nulls are equal. Nothing is written.
    """
    parts = []
    for table, amount in (("policy", None), ("payments", "payment_amount"), ("claims", "claim_amount")):
        stored = stores[f"store_{table}"]
        columns = stored.columns if amount else ["policy_number"]
        back = loaded[table].select(*[F.col(c).alias(f"back_{c}") for c in columns]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"back_{c}")) for c in columns]
        total = money_sum(amount) if amount else F.lit(None).cast("double")
        lost = stored.join(back, same, "left_anti").groupBy("policy_number").agg(count_rows().alias("lost_rows"), total.alias("lost_amount"))
        parts.append(lost.select(F.lit(table).alias("table_name"), "policy_number", "lost_rows", "lost_amount"))
    return _union(parts)


STORE_REFERENCE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{column}' AS column_name, {column} AS missing_value, count(*) AS rows FROM {child} c "
    f"WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{column} = c.{column}) GROUP BY ALL"
    for child, column, parent in REFERENCES
)
INCREMENTAL_SKIP_REPORT_SQL = with_clean_feed(
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {key} AS key_value, {key} IN (SELECT {key} FROM {store} WHERE {key} IS NOT NULL) AS stored, "
        f"count(*) - CASE WHEN {key} IN (SELECT {key} FROM {store} WHERE {key} IS NOT NULL) THEN 0 ELSE 1 END AS skipped "
        f"FROM clean_feed WHERE {key} IS NOT NULL GROUP BY {key}"
        for table, key, store in TARGETS
    )
    + ") WHERE skipped > 0"
)


def _lost_sql(table: str, loaded: str, columns: list[str], amount: str) -> str:
    same = " AND ".join(f"b.{c} IS NOT DISTINCT FROM s.{c}" for c in columns)
    return (
        f"SELECT '{table}' AS table_name, policy_number, count(*) AS lost_rows, {amount} AS lost_amount FROM store_{table} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM ({loaded}) b WHERE {same}) GROUP BY policy_number"
    )


REFRESH_LOSS_REPORT_SQL = " UNION ALL ".join(
    [
        _lost_sql("policy", POLICY_TABLE_SQL, ["policy_number"], "CAST(NULL AS DOUBLE)"),
        _lost_sql(
            "payments",
            PAYMENTS_TABLE_SQL,
            ["policy_number", "payment_status", "payment_date", "payment_amount", "payment_method"],
            "sum(payment_amount)",
        ),
        _lost_sql(
            "claims",
            CLAIMS_TABLE_SQL,
            ["policy_number", "claim_status", "claim_date", "claim_amount", "claim_description"],
            "sum(claim_amount)",
        ),
    ]
)
