"""Parent checks of child rows against the stored policy table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.operators import keys
from policyflow.plans.final_load import CLAIMS_TABLE_SQL, PAYMENTS_TABLE_SQL


def payments_with_parent(payments: DataFrame, stored_policies: DataFrame) -> DataFrame:
    """Payment rows whose policy exists in the stored policy table; orphans are left out.

    A semi join: repeated rows stay as often as they are, several matching
    stored rows never multiply a row, and a null policy number matches nothing.
    """
    return keys.with_parent(payments, keys.nonnull_keys(stored_policies, "policy_number"), "policy_number")


def orphan_children(claims: DataFrame, payments: DataFrame, stored_policies: DataFrame) -> DataFrame:
    """Per child kind and policy number, the count of claim and payment rows without a stored parent."""
    children = claims.select(F.lit("claim").alias("child"), "policy_number").unionByName(
        payments.select(F.lit("payment").alias("child"), "policy_number")
    )
    # Counted first, a policy with very many rows is one row in the join.
    counted = children.groupBy("child", "policy_number").agg(F.count(F.lit(1)).alias("rows"))
    return keys.without_keys(counted, keys.nonnull_keys(stored_policies, "policy_number"), "policy_number")


PAYMENTS_WITH_PARENT_SQL = (
    f"SELECT * FROM ({PAYMENTS_TABLE_SQL}) p WHERE p.policy_number IN "
    "(SELECT policy_number FROM store_policy WHERE policy_number IS NOT NULL)"
)
ORPHAN_CHILDREN_SQL = (
    f"SELECT child, policy_number, count(*) AS rows FROM (SELECT 'claim' AS child, policy_number FROM ({CLAIMS_TABLE_SQL}) "
    f"UNION ALL SELECT 'payment' AS child, policy_number FROM ({PAYMENTS_TABLE_SQL})) c "
    "WHERE policy_number IS NULL OR policy_number NOT IN "
    "(SELECT policy_number FROM store_policy WHERE policy_number IS NOT NULL) GROUP BY child, policy_number"
)
