"""Moving ended policies, and what belongs only to them, from the stored tables into an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow import layout
from policyflow.operators import keys
from policyflow.session import written
from policyflow.stores.parquet_store import ParquetStore, TableState

POLICY = "store_policy"
ARCHIVE_PREFIX = "archived_"

# The key by which each stored table belongs to policies.
OWNED_BY = {
    "store_payments": "policy_number",
    "store_claims": "policy_number",
    "store_insured": "insured_id",
    "store_agents": "agent_id",
    "store_premium": "premium_id",
}


def archive_ended_policies(spark: SparkSession, target: str, before: str) -> DataFrame:
    """Archive the policies of `target` that ended before a date; moved rows per table and key.

    Rows of the other tables follow when their key stands on ended policies
    only, so whatever a staying policy refers to stays. An unknown end
    (1900-01-01 or null) is no end. All tables and archives change under one
    commit; a failed run changes none, and a second run moves nothing.
    """
    store = ParquetStore(spark, target)
    current = store.read_together(POLICY, *OWNED_BY)
    end = F.col("policy_end_date")
    ended = F.coalesce((end < F.lit(before).cast("date")) & (end != F.lit(layout.UNKNOWN_DATE).cast("date")), F.lit(False))
    policies = current[POLICY]
    parts = {POLICY: ("policy_number", policies.where(ended), policies.where(~ended))}
    for key in sorted(set(OWNED_BY.values())):
        owners = policies.where(F.col(key).isNotNull()).groupBy(key).agg(F.bool_and(ended).alias("ended"))
        # Written first, the keys reach the joins as a plain table, and adaptive execution can split a hot key's rows.
        gone = written(owners.where("ended").select(key), f"ended-{key}")
        for table in [t for t, k in OWNED_BY.items() if k == key]:
            rows = current[table]
            parts[table] = (key, keys.with_parent(rows, gone, key).select(*rows.columns), keys.without_keys(rows, gone, key))

    changes, moved = {}, None
    for table, (key, going, staying) in parts.items():
        archived = store.stage(going, ARCHIVE_PREFIX + table)
        changes[archived.table] = store.appended(archived)
        if archived.rows:
            changes[table] = store.replaced(store.stage(staying, table))
        rows = store.rows_of(TableState((archived.path,), archived.schema))
        counted = rows.groupBy(F.lit(table).alias("table_name"), F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        moved = counted if moved is None else moved.unionByName(counted)
    store.publish(changes)
    return moved


def _moved_sql(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS rows FROM {table} WHERE {key} IN (SELECT {key} FROM p WHERE ended) "
        f"AND {key} NOT IN (SELECT {key} FROM p WHERE NOT ended AND {key} IS NOT NULL) GROUP BY {key}"
    )


# DuckDB statement of the moved rows, for policies that ended before 2023.
ARCHIVE_ENDED_POLICIES_SQL = (
    "WITH p AS (SELECT *, COALESCE(policy_end_date < DATE '2023-01-01' AND policy_end_date <> DATE '1900-01-01', false) AS ended FROM store_policy) "
    "SELECT 'store_policy' AS table_name, policy_number AS key_value, count(*) AS rows FROM p WHERE ended GROUP BY policy_number UNION ALL "
    + " UNION ALL ".join(_moved_sql(table, key) for table, key in OWNED_BY.items())
)
