"""Time without cover: the days between two policies of one insured person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow.operators.cleaning import with_clean_feed


def insured_coverage_gaps(clean: DataFrame) -> DataFrame:
    """Per insured_id, each run of days that no line covers between two days that one does.

    A line covers every day of its term, both ends included. Only the longest
    term from each start day matters, so a person with very many lines has at
    most one row per calendar day when the terms are put in order.
    """
    start, end = F.col("policy_start_date"), F.col("policy_end_date")
    terms = clean.where(F.col("insured_id").isNotNull() & (start <= end)).groupBy("insured_id", start).agg(F.max(end).alias("until"))
    earlier = Window.partitionBy("insured_id").orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    gap_start = F.date_add(F.max("until").over(earlier), 1)
    gaps = terms.select("insured_id", gap_start.alias("gap_start"), start.alias("resumed")).where("gap_start < resumed")
    return gaps.select(
        "insured_id",
        "gap_start",
        F.date_sub("resumed", 1).alias("gap_end"),
        F.date_diff("resumed", "gap_start").alias("gap_days"),
    )


# DuckDB statement of the same report: ends whose next day nothing covers, up to the next start.
INSURED_COVERAGE_GAPS_SQL = with_clean_feed(
    ", p AS (SELECT DISTINCT insured_id AS i, policy_start_date AS a, policy_end_date AS b FROM clean_feed "
    "WHERE insured_id IS NOT NULL AND policy_start_date <= policy_end_date), "
    "e AS (SELECT DISTINCT i, b + 1 AS free FROM p), "
    "f AS (SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.i = e.i AND e.free BETWEEN p.a AND p.b)) "
    "SELECT f.i AS insured_id, free AS gap_start, min(p.a) - 1 AS gap_end, CAST(min(p.a) - free AS INTEGER) AS gap_days "
    "FROM f JOIN p ON p.i = f.i AND p.a > free GROUP BY f.i, free"
)
