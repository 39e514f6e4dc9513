"""Inspection of a DataFrame: a bounded preview and a one-pass column profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.layout import ORDER_COLUMN


def preview(df: DataFrame, order: str = ORDER_COLUMN, n: int = 5) -> DataFrame:
    """The `n` rows with the smallest `order`: a top-k, planned as a per-partition
    take-ordered step, so only n rows per task reach the final merge."""
    return df.orderBy(F.col(order).asc()).limit(n)


def profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, position (1-based), data_type, non_null.

    All non-null counts come from a single aggregate pass; the one result row
    is unpivoted into a row per column.
    """
    columns = df.columns
    if not columns:
        raise ValueError("cannot profile a frame without columns")
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(columns)])
    types = dict(df.dtypes)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"c{i}").cast("bigint").alias("non_null"),
        )
        for i, c in enumerate(columns)
    ]
    return counts.select(F.inline(F.array(*entries)))
