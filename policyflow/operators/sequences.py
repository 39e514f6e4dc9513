"""Ordered scans within a key that stay parallel when one key is huge.

A window partitioned by the key alone would put all lines of a hot key (a
group policy holding a tenth of the feed) into one task. Here the order
column is first cut into ranges ("buckets") of bounded size, and every scan
runs in two levels:

1. within each (key, bucket), with an ordinary window, so a hot key is spread
   over as many tasks as it has buckets;
2. over one summary row per (key, bucket), to carry the last value, a running
   count or the next start across bucket borders. A key has at most
   (rows / rows_per_bucket) summary rows, so this level stays small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
_B = "_bucket"


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def bucket_width(df: DataFrame, order: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[int, int]:
    """(lowest order value, bucket width) so buckets hold about `rows_per_bucket` rows on average.

    One small aggregate (min, max, count) is the only value brought to the driver.
    """
    lo, hi, n = df.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    if n == 0 or lo is None:
        return 0, 1
    buckets = max(1, math.ceil(n / rows_per_bucket))
    return int(lo), max(1, math.ceil((int(hi) - int(lo) + 1) / buckets))


def with_bucket(df: DataFrame, order: str, lo: int, width: int) -> DataFrame:
    return df.withColumn(_B, F.floor((_q(order) - F.lit(lo)) / F.lit(width)).cast("long"))


def mark_changes(
    df: DataFrame, key: str, order: str, value: str, ranges: tuple[int, int], flag: str = "changed"
) -> DataFrame:
    """Add `flag`: true on each key's first row and wherever `value` differs from the previous row's.

    Nulls compare equal to nulls; a null and a value differ. `value` may be a
    struct, to follow several columns at once. `ranges` comes from `bucket_width`.
    """
    lo, width = ranges
    b = with_bucket(df, order, lo, width)
    in_bucket = Window.partitionBy(_q(key), F.col(_B)).orderBy(_q(order))
    b = b.withColumn("_prev", F.lag(_q(value)).over(in_bucket)).withColumn(
        "_first_in_bucket", F.row_number().over(in_bucket) == 1
    )
    summary = b.groupBy(_q(key), F.col(_B)).agg(F.max_by(_q(value), _q(order)).alias("_last"))
    across = Window.partitionBy(_q(key)).orderBy(F.col(_B))
    summary = summary.select(
        _q(key),
        F.col(_B),
        F.lag("_last").over(across).alias("_prev_bucket_last"),
        F.lag(F.col(_B)).over(across).isNotNull().alias("_has_prev_bucket"),
    )
    joined = b.join(summary, [key, _B])
    prev = F.when(F.col("_first_in_bucket"), F.col("_prev_bucket_last")).otherwise(F.col("_prev"))
    has_prev = ~F.col("_first_in_bucket") | F.col("_has_prev_bucket")
    changed = ~has_prev | ~_q(value).eqNullSafe(prev)
    return joined.withColumn(flag, changed).drop("_prev", "_first_in_bucket", "_prev_bucket_last", "_has_prev_bucket", _B)


def number_within_key(
    df: DataFrame,
    key: str,
    order: str,
    ranges: tuple[int, int],
    number: str = "n",
    next_order: str = "next_order",
) -> DataFrame:
    """Add `number` (1, 2, ... by `order` within the key) and `next_order` (the next row's order, null for the last)."""
    lo, width = ranges
    b = with_bucket(df, order, lo, width)
    in_bucket = Window.partitionBy(_q(key), F.col(_B)).orderBy(_q(order))
    b = b.withColumn("_local", F.row_number().over(in_bucket)).withColumn("_next", F.lead(_q(order)).over(in_bucket))
    summary = b.groupBy(_q(key), F.col(_B)).agg(F.count(F.lit(1)).alias("_rows"), F.min(_q(order)).alias("_start"))
    across = Window.partitionBy(_q(key)).orderBy(F.col(_B))
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        _q(key),
        F.col(_B),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.lead("_start").over(across).alias("_next_bucket_start"),
    )
    joined = b.join(summary, [key, _B])
    return joined.withColumn(number, (F.col("_offset") + F.col("_local")).cast("int")).withColumn(
        next_order, F.coalesce(F.col("_next"), F.col("_next_bucket_start"))
    ).drop("_local", "_next", "_offset", "_next_bucket_start", _B)
