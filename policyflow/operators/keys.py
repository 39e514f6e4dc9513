"""Keyed selection: first row per key, deduplication and key-based joins.

"First" always means the smallest value of an explicit order column (source
order, `feed_seq`), so results do not depend on partitioning. Selection uses
`min_by` over a struct of the wanted columns: Spark aggregates it partially
before the shuffle, so a hot key (a group policy holding a tenth of the feed)
reaches the exchange as one row per map task, never as all its lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.layout import ORDER_COLUMN

_FIRST = "_first"
_SLOT = "_null_key_slot"
_MATCH = "_match_key"


def _q(c: str) -> str:
    return f"`{c}`"


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: str = ORDER_COLUMN,
) -> DataFrame:
    """One row per distinct key (nulls form one group) with `columns` from the row of smallest `order`.

    All fields come from the same winning row, nulls included.
    """
    keys, columns = list(keys), [c for c in columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(_q(c)) for c in columns]), F.col(order)).alias(_FIRST)
    return df.groupBy(*[F.col(_q(k)) for k in keys]).agg(picked).select(
        *[F.col(_q(k)) for k in keys], *[F.col(f"{_FIRST}.{_q(c)}").alias(c) for c in columns]
    )


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: str = ORDER_COLUMN,
) -> DataFrame:
    """Like `first_per_key`, from the row of largest `order`."""
    keys, columns = list(keys), [c for c in columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(_q(c)) for c in columns]), F.col(order)).alias(_FIRST)
    return df.groupBy(*[F.col(_q(k)) for k in keys]).agg(picked).select(
        *[F.col(_q(k)) for k in keys], *[F.col(f"{_FIRST}.{_q(c)}").alias(c) for c in columns]
    )


def dedupe(df: DataFrame, keys: Sequence[str], order: str = ORDER_COLUMN) -> DataFrame:
    """Keep the first row of each single or composite key; null keys compare equal."""
    others = [c for c in df.columns if c not in keys]
    return first_per_key(df, keys, others, order).select(*[_q(c) for c in df.columns])


def first_per_nonnull_key(df: DataFrame, key: str, order: str = ORDER_COLUMN) -> DataFrame:
    """First row of each non-null `key`; every row with a null key is kept as it is.

    A null key never equals an earlier one, so each such row is its own group:
    grouping by (key, order-when-key-is-null) expresses that in one aggregate.
    """
    others = [c for c in df.columns if c != key]
    slot = F.when(F.col(_q(key)).isNull(), F.col(order)).alias(_SLOT)
    picked = F.min_by(F.struct(*[F.col(_q(c)) for c in others]), F.col(order)).alias(_FIRST)
    return (
        df.groupBy(F.col(_q(key)), slot)
        .agg(picked)
        .select(*[(F.col(_q(key)) if c == key else F.col(f"{_FIRST}.{_q(c)}")).alias(c) for c in df.columns])
    )


def distinct_rows(df: DataFrame, columns: Sequence[str], order: str = ORDER_COLUMN, first: str = "first_seq") -> DataFrame:
    """One row per distinct combination of `columns` (nulls equal) with its smallest `order` as `first`."""
    return df.groupBy(*[F.col(_q(c)) for c in columns]).agg(F.min(order).alias(first)).select(
        first, *[_q(c) for c in columns]
    )


def count_keys(df: DataFrame, key: str, name: str = "policies") -> DataFrame:
    """Number of distinct `key` values as one row, all nulls counting as one value."""
    return df.select(_q(key)).distinct().agg(F.count(F.lit(1)).alias(name))


def nonnull_keys(df: DataFrame, key: str, name: str | None = None) -> DataFrame:
    """Distinct non-null values of `key`, renamed to `name`: the lookup side of a key join."""
    name = name or key
    return df.select(F.col(_q(key)).alias(name)).where(F.col(_q(name)).isNotNull()).distinct()


def without_keys(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Rows whose `key` matches no key in `existing` (anti join); null keys never match, so they stay.

    Null keys pass beside the join, where they would all meet in one task.
    """
    keyed, rest = df.where(F.col(_q(key)).isNotNull()), df.where(F.col(_q(key)).isNull())
    return keyed.join(existing, on=key, how="left_anti").select(*[_q(c) for c in df.columns]).union(rest)


def with_parent(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null `key` occurs in `parents` (semi join); rows never multiply."""
    return df.join(parents, on=key, how="left_semi")


def new_rows(
    df: DataFrame, existing: DataFrame, key: str, order: str = ORDER_COLUMN, collation: str | None = None
) -> DataFrame:
    """Rows an insert-if-absent load adds: unseen keys, first row per key, all null-key rows.

    Each insert is seen by the next lookup, so only the first row of a new key
    wins. Dropping stored keys and picking first rows commute (both act on the
    whole key), so picking first shrinks the join input to one row per key.
    Keys compare exactly, or under a `collation` such as UTF8_LCASE; rows keep
    their keys as delivered.
    """
    if collation:
        matched = df.withColumn(_MATCH, F.collate(F.col(_q(key)), collation))
        stored = existing.select(F.collate(F.col(_q(key)), collation).alias(_MATCH))
        return new_rows(matched, stored, _MATCH, order).drop(_MATCH)
    return without_keys(first_per_nonnull_key(df, key, order), nonnull_keys(existing, key), key)


def new_children(
    df: DataFrame,
    parents: DataFrame,
    existing: DataFrame,
    key: str,
    order: str = ORDER_COLUMN,
) -> DataFrame:
    """Parent check (semi join), then insert-if-absent on the parent key."""
    firsts = first_per_key(df.where(F.col(_q(key)).isNotNull()), [key], [c for c in df.columns if c != key], order)
    fresh = without_keys(firsts, nonnull_keys(existing, key), key)
    return with_parent(fresh, nonnull_keys(parents, key), key).select(*[_q(c) for c in df.columns])
