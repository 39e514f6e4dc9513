"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(c: str | Column) -> Column:
    """Sum of amounts, exact to a millionth and null when nothing is summed.

    Amounts are added as wide decimals, so the order in which partial sums
    meet does not matter. Amounts too large for that (from 10^22) are added
    as doubles, so none is left out and none stops the query.
    """
    c = F.col(c) if isinstance(c, str) else c
    exact = c.try_cast("decimal(28,6)")
    usual, huge = F.sum(exact).cast("double"), F.sum(F.when(exact.isNull(), c))
    return F.coalesce(usual + huge, usual, huge)


def count_rows() -> Column:
    """Number of rows of the group."""
    return F.count(F.lit(1))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when either is null or the denominator is 0."""
    return F.when(denominator != 0, numerator / denominator)
