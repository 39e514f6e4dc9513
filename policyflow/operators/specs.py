"""Table specs: which columns a target table takes from the feed, and its key.

A spec is data, so the layouts differ only in their spec lists. `split_tables`
checks every spec against the feed's columns once, before anything is built,
and builds or skips each table accordingly.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """A target table: name, columns in output order, natural key and parent key."""

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...] = ()
    parent_key: str | None = None
    required: tuple[str, ...] = field(default=())

    def needs(self) -> tuple[str, ...]:
        """Columns that must exist in the input for the table to be built."""
        return self.required or self.columns

    def missing(self, available: Sequence[str]) -> list[str]:
        """Needed columns absent from `available`, sorted ascending."""
        present = set(available)
        return sorted(c for c in self.needs() if c not in present)


@dataclass
class SplitResult:
    """Tables built from a feed, and the tables skipped with their absent columns."""

    tables: dict[str, DataFrame]
    skipped: dict[str, list[str]]


def split_tables(df: DataFrame, specs: Sequence[TableSpec], on_missing: str = "skip") -> SplitResult:
    """Project `df` into one table per spec; a table missing columns is skipped and reported, or raises."""
    if on_missing not in ("skip", "error"):
        raise ValueError("on_missing must be 'skip' or 'error'")
    tables: dict[str, DataFrame] = {}
    skipped: dict[str, list[str]] = {}
    for spec in specs:
        absent = spec.missing(df.columns)
        if absent:
            if on_missing == "error":
                raise ValueError(f"table {spec.name} lacks columns {absent}")
            log.warning("skipping table %s: missing columns %s", spec.name, absent)
            skipped[spec.name] = absent
            continue
        tables[spec.name] = df.select(*[f"`{c}`" for c in spec.columns])
    return SplitResult(tables, skipped)
