"""Types of text columns, inferred from all their values.

A type fits a column if every value reads as it. Whether it does is an aggregate, so a column is judged over all rows in
one pass, and the result does not depend on their order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.functions.parsing import INTEGER_PATTERN, parse_amount, parse_integer, parse_iso_date

#: How a text reads as each type, null if it doesn't; the first type that fits all values is taken, else `string`.
READERS = {
    "int": parse_integer,
    "bigint": lambda c: F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint")),
    "double": parse_amount,
    "boolean": lambda c: F.when(F.lower(c).isin("true", "false"), F.lower(c) == "true"),
    "date": parse_iso_date,
}
NUMBERS = ("int", "bigint", "double")


def inferred_type(value: Column) -> Column:
    """Aggregate: name of the first type that fits all non-null values; `string` if none does or there is no value."""
    found = F.when(F.count(value) == 0, "string")
    for name, read in READERS.items():
        found = found.when(F.count(read(value)) == F.count(value), name)
    return found.otherwise("string")


def zeros_lost(value: Column) -> Column:
    """Aggregate: values whose leading zeros a number would not keep, such as the postal code 02134."""
    return F.count_if(value.rlike("^[+-]?0[0-9]"))


def typed_variant(value: Column, data_type: Column) -> Column:
    """The value as a VARIANT of the named type."""
    out = value.cast("variant")
    for name, read in READERS.items():
        out = F.when(data_type == name, read(value).cast("variant")).otherwise(out)
    return out


def with_inferred_types(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`rows` with each of the text columns read as the type that fits all its values; one small row reaches the driver."""
    types = rows.agg(*[inferred_type(F.col(f"`{c}`")).alias(c) for c in columns]).first()
    return rows.withColumns({c: READERS[types[c]](F.col(f"`{c}`")) for c in columns if types[c] != "string"})
