"""Column expressions and joins that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, NumericType, StringType, StructField, StructType

#: The characters that part words: space and the ASCII controls from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"

#: Most rows and bytes of a table that an operator sends whole to every executor.
BROADCAST_ROWS, BROADCAST_BYTES = 400_000, 64 << 20


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value worked out once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text between `SPACES`, in order; an empty array for null, empty or blank texts."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.size(words(text)).cast("long")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """One number for a document row: rows share it only if id and text are the same."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def small_side(table: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The table marked for broadcasting if it is measured to hold no more than `most_rows` and `BROADCAST_BYTES`, else as it is.

    Pass a checkpointed table or a cheap one: measuring runs it.
    """
    size = sum((_bytes(f) for f in table.schema.fields), F.lit(0))
    rows, size = table.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(table) if rows <= most_rows and size <= BROADCAST_BYTES else table


def _bytes(field: StructField) -> Column:
    """About the bytes that a column takes in a row."""
    column, kind = F.col(f"`{field.name}`"), field.dataType
    if isinstance(kind, StringType | BinaryType):
        return 8 + F.coalesce(F.octet_length(column), F.lit(0))
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return 8 + 8 * F.coalesce(F.size(column), F.lit(0))
    if isinstance(kind, ArrayType | MapType | StructType):
        return 8 + F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0))
    return F.lit(8)


def with_columns_free(table: DataFrame, *names: str) -> DataFrame:
    """The table without columns that have one of the names, which an operator is about to add."""
    taken = {n.lower() for n in names}
    return table.drop(*[c for c in table.columns if c.lower() in taken])
