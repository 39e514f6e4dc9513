"""Readers for the feed and target tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FEED_TABLE = "insurance_feed"
FILES_TABLE = "feed_files"
EXTRACTS_TABLE = "raw_extracts"
STORE_TABLES = [
    "store_policy",
    "store_insured",
    "store_premium",
    "store_agents",
    "store_payments",
    "store_claims",
]


def table_path(root: str, name: str) -> str:
    """Path of table `name` stored as `<root>/<name>.parquet`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one Parquet table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing was written there; any other error is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The delivered feed lines, every data column as text, with lineage columns."""
    return read_table(spark, root, FEED_TABLE)


def read_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered file: extract date, arrival, trailer count and header."""
    return read_table(spark, root, FILES_TABLE)


def read_extracts(spark: SparkSession, root: str) -> DataFrame:
    """One row per branch extract, its whole CSV text in `content`."""
    return read_table(spark, root, EXTRACTS_TABLE)


def read_store(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A target table as it stood before the load (one of `STORE_TABLES`)."""
    if name not in STORE_TABLES:
        raise ValueError(f"unknown store table {name!r}; expected one of {STORE_TABLES}")
    return read_table(spark, root, name)
