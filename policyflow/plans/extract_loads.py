"""Loads of CSV extracts that keep what the fixed layout would drop: unknown columns, and types inferred per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow import layout
from policyflow.functions.inference import NUMBERS, inferred_type, typed_variant, zeros_lost
from policyflow.operators.cleaning import clean_feed
from policyflow.session import written
from policyflow.sources.csv_extracts import extract_records, unfolded, with_header
from policyflow.stores.parquet_store import ParquetStore


def unknown_columns_load(spark: SparkSession, extracts: DataFrame, target: str) -> DataFrame:
    """Write the cleaned records of CSV extracts with all their columns; one row per value of an unknown column.

    The table `extract_rows` has the known columns as they are cleaned, and a VARIANT column `other_columns` with the
    record's further values by name, as delivered. A column that no file had before needs no change to the table.
    """
    others = "other_columns"
    records = extract_records(extracts, others)
    # The cleaning knows the layout's columns only; the record's place carries the others through it.
    placed = records.withColumn(layout.ORDER_COLUMN, F.struct("extract_no", "record_no", others))
    kept = clean_feed(placed.drop("extract_no", "record_no", others))
    store = ParquetStore(spark, target)
    store.overwrite(kept.select(f"{layout.ORDER_COLUMN}.*", *layout.DATA_COLUMNS), "extract_rows")
    return other_values(store.read("extract_rows"), others)


def other_values(rows: DataFrame, others: str = "other_columns") -> DataFrame:
    """(extract_no, record_no, policy_number, column_name, value) of every value in the VARIANT column `others`."""
    named = F.from_json(F.to_json(others), "map<string,string>")
    return rows.select("extract_no", "record_no", "policy_number", F.explode(named).alias("column_name", "value"))


def inferred_types_load(spark: SparkSession, extracts: DataFrame, target: str) -> DataFrame:
    """Write every record of CSV extracts with the types inferred for its file; one row per file and column with its type.

    Types differ from file to file, so the table `typed_records` holds each record as one VARIANT object whose values have
    the types of their file; null values are left out, and of two columns with one name the first counts. The report has
    how many values each column has, and how many leading zeros its type costs. It is written as `column_types`.
    """
    files = with_header(extracts)
    # A column that no record has a value for is still reported.
    header = files.select("extract_no", F.posexplode("_header").alias("position", "column_name"))
    fields = written(unfolded(files, "_header"), "extract-fields")
    values = fields.select("extract_no", F.posexplode("_fields").alias("position", "value"))
    judged = values.groupBy("extract_no", "position").agg(
        inferred_type(F.col("value")).alias("data_type"), F.count("value").alias("non_null"), zeros_lost(F.col("value")).alias("zeros")
    )
    types = written(
        header.join(judged, ["extract_no", "position"], "left").select(
            "extract_no",
            (F.col("position") + 1).cast("int").alias("position"),
            "column_name",
            F.coalesce("data_type", F.lit("string")).alias("data_type"),
            F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
            F.when(F.col("data_type").isin(*NUMBERS), F.col("zeros")).otherwise(0).cast("bigint").alias("zeros_lost"),
        ),
        "column-types",
    )
    of_file = types.groupBy("extract_no").agg(F.transform(F.array_sort(F.collect_list(F.struct("position", "data_type"))), lambda t: t["data_type"]).alias("types"))
    first = lambda name, i: (F.array_position("_header", name) == i + 1) & F.get("_fields", i).isNotNull()
    places = F.filter(F.transform("_header", lambda name, i: F.when(first(name, i), i)), lambda i: i.isNotNull())
    entry = lambda i: F.struct(F.get("_header", i), typed_variant(F.get("_fields", i), F.get("types", i)))
    record = F.to_variant_object(F.map_from_entries(F.transform(places, entry))).alias("record")
    typed = fields.join(of_file, "extract_no").select("extract_no", "record_no", record)
    store = ParquetStore(spark, target)
    staged = [store.stage(typed, "typed_records"), store.stage(types, "column_types")]
    store.publish({s.table: store.replaced(s) for s in staged})
    return store.read("column_types")
