"""Read delivered CSV extracts as a text feed in source order.

Every column is read as text and bound by its header name, so a file whose
columns come in another order, or that lacks optional columns, still lands in
the right place. Types are inferred only on request: that turns a postal code
`02134` into `2134` and makes types depend on the data.

Source order is numbered without sending rows through one task. A CSV split is
read by one task in file order, and `monotonically_increasing_id` numbers the
rows of a task consecutively. A small aggregate gives the first id and row
count of every (file, block) split; a running sum over the splits, ordered by
file path and block start, gives each split's offset. A line's `feed_seq` is
its split's offset plus its position in the split, and `line_no` is its
position in its file plus one for the header.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from policyflow.functions.inference import with_inferred_types


def _files_by_header(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """The files under `path` by their first line. A wide text file is cut into blocks; only the first has a header."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "row").alias("header"))
    return {r["header"]: r["files"] for r in first.groupBy("header").agg(F.collect_list("file_path").alias("files")).collect()}


def read_csv_feed(spark: SparkSession, path: str | list[str], infer: bool = False, line_breaks: bool = True) -> DataFrame:
    """Scan CSV extracts with a header into a text feed with lineage columns.

    Returns the data columns by header name plus `feed_seq` (source order over
    all files: file path, then position), `source_file`, `line_no` and
    `received_at` (the file's modification time). Files with the same header
    are read together; columns that a file lacks are null. `line_no` counts
    records: one with a line break in a quoted field counts once.

    With `infer`, each data column gets the first of the types int, bigint,
    double, boolean and date that fits all its values, which takes a pass over
    the files. Fields may hold line breaks unless `line_breaks` is off; files
    are then cut into blocks, so that one file is read by many tasks.
    """
    scanned = None
    for header, files in sorted(_files_by_header(spark, path).items()):
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        schema = StructType([StructField(name, StringType()) for name in names])
        part = spark.read.schema(schema).option("header", True).option("enforceSchema", True).options(multiLine=line_breaks, escape='"').csv(files).select(
            *[F.col(f"`{c}`") for c in names],
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_modification_time").alias("received_at"),
        )
        scanned = part if scanned is None else scanned.unionByName(part, allowMissingColumns=True)
    if scanned is None:
        raise ValueError(f"no CSV file with a header under {path}")
    lineage = {"source_file", "_block", "received_at"}
    data_columns = [c for c in scanned.columns if c not in lineage]
    if infer:
        scanned = with_inferred_types(scanned, data_columns)
    scanned = scanned.withColumn("_row_id", F.monotonically_increasing_id())
    splits = scanned.groupBy("source_file", "_block").agg(
        F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_rows")
    )
    in_path_order = Window.orderBy("source_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    in_file_order = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_file",
        "_block",
        "_first_id",
        F.coalesce(F.sum("_rows").over(in_path_order), F.lit(0)).alias("_offset"),
        F.coalesce(F.sum("_rows").over(in_file_order), F.lit(0)).alias("_file_offset"),
    )
    position = F.col("_row_id") - F.col("_first_id")
    return scanned.join(offsets, ["source_file", "_block"]).select(
        (F.col("_offset") + position).alias("feed_seq"),
        "source_file",
        (F.col("_file_offset") + position + 2).cast("int").alias("line_no"),
        "received_at",
        *[F.col(f"`{c}`") for c in data_columns],
    )
