"""Loading the feed's tables into a target store, and the load reports.

Every load writes with executors into staged segments and then publishes;
only row counts (from the written files' footers) and commit records reach the
driver. Each table scans and cleans only its own few columns of the feed;
what several tables share, the first line of every policy, is written once.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow import layout
from policyflow.operators import keys
from policyflow.operators.cleaning import clean_feed
from policyflow.plans import final_load, incremental, layouts, quality
from policyflow.session import written
from policyflow.sources.csv_extracts import extract_records, report_absent_columns
from policyflow.stores.parquet_store import ParquetStore, TableState

log = logging.getLogger(__name__)

STORE_PREFIX = "store_"
QUARANTINE = "quarantine"
# Children first, so no child is left without its parent while clearing.
CLEAR_ORDER = ["store_agents", "store_premium", "store_payments", "store_insured", "store_claims", "store_policy"]


def report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small report frame (one row per table) from counts gathered during the load."""
    return spark.createDataFrame(rows, schema)


def full_refresh(tables: Mapping[str, DataFrame], store: ParquetStore) -> list[tuple[str, int]]:
    """Replace the targets with `tables`: stage all, then publish all in one commit.

    If any staging write fails, nothing is published and the old contents stay.
    """
    staged = [store.stage(df, name) for name, df in tables.items()]
    store.publish({s.table: store.replaced(s) for s in staged})
    return [(s.table, s.rows) for s in staged]


def append_each(
    tables: Mapping[str, DataFrame], store: ParquetStore, order: Iterable[str] | None = None
) -> list[tuple[str, int, str]]:
    """Append table by table in `order`; a failing table is reported and the others still load."""
    out = []
    for name in order or list(tables):
        try:
            rows = store.append(tables[name], name)
            out.append((name, rows, "ok"))
        except Exception as exc:
            log.error("append to %s failed: %s", name, exc)
            out.append((name, 0, "failed"))
    return out


def append_atomic(tables: Mapping[str, DataFrame], store: ParquetStore) -> list[tuple[str, int]]:
    """Append all tables under one commit: either every table gains its rows or none does."""
    try:
        staged = [store.stage(df, name) for name, df in tables.items()]
        store.publish({s.table: store.appended(s) for s in staged})
        return [(s.table, s.rows) for s in staged]
    except Exception as exc:
        log.error("atomic load failed, nothing published: %s", exc)
        return [(name, 0) for name in tables]


def clear_tables(store: ParquetStore, order: Iterable[str] = CLEAR_ORDER) -> list[tuple[str, int, int]]:
    """Empty tables children first, keeping schemas; raises on any failure."""
    out = []
    for name in order:
        before = store.read(name).count()
        store.clear(name)
        left = store.read(name).count()
        if left:
            raise RuntimeError(f"{name} still holds {left} rows after clearing")
        out.append((name, before, left))
    return out


def load_incremental(clean: DataFrame, store: ParquetStore, collation: str | None = None) -> list[tuple[str, int]]:
    """Insert unseen-key rows into the entity-id targets, policy first; append only.

    The rows to insert are computed against the targets as they stand before
    the run and staged (materialized) before anything is published, so the
    appends cannot change what the lazy anti joins see. Keys compare exactly, or
    under a `collation`: with UTF8_LCASE, `ab-1` is not inserted beside `AB-1`.
    """
    current = {f"{STORE_PREFIX}{t}": store.read(f"{STORE_PREFIX}{t}") for t in _ENTITY_TARGETS}
    rows = incremental.incremental_rows(clean, current, collation)
    out = []
    for table in incremental.INSERT_ORDER:
        target = current[f"{STORE_PREFIX}{table}"]
        staged = store.stage(conform(rows[table], target), f"{STORE_PREFIX}{table}")
        store.publish({staged.table: store.appended(staged)})
        out.append((table, staged.rows))
    return out


_ENTITY_TARGETS = ["policy", "insured", "premium", "agents", "payments", "claims"]


def conform(df: DataFrame, target: DataFrame) -> DataFrame:
    """Order and type `df`'s columns like the target table.

    A target column the rows lack is filled: `loaded_at` with the load time,
    any other with null.
    """
    present = set(df.columns)
    cols = []
    for f in target.schema.fields:
        if f.name in present:
            value = F.col(f.name)
        elif f.name == "loaded_at":
            value = F.current_timestamp()
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


# --- the load jobs over a raw feed --------------------------------------------------------


def final_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The six final-load tables, with every policy's first line written once for the three that need it."""
    return final_load.normalize(clean, written(final_load.first_lines(clean), "first-lines"))


def full_refresh_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Rebuild the six final-load tables in `target` from the whole feed; rows written per table."""
    result = full_refresh(final_tables(clean_feed(raw)), ParquetStore(spark, target))
    return report(spark, result, "table_name string, rows_written bigint")


def refresh_with_quarantine(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """`full_refresh_load` with the rejected lines and values as a seventh table, all published together."""
    tables = final_tables(clean_feed(raw)) | {QUARANTINE: quality.rejected_rows(raw)}
    return report(spark, full_refresh(tables, ParquetStore(spark, target)), "table_name string, rows_written bigint")


def replace_table(df: DataFrame, target: str, table: str) -> DataFrame:
    """Make `df` the complete contents of `table` in `target` and return the table."""
    store = ParquetStore(df.sparkSession, target)
    store.overwrite(df, table)
    return store.read(table)


def validate_feed(spark: SparkSession, raw: DataFrame, files: DataFrame, target: str) -> DataFrame:
    """Write the report on each file to `target`, with the lines of invalid files in a table of their own."""
    checked = written(quality.feed_validation(raw, files), "validation")
    store = ParquetStore(spark, target)
    full_refresh({"feed_validation": checked, "invalid_file_lines": quality.lines_of_invalid_files(raw, checked)}, store)
    return store.read("feed_validation")


def csv_rows(extracts: DataFrame) -> DataFrame:
    """The cleaned records of CSV extracts, with file and position; columns that files lack are reported."""
    report_absent_columns(extracts)
    return clean_feed(extract_records(extracts)).select("extract_no", "record_no", *layout.DATA_COLUMNS)


def csv_feed_load(spark: SparkSession, extracts: DataFrame, target: str) -> DataFrame:
    """Rebuild the six final-load tables in `target` from CSV extracts; rows and policies per table.

    File and position together are the source order. The texts are parsed
    once: the cleaned rows are written before the tables are made from them.
    """
    position = F.struct("extract_no", "record_no").alias(layout.ORDER_COLUMN)
    clean = written(csv_rows(extracts).select(position, *layout.DATA_COLUMNS), "csv-rows")
    store = ParquetStore(spark, target)
    result = full_refresh(final_tables(clean), store)
    loaded = store.read_together(*final_load.TABLE_ORDER)
    rows = [(name, n, keys.nonnull_keys(loaded[name], "policy_number").count()) for name, n in result]
    return report(spark, rows, "table_name string, rows_written bigint, policies bigint")


def append_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Append the six tables to `target` in parent-first order, continuing past failures."""
    clean = clean_feed(raw)
    try:
        tables = final_tables(clean)
    except Exception as exc:
        # Each table then works out its own first lines, and only those that cannot are reported as failed.
        log.error("writing the first lines failed: %s", exc)
        tables = final_load.normalize(clean)
    result = append_each(tables, ParquetStore(spark, target), final_load.TABLE_ORDER)
    return report(spark, result, "table_name string, rows_appended bigint, status string")


def atomic_six_table_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Append the six tables to `target` under one commit; 0 rows for each if anything fails."""
    try:
        tables = final_tables(clean_feed(raw))
    except Exception as exc:
        log.error("writing the first lines failed, nothing published: %s", exc)
        result = [(name, 0) for name in final_load.TABLE_ORDER]
    else:
        result = append_atomic(tables, ParquetStore(spark, target))
    return report(spark, result, "table_name string, rows_written bigint")


def deduplicated_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Replace `target`'s six tables with the deduplicated layout."""
    # Whole-line repeats are not removed in a separate pass: a repeat has the
    # same key and a later position than its original, so first-per-key never
    # picks it, and the extra shuffle of the whole feed would change nothing.
    clean = clean_feed(raw)
    tables = {spec.name: layouts.deduped_table(clean, spec.name) for spec in layouts.DEDUPED_SPECS}
    return report(spark, full_refresh(tables, ParquetStore(spark, target)), "table_name string, rows_written bigint")


def plain_split_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Write the six bare projections to `target`, skipping and reporting tables whose columns are absent.

    Columns are checked against the delivered feed, before cleaning would
    fill an absent column with nulls.
    """
    delivered = set(raw.columns)
    clean = clean_feed(raw)
    clean = clean.select(*[c for c in clean.columns if c in delivered])
    split = layouts.plain_tables(clean, on_missing="skip")
    filled = dict(full_refresh(split.tables, ParquetStore(spark, target))) if split.tables else {}
    rows = [(s.name, filled.get(s.name, 0), s.name in split.skipped) for s in layouts.PLAIN_SPECS]
    return report(spark, rows, "table_name string, rows_written bigint, skipped boolean")


def channel_layout_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Replace `target`'s six tables with the channel layout; rows and filled values per column of each table."""
    clean = clean_feed(raw)
    store = ParquetStore(spark, target)
    result = full_refresh({name: layouts.channel_table(clean, name) for name in layouts.CHANNEL_TABLES}, store)
    loaded = store.read_together(*layouts.CHANNEL_TABLES)
    rows = []
    for name, n in result:
        columns = loaded[name].columns
        rows.append((name, columns, n, list(loaded[name].agg(*[F.count(c) for c in columns]).first())))
    return report(spark, rows, "table_name string, columns array<string>, rows_written bigint, filled array<bigint>")


def incremental_load(spark: SparkSession, raw: DataFrame, target: str, collation: str | None = None) -> DataFrame:
    """Insert unseen keys into the `store_*` tables of `target`; rows inserted per table."""
    result = load_incremental(clean_feed(raw), ParquetStore(spark, target), collation)
    return report(spark, result, "table_name string, rows_inserted bigint")


def dated_children_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Append payments and claims whose policy and date `target` does not hold yet; one row per inserted row.

    Both targets gain their rows under one commit. The rows are written before
    they are appended, and the result reads what was written.
    """
    clean = clean_feed(raw)
    store = ParquetStore(spark, target)
    current = store.read_together(*[f"{STORE_PREFIX}{table}" for table in incremental.DATED_CHILDREN])
    staged, inserted = [], []
    for table, child in incremental.DATED_CHILDREN.items():
        name = f"{STORE_PREFIX}{table}"
        rows = written(incremental.new_dated_rows(clean, current[name], table), f"new-{table}")
        staged.append(store.stage(conform(rows, current[name]), name))
        inserted.append(
            rows.select(
                F.lit(child).alias("child"),
                layout.ORDER_COLUMN,
                "policy_number",
                F.col(f"{child}_date").alias("event_date"),
                F.col(f"{child}_status").alias("status"),
                F.col(f"{child}_amount").alias("amount"),
            )
        )
    store.publish({s.table: store.appended(s) for s in staged})
    return inserted[0].unionByName(inserted[1])


def clear_target_tables(spark: SparkSession, target: str) -> DataFrame:
    """Empty the six `store_*` tables of `target`, children before parent."""
    result = clear_tables(ParquetStore(spark, target))
    return report(spark, result, "table_name string, rows_removed bigint, rows_left bigint")


def seed_store(store: ParquetStore, tables: Mapping[str, DataFrame]) -> None:
    """Publish existing tables as the starting contents of a store (one commit)."""
    staged = [store.stage(df, name) for name, df in tables.items()]
    store.publish({s.table: TableState((s.path,), s.schema) for s in staged})
