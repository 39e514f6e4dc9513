"""Parquet target tables under one folder, published through a commit log.

Rows are written by executors straight into a new segment folder of the
table (`stage`), where no reader looks. A table's contents are the segments
its latest commit lists, and a commit is one small record appended to
`_commits` by a one-task Spark write, which appears whole or not at all. So:

* append adds a segment to the list; overwrite replaces the list; clear
  empties it while keeping the schema;
* several tables published in one commit change together or not at all;
* a run that fails before publishing leaves every table as it was.

Only the commit records (one row per table and commit) are read on the
driver; table data never passes through it. One writer per store is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policyflow.sources.tables import read_if_written

COMMIT_SCHEMA = (
    "commit_id bigint, table_name string, segments array<string>, table_schema string, committed_at timestamp, "
    "tag string, rows bigint"
)


class SchemaMismatchError(ValueError):
    """Raised when rows do not fit the schema of the table they are appended to."""


@dataclass(frozen=True)
class Staged:
    """A segment written for a table but not yet published."""

    table: str
    path: str
    rows: int
    schema: StructType


@dataclass(frozen=True)
class TableState:
    """A published table: its segments and schema."""

    segments: tuple[str, ...]
    schema: StructType


class ParquetStore:
    """A folder of Parquet tables with staged writes and atomic publishing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _log(self) -> DataFrame | None:
        return read_if_written(self.spark, self.commits_path, COMMIT_SCHEMA)

    def state(self) -> dict[str, TableState]:
        """Latest published state of every table (a small read of commit records)."""
        log = self._log()
        if log is None:
            return {}
        latest = log.groupBy("table_name").agg(
            F.max_by(F.struct("segments", "table_schema"), "commit_id").alias("s")
        )
        out = {}
        for row in latest.collect():
            out[row.table_name] = TableState(tuple(row.s.segments), StructType.fromJson(_json(row.s.table_schema)))
        return out

    def tables(self) -> list[str]:
        return sorted(self.state())

    def exists(self, table: str) -> bool:
        return table in self.state()

    def read(self, table: str) -> DataFrame:
        """Current contents of `table`; an empty frame with its schema when it holds no segment."""
        return self.read_together(table)[table]

    def read_together(self, *tables: str) -> dict[str, DataFrame]:
        """Current contents of several tables as of one commit, so that a load is seen in all of them or in none."""
        state = self.state()
        missing = [t for t in tables if t not in state]
        if missing:
            raise KeyError(f"tables {missing} do not exist in {self.root}")
        return {t: self.rows_of(state[t]) for t in tables}

    def rows_of(self, st: TableState) -> DataFrame:
        """The contents of a table in a state, published or not."""
        if not st.segments:
            return self.spark.createDataFrame([], st.schema)
        return self.spark.read.schema(st.schema).parquet(*st.segments)

    def new_segment(self, table: str) -> str:
        """Path of a new segment of `table`, where no reader looks until it is published."""
        return f"{self.root}/tables/{table}/seg-{uuid.uuid4().hex}"

    def stage(self, df: DataFrame, table: str) -> Staged:
        """Write `df` into a new, unpublished segment of `table` and count its rows.

        The count is read back from the segment's Parquet footers, which
        holds row counts, so it costs no second pass over the data.
        """
        current = self.state().get(table)
        if current is not None and not _same_columns(current.schema, df.schema):
            raise SchemaMismatchError(f"rows for {table} have schema {df.schema.simpleString()}, "
                                      f"table has {current.schema.simpleString()}")
        path = self.new_segment(table)
        df.write.mode("errorifexists").parquet(path)
        rows = self.spark.read.schema(df.schema).parquet(path).count()
        return Staged(table, path, int(rows), df.schema)

    def publish(self, changes: Mapping[str, TableState], tag: str | None = None, rows: Mapping[str, int] | None = None) -> int:
        """Make new states of one or more tables visible together, as one commit record.

        `tag` names the unit of work (for example a stream batch) and `rows`
        the rows it added per table; both are kept in the log, so a replayed
        unit can be recognised and reports can be rebuilt from the log.
        """
        if not changes:
            return self._last_commit()
        commit_id = self._last_commit() + 1
        now = dt.datetime.now(dt.timezone.utc)
        rows = rows or {}
        rows = [(commit_id, t, list(s.segments), s.schema.json(), now, tag, rows.get(t)) for t, s in changes.items()]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commits_path)
        return commit_id

    def has_tag(self, tag: str) -> bool:
        """True when a commit with this tag has been published."""
        log = self._log()
        return log is not None and log.where(F.col("tag") == tag).limit(1).count() > 0

    def tagged_rows(self, prefix: str) -> DataFrame | None:
        """Rows added per table by commits whose tag starts with `prefix`."""
        log = self._log()
        if log is None:
            return None
        return log.where(F.col("tag").startswith(prefix)).groupBy("table_name").agg(F.sum("rows").alias("rows"))

    def _last_commit(self) -> int:
        log = self._log()
        if log is None:
            return 0
        last = log.agg(F.max("commit_id")).first()[0]
        return int(last or 0)

    def appended(self, staged: Staged) -> TableState:
        """State of the staged table after appending the segment."""
        current = self.state().get(staged.table)
        segments = current.segments if current else ()
        schema = current.schema if current else staged.schema
        return TableState(segments + (staged.path,), schema)

    @staticmethod
    def replaced(staged: Staged) -> TableState:
        """State of the staged table when the segment replaces its contents."""
        return TableState((staged.path,), staged.schema)

    def append(self, df: DataFrame, table: str) -> int:
        """Append rows to a table (creating it), as one all-or-nothing step; returns rows added."""
        staged = self.stage(df, table)
        self.publish({table: self.appended(staged)})
        return staged.rows

    def overwrite(self, df: DataFrame, table: str) -> int:
        """Replace a table's contents; returns rows written."""
        staged = self.stage(df, table)
        self.publish({table: self.replaced(staged)})
        return staged.rows

    def clear(self, table: str) -> None:
        """Empty a table, keeping its schema."""
        st = self.state().get(table)
        if st is None:
            raise KeyError(f"table {table!r} does not exist in {self.root}")
        self.publish({table: TableState((), st.schema)})


def _same_columns(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def _json(text: str):
    import json

    return json.loads(text)
