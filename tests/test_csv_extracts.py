"""CSV extracts held as whole texts: fields, headers, and the load made from them."""

from __future__ import annotations

import csv
import io
import random
from policyflow.plans import final_load, loads
from policyflow.sources import read_extracts
from policyflow.stores.parquet_store import ParquetStore
from tests.conftest import data_dir

SCHEMA = "extract_no long, file_name string, content string"


def _extracts(spark, *contents):
    rows = [(i, f"made_up_{i}.csv", text) for i, text in enumerate(contents, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def _values(df, *columns):
    return sorted(tuple(r) for r in df.select("extract_no", "record_no", *columns).collect())


def _shuffled(text: str, seed: int) -> str:
    records = list(csv.reader(io.StringIO(text, newline="")))
    width = len(records[0])
    order = random.Random(seed).sample(range(width), width)
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator="\n").writerows([(r + [""] * width)[i] for i in order] for r in records)
    return out.getvalue()


def test_load_is_repeatable_and_ignores_column_order(spark, scratch):
    extracts = read_extracts(spark, data_dir("sf0.001"))
    first = sorted(tuple(r) for r in loads.csv_feed_load(spark, extracts, scratch).collect())
    assert sorted(name for name, _, _ in first) == sorted(final_load.TABLE_ORDER)
    store = ParquetStore(spark, scratch)
    before = {t: sorted(map(repr, store.read(t).collect())) for t in store.tables()}
    assert {name: rows for name, rows, _ in first} == {t: len(rows) for t, rows in before.items()}
    rows = [(r.extract_no, r.file_name, _shuffled(r.content, i)) for i, r in enumerate(extracts.collect())]
    again = loads.csv_feed_load(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert sorted(tuple(r) for r in again.collect()) == first
    assert {t: sorted(map(repr, store.read(t).collect())) for t in store.tables()} == before
