"""Loads into a Parquet store: refresh, append, atomic append, incremental, clear, layouts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from policyflow.operators.cleaning import clean_feed
from policyflow.plans import final_load, loads
from policyflow.sources import STORE_TABLES, read_feed, read_store
from policyflow.stores.parquet_store import ParquetStore, SchemaMismatchError
from tests.conftest import data_dir

ROOT_SCALE = "sf0.001"


def _counts(report, name_col, count_col):
    return {r[name_col]: r[count_col] for r in report.collect()}


def _expected_counts(spark, root):
    clean = clean_feed(read_feed(spark, root))
    return {name: df.count() for name, df in final_load.normalize(clean).items()}


def test_full_refresh_twice_keeps_same_tables(spark, scratch):
    root = data_dir(ROOT_SCALE)
    raw = read_feed(spark, root)
    first = _counts(loads.full_refresh_load(spark, raw, scratch), "table_name", "rows_written")
    second = _counts(loads.full_refresh_load(spark, raw, scratch), "table_name", "rows_written")
    assert first == second == _expected_counts(spark, root)
    store = ParquetStore(spark, scratch)
    assert {t: store.read(t).count() for t in store.tables()} == first


def test_failed_refresh_keeps_old_contents(spark, scratch):
    root = data_dir(ROOT_SCALE)
    raw = read_feed(spark, root)
    loads.full_refresh_load(spark, raw, scratch)
    store = ParquetStore(spark, scratch)
    before = {t: store.read(t).count() for t in store.tables()}
    tables = final_load.normalize(clean_feed(raw))
    # A table whose rows fail while being written: the run must publish nothing.
    tables["claims"] = tables["claims"].withColumn("claim_amount", F.raise_error(F.lit("made-up write failure")))
    with pytest.raises(Exception):
        loads.full_refresh(tables, store)
    assert {t: store.read(t).count() for t in store.tables()} == before


def test_append_twice_doubles_and_reports_failures(spark, scratch):
    root = data_dir(ROOT_SCALE)
    raw = read_feed(spark, root)
    expected = _expected_counts(spark, root)
    rep = loads.append_load(spark, raw, scratch).collect()
    assert [r.table_name for r in rep] == final_load.TABLE_ORDER
    assert all(r.status == "ok" for r in rep)
    loads.append_load(spark, raw, scratch)
    store = ParquetStore(spark, scratch)
    assert {t: store.read(t).count() for t in store.tables()} == {t: 2 * n for t, n in expected.items()}
    tables = final_load.normalize(clean_feed(raw))
    tables["premium"] = tables["premium"].withColumn("premium_amount", F.lit("text"))
    result = loads.append_each(tables, store, final_load.TABLE_ORDER)
    status = {t: (n, s) for t, n, s in result}
    assert status["premium"] == (0, "failed")
    assert status["claims"] == (expected["claims"], "ok")


def test_atomic_append_all_or_nothing(spark, scratch):
    root = data_dir(ROOT_SCALE)
    raw = read_feed(spark, root)
    expected = _expected_counts(spark, root)
    got = _counts(loads.atomic_six_table_load(spark, raw, scratch), "table_name", "rows_written")
    assert got == expected
    store = ParquetStore(spark, scratch)
    tables = final_load.normalize(clean_feed(raw))
    tables["agents"] = tables["agents"].withColumn("agent_phone", F.lit(1))
    result = loads.append_atomic(tables, store)
    assert all(n == 0 for _, n in result)
    # The first lines of the policies, which three tables share, fail before any table is written.
    broken = raw.withColumn("agent_phone", F.raise_error(F.lit("made-up read failure")).cast("string"))
    assert _counts(loads.atomic_six_table_load(spark, broken, scratch), "table_name", "rows_written") == dict.fromkeys(expected, 0)
    assert {t: store.read(t).count() for t in store.tables()} == expected


def test_clear_keeps_schema(spark, scratch):
    root = data_dir(ROOT_SCALE)
    store = ParquetStore(spark, scratch)
    loads.seed_store(store, {t: read_store(spark, root, t) for t in STORE_TABLES})
    rep = loads.clear_target_tables(spark, scratch).collect()
    assert [r.table_name for r in rep] == loads.CLEAR_ORDER
    for r in rep:
        assert r.rows_removed == read_store(spark, root, r.table_name).count()
        assert r.rows_left == 0
        assert store.read(r.table_name).schema.simpleString() == read_store(spark, root, r.table_name).schema.simpleString()


def test_plain_split_skips_missing(spark, scratch):
    root = data_dir(ROOT_SCALE)
    n = clean_feed(read_feed(spark, root)).count()
    full = {r.table_name: r for r in loads.plain_split_load(spark, read_feed(spark, root), scratch).collect()}
    assert all(not r.skipped and r.rows_written == n for r in full.values())
    raw = read_feed(spark, root).drop("insured_id")
    rep = {r.table_name: r for r in loads.plain_split_load(spark, raw, scratch).collect()}
    assert rep["insured"].skipped and rep["insured"].rows_written == 0
    assert all(not r.skipped and r.rows_written == n for t, r in rep.items() if t != "insured")


def test_deduplicated_load_counts(spark, scratch):
    root = data_dir(ROOT_SCALE)
    raw = read_feed(spark, root)
    got = _counts(loads.deduplicated_load(spark, raw, scratch), "table_name", "rows_written")
    clean = clean_feed(raw)
    assert got["policy"] == clean.select("policy_number").distinct().count()
    assert got["agents"] == clean.select("agent_email").distinct().count()


def test_schema_mismatch_is_rejected(spark, scratch):
    store = ParquetStore(spark, scratch)
    store.append(spark.createDataFrame([(1,)], "a int"), "t")
    with pytest.raises(SchemaMismatchError):
        store.stage(spark.createDataFrame([("x",)], "a string"), "t")
