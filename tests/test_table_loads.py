"""Loads that keep several rows per policy, set rejected rows apart, or use the channel layout."""

from __future__ import annotations

import datetime as dt

from policyflow import layout
from policyflow.operators.cleaning import clean_feed
from policyflow.plans import history, loads, quality
from policyflow.sources import STORE_TABLES, read_feed, read_store
from policyflow.stores.parquet_store import ParquetStore
from tests.conftest import data_dir


def _feed(spark, *lines):
    """A small made-up feed: each line names only the columns it fills."""
    columns = ["feed_seq", "source_file", *layout.DATA_COLUMNS]
    schema = ", ".join(f"`{c}` {'long' if c == 'feed_seq' else 'string'}" for c in columns)
    rows = [tuple({"feed_seq": i, "source_file": "a.csv", "id": "1", **line}.get(c) for c in columns) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, schema)


def _paid(policy, date, amount="1", status="Paid"):
    return {"policy_number": policy, "payment_date": date, "payment_amount": amount, "payment_status": status}


def test_dated_children_add_each_policy_and_date_once(spark, scratch):
    store = ParquetStore(spark, scratch)
    day = dt.date(2024, 1, 1)
    payments = "policy_number string, payment_status string, payment_date date, payment_amount double, payment_method string"
    claims = "policy_number string, claim_status string, claim_date date, claim_amount double, claim_description string"
    loads.seed_store(store, {
        "store_payments": spark.createDataFrame([("P1", "Paid", day, 9.0, "Card")], payments),
        "store_claims": spark.createDataFrame([], claims),
    })
    raw = _feed(
        spark,
        _paid("P1", "1/1/2024"),             # stored already
        _paid("P1", "1/2/2024", "2"),        # new date
        _paid("P1", "01/02/2024", "3"),      # the same date again
        _paid("P2", None, "4"),              # no date: always new
        _paid("P2", "not a date", "5"),
        _paid(None, "1/1/2024"),             # no policy
        _paid("P3", "1/1/2024", "6", "Unknown"),
        {"policy_number": "P1", "claim_date": "1/1/2024", "claim_amount": "7", "claim_status": "Open"},
    )
    got = sorted(tuple(r) for r in loads.dated_children_load(spark, raw, scratch).collect())
    assert got == [
        ("claim", 8, "P1", day, "Open", 7.0),
        ("payment", 2, "P1", dt.date(2024, 1, 2), "Paid", 2.0),
        ("payment", 4, "P2", None, "Paid", 4.0),
        ("payment", 5, "P2", None, "Paid", 5.0),
    ]
    assert (store.read("store_payments").count(), store.read("store_claims").count()) == (4, 1)
    assert sorted(r.feed_seq for r in loads.dated_children_load(spark, raw, scratch).collect()) == [4, 5]
    assert store.read("store_payments").where("payment_amount = 9").count() == 1


def test_quarantine_and_policies_add_up_to_the_feed(spark, scratch):
    raw = read_feed(spark, data_dir("odd"))
    report = {r.table_name: r.rows_written for r in loads.refresh_with_quarantine(spark, raw, scratch).collect()}
    dropped = ParquetStore(spark, scratch).read("quarantine").where("reason = 'bad_id'").count()
    assert report["policy"] + dropped == raw.count()
    assert report["quarantine"] == quality.rejected_rows(raw).count()


def test_quarantine_without_rows_is_written(spark, scratch):
    clean_line = {"insured_age": "3", "insured_gender": "F", "claim_status": "Open", "payment_status": "Paid", "payment_method": "Card"}
    report = loads.refresh_with_quarantine(spark, _feed(spark, clean_line), scratch).collect()
    assert {r.table_name: r.rows_written for r in report}["quarantine"] == 0
    assert ParquetStore(spark, scratch).read("quarantine").count() == 0


def test_channel_layout_keeps_one_row_per_key_and_every_row_without(spark, scratch):
    raw = _feed(
        spark,
        {"agent_id": "A", "agent_channel": None, "policy_number": "P"},
        {"agent_id": "A", "agent_channel": "Online", "policy_number": "P"},
        {"agent_name": "N"},
        {"agent_name": "N"},
    )
    report = {r.table_name: r for r in loads.channel_layout_load(spark, raw, scratch).collect()}
    agents = report["agents"]
    assert (agents.columns, agents.rows_written, agents.filled) == (["agent_id", "agent_name", "agent_channel"], 3, [1, 2, 0])
    assert report["payments"].columns[0] == "policy_id" and report["payments"].rows_written == 3


def test_invalid_files_have_their_lines_set_apart(spark, scratch):
    raw = _feed(spark, {"source_file": "good.csv"}, {"source_file": "short.csv"}, {"source_file": "short.csv"})
    files = spark.createDataFrame(
        [("good.csv", 1, layout.DATA_COLUMNS), ("short.csv", 3, layout.DATA_COLUMNS)],
        "file_name string, declared_rows long, header array<string>",
    )
    valid = {r.file_name: r.valid for r in loads.validate_feed(spark, raw, files, scratch).collect()}
    assert valid == {"good.csv": True, "short.csv": False}
    assert sorted(r.feed_seq for r in ParquetStore(spark, scratch).read("invalid_file_lines").collect()) == [2, 3]


def test_history_table_is_the_same_after_a_rerun(spark, scratch):
    clean = clean_feed(_feed(
        spark,
        {"policy_number": "P", "policy_start_date": "1/1/2024"},
        {"policy_number": "P", "policy_start_date": "01/01/2024"},
        {"policy_number": "P", "policy_start_date": "1/1/2024", "agent_id": "A"},
        {"policy_number": "P", "policy_start_date": "1/1/2024"},
    ))
    store = ParquetStore(spark, scratch)
    runs = [
        sorted((r.version, r.agent_id, r.valid_from_seq, r.valid_to_seq, r.is_current)
               for r in history.write_history(clean, history.POLICY_COLUMNS, store, "history").collect())
        for _ in range(2)
    ]
    assert runs[0] == runs[1] == [(1, None, 1, 3, False), (2, "A", 3, 4, False), (3, None, 4, None, True)]


def test_incremental_load_under_a_collation(spark, scratch):
    root = data_dir("sf0.001")
    store = ParquetStore(spark, scratch)
    loads.seed_store(store, {t: read_store(spark, root, t) for t in STORE_TABLES})
    loads.incremental_load(spark, read_feed(spark, root), scratch, "UTF8_LCASE")
    numbers = store.read("store_policy").where("policy_number is not null").select("policy_number")
    stored = read_store(spark, root, "store_policy").select("policy_number")
    added = numbers.exceptAll(stored.where("policy_number is not null"))
    assert added.count() == added.selectExpr("lower(policy_number)").distinct().count() > 0
