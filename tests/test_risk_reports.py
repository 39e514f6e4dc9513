"""Causes of claims, terms without cover, peak exposure, reserves, replayed rejects and archived policies on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from policyflow.operators.cleaning import clean_feed
from policyflow.plans import archive, causes, coverage, loads, replay
from policyflow.sources import STORE_TABLES, read_feed, read_store
from policyflow.stores.parquet_store import ParquetStore
from tests.compare import duck_rows, normalized, spark_rows
from tests.conftest import data_dir
from tests.test_table_loads import _feed

CAUSES = [
    ("Kitchen FIRE, smoke damage", "fire"),
    ("daño por agua en cocina", "water"),
    ("robo de vehículo estacionado", "theft"),
    ("Tubería rota", "water"),
    ("rear-end collision. Notes: water damage, theft", "collision"),
    ("INCENDIO en bodega", "fire"),
    ("caída en la escalera", "injury"),
    ("a misfired bonfire permit", "other"),
    ("papers only", "other"),
    ("  ", "not described"),
    (None, "not described"),
]


def test_first_word_of_a_cause_decides(spark):
    rows = spark.createDataFrame(CAUSES, "text string, want string").select("text", "want", causes.cause_of("text").alias("got")).collect()
    assert [(r.text, r.got) for r in rows] == [(r.text, r.want) for r in rows]


def test_causes_cover_every_claim(spark):
    clean = clean_feed(read_feed(spark, data_dir("odd")))
    rows = causes.claim_causes(clean).collect()
    claims = clean.where("claim_date is not null")
    assert sum(r.claims for r in rows) == claims.count()
    assert sum(r.claim_total or 0 for r in rows) == pytest.approx(claims.agg(F.sum("claim_amount")).first()[0])


def _term(person, start, end, **more):
    return {"insured_id": person, "policy_start_date": start, "policy_end_date": end, **more}


def test_gaps_lie_between_covered_days(spark):
    clean = clean_feed(_feed(
        spark,
        _term("a", "1/1/2024", "12/31/2024"),
        _term("a", "2/1/2024", "3/1/2024"),     # inside the first term
        _term("a", "1/1/2025", "1/10/2025"),    # follows without a free day
        _term("a", "1/12/2025", "1/20/2025"),   # one free day before it
        _term("a", "3/1/2025", "2/1/2025"),     # ends before it starts
        _term("A", "6/1/2025", "6/2/2025"),     # another person
        _term(None, "1/1/2020", "1/2/2020"),
    ))
    day = dt.date(2025, 1, 11)
    assert [tuple(r) for r in coverage.insured_coverage_gaps(clean).collect()] == [("a", day, day, 1)]


REREAD = [("$1,200.50", 1200.5), ("-$5", -5.0), ("$-5", -5.0), (" 7 ", 7.0), ("1,20", None), ("1200,500", None), ("$$5", None), ("$", None), ("1,234,567", 1234567.0)]


def test_amounts_and_dates_are_read_again(spark):
    rows = spark.createDataFrame(REREAD, "text string, want double").select("text", "want", replay.reread_amount(F.col("text")).alias("got"))
    assert all(r.got == r.want for r in rows.collect())
    dates = spark.createDataFrame([("2024-02-29",), (" 2/9/2024 ",), ("2023-02-29",), ("1/2/24",)], "text string")
    assert [r[0] for r in dates.select(replay.reread_date(F.col("text"))).collect()] == [dt.date(2024, 2, 29), dt.date(2024, 2, 9), None, None]


def test_saved_values_reach_the_tables(spark, scratch):
    raw = _feed(
        spark,
        {"policy_number": "P1", "claim_date": "2024-05-06", "claim_amount": "$1,000"},
        {"policy_number": "P2", "claim_date": "soon", "claim_amount": "1"},
    )
    rows = replay.rejected_rows_replay(raw, scratch).collect()
    assert sorted((r.feed_seq, r.reason, r.repaired) for r in rows) == [
        (1, "bad_amount:claim_amount", True), (1, "bad_date:claim_date", True), (2, "bad_date:claim_date", False)
    ]
    store = ParquetStore(spark, scratch)
    assert [(r.policy_number, r.claim_date, r.claim_amount) for r in store.read("claims").collect()] == [("P1", dt.date(2024, 5, 6), 1000.0)]
    assert [(r.feed_seq, r.raw_value) for r in store.read(loads.QUARANTINE).collect()] == [(2, "soon")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_moves_what_only_ended_policies_own(spark, scratch, scale):
    root = data_dir(scale)
    store = ParquetStore(spark, scratch)
    loads.seed_store(store, {t: read_store(spark, root, t) for t in STORE_TABLES})
    before = {t: store.read(t) for t in STORE_TABLES}
    moved = archive.archive_ended_policies(spark, scratch, "2023-01-01")
    assert normalized(spark_rows(moved)) == normalized(duck_rows(root, archive.ARCHIVE_ENDED_POLICIES_SQL))
    for table, rows in before.items():
        kept, archived = store.read(table), store.read(archive.ARCHIVE_PREFIX + table)
        assert normalized(spark_rows(kept.unionByName(archived))) == normalized(spark_rows(rows))
    assert archive.archive_ended_policies(spark, scratch, "2023-01-01").isEmpty()
