"""Amounts, dates, resent files and CSV headers at their edges. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from policyflow import layout
from policyflow.functions import parsing
from policyflow.operators.aggregates import money_sum
from policyflow.operators.cleaning import clean_feed
from policyflow.plans import quality
from policyflow.sources import read_csv_feed
from policyflow.sources.tables import read_if_written


def feed(spark, files):
    """A feed from {file name: [{column: value}]}, delivered in the order given."""
    schema = StructType(
        [StructField("feed_seq", LongType()), StructField("source_file", StringType()), StructField("line_no", IntegerType()), StructField("received_at", TimestampType())]
        + [StructField(c, StringType()) for c in layout.DATA_COLUMNS]
    )
    rows = []
    for n, (name, lines) in enumerate(files.items()):
        for k, line in enumerate(lines):
            rows.append((len(rows), name, k + 2, dt.datetime(2024, 1, n + 1), *[line.get(c) for c in layout.DATA_COLUMNS]))
    return spark.createDataFrame(rows, schema)


def test_money_sum_takes_amounts_of_any_size(spark):
    rows = [("a", 0.1), ("a", 0.2), ("a", 0.005), ("b", 1e300), ("b", 5.0), ("c", None), ("d", float("nan")), ("d", 1.0)]
    got = dict(spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(money_sum("v")).collect())
    assert (got["a"], got["b"], got["c"]) == (0.305, 1e300, None)
    assert got["d"] != got["d"]


def test_values_with_a_line_break_at_the_end_do_not_parse(spark):
    df = spark.createDataFrame([("12\n", "1/2/2024\n"), ("12", "1/2/2024")], "n string, d string")
    got = df.select(parsing.parse_amount("n"), parsing.parse_integer("n"), parsing.parse_us_date("d")).collect()
    assert [tuple(r) for r in got] == [(None, None, None), (12.0, 12, dt.date(2024, 1, 2))]


@pytest.mark.parametrize("alike", [False, True])
def test_a_look_alike_file_does_not_hide_a_resent_one(spark, monkeypatch, alike):
    """File c repeats b; a has the same values in another column. With a constant hash all files look alike."""
    if alike:
        monkeypatch.setattr(quality, "_fingerprint_terms", lambda: [F.lit(1)] * 3)
    one = [{"id": "1", "first_name": "Ann"}, {"id": "1", "first_name": "Ann"}]
    other = [{"id": "1", "last_name": "Ann"}, {"id": "1", "last_name": "Ann"}]
    raw = feed(spark, {"a": one, "b": other, "c": other, "d": one, "e": [{"id": "1"}, {"id": "2"}]})
    assert sorted(map(tuple, quality.resent_files(raw).collect())) == [("c", "b", 2), ("d", "a", 2)]


def test_csv_files_bind_by_their_own_header(spark, scratch):
    for name, text in {
        "1.csv": "id,policy_number,claim_description\n1,P1,\"two\"\n2,P2,\n",
        "2.csv": "policy_number,branch_code,id\nP3,north,3\n",
    }.items():
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    rows = read_csv_feed(spark, scratch).orderBy("feed_seq").collect()
    got = [(r.feed_seq, r.line_no, r.id, r.policy_number, r.claim_description, r.branch_code) for r in rows]
    assert got == [(0, 2, "1", "P1", "two", None), (1, 3, "2", "P2", None, None), (2, 2, "3", "P3", None, "north")]


def test_only_a_missing_table_counts_as_not_written(spark, scratch):
    assert read_if_written(spark, os.path.join(scratch, "none")) is None
    with open(os.path.join(scratch, "broken.parquet"), "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        read_if_written(spark, scratch).collect()


def test_files_are_compared_by_short_digests_of_their_lines(spark):
    # Made-up lines: null and empty text differ, as does the same text in another column.
    line = dict.fromkeys(layout.DATA_COLUMNS)
    texts = {"a": {"id": "1"}, "b": {"id": "1"}, "c": {"id": "1", "dob": ""}, "d": {"policy_number": "1"}}
    schema = "source_file string, " + ", ".join(f"`{c}` string" for c in layout.DATA_COLUMNS)
    raw = spark.createDataFrame([(f, *(line | own).values()) for f, own in texts.items()], schema)
    pairs = spark.createDataFrame([(f, "a", 1) for f in "bcd"], "source_file string, original_file string, lines long")
    same = quality._same_lines(raw, pairs)
    assert [tuple(r) for r in same.collect()] == [("b", "a", 1)]
    grouped = [x for x in same._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in x]
    assert grouped and not any("policy_number" in x for x in grouped)


def test_duplicate_lines_are_grouped_without_their_texts(spark):
    # Made-up lines: null, empty, padded and moved texts are different lines, and so are different bytes that are not UTF-8.
    texts = [{}, {"id": ""}, {"id": "1"}, {"id": "1 "}, {"policy_number": "1"}, {"id": "\\xff"}, {"id": "\\xfe"}]
    raw = feed(spark, {"a": texts + [{"id": "1"}], "b": [{}, {"id": "1"}, {"id": "\\xff"}], "c": [{"policy_number": "2"}] * 2})
    broken = F.when(F.col("id").startswith("\\x"), F.unhex(F.substring("id", 3, 2)).cast("string"))
    raw = raw.withColumn("id", F.coalesce(broken, "id"))
    report = quality.duplicate_lines_report(raw)
    assert sorted(map(tuple, report.collect())) == [(0, 8, 2, 2), (2, 9, 3, 2), (5, 10, 2, 2), (11, 12, 2, 1)]
    assert quality.duplicate_lines_report(raw.limit(0)).collect() == []
    # A feed delivered twice with the same positions counts every line twice.
    assert sorted(map(tuple, quality.duplicate_lines_report(raw.union(raw)).collect()))[:2] == [(0, 8, 4, 2), (1, 1, 2, 1)]
    grouped = [x for x in report._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in x]
    assert len(grouped) == 2 and not any("policy_number" in x for x in grouped)
