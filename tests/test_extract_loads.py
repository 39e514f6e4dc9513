"""Loads of CSV extracts that keep unknown columns and infer types, against Python's csv parser."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

from policyflow import layout
from policyflow.plans import extract_loads
from policyflow.plans.loads import csv_rows
from policyflow.sources import read_csv_feed, read_extracts
from policyflow.stores.parquet_store import ParquetStore
from tests.conftest import data_dir

SCHEMA = "extract_no long, file_name string, content string"


def parsed(extracts):
    """(extract_no, header, records) of every file; empty fields are None."""
    for row in extracts.collect():
        header, *records = csv.reader(io.StringIO(row.content or "", newline="")) if row.content else [[]]
        yield row.extract_no, header, [[x or None for x in r] for r in records]


def python_type(values):
    def is_date(v):
        try:
            return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v)) and bool(dt.date.fromisoformat(v))
        except ValueError:
            return False

    whole = lambda bits: lambda v: re.fullmatch("[+-]?[0-9]+", v) and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)
    number = lambda v: re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v)
    tests = {"int": whole(32), "bigint": whole(64), "double": number, "boolean": lambda v: v.lower() in ("true", "false"), "date": is_date}
    return next((t for t, fits in tests.items() if values and all(fits(v) for v in values)), "string")


def check_types(spark, extracts, scratch):
    want = []
    for no, header, records in parsed(extracts):
        for i, name in enumerate(header):
            values = [r[i] for r in records if i < len(r) and r[i] is not None]
            kind = python_type(values)
            zeros = sum(bool(re.match("[+-]?0[0-9]", v)) for v in values) if kind in ("int", "bigint", "double") else 0
            want.append((no, i + 1, name or None, kind, len(values), zeros))
    got = extract_loads.inferred_types_load(spark, extracts, scratch)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_types_of_all_extracts(spark, scratch):
    check_types(spark, read_extracts(spark, data_dir("odd")), scratch)


def test_types_are_written_with_the_records(spark, scratch):
    # A made-up file: a code with a leading zero, a repeated name, a line break in a field and a column without values.
    text = 'code,n,day,n,note,none\n02134,1.5,2024-02-29,x,"a\nb",\n7,1e3,2024-03-01,y,,\n9\n'
    big = "code,flag\n99999999999,TRUE\n1,false\n"
    extracts = spark.createDataFrame([(1, "a", text), (2, "b", big), (3, "c", ""), (4, "d", None)], SCHEMA)
    check_types(spark, extracts, scratch)
    rows = ParquetStore(spark, scratch).read("typed_records").orderBy("extract_no", "record_no").collect()
    assert [r["record"].toPython() for r in rows] == [
        {"code": 2134, "n": 1.5, "day": dt.date(2024, 2, 29), "note": "a\nb"},
        {"code": 7, "n": 1000.0, "day": dt.date(2024, 3, 1)},
        {"code": 9},
        {"code": 99999999999, "flag": True},
        {"code": 1, "flag": False},
    ]


def test_unknown_columns_of_all_extracts(spark, scratch):
    extracts = read_extracts(spark, data_dir("odd"))
    kept = {(r.extract_no, r.record_no): r.policy_number for r in csv_rows(extracts).collect()}
    want = set()
    for no, header, records in parsed(extracts):
        for n, record in enumerate(records, 1):
            for name, value in zip(header, record):
                if value is not None and name not in layout.DATA_COLUMNS and (no, n) in kept:
                    want.add((no, n, kept[no, n], name, value))
    got = [tuple(r) for r in extract_loads.unknown_columns_load(spark, extracts, scratch).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_a_new_unknown_column_needs_no_change(spark, scratch):
    first = spark.createDataFrame([(1, "a", 'id,Id,branch\n1," x ",B1\n2,,\n')], SCHEMA)
    second = spark.createDataFrame([(2, "b", 'branch,id,"odd ""name"""\n"B,2",3,02134\n,none,y\n')], SCHEMA)
    got = [tuple(r) for r in extract_loads.unknown_columns_load(spark, first.union(second), scratch).collect()]
    assert sorted(got) == [(1, 1, None, "Id", " x "), (1, 1, None, "branch", "B1"), (2, 1, None, "branch", "B,2"), (2, 1, None, 'odd "name"', "02134")]


def test_csv_files_with_line_breaks_and_types(spark, scratch):
    # Made-up files: a line break in a quoted field, and a postal code with a leading zero.
    files = {"a.csv": 'id,code,note\n1,02134,"first\nsecond"\n2,7,"say ""x"""\n', "b.csv": "code,id\n9,3\n"}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    rows = read_csv_feed(spark, scratch).orderBy("feed_seq").select("feed_seq", "line_no", "id", "code", "note").collect()
    assert [tuple(r) for r in rows] == [(0, 2, "1", "02134", "first\nsecond"), (1, 3, "2", "7", 'say "x"'), (2, 2, "3", "9", None)]
    typed = read_csv_feed(spark, scratch, infer=True)
    assert sorted(tuple(r) for r in typed.select("id", "code").collect()) == [(1, 2134), (2, 7), (3, 9)]
    assert dict(typed.dtypes)["note"] == "string"
