"""Hand-checked edge cases on a ten-line CSV feed, read through the CSV source."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from policyflow.operators import keys
from policyflow.operators.cleaning import clean_feed
from policyflow.plans import final_load
from policyflow.sources import read_csv_feed

# Made-up feed lines for the test; columns left out are read as null.
TINY_CSV = """id,policy_number,policy_start_date,insured_name,insured_age,agent_name,agent_email,claim_date,claim_amount,payment_status,payment_date,payment_amount
1,P1,1/5/2024,Ana,34,Lee,lee@example.com,3/7/2024,100.5,Paid,2/1/2024,10
A007-9,P1,01/05/2024,Ann,35,Kim,kim@example.com,3/7/2024,$12.50,Paid,3/1/2024,1e3
3,P2,2024-01-05,,,,,2/30/2024,50,,2/1/2024,20
4,P2,,Bo,51,Ray,lee@example.com,4/1/2024,"1,200.5",Unknown,,
abc,P3,1/1/2024,Cy,40,Max,max@example.com,5/5/2024,1,Paid,5/5/2024,1
,P4,1/1/2024,Di,41,Max,max@example.com,5/5/2024,1,Paid,5/5/2024,1
-12,P5,12/31/2023,Ed,29,Unknown,,,,unknown,,30
-12,P5,12/31/2023,Ed,29,Unknown,,,,unknown,,30
9,,6/1/2024,Flo,60,Sam,sam@example.com,3/7/24,5,Late,6/2/2024,40
10,,6/2/2024,Gil,61,Tam,tam@example.com,,,,,
"""


@pytest.fixture()
def clean(spark, scratch):
    path = os.path.join(scratch, "tiny.csv")
    with open(path, "w") as f:
        f.write(TINY_CSV)
    return clean_feed(read_csv_feed(spark, path))


def _rows_by_seq(df, cols):
    return [tuple(r) for r in df.orderBy("feed_seq").select(*cols).collect()]


def test_csv_source_numbers_lines_in_file_order(spark, scratch):
    path = os.path.join(scratch, "tiny.csv")
    with open(path, "w") as f:
        f.write(TINY_CSV)
    raw = read_csv_feed(spark, path)
    rows = raw.orderBy("feed_seq").select("feed_seq", "line_no", "id").collect()
    assert [r.feed_seq for r in rows] == list(range(10))
    assert [r.line_no for r in rows] == list(range(2, 12))
    assert rows[1].id == "A007-9"


def test_ids_repaired_and_lines_dropped(clean):
    assert [r.id for r in clean.orderBy("feed_seq").collect()] == ["1", "007", "3", "4", "12", "12", "9", "10"]


def test_policy_table_defaults_dates(clean):
    rows = final_load.policy_table(clean).collect()
    assert len(rows) == 8
    starts = [r.policy_start_date for r in rows]
    assert starts.count(dt.date(1900, 1, 1)) == 2


def test_first_line_tables(clean):
    insured = {r.policy_number: r for r in final_load.insured_table(final_load.first_lines(clean)).collect()}
    assert set(insured) == {"P1", "P2", "P5", None}
    assert insured["P1"].insured_name == "Ana"
    assert insured["P2"].insured_name is None and insured["P2"].insured_age == 0
    assert insured[None].insured_name == "Flo"
    agents = {r.policy_number: r.agent_name for r in final_load.agents_table(final_load.first_lines(clean)).collect()}
    assert agents == {"P1": "Lee", None: "Sam"}


def test_claims_and_payments(clean):
    claims = final_load.claims_table(clean).collect()
    assert sorted(((r.policy_number, r.claim_amount) for r in claims), key=repr) == sorted(
        [("P1", 100.5), ("P1", None), ("P2", None)], key=repr
    )
    payments = final_load.payments_table(clean)
    assert payments.columns == [
        "policy_number", "payment_status", "payment_date", "payment_amount", "payment_method", "prepayment_flag"
    ]
    assert sorted(r.payment_status for r in payments.collect()) == ["Late", "Paid", "Paid", "unknown", "unknown"]


def test_dedupe_and_distinct(clean):
    assert keys.distinct_rows(clean, [c for c in clean.columns if c not in ("feed_seq", "source_file", "line_no", "received_at")]).count() == 7
    by_email = keys.dedupe(clean.select("feed_seq", "agent_email", "policy_number"), ["agent_email"])
    assert sorted(r.feed_seq for r in by_email.collect()) == [0, 1, 2, 8, 9]
    by_claim = keys.dedupe(clean.select("feed_seq", "policy_number", "claim_date"), ["policy_number", "claim_date"])
    assert sorted(r.feed_seq for r in by_claim.collect()) == [0, 2, 3, 6, 8]


def test_new_rows_and_parent_checks(spark, clean):
    stored = spark.createDataFrame([("P1",)], "policy_number string")
    lines = clean.select("policy_number", "feed_seq")
    new = keys.new_rows(lines, stored, "policy_number")
    assert sorted(r.feed_seq for r in new.collect()) == [2, 6, 8, 9]
    parents = spark.createDataFrame([("P1",), ("P5",)], "policy_number string")
    with_parent = keys.with_parent(lines, parents, "policy_number")
    assert sorted(r.feed_seq for r in with_parent.collect()) == [0, 1, 6, 7]
    children = keys.new_children(lines, parents, stored, "policy_number")
    assert sorted(r.feed_seq for r in children.collect()) == [6]
