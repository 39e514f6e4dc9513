"""Approximate aggregates and sampling stay within their stated error of exact answers."""

from __future__ import annotations

import math

import pytest

from policyflow import jobs
from policyflow.operators.cleaning import CLEAN_FEED_LINEAGE_SQL
from tests.compare import duck
from tests.conftest import data_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_insured_within_five_percent(spark, scale):
    root = data_dir(scale)
    got = {r[0]: r[1] for r in jobs.approx_distinct_insured_by_company(spark, root).collect()}
    exact = dict(
        duck(root)
        .execute(f"SELECT insurance_company, count(DISTINCT insured_id) FROM ({CLEAN_FEED_LINEAGE_SQL}) GROUP BY 1")
        .fetchall()
    )
    assert set(got) == set(exact)
    for company, n in exact.items():
        if n == 0:
            assert got[company] == 0
        else:
            assert abs(got[company] - n) <= 0.05 * n, (company, got[company], n)


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_error(spark, scale):
    root = data_dir(scale)
    rows = jobs.approx_claim_amount_quantiles(spark, root).collect()
    amounts = {}
    for company, amount in duck(root).execute(
        f"SELECT insurance_company, claim_amount FROM ({CLEAN_FEED_LINEAGE_SQL}) "
        "WHERE claim_date IS NOT NULL AND claim_amount IS NOT NULL"
    ).fetchall():
        amounts.setdefault(company, []).append(amount)
    assert {r.insurance_company for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r.insurance_company])
        n = len(values)
        assert r.amounts == n
        for q, v in zip((0.5, 0.9, 0.99), (r.p50, r.p90, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not one of the group's amounts"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_sample_size_per_stratum_and_reproducible(spark, scale):
    root = data_dir(scale)
    sample = jobs.sample_feed_by_company(spark, root)
    first = sorted(r.feed_seq for r in sample.collect())
    again = sorted(r.feed_seq for r in jobs.sample_feed_by_company(spark, root).collect())
    assert first == again
    assert len(first) == len(set(first))
    got = {}
    for r in sample.groupBy("insurance_company").count().collect():
        got[r[0]] = r[1]
    strata = dict(
        duck(root).execute(f"SELECT insurance_company, count(*) FROM ({CLEAN_FEED_LINEAGE_SQL}) GROUP BY 1").fetchall()
    )
    for company, n in strata.items():
        assert abs(got.get(company, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1, (company, got.get(company), n)
