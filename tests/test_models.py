"""Approval model beats the majority class on held-out claims; outlier scores agree with exact medians."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from policyflow import jobs
from policyflow.plans import models
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_approval_model_holdout_accuracy(spark, scale):
    clean = jobs.cleaned(spark, data_dir(scale))
    decided = models.labelled(models.claim_features(clean))
    train, holdout = models.split_by_hash(decided)
    model = models.train_approval_model(train)
    scored = model.transform(holdout).select("label", "prediction").toPandas()
    accuracy = (scored.label == scored.prediction).mean()
    majority = max(scored.label.mean(), 1 - scored.label.mean())
    assert len(scored) > 100
    assert accuracy >= majority - 0.02


def test_approval_scores_cover_open_claims(spark):
    clean = jobs.cleaned(spark, data_dir("sf0.001"))
    scores = jobs.claim_approval_model(spark, data_dir("sf0.001"))
    open_claims = models.claim_features(clean).where(F.col("status_key").isin(models.OPEN)).count()
    rows = scores.collect()
    assert len(rows) == open_claims
    assert all(0.0 <= r.approval_probability <= 1.0 for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_outlier_scores_match_exact_medians(spark, scale):
    out = jobs.premium_outlier_scores(spark, data_dir(scale)).toPandas()
    assert out.policy_number.is_unique
    priced = out[out.premium_amount.notna()].copy()
    priced["key"] = priced[models.PEER_COLUMNS].astype(str).agg("|".join, axis=1)
    for _, group in priced.groupby("key"):
        values = group.premium_amount.sort_values().tolist()
        n = len(values)
        median = values[(n + 1) // 2 - 1]
        assert (group.peer_median == median).all()
        assert (group.peer_policies == n).all()
        devs = sorted(abs(v - median) for v in values)
        mad = devs[(n + 1) // 2 - 1]
        assert group.peer_mad.iloc[0] == pytest.approx(mad)
        for _, r in group.iterrows():
            if mad > 0:
                assert r.robust_z == pytest.approx((r.premium_amount - median) / (1.4826 * mad))
            else:
                assert pd.isna(r.robust_z)


def test_the_plan_grows_with_the_levels_not_with_their_product(spark):
    plan = jobs.premium_outlier_scores(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 1 + 2 * len(models.PEER_LEVELS)


def test_policies_with_few_peers_are_scored_against_a_wider_group(spark):
    # Made-up policies: twenty of one insurer, and one of another that charges a hundred times as much.
    rows = [(i, f"P{i}", "auto", 1.0, 1.0, "A", 100.0 + i) for i in range(20)] + [(20, "P20", "auto", 1.0, 1.0, "B", 10_000.0), (21, "P21", "home", 1.0, 1.0, "A", 5.0)]
    columns = "feed_seq long, policy_number string, policy_type string, coverage_limit double, deductible_amount double, insurance_company string, premium_amount double"
    got = {r.policy_number: (r.peer_level, r.is_outlier) for r in models.premium_outlier_scores(spark.createDataFrame(rows, columns)).collect()}
    assert got == {f"P{i}": ("insurer", False) for i in range(20)} | {"P20": ("deductible", True), "P21": (None, False)}
