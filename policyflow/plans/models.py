"""Scoring models over the cleaned feed: claim approval and premium outliers.

Both are built from Spark's own distributed pieces: the approval model is a
Spark ML pipeline (indexing, one-hot encoding, logistic regression trained by
tree aggregation), and the outlier score uses approximate quantile sketches
per peer group, merged across tasks before the shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyflow.functions.parsing import normalized_key
from policyflow.operators import keys
from policyflow.operators.aggregates import count_rows
from policyflow.session import written

OPEN = ["open", "pending"]
CATEGORICAL = ["policy_type_key", "insurance_company"]
NUMERIC = ["log_claim_amount", "claim_to_coverage", "premium_amount", "deductible_amount", "coverage_limit", "insured_age", "claim_month"]
SPLIT_SEED = 7


def claim_features(clean: DataFrame) -> DataFrame:
    """One row per claim line (parsed claim date) with model features and normalized status."""
    claims = clean.where(F.col("claim_date").isNotNull())
    amount = F.coalesce(F.col("claim_amount"), F.lit(0.0))
    coverage = F.col("coverage_limit")
    return claims.select(
        "feed_seq",
        "policy_number",
        "claim_status",
        normalized_key("claim_status").alias("status_key"),
        F.coalesce(normalized_key("policy_type"), F.lit("unknown")).alias("policy_type_key"),
        F.coalesce(F.col("insurance_company"), F.lit("unknown")).alias("insurance_company"),
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_claim_amount"),
        F.coalesce(F.when(coverage > 0, amount / coverage), F.lit(0.0)).alias("claim_to_coverage"),
        F.coalesce("premium_amount", F.lit(0.0)).alias("premium_amount"),
        F.coalesce("deductible_amount", F.lit(0.0)).alias("deductible_amount"),
        F.coalesce("coverage_limit", F.lit(0.0)).alias("coverage_limit"),
        F.col("insured_age").cast("double").alias("insured_age"),
        F.month("claim_date").cast("double").alias("claim_month"),
    )


def labelled(features: DataFrame) -> DataFrame:
    """Decided claims (approved or rejected, any case or spacing) with a 0/1 label."""
    label = F.when(F.col("status_key") == "approved", 1.0).when(F.col("status_key") == "rejected", 0.0)
    return features.withColumn("label", label).where(F.col("label").isNotNull())


def approval_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_approval_model(decided: DataFrame) -> PipelineModel:
    """Fit the approval pipeline on decided claims."""
    return approval_pipeline().fit(decided)


def split_by_hash(df: DataFrame, holdout: float = 0.2, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Reproducible train/holdout split by a seeded hash of feed_seq."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("feed_seq")), F.lit(1000)) / F.lit(1000.0)
    return df.where(u >= holdout), df.where(u < holdout)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """feed_seq, policy_number, claim_status and the model's approval probability."""
    scored = model.transform(features)
    return scored.select(
        "feed_seq", "policy_number", "claim_status", vector_to_array("probability")[1].alias("approval_probability")
    )


def claim_approval_scores(clean: DataFrame) -> DataFrame:
    """Open and pending claims scored by their chance of approval, learned from decided claims."""
    features = claim_features(clean)
    model = train_approval_model(labelled(features))
    return score(model, features.where(F.col("status_key").isin(OPEN)))


# --- premium outliers ---------------------------------------------------------------------------

PEER_COLUMNS = ["policy_type_key", "coverage_limit", "deductible_amount", "insurance_company"]
# Peer groups from narrow to wide, by the columns that peers have in common.
PEER_LEVELS = {"insurer": PEER_COLUMNS, "deductible": PEER_COLUMNS[:3], "limit": PEER_COLUMNS[:2], "type": PEER_COLUMNS[:1]}
LEAST_PEERS = 10
MAD_SCALE = 1.4826
OUTLIER_Z = 3.5
QUANTILE_ACCURACY = 10_000


def _peers(policies: DataFrame, level: str) -> DataFrame:
    """Per peer group of a level, the number, median and median deviation of its premiums."""
    key, median = f"{level}_key", f"{level}_median"
    priced = policies.where(F.col("premium_amount").isNotNull()).select(key, "premium_amount")
    medians = priced.groupBy(key).agg(
        count_rows().alias(f"{level}_policies"), F.percentile_approx("premium_amount", 0.5, QUANTILE_ACCURACY).alias(median)
    )
    deviation = F.abs(F.col("premium_amount") - F.col(median))
    mads = priced.join(medians, key).groupBy(key, f"{level}_policies", median)
    return mads.agg(F.percentile_approx(deviation, 0.5, QUANTILE_ACCURACY).alias(f"{level}_mad"))


def _robust_z(level: str) -> Column:
    mad = F.col(f"{level}_mad")
    return F.when(mad > 0, (F.col("premium_amount") - F.col(f"{level}_median")) / (F.lit(MAD_SCALE) * mad))


def premium_outlier_scores(clean: DataFrame, threshold: float = OUTLIER_Z) -> DataFrame:
    """Each policy's first-line premium scored against peers with the same type, limit, deductible and insurer.

    robust_z = (premium - peer median) / (1.4826 * peer median absolute
    deviation); null when the policy has no premium or its peers do not
    vary. `score` is the same against the narrowest group of `PEER_LEVELS`
    that has `LEAST_PEERS` premiums and varies, and `peer_level` names that
    group; both are null when there is none. Outliers are told by `score`.
    Medians come from quantile sketches, so a huge peer group costs a fixed
    amount of memory.
    """
    firsts = keys.first_per_key(
        clean.where(F.col("policy_number").isNotNull()),
        ["policy_number"],
        ["policy_type", "coverage_limit", "deductible_amount", "insurance_company", "premium_amount"],
    ).withColumn("policy_type_key", normalized_key("policy_type"))
    # One exact key per peer group, with null attributes forming their own group.
    keyed = firsts.withColumns({f"{n}_key": F.to_json(F.struct(*columns)) for n, columns in PEER_LEVELS.items()})
    # The policies are used at every level, so they are worked out once.
    scored = policies = written(keyed, "priced-policies")
    for level in PEER_LEVELS:
        # Each level reads the policies alone: built on the level before, the plan would grow fourfold with each.
        scored = scored.join(_peers(policies, level), f"{level}_key", "left")
    usable = {n: (F.col(f"{n}_policies") >= LEAST_PEERS) & _robust_z(n).isNotNull() for n in PEER_LEVELS}
    score = F.coalesce(*[F.when(ok, _robust_z(n)) for n, ok in usable.items()])
    level = F.coalesce(*[F.when(ok, F.lit(n)) for n, ok in usable.items()])
    return scored.select(
        "policy_number",
        "policy_type_key",
        "coverage_limit",
        "deductible_amount",
        "insurance_company",
        "premium_amount",
        F.coalesce("insurer_policies", F.lit(0)).cast("bigint").alias("peer_policies"),
        F.col("insurer_median").alias("peer_median"),
        F.col("insurer_mad").alias("peer_mad"),
        _robust_z("insurer").alias("robust_z"),
        level.alias("peer_level"),
        score.alias("score"),
        F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("is_outlier"),
    )
