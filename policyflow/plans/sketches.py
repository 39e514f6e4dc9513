"""Approximate aggregates and reproducible sampling per insurer.

Sketches keep a fixed-size state per group (HyperLogLog++ registers, a
quantile summary), so a hot insurer costs the same memory as a small one and
partial states merge across tasks before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.operators.aggregates import count_rows

# HyperLogLog++ relative standard deviation: 1% keeps a 5% error bound at five deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distinct_insured_by_company(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null insured ids per insurance company (null is a company value)."""
    return clean.groupBy("insurance_company").agg(
        F.approx_count_distinct("insured_id", rsd).cast("bigint").alias("insured_estimate")
    )


def approx_claim_amount_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of claim amounts per insurer."""
    claims = clean.where(F.col("claim_date").isNotNull() & F.col("claim_amount").isNotNull())
    q = F.percentile_approx("claim_amount", list(QUANTILES), accuracy)
    return (
        claims.groupBy("insurance_company")
        .agg(count_rows().alias("amounts"), q.alias("q"))
        .select(
            "insurance_company",
            "amounts",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def sample_by_hash(df: DataFrame, fraction: float, seed: int, key: str = "feed_seq") -> DataFrame:
    """Bernoulli sample: keep a row when a seeded hash of its key falls under `fraction`.

    Every row has the same chance whatever its stratum, the choice depends
    only on the seed and the row's key (not on partitioning or retries), and
    no per-stratum state or ordering is needed, so a hot stratum costs nothing
    extra.
    """
    buckets = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)) / F.lit(float(buckets))
    return df.where(u < F.lit(fraction))


def sample_feed_by_company(clean: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """About `fraction` of the cleaned lines within each insurer, reproducible for a seed."""
    return sample_by_hash(clean, fraction, seed).select(
        "feed_seq", "insurance_company", "policy_number", "claim_amount", "payment_amount"
    )
