"""Runnable jobs: each reads the tables under a folder and returns its result.

Every job takes `(spark, root)`, where `root` holds `insurance_feed.parquet`,
`feed_files.parquet` and the `store_*.parquet` target tables, and returns a
DataFrame. Most are lazy; entity resolution, the models and all jobs that write
tables (loads, histories, quarantine, merged policies) run at once. Those write
to a new store under the checkpoint folder; the functions in `policyflow.plans`
take the store of your choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policyflow.operators.cleaning import clean_feed as _clean
from policyflow.plans import (
    actuarial,
    analytics,
    causes,
    coverage,
    extract_loads,
    final_load,
    history,
    incremental,
    inspection,
    layouts,
    load_audit,
    load_checks,
    loads,
    models,
    parents,
    quality,
    replay,
    resolution,
    sketches,
)
from policyflow.session import scratch_path
from policyflow.sources import STORE_TABLES, read_extracts, read_feed, read_feed_files, read_store
from policyflow.stores.parquet_store import ParquetStore


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned feed with its lineage columns."""
    return _clean(read_feed(spark, root))


# --- cleaning and the final load -------------------------------------------------


def clean_feed(spark: SparkSession, root: str) -> DataFrame:
    """Ids repaired, lines without one dropped, dates, amounts and ages parsed, defaults filled."""
    return inspection.clean_feed_view(cleaned(spark, root))


def policy_table(spark: SparkSession, root: str) -> DataFrame:
    """Policy rows of the final load."""
    return final_load.policy_table(cleaned(spark, root))


def insured_table(spark: SparkSession, root: str) -> DataFrame:
    """Insured rows of the final load."""
    return final_load.insured_table(final_load.first_lines(cleaned(spark, root), final_load.INSURED_COLUMNS))


def premium_table(spark: SparkSession, root: str) -> DataFrame:
    """Premium rows of the final load."""
    return final_load.premium_table(final_load.first_lines(cleaned(spark, root), final_load.PREMIUM_COLUMNS))


def agents_table(spark: SparkSession, root: str) -> DataFrame:
    """Agent rows of the final load."""
    return final_load.agents_table(final_load.first_lines(cleaned(spark, root), final_load.AGENT_COLUMNS))


def claims_table(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows of the final load."""
    return final_load.claims_table(cleaned(spark, root))


def payments_table(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows of the final load."""
    return final_load.payments_table(cleaned(spark, root))


# --- inspection --------------------------------------------------------------------


def repaired_ids(spark: SparkSession, root: str) -> DataFrame:
    """How each line's id is repaired and whether the line is kept."""
    return inspection.repaired_ids(read_feed(spark, root))


def count_policies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct policy numbers in the cleaned feed."""
    return inspection.count_policies(cleaned(spark, root))


def positive_payments(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lines carrying a payment above zero."""
    return inspection.positive_payments(cleaned(spark, root))


def distinct_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned feed without whole-line repeats."""
    return inspection.distinct_feed_rows(cleaned(spark, root))


def dedupe_by_agent_email(spark: SparkSession, root: str) -> DataFrame:
    """First cleaned line per agent email."""
    return inspection.dedupe_by_agent_email(cleaned(spark, root))


def dedupe_by_policy_claim_date(spark: SparkSession, root: str) -> DataFrame:
    """First cleaned line per policy number and claim date."""
    return inspection.dedupe_by_policy_claim_date(cleaned(spark, root))


def feed_preview(spark: SparkSession, root: str) -> DataFrame:
    """First five cleaned lines."""
    return inspection.feed_preview(cleaned(spark, root))


def feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column positions, types and non-null counts of the cleaned feed."""
    return inspection.feed_profile(cleaned(spark, root))


# --- layouts -------------------------------------------------------------------------


def deduped_policy_table(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated layout: policy."""
    return layouts.deduped_table(cleaned(spark, root), "policy")


def deduped_insured_table(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated layout: insured."""
    return layouts.deduped_table(cleaned(spark, root), "insured")


def deduped_premium_table(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated layout: premium."""
    return layouts.deduped_table(cleaned(spark, root), "premium")


def deduped_payments_table(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated layout: payments."""
    return layouts.deduped_table(cleaned(spark, root), "payments")


def deduped_claims_table(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated layout: claims."""
    return layouts.deduped_table(cleaned(spark, root), "claims")


def deduped_agents_table(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated layout: agents."""
    return layouts.deduped_table(cleaned(spark, root), "agents")


def entity_policy_table(spark: SparkSession, root: str) -> DataFrame:
    """Entity-id layout: policy."""
    return layouts.entity_table(cleaned(spark, root), "policy")


def entity_insured_table(spark: SparkSession, root: str) -> DataFrame:
    """Entity-id layout: insured."""
    return layouts.entity_table(cleaned(spark, root), "insured")


def entity_premium_table(spark: SparkSession, root: str) -> DataFrame:
    """Entity-id layout: premium."""
    return layouts.entity_table(cleaned(spark, root), "premium")


def entity_agents_table(spark: SparkSession, root: str) -> DataFrame:
    """Entity-id layout: agents."""
    return layouts.entity_table(cleaned(spark, root), "agents")


# --- incremental rows and parent checks ----------------------------------------------


def new_policy_rows(spark: SparkSession, root: str) -> DataFrame:
    """Policy rows an incremental load inserts."""
    return incremental.new_keyed_rows(cleaned(spark, root), read_store(spark, root, "store_policy"), "policy")


def new_insured_rows(spark: SparkSession, root: str) -> DataFrame:
    """Insured rows an incremental load inserts."""
    return incremental.new_keyed_rows(cleaned(spark, root), read_store(spark, root, "store_insured"), "insured")


def new_premium_rows(spark: SparkSession, root: str) -> DataFrame:
    """Premium rows an incremental load inserts."""
    return incremental.new_keyed_rows(cleaned(spark, root), read_store(spark, root, "store_premium"), "premium")


def new_agent_rows(spark: SparkSession, root: str) -> DataFrame:
    """Agent rows an incremental load inserts."""
    return incremental.new_keyed_rows(cleaned(spark, root), read_store(spark, root, "store_agents"), "agents")


def new_payment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows an incremental load inserts."""
    return incremental.new_child_rows(
        cleaned(spark, root), read_store(spark, root, "store_payments"), "payments"
    )


def new_claim_rows(spark: SparkSession, root: str) -> DataFrame:
    """Claim rows an incremental load inserts."""
    return incremental.new_child_rows(
        cleaned(spark, root), read_store(spark, root, "store_claims"), "claims"
    )


def payments_with_parent(spark: SparkSession, root: str) -> DataFrame:
    """Final-load payments whose policy is already stored."""
    return parents.payments_with_parent(
        final_load.payments_table(cleaned(spark, root)), read_store(spark, root, "store_policy")
    )


def orphan_children(spark: SparkSession, root: str) -> DataFrame:
    """Claims and payments without a stored parent policy, counted per policy."""
    clean = cleaned(spark, root)
    return parents.orphan_children(
        final_load.claims_table(clean), final_load.payments_table(clean), read_store(spark, root, "store_policy")
    )


def _stores(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_store(spark, root, name) for name in STORE_TABLES}


def store_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """References between the stored tables whose parent row is missing."""
    return load_checks.store_reference_check(_stores(spark, root))


def incremental_skip_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys for which an incremental load would skip feed lines, and how many."""
    return load_checks.incremental_skip_report(cleaned(spark, root), _stores(spark, root))


def refresh_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored policies, payments and claims that a full refresh from this feed would lose."""
    clean = cleaned(spark, root)
    loaded = {
        "policy": final_load.policy_table(clean),
        "payments": final_load.payments_table(clean),
        "claims": final_load.claims_table(clean),
    }
    return load_checks.refresh_loss_report(loaded, _stores(spark, root))


# --- analytics -------------------------------------------------------------------------


def policy_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Policies whose lines disagree on address, agent email or name."""
    return analytics.policy_attribute_conflicts(cleaned(spark, root))


def feed_vs_store_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored policies whose feed first line differs, with the differing columns."""
    return analytics.feed_vs_store_drift(cleaned(spark, root), read_store(spark, root, "store_policy"))


def key_variant_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Policy numbers written several ways."""
    return analytics.key_variant_collisions(read_feed(spark, root))


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """Premium, claim and payment totals per insurer."""
    return analytics.portfolio_summary(cleaned(spark, root))


def claims_by_month_status(spark: SparkSession, root: str) -> DataFrame:
    """Monthly claim counts and amounts per status."""
    return analytics.claims_by_month_status(final_load.claims_table(cleaned(spark, root)))


def payments_by_method_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payment counts and amounts per method."""
    return analytics.payments_by_method_month(final_load.payments_table(cleaned(spark, root)))


def agent_performance(spark: SparkSession, root: str) -> DataFrame:
    """Policies, premium and claims per agent."""
    return analytics.agent_performance(cleaned(spark, root))


def top_agents_by_claims(spark: SparkSession, root: str) -> DataFrame:
    """Ten agents with the largest claim totals."""
    return analytics.top_agents_by_claims(analytics.agent_performance(cleaned(spark, root)))


def loss_ratio_by_policy_type(spark: SparkSession, root: str) -> DataFrame:
    """Claims against premium per line of business."""
    return analytics.loss_ratio_by_policy_type(cleaned(spark, root))


def active_policies_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Policies in force at each month end of 2024."""
    return analytics.active_policies_by_month(final_load.policy_table(cleaned(spark, root)))


def policy_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Premium against payments per policy."""
    return analytics.policy_payment_summary(cleaned(spark, root))


def policy_merge_latest(spark: SparkSession, root: str) -> DataFrame:
    """Stored policies upserted with the feed's latest lines, written as a merged policy table."""
    merged = analytics.policy_merge_latest(cleaned(spark, root), read_store(spark, root, "store_policy"))
    return loads.replace_table(merged, scratch_path(spark, "merged"), "policy")


def policy_state_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Policy attributes as received by 2024-07-01 UTC."""
    return analytics.policy_state_as_of(cleaned(spark, root))


def claim_development_triangle(spark: SparkSession, root: str) -> DataFrame:
    """Claims by month of occurrence and months until reported, per line of business."""
    return actuarial.claim_development_triangle(cleaned(spark, root), read_feed(spark, root))


def earned_loss_ratio_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Claims against the premium earned in each month, per insurer."""
    return actuarial.earned_loss_ratio_by_month(cleaned(spark, root))


# --- quality ---------------------------------------------------------------------------


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table of dropped lines and nulled or defaulted values."""
    rejected = quality.rejected_rows(read_feed(spark, root))
    return loads.replace_table(rejected, scratch_path(spark, "rejected"), loads.QUARANTINE)


def invalid_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Present and failing values per typed column."""
    return quality.invalid_value_profile(read_feed(spark, root))


def duplicate_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines delivered more than once."""
    return quality.duplicate_lines_report(read_feed(spark, root))


def resent_files(spark: SparkSession, root: str) -> DataFrame:
    """Files delivered again."""
    return quality.resent_files(read_feed(spark, root))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Claims and payments dated over 30 days before their extract."""
    return quality.late_rows_report(cleaned(spark, root), read_feed_files(spark, root))


def feed_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validation of each delivered file; the lines of invalid files are set apart."""
    return loads.validate_feed(
        spark, read_feed(spark, root), read_feed_files(spark, root), scratch_path(spark, "validation")
    )


def header_table_guard(spark: SparkSession, root: str) -> DataFrame:
    """Which entity-id tables each file's header can build."""
    return quality.header_table_guard(read_feed_files(spark, root))


# --- sketches and sampling -------------------------------------------------------------


def approx_distinct_insured_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct insured persons per insurer."""
    return sketches.approx_distinct_insured_by_company(cleaned(spark, root))


def approx_claim_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate claim-amount quantiles per insurer."""
    return sketches.approx_claim_amount_quantiles(cleaned(spark, root))


def sample_feed_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible one-percent sample of cleaned lines within each insurer."""
    return sketches.sample_feed_by_company(cleaned(spark, root))


# --- risk, reserves and coverage ---------------------------------------------------------


def claim_reserve_estimate(spark: SparkSession, root: str) -> DataFrame:
    """What each month's claims will finally cost, per line of business."""
    return actuarial.claim_reserve_estimate(cleaned(spark, root), read_feed(spark, root))


def peak_exposure_by_region(spark: SparkSession, root: str) -> DataFrame:
    """The highest sum insured in force at once in each region, and when."""
    return actuarial.peak_exposure_by_region(cleaned(spark, root))


def insured_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which an insured person had no policy in force between two policies."""
    return coverage.insured_coverage_gaps(cleaned(spark, root))


def claim_causes(spark: SparkSession, root: str) -> DataFrame:
    """Claims and their amounts by the cause that their description names."""
    return causes.claim_causes(cleaned(spark, root))


# --- loads into a fresh target store -----------------------------------------------------


def full_refresh_load(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the six final-load tables in a new store under the checkpoint folder."""
    return loads.full_refresh_load(spark, read_feed(spark, root), scratch_path(spark, "full-refresh"))


def append_load(spark: SparkSession, root: str) -> DataFrame:
    """Append the six final-load tables, table by table, to a new store."""
    return loads.append_load(spark, read_feed(spark, root), scratch_path(spark, "append"))


def atomic_six_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Append the six final-load tables under one commit to a new store."""
    return loads.atomic_six_table_load(spark, read_feed(spark, root), scratch_path(spark, "atomic"))


def deduplicated_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated layout to a new store."""
    return loads.deduplicated_load(spark, read_feed(spark, root), scratch_path(spark, "deduplicated"))


def plain_split_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the plain layout to a new store, reporting skipped tables."""
    return loads.plain_split_load(spark, read_feed(spark, root), scratch_path(spark, "plain"))


def rejected_rows_written(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the six final-load tables together with the quarantine table."""
    return loads.refresh_with_quarantine(spark, read_feed(spark, root), scratch_path(spark, "with-quarantine"))


def file_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the six final-load tables and account for the lines of every delivered file."""
    return load_audit.file_load_audit(read_feed(spark, root), scratch_path(spark, "file-audit"))


def rejected_rows_replay(spark: SparkSession, root: str) -> DataFrame:
    """Read rejected dates and amounts in further notations and rebuild the tables with what that saves."""
    return replay.rejected_rows_replay(read_feed(spark, root), scratch_path(spark, "replay"))


def channel_layout_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the channel layout to a new store."""
    return loads.channel_layout_load(spark, read_feed(spark, root), scratch_path(spark, "channel"))


def csv_extract_rows(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned records of the branch extracts, with file and position."""
    return loads.csv_rows(read_extracts(spark, root))


def csv_feed_load(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the six final-load tables from the branch extracts in a new store."""
    return loads.csv_feed_load(spark, read_extracts(spark, root), scratch_path(spark, "csv"))


def unknown_columns_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the branch extracts with the columns that the layout does not know; one row per value of these."""
    return extract_loads.unknown_columns_load(spark, read_extracts(spark, root), scratch_path(spark, "unknown-columns"))


def inferred_types_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the branch extracts with types inferred per file; one row per file and column with its type."""
    return extract_loads.inferred_types_load(spark, read_extracts(spark, root), scratch_path(spark, "inferred-types"))


# --- history and entity resolution -------------------------------------------------------


def insured_address_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned insured-address history per policy, written as a table."""
    store = ParquetStore(spark, scratch_path(spark, "address-history"))
    return history.write_history(cleaned(spark, root), history.ADDRESS_COLUMNS, store, "insured_address_history")


def policy_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each policy's dates and entity ids, written as a table."""
    store = ParquetStore(spark, scratch_path(spark, "policy-history"))
    return history.write_history(cleaned(spark, root), history.POLICY_COLUMNS, store, "policy_history")


def insured_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Lines grouped into insured persons."""
    return resolution.insured_entity_resolution(cleaned(spark, root))


def agent_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Agent records merged by shared id or email."""
    return resolution.agent_entity_resolution(cleaned(spark, root))


# --- models ------------------------------------------------------------------------------


def claim_approval_model(spark: SparkSession, root: str) -> DataFrame:
    """Open and pending claims scored by chance of approval."""
    return models.claim_approval_scores(cleaned(spark, root))


def premium_outlier_scores(spark: SparkSession, root: str) -> DataFrame:
    """Robust z-score of each policy's premium against its peers."""
    return models.premium_outlier_scores(cleaned(spark, root))
