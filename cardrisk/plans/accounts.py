"""Jobs over the account snapshot. Each takes a session and the folder of tables.

The clean table is derived on the fly from the raw snapshot (one projection,
no shuffle); jobs that must store results write under the session's shared
work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import actions, approx, cohorts, distributions, evaluation, experiments, fairness, ledger, quality, sampling
from cardrisk.operators.prepare import clean_accounts
from cardrisk.sources import sinks
from cardrisk.sources.tables import card_accounts
from cardrisk.session import work_path


def load_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_accounts(card_accounts(spark, tables_dir))


def prepare_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the raw columns, clean, store the clean table, and report its profile.

    The stored Parquet table is returned, so downstream work reads it instead of
    recomputing the features. The profile (rows, columns, default rate, missing
    cells) is stored beside it.
    """
    raw = card_accounts(spark, tables_dir)
    clean = clean_accounts(raw)
    target = work_path(spark, "clean_accounts")
    stored = sinks.write_parquet(clean, target)
    sinks.write_parquet(cohorts.portfolio_summary(stored), work_path(spark, "clean_accounts_summary"))
    sinks.write_parquet(quality.null_profile(stored), work_path(spark, "clean_accounts_null_profile"))
    return stored


def validate_account_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_shape(card_accounts(spark, tables_dir))


def account_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(load_clean(spark, tables_dir))


def portfolio_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.portfolio_summary(load_clean(spark, tables_dir))


def duplicate_account_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_ids(card_accounts(spark, tables_dir))


def account_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.domain_check(card_accounts(spark, tables_dir))


def customer_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 11-column BI extract, written as headered CSV part files."""
    extract = sinks.customer_extract(load_clean(spark, tables_dir))
    sinks.write_csv(extract, work_path(spark, "bi", "customer_level"), single_file=False)
    return extract


def monthly_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.monthly_ledger(load_clean(spark, tables_dir))


def worsening_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.worsening_months(load_clean(spark, tables_dir))


def default_by_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.default_by_demographics(load_clean(spark, tables_dir))


def behavior_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.behavior_segments(load_clean(spark, tables_dir))


def utilization_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.utilization_deciles(load_clean(spark, tables_dir))


def deterioration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.deterioration_report(load_clean(spark, tables_dir))


def risk_tier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.risk_tier_report(load_clean(spark, tables_dir))


def customer_risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.customer_risk_tiers(load_clean(spark, tables_dir))


def default_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.default_by_age(load_clean(spark, tables_dir))


def default_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.default_by_education(load_clean(spark, tables_dir))


def utilization_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.utilization_curve(load_clean(spark, tables_dir))


def status_utilization_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.status_utilization_matrix(load_clean(spark, tables_dir))


def limit_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.limit_distribution(load_clean(spark, tables_dir))


def utilization_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.utilization_rank(load_clean(spark, tables_dir))


def score_distribution_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.score_distribution_by_outcome(load_clean(spark, tables_dir))


def risk_score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.roc_auc(evaluation.risk_scored(load_clean(spark, tables_dir)), "risk_score")


def risk_score_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = evaluation.risk_scored(load_clean(spark, tables_dir))
    return evaluation.roc_curve(scored, "risk_score", model="risk_score")


def risk_score_lift_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.lift_table(evaluation.risk_scored(load_clean(spark, tables_dir)), "risk_score")


def cost_based_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.cost_based_threshold(evaluation.risk_scored(load_clean(spark, tables_dir)))


def isotonic_score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.isotonic_calibration(evaluation.risk_scored(load_clean(spark, tables_dir)))


def platt_score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.platt_calibration(evaluation.risk_scored(load_clean(spark, tables_dir)))


def approx_utilization_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_utilization_quantiles(load_clean(spark, tables_dir))


def approx_utilization_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_utilization_deciles(load_clean(spark, tables_dir))


def sample_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_accounts(load_clean(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = load_clean(spark, tables_dir)
    return sampling.stratified_split(clean).select("id", "default_next_month", "in_test")


def outreach_experiment_readout(spark: SparkSession, tables_dir: str, seed: int = 2024,
                                contact_share: float = 0.5) -> DataFrame:
    """Cure rates of contacted versus control accounts in the High and Medium risk tiers."""
    population = experiments.experiment_population(load_clean(spark, tables_dir), seed=seed, contact_share=contact_share)
    return experiments.outreach_readout(population)


def fair_lending_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fairness.fair_lending_review(load_clean(spark, tables_dir))


def weekly_risk_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly action list, stored as a table and as delimited files for the outreach team."""
    found = actions.weekly_risk_actions(load_clean(spark, tables_dir), model_dir=work_path(spark, "models"))
    stored = sinks.write_parquet(found, work_path(spark, "weekly_risk_actions"))
    sinks.write_csv(stored.where("freeze_limit OR watchlist OR offer_plan"), work_path(spark, "bi", "weekly_risk_actions"), single_file=False)
    return stored
