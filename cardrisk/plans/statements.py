"""Jobs over the statement feed. Each takes a session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import approx, cohorts, delinquency_paths, statements as st
from cardrisk.plans.accounts import load_clean
from cardrisk.session import work_path
from cardrisk.sources import sinks
from cardrisk.sources.tables import branches, card_accounts, statements


def resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.resolve_statements(statements(spark, tables_dir))


def latest_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the feed and store it as a table partitioned by cycle month; returns the stored table."""
    return sinks.write_parquet(resolved(spark, tables_dir), work_path(spark, "latest_statements"), ["cycle_month"]).select(
        *st.RESOLVED_COLUMNS
    )


def statements_as_known_at(spark: SparkSession, tables_dir: str, known_at=st.KNOWN_AT) -> DataFrame:
    return st.resolve_statements(statements(spark, tables_dir), known_at=known_at)


def statement_history_wide(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    raw = statements(spark, tables_dir)
    as_of = as_of or st.latest_cycle(raw)
    return st.statement_history_wide(st.resolve_statements(raw), as_of)


def ledger_account_features(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return st.ledger_account_features(statement_history_wide(spark, tables_dir, as_of))


def branch_delinquency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.branch_delinquency_report(resolved(spark, tables_dir), branches(spark, tables_dir))


def status_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.status_roll_rates(resolved(spark, tables_dir))


def late_statement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.late_statement_report(statements(spark, tables_dir))


def statement_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per rule; the failing rows are written with their rule to a quarantine table."""
    flagged = st.flag_statements(statements(spark, tables_dir), branches(spark, tables_dir), card_accounts(spark, tables_dir))
    sinks.write_parquet(st.statement_quarantine(flagged), work_path(spark, "statement_quarantine"))
    return st.statement_quality_counts(flagged)


def monthly_portfolio_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.monthly_portfolio_trend(resolved(spark, tables_dir))


def first_serious_delinquency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.first_serious_delinquency(st.current_statuses(statements(spark, tables_dir)))


def early_warning_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far ahead of serious delinquency each account's repeated worsening was flagged."""
    return delinquency_paths.early_warning_lead_times(st.current_statuses(statements(spark, tables_dir)))


def vintage_delinquency_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each opening cohort that was ever late or seriously late, by month on book."""
    return delinquency_paths.vintage_curves(st.current_statuses(statements(spark, tables_dir)))


def reconcile_snapshot_with_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.reconcile_snapshot_with_ledger(card_accounts(spark, tables_dir), resolved(spark, tables_dir))


def risk_tier_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    tiers = cohorts.customer_risk_tiers(load_clean(spark, tables_dir))
    return st.risk_tier_by_region(tiers, resolved(spark, tables_dir), branches(spark, tables_dir))


def approx_distinct_accounts_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_accounts_by_branch(statements(spark, tables_dir))
