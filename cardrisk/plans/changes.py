"""Jobs over the account change feed. Each takes a session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import changes as ch
from cardrisk.operators.prepare import clean_accounts
from cardrisk.session import work_path
from cardrisk.sources import sinks
from cardrisk.sources.tables import account_changes, card_accounts

REFRESH_COLUMNS = [
    "id", "limit_bal", "education", "marriage", "age", "education_label", "marriage_label", "utilization",
    "default_next_month",
]


def apply_account_changes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Merge the change feed into the stored account table and quarantine malformed changes.

    The stored table is replaced as a whole by the merged one (Parquet has no
    in-place update); the returned DataFrame is the stored table.
    """
    raw_changes = account_changes(spark, tables_dir)
    sinks.write_parquet(ch.quarantined_changes(raw_changes), work_path(spark, "account_changes_quarantine"))
    current = ch.apply_changes(card_accounts(spark, tables_dir), raw_changes, as_of)
    return sinks.write_parquet(current, work_path(spark, "accounts_current"))


def account_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.attribute_history(card_accounts(spark, tables_dir), account_changes(spark, tables_dir))


def late_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.late_change_report(account_changes(spark, tables_dir), card_accounts(spark, tables_dir))


def refresh_clean_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply pending changes to the snapshot, rebuild and store the clean table, republish the reports."""
    from cardrisk.plans import reports

    raw = card_accounts(spark, tables_dir)
    current = ch.apply_changes(raw, account_changes(spark, tables_dir))
    refreshed = clean_accounts(ch.refresh_snapshot(raw, current))
    stored = sinks.write_parquet(refreshed, work_path(spark, "clean_accounts"))
    reports.publish(stored, work_path(spark, "results"), work_path(spark, "bi"))
    return stored.select(*REFRESH_COLUMNS)
