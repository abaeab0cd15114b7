"""Statement-feed queries against their DuckDB reference SQL on the sf0.01 and odd tables."""

import os

import pytest

from cardrisk.operators import statements as st
from cardrisk.plans import accounts
from cardrisk.plans import statements as jobs
from oracle import assert_same_rows, duckdb_result

CASES = [
    ("latest_statements", jobs.latest_statements, st.LATEST_STATEMENTS_SQL),
    ("statements_as_known_at", jobs.statements_as_known_at, st.STATEMENTS_AS_KNOWN_AT_SQL),
    ("statement_history_wide", jobs.statement_history_wide, st.STATEMENT_HISTORY_WIDE_SQL),
    ("ledger_account_features", jobs.ledger_account_features, st.LEDGER_ACCOUNT_FEATURES_SQL),
    ("branch_delinquency_report", jobs.branch_delinquency_report, st.BRANCH_DELINQUENCY_REPORT_SQL),
    ("status_roll_rates", jobs.status_roll_rates, st.STATUS_ROLL_RATES_SQL),
    ("late_statement_report", jobs.late_statement_report, st.LATE_STATEMENT_REPORT_SQL),
    ("statement_quality_check", jobs.statement_quality_check, st.STATEMENT_QUALITY_CHECK_SQL),
    ("monthly_portfolio_trend", jobs.monthly_portfolio_trend, st.MONTHLY_PORTFOLIO_TREND_SQL),
    ("first_serious_delinquency", jobs.first_serious_delinquency, st.FIRST_SERIOUS_DELINQUENCY_SQL),
    ("reconcile_snapshot_with_ledger", jobs.reconcile_snapshot_with_ledger, st.RECONCILE_SNAPSHOT_WITH_LEDGER_SQL),
    ("risk_tier_by_region", jobs.risk_tier_by_region, st.RISK_TIER_BY_REGION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    actual = job(spark, tables_dir).toPandas()
    expected = duckdb_result(sql, tables_dir, scored=accounts.customer_risk_tiers(spark, tables_dir).toPandas())
    assert_same_rows(actual, expected)


def test_known_at_after_last_posting_equals_latest(spark, sf001):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(os.path.join(sf001, "statements.parquet"))
    last = raw.agg(F.max("posted_at")).first()[0]
    full = st.resolve_statements(raw)
    known = st.resolve_statements(raw, known_at=last)
    assert full.exceptAll(known).count() == 0 and known.exceptAll(full).count() == 0


def test_raising_known_at_never_removes_a_pair(spark, sf001):
    import datetime as dt

    raw = spark.read.parquet(os.path.join(sf001, "statements.parquet"))
    early = st.resolve_statements(raw, known_at=dt.datetime(2025, 1, 1)).select("account_id", "cycle_month")
    later = st.resolve_statements(raw, known_at=dt.datetime(2025, 6, 1)).select("account_id", "cycle_month")
    assert early.exceptAll(later).count() == 0
