"""Account-snapshot queries against their DuckDB reference SQL on the sf0.01 and odd tables."""

import pytest

from cardrisk.operators import cohorts, distributions, evaluation, quality
from cardrisk.operators.prepare import CLEAN_ACCOUNTS_SQL
from cardrisk.plans import accounts
from oracle import assert_same_rows, duckdb_result

CASES = [
    ("prepare_accounts", accounts.load_clean, CLEAN_ACCOUNTS_SQL),
    ("default_by_age", accounts.default_by_age, cohorts.DEFAULT_BY_AGE_SQL),
    ("default_by_education", accounts.default_by_education, cohorts.DEFAULT_BY_EDUCATION_SQL),
    ("portfolio_summary", accounts.portfolio_summary, cohorts.PORTFOLIO_SUMMARY_SQL),
    ("score_distribution_by_outcome", accounts.score_distribution_by_outcome, cohorts.SCORE_DISTRIBUTION_SQL),
    ("utilization_rank", accounts.utilization_rank, distributions.UTILIZATION_RANK_SQL),
    ("utilization_curve", accounts.utilization_curve, distributions.UTILIZATION_CURVE_SQL),
    ("status_utilization_matrix", accounts.status_utilization_matrix, distributions.STATUS_UTILIZATION_MATRIX_SQL),
    ("limit_distribution", accounts.limit_distribution, distributions.LIMIT_DISTRIBUTION_SQL),
    ("account_null_profile", accounts.account_null_profile, quality.ACCOUNT_NULL_PROFILE_SQL),
    ("account_domain_check", accounts.account_domain_check, quality.ACCOUNT_DOMAIN_CHECK_SQL),
    ("duplicate_account_ids", accounts.duplicate_account_ids, quality.DUPLICATE_ACCOUNT_IDS_SQL),
    ("validate_account_shape", accounts.validate_account_shape, quality.VALIDATE_ACCOUNT_SHAPE_SQL),
    ("risk_score_auc", accounts.risk_score_auc, evaluation.RISK_SCORE_AUC_SQL),
    ("risk_score_roc_curve", accounts.risk_score_roc_curve, evaluation.RISK_SCORE_ROC_CURVE_SQL),
    ("risk_score_lift_table", accounts.risk_score_lift_table, evaluation.RISK_SCORE_LIFT_TABLE_SQL),
    ("cost_based_threshold", accounts.cost_based_threshold, evaluation.COST_BASED_THRESHOLD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    actual = job(spark, tables_dir).toPandas()
    scored = accounts.customer_risk_tiers(spark, tables_dir).toPandas()
    expected = duckdb_result(sql, tables_dir, scored=scored)
    assert_same_rows(actual, expected)
