"""Publishing reports, the evidence table and the refresh job."""

import glob
import os

import pandas as pd

from cardrisk.operators import changes as ch
from cardrisk.operators import cohorts
from cardrisk.operators.prepare import clean_accounts
from cardrisk.plans import reports
from cardrisk.plans.accounts import load_clean
from oracle import assert_same_rows


def test_evidence_table_repeats_the_reports(spark, sf001):
    facts = {(r.report, r.row_key, r.metric): r.value for r in reports.evidence_table_job(spark, sf001).collect()}
    tiers = cohorts.risk_tier_report(load_clean(spark, sf001)).collect()
    metrics = ("customers", "pct_of_book", "default_rate_pct", "pct_of_all_defaults")
    expected = {("risk_tier_report", r.risk_tier, m): float(r[m]) for r in tiers for m in metrics}
    assert {k: v for k, v in facts.items() if k[0] == "risk_tier_report"} == expected
    assert {k[0] for k in facts} == set(reports.REPORT_KEYS)


def test_publish_writes_identical_copies_and_overwrites(spark, sf001, tmp_path):
    clean = load_clean(spark, sf001)
    results, bi = str(tmp_path / "results"), str(tmp_path / "bi")
    for _ in range(2):  # a rerun replaces earlier outputs
        counts = {r["report"]: r["rows"] for r in reports.publish(clean, results, bi).collect()}
    assert list(counts) == sorted(reports.COHORT_REPORTS)
    for name in reports.COHORT_REPORTS:
        a = glob.glob(os.path.join(results, name, "*.csv"))
        b = glob.glob(os.path.join(bi, name, "*.csv"))
        assert len(a) == 1 and len(b) == 1
        assert open(a[0]).read() == open(b[0]).read()
        assert len(pd.read_csv(a[0])) == counts[name]
        expected = reports.COHORT_REPORTS[name](clean).toPandas()
        assert_same_rows(pd.read_csv(a[0]), expected, rel=1e-6)
    extract = pd.concat(pd.read_csv(f) for f in glob.glob(os.path.join(bi, "customer_level", "*.csv")))
    assert len(extract) == clean.count()


def test_refresh_takes_current_attributes(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "card_accounts.parquet"))
    changes = spark.read.parquet(os.path.join(sf001, "account_changes.parquet"))
    current = ch.apply_changes(raw, changes)
    refreshed = clean_accounts(ch.refresh_snapshot(raw, current))
    surviving = raw.join(current.select("id"), "id", "left_semi").count()
    assert refreshed.count() == surviving
    joined = refreshed.select("id", "limit_bal", "age").join(
        current.selectExpr("id", "limit_bal AS cur_limit", "age AS cur_age"), "id"
    )
    assert joined.where("NOT (limit_bal <=> cur_limit) OR NOT (age <=> cur_age)").count() == 0


def test_query_view_runs_sql_with_ctes(spark, sf001):
    clean = load_clean(spark, sf001)
    sql = """
    WITH t AS (SELECT education_label, default_next_month FROM credit WHERE education_label IS NOT NULL)
    SELECT education_label, COUNT(*) AS customers, ROUND(100 * AVG(default_next_month), 2) AS rate
    FROM t GROUP BY education_label
    """
    got = reports.query_view(clean, sql).toPandas().sort_values("education_label").reset_index(drop=True)
    want = (
        clean.where("education_label IS NOT NULL")
        .groupBy("education_label")
        .agg({"*": "count", "default_next_month": "avg"})
        .toPandas()
        .sort_values("education_label")
        .reset_index(drop=True)
    )
    assert got["customers"].tolist() == want["count(1)"].tolist()
    assert (got["rate"] - (100 * want["avg(default_next_month)"]).round(2)).abs().max() < 1e-9


def test_publish_includes_sql_reports_from_a_folder(spark, sf001, tmp_path):
    folder = tmp_path / "sql"
    folder.mkdir()
    (folder / "defaults_by_sex.sql").write_text(
        "SELECT sex_label, COUNT(*) AS customers, SUM(default_next_month) AS defaults FROM credit GROUP BY sex_label"
    )
    sql_reports = reports.read_sql_reports(spark, str(folder))
    assert list(sql_reports) == ["defaults_by_sex"]
    clean = load_clean(spark, sf001)
    results, bi = str(tmp_path / "results"), str(tmp_path / "bi")
    counts = {r["report"]: r["rows"] for r in reports.publish(clean, results, bi, sql_reports).collect()}
    assert list(counts) == sorted([*reports.COHORT_REPORTS, "defaults_by_sex"])
    stored = pd.read_csv(glob.glob(os.path.join(bi, "defaults_by_sex", "*.csv"))[0])
    assert stored["customers"].sum() == clean.count()
