"""Reports against answers worked out by hand and published for a known portfolio."""

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import cohorts, distributions, evaluation, ledger
from cardrisk.operators.prepare import clean_accounts

# id, limit, sex, education, marriage, age, then statuses, bills and payments, newest first, and the outcome.
ACCOUNTS = [
    (1, 100000, 2, 1, 1, 24, [0] * 6, [50000] + [40000] * 5, [4000] * 6, 0),
    (2, 50000, 1, 0, 0, 25, [-2] * 6, [0] * 6, [0] * 6, 1),
    (3, 10000, 1, 5, 2, 35, [3, 2, 1, 0, -1, -2], [30000, 1000, 1000, 0, 0, 0], [5000, 0, 0, 0, 0, 0], 1),
    (4, 20000, 2, 6, 3, 45, [0, -1, -2, 0, -1, -2], [-500, -100, 2000, 0, 0, 0], [100, 500, 0, 0, 0, 0], 0),
    (5, 20000, 2, 2, 1, 55, [0, 0, 1, 2, 2, 2], [16000, 0, 0, 0, 0, 0], [0, 0, 0, 0, 0, 900], 1),
    (6, 20000, 1, 3, 2, 34, [1, 0, 0, 0, 0, 1], [5] + [3000] * 5, [1000] * 6, 0),
]
# id: utilization, max_delay, n_months_delayed, delay_trend, avg_pay_ratio, worsening_months, risk_score
EXPECTED = {
    1: (0.5, 0, 0, 0, 0.1, 0, 1),
    2: (0.0, -2, 0, 0, None, 0, 0),
    3: (2.0, 3, 3, 5, 1.0, 5, 6),
    4: (0.0, 0, 0, 2, 0.25, 4, 1),
    5: (0.8, 2, 4, -2, None, 0, 4),
    6: (0.0002, 1, 2, 0, 0.3333, 1, 2),
}


def test_features_and_scores_of_edge_cases(spark):
    names = ["id", "limit_bal", "sex", "education", "marriage", "age"]
    names += [f"pay_{i}" for i in (0, 2, 3, 4, 5, 6)] + [f"bill_amt{i}" for i in range(1, 7)] + [f"pay_amt{i}" for i in range(1, 7)]
    whole = {"id": "bigint", "sex": "int", "education": "int", "marriage": "int", "age": "int"}
    schema = ", ".join(f"{n} {whole.get(n, 'int' if n.startswith('pay_') and n[4:].isdigit() else 'double')}" for n in names)
    rows = [(r[0], float(r[1]), *r[2:6], *r[6], *map(float, r[7]), *map(float, r[8]), r[9]) for r in ACCOUNTS]
    clean = clean_accounts(spark.createDataFrame(rows, schema + ", default_payment_next_month int"))
    worse = ledger.worsening_months(clean).select("id", "worsening_months")
    found = cohorts.with_risk(clean).join(worse, "id").collect()
    columns = ("utilization", "max_delay", "n_months_delayed", "delay_trend", "avg_pay_ratio", "worsening_months", "risk_score")
    assert {r.id: tuple(r[c] for c in columns) for r in found} == EXPECTED
    months = {(r.month_idx, r.delay) for r in ledger.monthly_ledger(clean).where("id = 3").collect()}
    assert months == {(1, -2), (2, -1), (3, 0), (4, 1), (5, 2), (6, 3)}


def portfolio(spark, groups):
    """Accounts of each (size, defaults, columns) group, the defaulters first."""
    parts = []
    for n, defaults, columns in groups:
        rows = spark.range(n).withColumn("default_next_month", (F.col("id") < defaults).cast("int"))
        parts.append(rows.withColumns({name: F.lit(v) for name, v in columns.items()}))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("id", F.monotonically_increasing_id())


def test_payment_segments(spark):
    common = {"limit_bal": 1000.0, "utilization": 0.5}
    sizes = [(19931, 2334, 0), (8876, 3552, 1), (1193, 750, 3)]
    found = cohorts.behavior_segments(portfolio(spark, [(n, d, common | {"max_delay": m}) for n, d, m in sizes])).collect()
    assert [(r.customers, r.pct_of_book, r.default_rate_pct, r.pct_of_all_defaults) for r in found] == [
        (19931, 66.4, 11.71, 35.2), (8876, 29.6, 40.02, 53.5), (1193, 4.0, 62.87, 11.3)
    ]


def test_risk_tiers(spark):
    signals = [(3839, 1957, 3, 0.9), (11607, 3125, 1, 0.1), (14554, 1554, 0, 0.1)]
    groups = [(n, d, {"max_delay": m, "utilization": u, "delay_trend": 0}) for n, d, m, u in signals]
    found = cohorts.risk_tier_report(portfolio(spark, groups)).collect()
    assert [(r.customers, r.pct_of_book, r.default_rate_pct, r.pct_of_all_defaults) for r in found] == [
        (3839, 12.8, 50.98, 29.5), (11607, 38.7, 26.92, 47.1), (14554, 48.5, 10.68, 23.4)
    ]


def test_deterioration(spark):
    groups = []
    for n, defaults, rises in [(17175, 2598, 0), (12547, 3881, 1), (278, 157, 3)]:
        groups.append((n, defaults, {f"pay_{i}": max(0, rises + 1 - i) for i in range(1, 7)}))
    found = ledger.deterioration_report(portfolio(spark, groups)).collect()
    assert [(r.customers, r.default_rate_pct) for r in found] == [(17175, 15.13), (12547, 30.93), (278, 56.47)]


def test_utilization_deciles(spark):
    defaults = [721, 588, 472, 445, 535, 673, 792, 837, 713, 860]
    common = {"limit_bal": 1000.0, "pay_1": 0, "bill_amt1": 0.0}
    clean = portfolio(spark, [(3000, d, common | {"utilization": k / 10}) for k, d in enumerate(defaults)])
    found = distributions.utilization_deciles(clean).collect()
    assert [r.default_rate_pct for r in found] == [24.03, 19.6, 15.73, 14.83, 17.83, 22.43, 26.4, 27.9, 23.77, 28.67]
    assert {r.customers for r in found} == {3000}


def test_lift_table(spark):
    defaults = [412, 255, 169, 100, 105, 89, 66, 59, 49, 23]
    found = evaluation.lift_table(portfolio(spark, [(600, d, {"p": 1 - k / 10}) for k, d in enumerate(defaults)]), "p").orderBy("decile").collect()
    assert [r.default_rate for r in found] == [68.67, 42.5, 28.17, 16.67, 17.5, 14.83, 11.0, 9.83, 8.17, 3.83]
    assert [r.pct_of_all_defaults for r in found] == [31.0, 19.2, 12.7, 7.5, 7.9, 6.7, 5.0, 4.4, 3.7, 1.7]
    assert [r.cum_capture_pct for r in found] == pytest.approx([31.0, 50.2, 62.9, 70.4, 78.3, 85.0, 90.0, 94.4, 98.1, 99.8])
    assert [r.lift_vs_random for r in found] == [3.1, 1.92, 1.27, 0.75, 0.79, 0.67, 0.5, 0.44, 0.37, 0.17]
