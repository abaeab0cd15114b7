"""Early warnings and cohort curves against plain walks through every account's months."""

import datetime as dt

from cardrisk.operators import delinquency_paths as paths
from cardrisk.operators import statements as st

ROW = "account_id long, cycle_month date, status int"


def month(k):
    return dt.date(2024 + (k - 1) // 12, (k - 1) % 12 + 1, 1)


def account(account_id, statuses, start=1):
    """One row for each month from `start` on; a missing record is written as "-"."""
    return [(account_id, month(start + k), s) for k, s in enumerate(statuses) if s != "-"]


def test_lead_times_match_the_features_of_every_month(spark, sf001):
    resolved = st.resolve_statements(spark.read.parquet(f"{sf001}/statements.parquet").where("account_id % 7 = 0")).checkpoint()
    flagged = {}
    for cycle in sorted(r[0] for r in resolved.select("cycle_month").distinct().collect()):
        features = st.ledger_account_features(st.statement_history_wide(resolved, cycle))
        for row in features.where("worsening_months >= 3").collect():
            flagged.setdefault(row.account_id, cycle)
    serious = {r.account_id: r.first_serious_month for r in st.first_serious_delinquency(resolved).collect()}
    found = {r.account_id: r for r in paths.early_warning_lead_times(resolved).collect()}
    assert flagged and serious and found.keys() == flagged.keys() | serious.keys()
    for k, r in found.items():
        assert (r.first_flagged_month, r.first_serious_month) == (flagged.get(k), serious.get(k))
        if k in flagged and k in serious:
            assert r.lead_months == (serious[k].year - flagged[k].year) * 12 + serious[k].month - flagged[k].month
        else:
            assert r.lead_months is None


def test_gaps_and_missing_statuses_break_a_rise(spark):
    rows = account(1, [0, 1, 2, 3]) + account(2, [0, 1, "-", 2, 3]) + account(3, [0, 1, None, 2, 1, 2]) + account(4, [-1, 0, 0, 0, 0, 1, 2])
    found = {r.account_id: r[1:] for r in paths.early_warning_lead_times(spark.createDataFrame(rows, ROW)).collect()}
    # Account 4 worsens three times, but never within one window of six months.
    assert found == {1: (month(4), month(4), 0), 2: (None, month(5), None)}


def test_curves_carry_first_events_forward(spark):
    # Account 2 closes after its first month and account 3 has no record in its second.
    rows = account(1, [0, 1, 0, 4]) + account(2, [3]) + account(3, [0, "-", 1], start=2) + account(4, [None], start=4)
    found = {tuple(r)[:2]: tuple(r)[2:5] for r in paths.vintage_curves(spark.createDataFrame(rows, ROW)).collect()}
    assert found == {
        (month(1), 1): (2, 1, 1), (month(1), 2): (2, 2, 1), (month(1), 3): (2, 2, 1), (month(1), 4): (2, 2, 2),
        (month(2), 1): (1, 0, 0), (month(2), 2): (1, 0, 0), (month(2), 3): (1, 1, 0),
        (month(4), 1): (1, 0, 0),
    }
    assert paths.vintage_curves(spark.createDataFrame([], ROW)).count() == 0


def test_only_statuses_are_read(spark, sf001):
    plan = st.first_serious_delinquency(st.current_statuses(spark.read.parquet(f"{sf001}/statements.parquet")))
    read = plan._jdf.queryExecution().executedPlan().toString().split("ReadSchema: ")[1].splitlines()[0]
    assert all(c not in read for c in ("bill_amt", "pay_amt", "branch_id", "currency"))
