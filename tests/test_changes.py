"""Change-feed operators against a brute-force fold of the feed in effect order."""

import os

import numpy as np
import pandas as pd
import pytest

from cardrisk.operators import changes as ch
from oracle import assert_same_rows, duckdb_result

ATTRS = ["limit_bal", "education", "marriage", "age"]


def _clean(v):
    if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)):
        return None
    return v


def brute_force(accounts: pd.DataFrame, changes: pd.DataFrame):
    """Apply changes one by one, in (changed_at, change_id) order, to a dict of accounts."""
    start = {}
    for r in accounts.itertuples(index=False):
        vals = tuple(_clean(getattr(r, a)) for a in ATTRS)
        key = tuple(-np.inf if v is None else v for v in vals)
        if r.id not in start or key > start[r.id][0]:
            start[r.id] = (key, vals)
    state = {i: dict(zip(ATTRS, v[1])) for i, v in start.items()}
    last = {i: None for i in state}
    history = {i: [[None, None, dict(v)]] for i, v in state.items()}
    feed = changes.drop_duplicates("change_id").copy()
    feed["opn"] = feed["op"].str.strip().str.upper()
    feed = feed[feed.opn.isin(["I", "U", "D"])].sort_values(["changed_at", "change_id"])
    for r in feed.itertuples(index=False):
        i = r.account_id
        vals = {a: _clean(getattr(r, a)) for a in ATTRS}
        exists = i in state
        if r.opn == "D":
            if exists:
                del state[i]
                history[i][-1][1] = r.changed_at
            continue
        if r.opn == "U" and not exists:
            continue
        if r.opn == "I" and not exists:
            state[i] = dict(vals)
        else:
            state[i].update({a: v for a, v in vals.items() if v is not None})
            history[i][-1][1] = r.changed_at
        history.setdefault(i, []).append([r.changed_at, None, dict(state[i])])
        last[i] = r.changed_at
    current = pd.DataFrame(
        [(i, *[v[a] for a in ATTRS], last.get(i)) for i, v in state.items()],
        columns=["id", *ATTRS, "last_changed_at"],
    )
    versions = pd.DataFrame(
        [(i, vf, vt, *[v[a] for a in ATTRS], vt is None) for i, hs in history.items() for vf, vt, v in hs],
        columns=["id", "valid_from", "valid_to", *ATTRS, "is_current"],
    )
    return current, versions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    accounts = spark.read.parquet(os.path.join(tables_dir, "card_accounts.parquet"))
    changes = spark.read.parquet(os.path.join(tables_dir, "account_changes.parquet"))
    return accounts, changes, tables_dir


def test_apply_changes_matches_brute_force(feed):
    accounts, changes, _ = feed
    expected, _ = brute_force(accounts.toPandas(), changes.toPandas())
    actual = ch.apply_changes(accounts, changes).toPandas()
    assert_same_rows(actual, expected)


def test_attribute_history_matches_brute_force(feed):
    accounts, changes, _ = feed
    _, expected = brute_force(accounts.toPandas(), changes.toPandas())
    actual = ch.attribute_history(accounts, changes).toPandas()
    assert_same_rows(actual, expected)


def test_arrival_order_does_not_matter(feed, spark):
    from pyspark.sql import functions as F

    accounts, changes, _ = feed
    shuffled = changes.orderBy(F.rand(7)).repartition(5)
    a = ch.apply_changes(accounts, changes)
    b = ch.apply_changes(accounts, shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_late_change_report_matches_sql(feed, spark):
    accounts, changes, tables_dir = feed
    actual = ch.late_change_report(changes, accounts).toPandas()
    assert_same_rows(actual, duckdb_result(ch.LATE_CHANGE_REPORT_SQL, tables_dir))


def test_small_feed_edge_cases(spark):
    import datetime as dt

    t = [dt.datetime(2025, 1, d) for d in range(1, 10)]
    accounts = spark.createDataFrame(
        [(1, 1000.0, 1, 1, 30), (2, 2000.0, 2, 2, 40), (2, 2000.0, 2, 2, 40)],
        "id long, limit_bal double, education int, marriage int, age int",
    )
    changes = spark.createDataFrame(
        [
            (10, 1, "U", t[1], t[1], 1500.0, None, None, None),  # update of an existing account
            (11, 1, " d", t[2], t[8], None, None, None, None),  # delete arriving late, lower case
            (12, 1, "I", t[3], t[3], None, 3, None, None),  # re-create: values not given are NULL
            (13, 9, "U", t[1], t[1], 5.0, None, None, None),  # update of an absent account: ignored
            (14, 9, "I", t[2], t[2], 7.0, 1, 1, 20),
            (15, 2, "D", t[4], t[4], None, None, None, None),
            (16, 2, "x", t[5], t[5], 1.0, None, None, None),  # malformed op: quarantined
            (14, 9, "I", t[2], t[2], 7.0, 1, 1, 20),  # exact repeat
        ],
        "change_id long, account_id long, op string, changed_at timestamp_ntz, received_at timestamp_ntz, "
        "limit_bal double, education int, marriage int, age int",
    )
    got = {r["id"]: r for r in ch.apply_changes(accounts, changes).collect()}
    assert set(got) == {1, 9}
    assert (got[1]["limit_bal"], got[1]["education"], got[1]["age"]) == (None, 3, None)
    assert got[1]["last_changed_at"] == t[3]
    assert (got[9]["limit_bal"], got[9]["age"]) == (7.0, 20)
    assert ch.quarantined_changes(changes).count() == 1
