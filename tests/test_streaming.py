"""Streaming jobs: the stored result after the whole feed equals the batch job, however the
feed is split into micro-batches and however often the job is stopped and restarted."""

import datetime as dt

import pandas as pd
import pytest

from cardrisk.operators import changes as ch
from cardrisk.operators import statements as st
from cardrisk.plans import streams
from cardrisk.sources import exports
from cardrisk.streaming import jobs

STATEMENT_SCHEMA = (
    "statement_id long, account_id long, branch_id long, cycle_month date, status int, "
    "bill_amt double, pay_amt double, currency string, posted_at timestamp_ntz"
)


def ts(day, hour=0):
    return dt.datetime(2025, 7, day, hour)


# Arrival chunks of a small feed (made up for the test). Account 1, July: the correction (id 11)
# arrives before the original (id 10) and must stay current; the second chunk re-sends id 11.
# Account 2 reaches status 3 in August, then a late June record with status 4 arrives;
# a later correction lowers August to 0. Account 3 has a NULL status and NULL currency.
CHUNKS = [
    [
        (11, 1, 100, dt.date(2025, 7, 1), 2, 50.0, 5.0, " twd", ts(20)),
        (20, 2, 100, dt.date(2025, 8, 1), 3, 80.0, None, "TWD", ts(25)),
    ],
    [
        (10, 1, 100, dt.date(2025, 7, 1), 1, 40.0, 4.0, "TWD", ts(10)),
        (30, 3, 200, dt.date(2025, 7, 1), None, 10.0, 1.0, None, ts(10)),
        (11, 1, 100, dt.date(2025, 7, 1), 2, 50.0, 5.0, " twd", ts(20)),
    ],
    [
        (21, 2, 100, dt.date(2025, 6, 1), 4, 70.0, 0.0, "twd", ts(28)),
        (22, 2, 100, dt.date(2025, 8, 1), 0, 80.0, 80.0, "TWD", ts(29)),
        (31, 3, 200, dt.date(2025, 7, 1), 0, 10.0, 1.0, "TWD", ts(10)),
    ],
]


def as_sorted(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def stage_chunks(spark, folder, chunks, schema):
    """Each chunk becomes one file of the folder, so one file per micro-batch gives one chunk per batch."""
    for rows in chunks:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def stream_of(spark, folder):
    return jobs.read_stream(spark, folder, files_per_batch=1)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def feed(spark, tmp_path):
    src = str(tmp_path / "statements")
    stage_chunks(spark, src, CHUNKS[:2], STATEMENT_SCHEMA)
    return src


def add_rest(spark, src):
    stage_chunks(spark, src, CHUNKS[2:], STATEMENT_SCHEMA)


def all_statements(spark):
    return spark.createDataFrame([r for c in CHUNKS for r in c], STATEMENT_SCHEMA)


def test_statements_to_table_survives_restart(spark, tmp_path, feed):
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    run(jobs.start_statements_to_table(stream_of(spark, feed), table, ckpt))
    add_rest(spark, feed)
    # Restart from the same checkpoint: only the new files are read.
    run(jobs.start_statements_to_table(stream_of(spark, feed), table, ckpt))
    run(jobs.start_statements_to_table(stream_of(spark, feed), table, ckpt))
    got = as_sorted(jobs.stored_statements(spark, table), ["statement_id"])
    assert got["statement_id"].tolist() == [10, 11, 20, 21, 22, 30, 31]


def test_latest_statements_stream_equals_batch(spark, tmp_path, feed):
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    run(jobs.start_latest_statements(stream_of(spark, feed), table, ckpt))
    add_rest(spark, feed)
    run(jobs.start_latest_statements(stream_of(spark, feed), table, ckpt))
    keys = ["account_id", "cycle_month"]
    got = as_sorted(jobs.stored_latest_statements(spark, table), keys)
    want = as_sorted(st.resolve_statements(all_statements(spark)), keys)
    pd.testing.assert_frame_equal(got, want)
    july = got[(got.account_id == 1)].iloc[0]
    assert july.statement_id == 11 and july.versions == 2 and july.currency == "TWD"


def test_resolved_merge_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "t")
    batch = spark.createDataFrame(CHUNKS[0] + CHUNKS[1], STATEMENT_SCHEMA)
    jobs.merge_resolved(batch, table)
    once = as_sorted(jobs.stored_latest_statements(spark, table), ["account_id", "cycle_month"])
    jobs.merge_resolved(batch, table)  # a replayed micro-batch
    twice = as_sorted(jobs.stored_latest_statements(spark, table), ["account_id", "cycle_month"])
    pd.testing.assert_frame_equal(once, twice)


def test_monthly_counts_replace_corrected_records(spark, tmp_path, feed):
    base, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    run(jobs.start_monthly_delinquency_counts(stream_of(spark, feed), f"{base}/r", f"{base}/n", ckpt))
    add_rest(spark, feed)
    run(jobs.start_monthly_delinquency_counts(stream_of(spark, feed), f"{base}/r", f"{base}/n", ckpt))
    got = as_sorted(jobs.stored_monthly_counts(spark, f"{base}/n"), ["cycle_month"])
    want = as_sorted(
        st.monthly_portfolio_trend(st.resolve_statements(all_statements(spark))).select(*jobs.COUNT_COLUMNS),
        ["cycle_month"],
    )
    pd.testing.assert_frame_equal(got, want)
    august = got[got.cycle_month == dt.date(2025, 8, 1)].iloc[0]
    assert august.accounts == 1 and august.pct_serious == 0.0


def test_alerts_once_per_account_and_never_withdrawn(spark, tmp_path, feed):
    base, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    run(jobs.start_delinquency_alerts(stream_of(spark, feed), f"{base}/a", f"{base}/d", ckpt))
    add_rest(spark, feed)
    run(jobs.start_delinquency_alerts(stream_of(spark, feed), f"{base}/a", f"{base}/d", ckpt))
    alerts = jobs.stored_alerts(spark, f"{base}/a").collect()
    assert [(r.account_id, r.alert_cycle_month, r.alert_status) for r in alerts] == [(2, dt.date(2025, 6, 1), 4)]
    delivered = jobs.delivered_alerts(spark, f"{base}/d").collect()
    assert [r.account_id for r in delivered] == [2]
    assert delivered[0].alert_cycle_month == dt.date(2025, 8, 1)


CHANGE_SCHEMA = (
    "change_id long, account_id long, op string, changed_at timestamp_ntz, received_at timestamp_ntz, "
    "limit_bal double, education int, marriage int, age int, note string"
)
ACCOUNT_SCHEMA = "id long, limit_bal double, education int, marriage int, age int"

# Made-up change feed in arrival order. Change 3 (late) is older than change 2 and must not
# override it; change 5 deletes account 2 and change 6 re-inserts it; change 4 is repeated;
# change 7 has an unknown op.
CHANGE_CHUNKS = [
    [(2, 1, " u", ts(5), ts(6), 9000.0, None, None, None, None)],
    [(3, 1, "U", ts(4), ts(9), 5000.0, 3, None, None, "late"),
     (4, 9, "I", ts(7), ts(9), 100.0, None, None, 30, None)],
    [(4, 9, "I", ts(7), ts(9), 100.0, None, None, 30, None),
     (5, 2, "D", ts(8), ts(10), None, None, None, None, None),
     (6, 2, "i", ts(9), ts(10), None, 2, None, None, None),
     (7, 1, "X", ts(9), ts(10), 1.0, None, None, None, None)],
]


def test_account_changes_merge_in_effect_order(spark, tmp_path):
    accounts = spark.createDataFrame([(1, 1000.0, 1, 1, 25), (2, 2000.0, 2, 2, 35), (3, 3000.0, 3, 1, 45)], ACCOUNT_SCHEMA)
    src, base, ckpt = str(tmp_path / "changes"), str(tmp_path / "t"), str(tmp_path / "c")
    stage_chunks(spark, src, CHANGE_CHUNKS[:2], CHANGE_SCHEMA)
    run(jobs.start_account_changes_merge(accounts, stream_of(spark, src), base, ckpt))
    stage_chunks(spark, src, CHANGE_CHUNKS[2:], CHANGE_SCHEMA)
    run(jobs.start_account_changes_merge(accounts, stream_of(spark, src), base, ckpt))
    got = as_sorted(jobs.stored_accounts(spark, base), ["id"])
    all_changes = spark.createDataFrame([r for c in CHANGE_CHUNKS for r in c], CHANGE_SCHEMA)
    want = as_sorted(ch.apply_changes(accounts, all_changes), ["id"])
    pd.testing.assert_frame_equal(got, want)
    one = got[got.id == 1].iloc[0]
    assert one.limit_bal == 9000.0 and one.education == 3
    two = got[got.id == 2].iloc[0]
    assert pd.isna(two.limit_bal) and two.education == 2
    quarantined = spark.read.parquet(f"{base}/quarantine").collect()
    assert [r.change_id for r in quarantined] == [7]


LINE_SCHEMA = "file_name string, line_no int, line string"


def test_export_ingest_lines_in_any_batches(spark, tmp_path):
    good = ",".join(["7", "20000", "2", "2", "1", "24"] + ["0"] * 6 + ["1.5"] * 6 + ["2"] * 6 + ["1"])
    bad = good.replace("20000", "2e4")
    # Made-up export: banner, header, a comment, a blank line, a good and a bad record, split over batches.
    lines = [
        [("a.csv", 1, "Account export"), ("a.csv", 2, "ID,LIMIT_BAL")],
        [("a.csv", 3, "# note"), ("a.csv", 4, ""), ("a.csv", 5, good)],
        [("a.csv", 6, bad), ("b.csv", 1, "banner"), ("b.csv", 2, "header"), ("b.csv", 3, good)],
    ]
    src, base, ckpt = str(tmp_path / "lines"), str(tmp_path / "t"), str(tmp_path / "c")
    stage_chunks(spark, src, lines[:2], LINE_SCHEMA)
    run(jobs.start_export_ingest(stream_of(spark, src), base, ckpt))
    stage_chunks(spark, src, lines[2:], LINE_SCHEMA)
    run(jobs.start_export_ingest(stream_of(spark, src), base, ckpt))
    got = as_sorted(jobs.stored_export_records(spark, base), ["file_name", "line_no"])
    everything = spark.createDataFrame([r for c in lines for r in c], LINE_SCHEMA)
    want = as_sorted(exports.good_records(exports.parse_export_lines(everything)), ["file_name", "line_no"])
    pd.testing.assert_frame_equal(got, want)
    assert got[["file_name", "line_no"]].values.tolist() == [["a.csv", 5], ["b.csv", 3]]
    bad_rows = jobs.stored_export_quarantine(spark, base).collect()
    assert [(r.file_name, r.line_no) for r in bad_rows] == [("a.csv", 6)]


def test_registered_streams_match_batch_on_sample_tables(spark, sf001):
    keys = ["account_id", "cycle_month"]
    got = as_sorted(streams.stream_latest_statements(spark, sf001), keys)
    want = as_sorted(st.resolve_statements(spark.read.parquet(f"{sf001}/statements.parquet")), keys)
    pd.testing.assert_frame_equal(got, want)
    # Running again resumes from the checkpoint and adds nothing.
    again = as_sorted(streams.stream_latest_statements(spark, sf001), keys)
    pd.testing.assert_frame_equal(again, want)


def test_replayed_alert_batch_delivers_once(spark, tmp_path):
    table, deliveries = str(tmp_path / "a"), str(tmp_path / "d")
    first = spark.createDataFrame(CHUNKS[0], STATEMENT_SCHEMA)
    jobs.merge_alerts(first, 0, table, deliveries)
    jobs.merge_alerts(first, 0, table, deliveries)  # the same micro-batch replayed after a failure
    jobs.merge_alerts(spark.createDataFrame(CHUNKS[2], STATEMENT_SCHEMA), 1, table, deliveries)
    delivered = jobs.delivered_alerts(spark, deliveries).collect()
    assert [(r.account_id, r.batch_id) for r in delivered] == [(2, 0)]
    alerts = jobs.stored_alerts(spark, table).collect()
    assert [(r.account_id, r.alert_cycle_month, r.alert_status) for r in alerts] == [(2, dt.date(2025, 6, 1), 4)]


def test_replayed_change_batch_changes_nothing(spark, tmp_path):
    accounts = spark.createDataFrame([(1, 1000.0, 1, 1, 25), (2, 2000.0, 2, 2, 35)], ACCOUNT_SCHEMA)
    base = str(tmp_path / "t")
    table, start_table, _, _ = jobs.account_folders(base)
    jobs.initialise_accounts(accounts, table, start_table)
    batches = [spark.createDataFrame(c, CHANGE_SCHEMA) for c in CHANGE_CHUNKS]
    for i, batch in enumerate(batches):
        jobs.merge_account_changes(batch, i, base)
    once = as_sorted(jobs.stored_accounts(spark, base), ["id"])
    jobs.merge_account_changes(batches[-1], len(batches) - 1, base)
    again = as_sorted(jobs.stored_accounts(spark, base), ["id"])
    pd.testing.assert_frame_equal(once, again)
    all_changes = spark.createDataFrame([r for c in CHANGE_CHUNKS for r in c], CHANGE_SCHEMA)
    pd.testing.assert_frame_equal(once, as_sorted(ch.apply_changes(accounts, all_changes), ["id"]))


def test_delete_of_the_last_account_of_a_bucket(spark, tmp_path):
    accounts = spark.createDataFrame([(k, 1000.0, 1, 1, 30) for k in (1, 2, 3)], ACCOUNT_SCHEMA)
    base = str(tmp_path)
    table, start_table, _, _ = jobs.account_folders(base)
    jobs.initialise_accounts(accounts, table, start_table)
    change = CHANGE_CHUNKS[0][0]
    row = dict(zip(spark.createDataFrame([change], CHANGE_SCHEMA).columns, change, strict=True)) | {"account_id": 2, "op": "D"}
    delete = spark.createDataFrame([tuple(row.values())], CHANGE_SCHEMA)
    for _ in range(2):
        jobs.merge_account_changes(delete, 0, base)
        assert sorted(r.id for r in jobs.stored_accounts(spark, base).collect()) == [1, 3]


def test_unknown_changes_are_set_aside_once_however_the_feed_is_split(spark, tmp_path):
    schema = "change_id long, account_id long, op string, changed_at timestamp_ntz, received_at timestamp_ntz, limit_bal double, education int, marriage int, age int, note string"

    def change(change_id, account_id, op, limit=None):
        return (change_id, account_id, op, ts(1), ts(2), limit, None, None, None, None)

    # Made-up changes: 2 is re-sent in a later file, 4 names no known account, and 1 and 6 are valid.
    chunks = [[change(1, 1, " u", 20.0), change(2, 1, "UPD"), change(2, 1, "UPD")], [change(2, 1, "UPD"), change(3, 2, "")], [change(4, 9, "?", 5.0), change(6, 2, "D")]]
    accounts = spark.createDataFrame([(1, 10.0, 1, 1, 30), (2, 10.0, 1, 1, 30)], "id long, limit_bal double, education int, marriage int, age int")
    seen = []
    for name, files in (("split", chunks), ("whole", [sum(chunks, [])])):
        base, source = str(tmp_path / name), str(tmp_path / f"{name}-feed")
        for part in (files[:1], files[1:]):  # the second part arrives after a stop
            if part:
                stage_chunks(spark, source, part, schema)
            run(jobs.start_change_quarantine(accounts, stream_of(spark, source), base, f"{base}-aside", f"{base}-progress"))
        found = {r.change_id: r for r in jobs.stored_set_aside(spark, f"{base}-aside", "changes").collect()}
        assert {k: r.op for k, r in found.items()} == {2: "UPD", 3: "", 4: "?"}
        assert found[2].batch_id <= found[3].batch_id <= found[4].batch_id
        seen.append([tuple(r) for r in jobs.stored_accounts(spark, base).select("id", "limit_bal").collect()])
    assert seen == [[(1, 20.0)]] * 2
    # A replayed micro-batch stores the same rows again.
    replayed = spark.createDataFrame(chunks[1], schema)
    jobs.set_aside_changes(replayed, found[3].batch_id + 1, f"{base}-aside")
    assert jobs.stored_set_aside(spark, f"{base}-aside", "changes").count() == 3
