"""The monthly statement feed: resolving re-sends and corrections, and reports over the ledger.

The feed arrives in rough arrival order with exact re-sends (same
``statement_id``), corrections (a new ``statement_id`` for the same account and
month) and late rows. ``resolve_statements`` keeps, per (account, month), the
record posted last (ties to the larger ``statement_id``) and counts the
distinct ids seen. The aggregation combines re-sends and corrections inside
each task before its shuffle on (account, month), so a heavily re-sent record
or an account with many rows never lands whole on one task; later per-account
steps shuffle the resolved rows, one per (account, month).

Reports that group by branch aggregate before joining the branch table: the
flagship branch holds a large share of the rows, and joining after the
aggregate means the join only sees one row per (branch, month).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.numeric import percent, round_half_away

RESOLVED_COLUMNS = [
    "account_id", "cycle_month", "statement_id", "branch_id", "status", "bill_amt", "pay_amt",
    "currency", "posted_at", "versions",
]

# The wide account snapshot describes this cycle and the five before it.
SNAPSHOT_CYCLE = dt.date(2025, 9, 1)


def current_statuses(statements: DataFrame) -> DataFrame:
    """(account_id, cycle_month, status) of the current record per (account, month); reads no other fields.

    The record is that of ``resolve_statements``.
    """
    latest = F.max(F.struct("posted_at", "statement_id", "status")).alias("_rec")
    return statements.groupBy(F.col("account_id").cast("long").alias("account_id"), "cycle_month").agg(latest).select(
        "account_id", "cycle_month", F.col("_rec.status").cast("int").alias("status")
    )


def resolve_statements(statements: DataFrame, known_at: dt.datetime | str | None = None) -> DataFrame:
    """One current record per (account, month); optionally as known at ``known_at``.

    With ``known_at``, rows posted later do not exist: the filter reaches the
    Parquet scan, so only the visible rows are read.
    """
    rows = statements
    if known_at is not None:
        rows = rows.where(F.col("posted_at") <= F.lit(known_at).cast("timestamp_ntz"))
    latest = F.max(
        F.struct(
            F.col("posted_at"), F.col("statement_id"), F.col("branch_id"), F.col("status"),
            F.col("bill_amt"), F.col("pay_amt"), F.col("currency"),
        )
    ).alias("_rec")
    resolved = (
        rows.groupBy("account_id", "cycle_month")
        .agg(latest, F.size(F.collect_set("statement_id")).cast("long").alias("versions"))
    )
    return resolved.select(
        F.col("account_id").cast("long"),
        F.col("cycle_month"),
        F.col("_rec.statement_id").cast("long").alias("statement_id"),
        F.col("_rec.branch_id").cast("long").alias("branch_id"),
        F.col("_rec.status").cast("int").alias("status"),
        F.col("_rec.bill_amt").cast("double").alias("bill_amt"),
        F.col("_rec.pay_amt").cast("double").alias("pay_amt"),
        F.upper(F.trim(F.col("_rec.currency"))).alias("currency"),
        F.col("_rec.posted_at").alias("posted_at"),
        "versions",
    )


def latest_cycle(statements: DataFrame) -> dt.date | None:
    """The greatest cycle month present (one scalar; Parquet statistics make it cheap)."""
    return statements.agg(F.max("cycle_month")).first()[0]


def month_offset(as_of: Column, month: Column) -> Column:
    """Whole months from ``month`` to ``as_of`` (both first days of months)."""
    return (
        (F.year(as_of) - F.year(month)) * 12 + (F.month(as_of) - F.month(month))
    ).cast("int")


def statement_history_wide(resolved: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Wide history per account: status, bill and payment for ``as_of`` and the months before."""
    k = month_offset(F.lit(as_of), F.col("cycle_month")) + 1
    window = resolved.where(
        (F.col("cycle_month") <= F.lit(as_of)) & (F.col("cycle_month") >= F.add_months(F.lit(as_of), -(months - 1)))
    ).withColumn("_k", k)
    aggs = []
    for i in range(1, months + 1):
        aggs.append(F.max(F.when(F.col("_k") == i, F.col("status"))).cast("int").alias(f"pay_{i}"))
    for i in range(1, months + 1):
        aggs.append(F.max(F.when(F.col("_k") == i, F.col("bill_amt"))).cast("double").alias(f"bill_amt{i}"))
    for i in range(1, months + 1):
        aggs.append(F.max(F.when(F.col("_k") == i, F.col("pay_amt"))).cast("double").alias(f"pay_amt{i}"))
    return window.groupBy(F.col("account_id").cast("long").alias("account_id")).agg(*aggs)


def ledger_account_features(wide: DataFrame, months: int = 6) -> DataFrame:
    """Delinquency features of each account's wide history."""
    pays = [F.col(f"pay_{i}") for i in range(1, months + 1)]
    delayed = sum((F.when(p >= 1, 1).otherwise(0) for p in pays), F.lit(0))
    worse = sum((F.when(pays[i] > pays[i + 1], 1).otherwise(0) for i in range(months - 1)), F.lit(0))
    present = sum((F.when(p.isNotNull(), 1).otherwise(0) for p in pays), F.lit(0))
    return wide.select(
        "account_id",
        F.greatest(*pays).cast("int").alias("max_delay"),
        delayed.cast("int").alias("n_months_delayed"),
        (pays[0] - pays[-1]).cast("int").alias("delay_trend"),
        worse.cast("int").alias("worsening_months"),
        present.cast("int").alias("months_present"),
    )


def branch_delinquency_report(resolved: DataFrame, branches: DataFrame) -> DataFrame:
    """Delinquency and balances per (branch, month), with branch code and region."""
    per = resolved.groupBy("branch_id", "cycle_month").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(F.col("status") >= 1, 1)).alias("delinquent_accounts"),
        F.count(F.when(F.col("status") >= 3, 1)).alias("serious_accounts"),
        F.count("status").alias("_rated"),
        F.sum("bill_amt").alias("total_bill"),
    )
    attrs = branches.select(F.col("branch_id").cast("long"), "branch_code", "region")
    return per.join(attrs, "branch_id", "left").select(
        F.col("branch_id").cast("long"),
        "cycle_month",
        "branch_code",
        "region",
        F.col("accounts").cast("long"),
        F.col("delinquent_accounts").cast("long"),
        F.col("serious_accounts").cast("long"),
        percent("delinquent_accounts", "_rated").alias("delinquency_rate_pct"),
        F.col("total_bill").cast("double"),
    )


def delinquency_bucket(status: Column) -> Column:
    return (
        F.when(status <= 0, F.lit("current"))
        .when(status == 1, F.lit("1 late"))
        .when(status == 2, F.lit("2 late"))
        .when(status >= 3, F.lit("3+ late"))
    )


def status_roll_rates(resolved: DataFrame) -> DataFrame:
    """Transitions between delinquency buckets of consecutive calendar months, per from-bucket share."""
    by_account = Window.partitionBy("account_id").orderBy("cycle_month")
    paired = resolved.select(
        "account_id",
        "cycle_month",
        "status",
        F.lag("cycle_month").over(by_account).alias("_prev_month"),
        F.lag("status").over(by_account).alias("_prev_status"),
    ).where(
        (F.col("_prev_month") == F.add_months(F.col("cycle_month"), -1))
        & F.col("status").isNotNull()
        & F.col("_prev_status").isNotNull()
    )
    counts = paired.groupBy(
        delinquency_bucket(F.col("_prev_status")).alias("from_bucket"),
        delinquency_bucket(F.col("status")).alias("to_bucket"),
    ).agg(F.count(F.lit(1)).cast("long").alias("transitions"))
    # At most 16 rows here.
    return counts.withColumn(
        "roll_rate_pct", percent("transitions", F.sum("transitions").over(Window.partitionBy("from_bucket")))
    ).orderBy("from_bucket", "to_bucket")


def late_statement_report(statements: DataFrame, late_days: int = 15) -> DataFrame:
    """Per cycle month: records, re-sent copies, late records and corrected (account, month) pairs."""
    due = F.date_add(F.add_months(F.col("cycle_month"), 1), late_days).cast("timestamp_ntz")
    late_id = F.when(F.col("posted_at") > due, F.col("statement_id"))
    pairs = statements.groupBy("cycle_month", "account_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.size(F.collect_set("statement_id")).alias("_ids"),
        F.size(F.collect_set(late_id)).alias("_late"),
    )
    return pairs.groupBy("cycle_month").agg(
        F.sum("_rows").cast("long").alias("records"),
        (F.sum("_rows") - F.sum("_ids")).cast("long").alias("resent_rows"),
        F.sum("_late").cast("long").alias("late_records"),
        F.count(F.when(F.col("_ids") > 1, 1)).cast("long").alias("corrected_pairs"),
    )


STATEMENT_RULES = [
    "status_missing", "status_out_of_range", "pay_missing", "currency_nonstandard", "unknown_branch", "unknown_account",
]


def flag_statements(statements: DataFrame, branches: DataFrame, accounts: DataFrame) -> DataFrame:
    """Raw statement rows with an array of the rules each breaks (empty when clean)."""
    known_branches = branches.select(F.col("branch_id").alias("_bid")).distinct().withColumn("_known_branch", F.lit(True))
    known_accounts = accounts.select(F.col("id").alias("_aid")).distinct().withColumn("_known_account", F.lit(True))
    joined = statements.join(known_branches, statements["branch_id"] == known_branches["_bid"], "left").join(
        known_accounts, F.col("account_id") == F.col("_aid"), "left"
    )
    checks = {
        "status_missing": F.col("status").isNull(),
        "status_out_of_range": F.col("status").isNotNull() & ((F.col("status") < -2) | (F.col("status") > 9)),
        "pay_missing": F.col("pay_amt").isNull(),
        "currency_nonstandard": F.col("currency").isNull() | (F.col("currency") != F.lit("TWD")),
        "unknown_branch": F.col("_known_branch").isNull(),
        "unknown_account": F.col("_known_account").isNull(),
    }
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda x: x.isNotNull()
    )
    return joined.select(*statements.columns, broken.alias("rules"))


def statement_quality_counts(flagged: DataFrame) -> DataFrame:
    counters = flagged.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.array_contains("rules", r), 1)).alias(r) for r in STATEMENT_RULES],
    )
    pairs = ", ".join(f"'{r}', `{r}`" for r in STATEMENT_RULES)
    return counters.selectExpr(f"stack({len(STATEMENT_RULES)}, {pairs}) AS (rule, violations)", "_rows").select(
        "rule", F.col("violations").cast("long"), F.col("_rows").cast("long").alias("rows_checked")
    )


def statement_quarantine(flagged: DataFrame) -> DataFrame:
    """One row per (failing row, rule broken)."""
    return flagged.where(F.size("rules") > 0).select(
        *[c for c in flagged.columns if c != "rules"], F.explode("rules").alias("rule")
    )


def monthly_portfolio_trend(resolved: DataFrame) -> DataFrame:
    return resolved.groupBy("cycle_month").agg(
        F.count(F.lit(1)).cast("long").alias("accounts"),
        percent(F.count(F.when(F.col("status") >= 1, 1)), F.count("status")).alias("pct_delinquent"),
        percent(F.count(F.when(F.col("status") >= 3, 1)), F.count("status")).alias("pct_serious"),
        F.sum("bill_amt").cast("double").alias("total_bill"),
        F.sum("pay_amt").cast("double").alias("total_paid"),
    )


def first_serious_delinquency(resolved: DataFrame) -> DataFrame:
    per = resolved.groupBy("account_id").agg(
        F.min(F.when(F.col("status") >= 3, F.col("cycle_month"))).alias("first_serious_month"),
        F.min("cycle_month").alias("first_month"),
    )
    return per.where(F.col("first_serious_month").isNotNull()).select(
        F.col("account_id").cast("long"),
        "first_serious_month",
        "first_month",
        (month_offset(F.col("first_serious_month"), F.col("first_month")) + 1).cast("int").alias("months_on_book"),
    )


def reconcile_snapshot_with_ledger(raw_accounts: DataFrame, resolved: DataFrame,
                                   snapshot_cycle: dt.date = SNAPSHOT_CYCLE, months: int = 6) -> DataFrame:
    """Compare each snapshot row's six months with the resolved ledger, field by field."""
    status_cols = ["pay_0"] + [f"pay_{k}" for k in range(2, months + 1)]
    per_month = F.array(
        *[
            F.struct(
                F.lit(k).cast("int").alias("k"),
                F.add_months(F.lit(snapshot_cycle), -(k - 1)).alias("month"),
                F.col(status_cols[k - 1]).cast("double").alias("s_status"),
                F.col(f"bill_amt{k}").cast("double").alias("s_bill"),
                F.col(f"pay_amt{k}").cast("double").alias("s_payment"),
            )
            for k in range(1, months + 1)
        ]
    )
    snap = raw_accounts.select(F.col("id").cast("long").alias("account_id"), F.inline(per_month))
    ledger = resolved.select(
        "account_id",
        F.col("cycle_month").alias("month"),
        F.lit(True).alias("_found"),
        F.col("status").cast("double").alias("l_status"),
        F.col("bill_amt").cast("double").alias("l_bill"),
        F.col("pay_amt").cast("double").alias("l_payment"),
    )
    joined = snap.join(ledger, ["account_id", "month"], "left")

    def outcome(field: str) -> Column:
        s, l_ = F.col(f"s_{field}"), F.col(f"l_{field}")
        return (
            F.when(F.col("_found").isNull(), F.lit("missing_in_ledger"))
            .when(s.isNull() | l_.isNull() | F.isnan(s) | F.isnan(l_), F.lit("null_either"))
            .when(s == l_, F.lit("matched"))
            .otherwise(F.lit("mismatched"))
        )

    fields = F.array(
        *[F.struct(F.lit(f).alias("field"), outcome(f).alias("outcome")) for f in ("status", "bill", "payment")]
    )
    long = joined.select("k", F.inline(fields))
    counts = long.groupBy("field", "k").agg(
        F.count(F.lit(1)).cast("long").alias("rows_checked"),
        *[
            F.count(F.when(F.col("outcome") == o, 1)).cast("long").alias(o)
            for o in ("matched", "mismatched", "missing_in_ledger", "null_either")
        ],
    )
    # All 18 (field, k) rows appear even for an empty snapshot.
    spark = raw_accounts.sparkSession
    grid = spark.createDataFrame(
        [(f, k) for f in ("status", "bill", "payment") for k in range(1, months + 1)], "field string, k int"
    )
    out = F.broadcast(grid).join(counts, ["field", "k"], "left")
    return out.select(
        "field", "k",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("rows_checked", "matched", "mismatched", "missing_in_ledger", "null_either")],
    )


def account_branch(resolved: DataFrame) -> DataFrame:
    """Each account's servicing branch: that of its most recent resolved month."""
    return resolved.groupBy("account_id").agg(F.max_by("branch_id", "cycle_month").alias("branch_id"))


def risk_tier_by_region(tiers: DataFrame, resolved: DataFrame, branches: DataFrame) -> DataFrame:
    """Rule-based tiers per region of the account's branch (NULL region when unknown)."""
    regions = account_branch(resolved).join(
        branches.select(F.col("branch_id").cast("long").alias("branch_id"), "region"), "branch_id", "left"
    ).select(F.col("account_id").alias("id"), "region")
    return (
        tiers.join(regions, "id", "left")
        .groupBy("region", "risk_tier")
        .agg(F.count(F.lit(1)).cast("long").alias("customers"), (F.lit(100.0) * F.avg("default_next_month")).alias("_rate"))
        .select("region", "risk_tier", "customers", round_half_away("_rate", 2).alias("default_rate_pct"))
        .orderBy(F.col("region").asc_nulls_last(), "risk_tier")
    )


# --- reference SQL (DuckDB) ---------------------------------------------------------------

def _resolved_sql(where: str = "") -> str:
    return f"""resolved AS (
  SELECT r.account_id, r.cycle_month, r.statement_id, r.branch_id, r.status, r.bill_amt, r.pay_amt,
         upper(trim(r.currency)) AS currency, r.posted_at, v.versions
  FROM (SELECT * FROM statements {where}
        QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id, cycle_month ORDER BY posted_at DESC, statement_id DESC) = 1) r
  JOIN (SELECT account_id, cycle_month, COUNT(DISTINCT statement_id) AS versions FROM statements {where}
        GROUP BY 1, 2) v USING (account_id, cycle_month))"""


# Resolved statement ledger: one current record per (account, month).
LATEST_STATEMENTS_SQL = f"WITH {_resolved_sql()}\nSELECT * FROM resolved"

# The ledger as known at a fixed moment.
KNOWN_AT = dt.datetime(2025, 6, 30, 0, 0, 0)
STATEMENTS_AS_KNOWN_AT_SQL = (
    f"WITH {_resolved_sql(f"WHERE posted_at <= TIMESTAMP '{KNOWN_AT:%Y-%m-%d %H:%M:%S}'")}\nSELECT * FROM resolved"
)

_WIDE = """wide AS (
  SELECT account_id,
         {cols}
  FROM (SELECT *, (year(a.m) - year(cycle_month)) * 12 + (month(a.m) - month(cycle_month)) + 1 AS k
        FROM resolved, (SELECT MAX(cycle_month) AS m FROM statements) a
        WHERE cycle_month <= a.m AND cycle_month >= a.m - INTERVAL 5 MONTH) w
  GROUP BY account_id)"""


def _wide_sql() -> str:
    cols = [f"CAST(MAX(CASE WHEN k = {i} THEN status END) AS INTEGER) AS pay_{i}" for i in range(1, 7)]
    cols += [f"MAX(CASE WHEN k = {i} THEN bill_amt END) AS bill_amt{i}" for i in range(1, 7)]
    cols += [f"MAX(CASE WHEN k = {i} THEN pay_amt END) AS pay_amt{i}" for i in range(1, 7)]
    return _WIDE.format(cols=",\n         ".join(cols))


# Six-month wide history as of the latest cycle month.
STATEMENT_HISTORY_WIDE_SQL = f"WITH {_resolved_sql()},\n{_wide_sql()}\nSELECT * FROM wide"

# Delinquency features of the wide history.
LEDGER_ACCOUNT_FEATURES_SQL = f"""WITH {_resolved_sql()},
{_wide_sql()}
SELECT account_id,
       CAST(greatest(pay_1, pay_2, pay_3, pay_4, pay_5, pay_6) AS INTEGER) AS max_delay,
       CAST({" + ".join(f"(CASE WHEN pay_{i} >= 1 THEN 1 ELSE 0 END)" for i in range(1, 7))} AS INTEGER) AS n_months_delayed,
       CAST(pay_1 - pay_6 AS INTEGER) AS delay_trend,
       CAST({" + ".join(f"(CASE WHEN pay_{i} > pay_{i + 1} THEN 1 ELSE 0 END)" for i in range(1, 6))} AS INTEGER) AS worsening_months,
       CAST({" + ".join(f"(CASE WHEN pay_{i} IS NOT NULL THEN 1 ELSE 0 END)" for i in range(1, 7))} AS INTEGER) AS months_present
FROM wide
"""

# Delinquency by branch and month.
BRANCH_DELINQUENCY_REPORT_SQL = f"""WITH {_resolved_sql()}
SELECT r.branch_id, r.cycle_month, b.branch_code, b.region,
       COUNT(*) AS accounts,
       COUNT(*) FILTER (WHERE status >= 1) AS delinquent_accounts,
       COUNT(*) FILTER (WHERE status >= 3) AS serious_accounts,
       100.0 * COUNT(*) FILTER (WHERE status >= 1) / NULLIF(COUNT(status), 0) AS delinquency_rate_pct,
       SUM(bill_amt) AS total_bill
FROM resolved r LEFT JOIN branches b ON r.branch_id = b.branch_id
GROUP BY r.branch_id, r.cycle_month, b.branch_code, b.region
"""

_BUCKET = "CASE WHEN {s} <= 0 THEN 'current' WHEN {s} = 1 THEN '1 late' WHEN {s} = 2 THEN '2 late' ELSE '3+ late' END"

# Month-over-month roll rates between delinquency buckets.
STATUS_ROLL_RATES_SQL = f"""WITH {_resolved_sql()},
p AS (SELECT status, LAG(status) OVER w AS prev_status, LAG(cycle_month) OVER w AS prev_month, cycle_month
      FROM resolved WINDOW w AS (PARTITION BY account_id ORDER BY cycle_month)),
t AS (SELECT {_BUCKET.format(s="prev_status")} AS from_bucket, {_BUCKET.format(s="status")} AS to_bucket
      FROM p WHERE prev_month = cycle_month - INTERVAL 1 MONTH AND status IS NOT NULL AND prev_status IS NOT NULL),
c AS (SELECT from_bucket, to_bucket, COUNT(*) AS transitions FROM t GROUP BY 1, 2)
SELECT from_bucket, to_bucket, transitions,
       100.0 * transitions / SUM(transitions) OVER (PARTITION BY from_bucket) AS roll_rate_pct
FROM c ORDER BY 1, 2
"""

# Late, re-sent and corrected statement records per cycle month (15 days' grace).
LATE_STATEMENT_REPORT_SQL = """
SELECT cycle_month,
       COUNT(*) AS records,
       COUNT(*) - COUNT(DISTINCT statement_id) AS resent_rows,
       COUNT(DISTINCT CASE WHEN posted_at > CAST(cycle_month + INTERVAL 1 MONTH + INTERVAL 15 DAY AS TIMESTAMP)
                           THEN statement_id END) AS late_records,
       (SELECT COUNT(*) FROM (SELECT account_id FROM statements s2 WHERE s2.cycle_month = s.cycle_month
                              GROUP BY account_id HAVING COUNT(DISTINCT statement_id) > 1)) AS corrected_pairs
FROM statements s GROUP BY cycle_month
"""

# Rows breaking each statement-feed rule.
STATEMENT_QUALITY_CHECK_SQL = """
WITH f AS (
  SELECT s.*, b.branch_id IS NULL AS unknown_branch, a.id IS NULL AS unknown_account
  FROM statements s
  LEFT JOIN (SELECT DISTINCT branch_id FROM branches) b ON s.branch_id = b.branch_id
  LEFT JOIN (SELECT DISTINCT id FROM card_accounts) a ON s.account_id = a.id)
SELECT 'status_missing' AS rule, COUNT(*) FILTER (WHERE status IS NULL) AS violations, COUNT(*) AS rows_checked FROM f
UNION ALL SELECT 'status_out_of_range', COUNT(*) FILTER (WHERE status < -2 OR status > 9), COUNT(*) FROM f
UNION ALL SELECT 'pay_missing', COUNT(*) FILTER (WHERE pay_amt IS NULL), COUNT(*) FROM f
UNION ALL SELECT 'currency_nonstandard', COUNT(*) FILTER (WHERE currency IS NULL OR currency <> 'TWD'), COUNT(*) FROM f
UNION ALL SELECT 'unknown_branch', COUNT(*) FILTER (WHERE unknown_branch), COUNT(*) FROM f
UNION ALL SELECT 'unknown_account', COUNT(*) FILTER (WHERE unknown_account), COUNT(*) FROM f
"""

# Monthly trend of the resolved ledger.
MONTHLY_PORTFOLIO_TREND_SQL = f"""WITH {_resolved_sql()}
SELECT cycle_month, COUNT(*) AS accounts,
       100.0 * COUNT(*) FILTER (WHERE status >= 1) / NULLIF(COUNT(status), 0) AS pct_delinquent,
       100.0 * COUNT(*) FILTER (WHERE status >= 3) / NULLIF(COUNT(status), 0) AS pct_serious,
       SUM(bill_amt) AS total_bill, SUM(pay_amt) AS total_paid
FROM resolved GROUP BY cycle_month
"""

# First month three or more months late, per account.
FIRST_SERIOUS_DELINQUENCY_SQL = f"""WITH {_resolved_sql()},
a AS (SELECT account_id, MIN(CASE WHEN status >= 3 THEN cycle_month END) AS first_serious_month,
             MIN(cycle_month) AS first_month FROM resolved GROUP BY account_id)
SELECT account_id, first_serious_month, first_month,
       CAST((year(first_serious_month) - year(first_month)) * 12 + month(first_serious_month) - month(first_month) + 1
            AS INTEGER) AS months_on_book
FROM a WHERE first_serious_month IS NOT NULL
"""


def _reconcile_sql() -> str:
    months = []
    for k in range(1, 7):
        status = "pay_0" if k == 1 else f"pay_{k}"
        months.append(
            f"SELECT id, {k} AS k, DATE '2025-09-01' - INTERVAL {k - 1} MONTH AS m, "
            f"CAST({status} AS DOUBLE) AS s_status, bill_amt{k} AS s_bill, pay_amt{k} AS s_payment FROM card_accounts"
        )
    snap = "\n    UNION ALL ".join(months)
    nan = "(NOT isfinite({c}) AND NOT isinf({c}))"

    def outcome(f: str) -> str:
        s, l_ = f"s_{f}", f"l_{f}"
        return (
            f"CASE WHEN found IS NULL THEN 'missing_in_ledger' "
            f"WHEN {s} IS NULL OR {l_} IS NULL OR {nan.format(c=s)} OR {nan.format(c=l_)} THEN 'null_either' "
            f"WHEN {s} = {l_} THEN 'matched' ELSE 'mismatched' END"
        )

    parts = [f"SELECT '{f}' AS field, k, {outcome(f)} AS o FROM j" for f in ("status", "bill", "payment")]
    return f"""WITH {_resolved_sql()},
snap AS (
    {snap}),
j AS (SELECT snap.*, r.found, r.l_status, r.l_bill, r.l_payment FROM snap LEFT JOIN
      (SELECT account_id, cycle_month, TRUE AS found, CAST(status AS DOUBLE) AS l_status, bill_amt AS l_bill,
              pay_amt AS l_payment FROM resolved) r
      ON r.account_id = snap.id AND r.cycle_month = CAST(snap.m AS DATE)),
o AS ({" UNION ALL ".join(parts)})
SELECT field, CAST(k AS INTEGER) AS k, COUNT(*) AS rows_checked,
       COUNT(*) FILTER (WHERE o = 'matched') AS matched, COUNT(*) FILTER (WHERE o = 'mismatched') AS mismatched,
       COUNT(*) FILTER (WHERE o = 'missing_in_ledger') AS missing_in_ledger,
       COUNT(*) FILTER (WHERE o = 'null_either') AS null_either
FROM o GROUP BY field, k
"""


# Snapshot months against the resolved ledger, field by field.
RECONCILE_SNAPSHOT_WITH_LEDGER_SQL = _reconcile_sql()


def _risk_tier_by_region_sql() -> str:
    return f"""WITH {_resolved_sql()},
ab AS (SELECT account_id, arg_max(branch_id, cycle_month) AS branch_id FROM resolved GROUP BY account_id),
reg AS (SELECT ab.account_id, b.region FROM ab LEFT JOIN branches b ON ab.branch_id = b.branch_id)
SELECT reg.region, scored.risk_tier, COUNT(*) AS customers,
       round(100.0 * AVG(scored.default_next_month) * 100.0, 0) / 100.0 AS default_rate_pct
FROM scored LEFT JOIN reg ON scored.id = reg.account_id
GROUP BY reg.region, scored.risk_tier
"""


# Tiers by the region of each account's latest branch, over a table `scored` of accounts with their tier.
RISK_TIER_BY_REGION_SQL = _risk_tier_by_region_sql()
