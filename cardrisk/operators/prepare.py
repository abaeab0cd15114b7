"""Cleaning the raw account snapshot into the 33-column clean account table.

The clean table keeps one row per raw row (repeats included). It renames the
newest status to ``pay_1`` and the target to ``default_next_month``, turns NaN
into NULL, folds undocumented codes into "Others", decodes labels and derives
the repayment features used by every report and model:

* ``utilization``: newest bill over the limit, clipped to [0, 2], 4 dp (ties to
  even). A zero limit gives 2, 0 or NULL for a positive, negative or zero bill.
* ``max_delay``: worst non-NULL status of the six months.
* ``n_months_delayed``: months at least one month late.
* ``delay_trend``: newest status minus oldest (positive is worse).
* ``avg_pay_ratio``: mean of payment i over bill i+1 (i = 1..5) where that bill
  is positive, each clipped to [0, 2] first, 4 dp; NULL when no bill qualifies.

All of it is one projection: no shuffle, and Catalyst prunes unused columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.codes import (
    EDUCATION_COLLAPSE,
    EDUCATION_LABELS,
    MARRIAGE_COLLAPSE,
    MARRIAGE_LABELS,
    SEX_LABELS,
    decode,
    recode,
    sql_case,
)
from cardrisk.functions.numeric import clip, nan_to_null, round_half_even
from cardrisk.sources.tables import RAW_ACCOUNT_COLUMNS, RAW_ACCOUNT_TYPES

STATUS_COLUMNS = [f"pay_{i}" for i in range(1, 7)]
BILL_COLUMNS = [f"bill_amt{i}" for i in range(1, 7)]
PAYMENT_COLUMNS = [f"pay_amt{i}" for i in range(1, 7)]

CLEAN_COLUMNS = [
    "id", "limit_bal", "sex", "education", "marriage", "age",
    *STATUS_COLUMNS, *BILL_COLUMNS, *PAYMENT_COLUMNS,
    "default_next_month",
    "education_label", "marriage_label", "sex_label",
    "utilization", "max_delay", "n_months_delayed", "delay_trend", "avg_pay_ratio",
]

RENAMES = {"pay_0": "pay_1", "default_payment_next_month": "default_next_month"}


class SchemaMismatch(ValueError):
    """The input does not have the expected columns."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names; spaces become underscores."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def check_raw_columns(df: DataFrame, expected: list[str] = RAW_ACCOUNT_COLUMNS) -> DataFrame:
    """Fail fast, before any Spark job runs, when the raw columns are not the expected ones."""
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    if len(names) != len(expected) or set(names) != set(expected):
        missing = sorted(set(expected) - set(names))
        extra = sorted(set(names) - set(expected))
        raise SchemaMismatch(
            f"expected {len(expected)} raw account columns, got {len(names)}; missing={missing} extra={extra}"
        )
    return df


def utilization(bill: Column, limit: Column, lo: float = 0.0, hi: float = 2.0, digits: int = 4) -> Column:
    """Bill over limit, clipped and rounded; the zero-limit cases follow the sign of the bill."""
    ratio = F.try_divide(bill, limit)
    zero_limit = F.when(bill > 0, F.lit(hi)).when(bill < 0, F.lit(lo))
    value = F.when(limit == 0, zero_limit).otherwise(clip(ratio, lo, hi))
    return round_half_even(value, digits)


def max_delay(statuses: list[Column]) -> Column:
    return F.greatest(*statuses)


def n_months_delayed(statuses: list[Column], threshold: int = 1) -> Column:
    total = None
    for c in statuses:
        term = F.when(c >= threshold, F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return total.cast("int")


def delay_trend(newest: Column, oldest: Column) -> Column:
    return (newest - oldest).cast("int")


def monthly_pay_ratios(payments: list[Column], bills: list[Column]) -> list[Column]:
    """Payment i over bill i+1 where that bill is positive, each clipped to [0, 2]."""
    out = []
    for i in range(len(bills) - 1):
        bill = bills[i + 1]
        out.append(clip(F.when(bill > 0, payments[i] / bill), 0.0, 2.0))
    return out


def avg_pay_ratio(payments: list[Column], bills: list[Column], digits: int = 4) -> Column:
    ratios = monthly_pay_ratios(payments, bills)
    total = None
    present = None
    for r in ratios:
        total = F.coalesce(r, F.lit(0.0)) if total is None else total + F.coalesce(r, F.lit(0.0))
        flag = F.when(r.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        present = flag if present is None else present + flag
    return round_half_even(F.try_divide(total, present.cast("double")), digits)


def clean_accounts(raw: DataFrame) -> DataFrame:
    """Raw snapshot (25 columns) -> clean account table (33 columns, ``CLEAN_COLUMNS`` order)."""
    check_raw_columns(raw)
    df = normalize_columns(raw)
    typed = []
    for name in RAW_ACCOUNT_COLUMNS:
        c = F.col(name).cast(RAW_ACCOUNT_TYPES[name])
        if RAW_ACCOUNT_TYPES[name] == "double":
            c = nan_to_null(c)
        typed.append(c.alias(RENAMES.get(name, name)))
    df = df.select(*typed)
    df = df.withColumns(
        {
            "education": recode("education", EDUCATION_COLLAPSE).cast("int"),
            "marriage": recode("marriage", MARRIAGE_COLLAPSE).cast("int"),
        }
    )
    statuses = [F.col(c) for c in STATUS_COLUMNS]
    bills = [F.col(c) for c in BILL_COLUMNS]
    payments = [F.col(c) for c in PAYMENT_COLUMNS]
    df = df.withColumns(
        {
            "education_label": decode("education", EDUCATION_LABELS),
            "marriage_label": decode("marriage", MARRIAGE_LABELS),
            "sex_label": decode("sex", SEX_LABELS),
            "utilization": utilization(F.col("bill_amt1"), F.col("limit_bal")),
            "max_delay": max_delay(statuses).cast("int"),
            "n_months_delayed": n_months_delayed(statuses),
            "delay_trend": delay_trend(F.col("pay_1"), F.col("pay_6")),
            "avg_pay_ratio": avg_pay_ratio(payments, bills),
        }
    )
    return df.select(*CLEAN_COLUMNS)


# --- reference SQL (DuckDB dialect) over the raw ``card_accounts`` table -------------

def _sql_nan(col: str) -> str:
    # NaN is the one value that is neither finite nor infinite.
    return f"CASE WHEN NOT isfinite({col}) AND NOT isinf({col}) THEN NULL ELSE {col} END"


def _sql_clip(expr: str, lo: str = "0.0", hi: str = "2.0") -> str:
    return f"CASE WHEN ({expr}) IS NULL THEN NULL WHEN ({expr}) < {lo} THEN {lo} WHEN ({expr}) > {hi} THEN {hi} ELSE ({expr}) END"


def _clean_accounts_sql() -> str:
    typed = ", ".join(
        [
            "id", "limit_bal", "sex",
            "CASE WHEN education IN (0, 5, 6) THEN 4 ELSE education END AS education",
            "CASE WHEN marriage = 0 THEN 3 ELSE marriage END AS marriage",
            "age", "pay_0 AS pay_1", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6",
            *[f"{_sql_nan(f'bill_amt{i}')} AS bill_amt{i}" for i in range(1, 7)],
            *[f"{_sql_nan(f'pay_amt{i}')} AS pay_amt{i}" for i in range(1, 7)],
            "default_payment_next_month AS default_next_month",
        ]
    )
    ratios = [
        _sql_clip(f"CASE WHEN bill_amt{i + 1} > 0 THEN pay_amt{i} / bill_amt{i + 1} END") for i in range(1, 6)
    ]
    ratio_sum = " + ".join(f"COALESCE({r}, 0.0)" for r in ratios)
    ratio_cnt = " + ".join(f"CASE WHEN ({r}) IS NOT NULL THEN 1 ELSE 0 END" for r in ratios)
    util = (
        "CASE WHEN limit_bal = 0 THEN (CASE WHEN bill_amt1 > 0 THEN 2.0 WHEN bill_amt1 < 0 THEN 0.0 END) "
        f"ELSE {_sql_clip('bill_amt1 / limit_bal')} END"
    )
    pays = ", ".join(STATUS_COLUMNS)
    delayed = " + ".join(f"CASE WHEN {c} >= 1 THEN 1 ELSE 0 END" for c in STATUS_COLUMNS)
    return f"""
SELECT {", ".join(CLEAN_COLUMNS[:25])},
       {sql_case("education", EDUCATION_LABELS)} AS education_label,
       {sql_case("marriage", MARRIAGE_LABELS)} AS marriage_label,
       {sql_case("sex", SEX_LABELS)} AS sex_label,
       round_even(({util}) * 10000.0, 0) / 10000.0 AS utilization,
       greatest({pays}) AS max_delay,
       CAST({delayed} AS INTEGER) AS n_months_delayed,
       CAST(pay_1 - pay_6 AS INTEGER) AS delay_trend,
       round_even((CASE WHEN ({ratio_cnt}) = 0 THEN NULL ELSE ({ratio_sum}) / ({ratio_cnt}) END) * 10000.0, 0)
           / 10000.0 AS avg_pay_ratio
FROM (SELECT {typed} FROM card_accounts) AS raw_typed
"""


# Clean accounts from the raw snapshot, as a DuckDB query; other reference queries use it as a CTE.
CLEAN_ACCOUNTS_SQL = _clean_accounts_sql()
