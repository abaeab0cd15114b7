"""Quality gates and profiles of the account snapshot.

Each check is one aggregate pass (a row of counters) turned into a long table
with ``stack``; nothing is collected except where a job must decide whether
to fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.cohorts import _CLEAN
from cardrisk.operators.prepare import CLEAN_COLUMNS
from cardrisk.sources.tables import RAW_ACCOUNT_COLUMNS


class QualityGateFailed(RuntimeError):
    """A quality gate did not pass and the job was asked to stop."""


def validate_shape(raw: DataFrame, expected_rows: int | None = None, expected_columns: int = 25,
                   fail: bool = False) -> DataFrame:
    """Row and column count of the raw snapshot and whether they meet expectations."""
    ncols = len(raw.columns)
    rows_ok = F.lit(True) if expected_rows is None else (F.col("rows") == F.lit(expected_rows))
    out = raw.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(ncols).cast("int").alias("columns"),
        (F.lit(ncols == expected_columns) & rows_ok).alias("passed"),
    )
    if fail:
        verdict = out.first()
        if not verdict["passed"]:
            raise QualityGateFailed(
                f"snapshot shape {verdict['rows']} x {verdict['columns']} does not meet "
                f"{expected_rows if expected_rows is not None else 'any'} x {expected_columns}"
            )
    return out


def _long(counters: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counters.selectExpr(f"stack({len(names)}, {pairs}) AS ({key}, {value})")


def null_profile(clean: DataFrame) -> DataFrame:
    """Missing cells per column (NaN counts as missing) and a TOTAL row."""
    names = clean.columns
    counters = clean.agg(
        *[
            F.sum(
                F.when(
                    F.col(c).isNull() | (F.isnan(F.col(c)) if dict(clean.dtypes)[c] in ("double", "float") else F.lit(False)),
                    F.lit(1),
                ).otherwise(F.lit(0))
            )
            .cast("long")
            .alias(c)
            for c in names
        ]
    )
    counters = counters.fillna(0).withColumn("TOTAL", sum((F.col(c) for c in names), F.lit(0).cast("long")))
    return _long(counters, names + ["TOTAL"], "column_name", "missing").select(
        "column_name", F.col("missing").cast("long")
    )


def domain_check(raw: DataFrame) -> DataFrame:
    """Rows breaking each documented domain rule of the raw snapshot; always all seven rules."""
    statuses = ["pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6"]
    bills = [f"bill_amt{i}" for i in range(1, 7)]
    status_bad = F.lit(False)
    for c in statuses:
        status_bad = status_bad | F.col(c).isNull() | (F.col(c) < -2) | (F.col(c) > 9)
    bill_bad = F.lit(False)
    for c in bills:
        bill_bad = bill_bad | F.col(c).isNull() | F.isnan(F.col(c))
    rules = {
        "limit_not_positive": F.col("limit_bal").isNull() | F.isnan("limit_bal") | (F.col("limit_bal") <= 0),
        "sex_unknown": F.col("sex").isNull() | ~F.col("sex").isin(1, 2),
        "education_undocumented": F.col("education").isNull() | ~F.col("education").isin(1, 2, 3, 4),
        "marriage_undocumented": F.col("marriage").isNull() | ~F.col("marriage").isin(1, 2, 3),
        "age_missing": F.col("age").isNull(),
        "status_missing_or_out_of_range": status_bad,
        "bill_not_a_number": bill_bad,
    }
    counters = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long").alias(name) for name, cond in rules.items()],
    ).fillna(0)
    pairs = ", ".join(f"'{n}', `{n}`" for n in rules)
    return counters.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, violations)", "_rows AS rows_checked").select(
        "rule", F.col("violations").cast("long"), F.col("rows_checked").cast("long")
    )


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids that occur in two or more raw rows, their copies and distinct versions.

    Two aggregations: first by the full row (NULL equals NULL and NaN equals NaN
    in Spark's grouping), then by id. Both combine map-side, so a hot id is
    reduced before it is shuffled.
    """
    per_version = raw.groupBy(*RAW_ACCOUNT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_version.groupBy(F.col("id").cast("long").alias("id"))
        .agg(F.sum("_copies").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("distinct_versions"))
        .where(F.col("copies") > 1)
        .withColumn("conflicting", F.col("distinct_versions") > 1)
    )


# --- reference SQL (DuckDB) ---------------------------------------------------------------

def _null_profile_sql() -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS missing FROM clean" for c in CLEAN_COLUMNS]
    total = " + ".join(f"(COUNT(*) - COUNT({c}))" for c in CLEAN_COLUMNS)
    parts.append(f"SELECT 'TOTAL', CAST({total} AS BIGINT) FROM clean")
    return f"{_CLEAN}\n" + "\nUNION ALL ".join(parts)


# Missing cells per clean column and in total.
ACCOUNT_NULL_PROFILE_SQL = _null_profile_sql()


def _nan_or_null(c: str) -> str:
    return f"({c} IS NULL OR (NOT isfinite({c}) AND NOT isinf({c})))"


def _domain_check_sql() -> str:
    status = " OR ".join(f"{c} IS NULL OR {c} < -2 OR {c} > 9" for c in ["pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6"])
    bills = " OR ".join(_nan_or_null(f"bill_amt{i}") for i in range(1, 7))
    rules = [
        ("limit_not_positive", f"{_nan_or_null('limit_bal')} OR limit_bal <= 0"),
        ("sex_unknown", "sex IS NULL OR sex NOT IN (1, 2)"),
        ("education_undocumented", "education IS NULL OR education NOT IN (1, 2, 3, 4)"),
        ("marriage_undocumented", "marriage IS NULL OR marriage NOT IN (1, 2, 3)"),
        ("age_missing", "age IS NULL"),
        ("status_missing_or_out_of_range", status),
        ("bill_not_a_number", bills),
    ]
    parts = [
        f"SELECT '{name}' AS rule, CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS violations, "
        f"CAST(COUNT(*) AS BIGINT) AS rows_checked FROM card_accounts"
        for name, cond in rules
    ]
    return "\nUNION ALL ".join(parts)


# Violations of each documented domain rule over the raw snapshot.
ACCOUNT_DOMAIN_CHECK_SQL = _domain_check_sql()

# Ids present more than once, with the number of distinct full rows.
DUPLICATE_ACCOUNT_IDS_SQL = f"""
WITH v AS (SELECT {", ".join(RAW_ACCOUNT_COLUMNS)}, COUNT(*) AS c FROM card_accounts GROUP BY ALL)
SELECT id, CAST(SUM(c) AS BIGINT) AS copies, COUNT(*) AS distinct_versions, COUNT(*) > 1 AS conflicting
FROM v GROUP BY id HAVING SUM(c) > 1
"""

# Rows and columns of the raw snapshot (no row expectation).
VALIDATE_ACCOUNT_SHAPE_SQL = "SELECT COUNT(*) AS rows, 25 AS columns, TRUE AS passed FROM card_accounts"
