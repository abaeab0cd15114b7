"""Cohort reports over the clean account table.

Every report here is a map-side projection followed by one small aggregation:
Spark computes partial aggregates in each task and shuffles only one row per
group per task, so a hot cohort does not skew the job. Shares of the total are
windows over the handful of aggregated rows, never over accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.numeric import percent, round_half_away
from cardrisk.operators.prepare import CLEAN_ACCOUNTS_SQL

TARGET = "default_next_month"

# Age brackets of the demographic report: upper bounds and labels (the last is open-ended).
AGE_BRACKETS = [(25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54")]
AGE_BRACKET_TOP = "55+"

# Payment segments by worst delay.
SEGMENT_ON_TIME = "1. On-time / revolving"
SEGMENT_SHORT = "2. Short delays (1-2 months)"
SEGMENT_SERIOUS = "3. Serious delinquency (3+ months)"

# Risk tiers by rule score.
TIER_HIGH = "1. High"
TIER_MEDIUM = "2. Medium"
TIER_LOW = "3. Low"


# --- row-level labels -----------------------------------------------------------------

def age_bracket(age: Column | str = "age") -> Column:
    """Open-ended brackets: NULL age falls in the last bracket, as SQL ``ELSE`` does."""
    age = F.col(age) if isinstance(age, str) else age
    out = None
    for upper, label in AGE_BRACKETS:
        out = F.when(age < upper, F.lit(label)) if out is None else out.when(age < upper, F.lit(label))
    return out.otherwise(F.lit(AGE_BRACKET_TOP))


def chart_age_bracket(age: Column | str = "age", low: int = 0, high: int = 200) -> Column:
    """Closed brackets on [low, high): NULL or out-of-range ages get NULL."""
    age = F.col(age) if isinstance(age, str) else age
    inside = age.isNotNull() & (age >= low) & (age < high)
    return F.when(inside, age_bracket(age))


def payment_segment(max_delay: Column | str = "max_delay") -> Column:
    d = F.col(max_delay) if isinstance(max_delay, str) else max_delay
    return F.when(d <= 0, F.lit(SEGMENT_ON_TIME)).when(d <= 2, F.lit(SEGMENT_SHORT)).otherwise(F.lit(SEGMENT_SERIOUS))


def risk_score(
    max_delay: Column | str = "max_delay",
    utilization: Column | str = "utilization",
    delay_trend: Column | str = "delay_trend",
) -> Column:
    """Additive rule score 0..6; a NULL signal adds 0."""
    d = F.col(max_delay) if isinstance(max_delay, str) else max_delay
    u = F.col(utilization) if isinstance(utilization, str) else utilization
    t = F.col(delay_trend) if isinstance(delay_trend, str) else delay_trend
    delay_points = F.when(d >= 3, F.lit(3)).when(d >= 1, F.lit(2)).otherwise(F.lit(0))
    util_points = F.when(u >= 0.8, F.lit(2)).when(u >= 0.5, F.lit(1)).otherwise(F.lit(0))
    trend_points = F.when(t > 0, F.lit(1)).otherwise(F.lit(0))
    return (delay_points + util_points + trend_points).cast("int")


def risk_tier(score: Column | str = "risk_score") -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s >= 4, F.lit(TIER_HIGH)).when(s >= 2, F.lit(TIER_MEDIUM)).otherwise(F.lit(TIER_LOW))


def with_risk(clean: DataFrame) -> DataFrame:
    return clean.withColumn("risk_score", risk_score()).withColumn("risk_tier", risk_tier())


def customer_risk_tiers(clean: DataFrame) -> DataFrame:
    """Per-row rule score and tier, for outreach lists."""
    return with_risk(clean).select(
        F.col("id").cast("long"), F.col(TARGET).cast("int"), "risk_score", "risk_tier"
    )


# --- shared aggregation pieces ----------------------------------------------------------

def _rate(target: str = TARGET) -> Column:
    return F.lit(100.0) * F.avg(F.col(target))


def _whole() -> Window:
    return Window.partitionBy()


def _share(col: str) -> Column:
    """A group's percentage of the column total over all (few) aggregated rows."""
    return percent(F.col(col), F.sum(F.col(col)).over(_whole()))


# --- reports ------------------------------------------------------------------------------

def default_by_demographics(clean: DataFrame, min_count: int = 100) -> DataFrame:
    """Default rate, count and mean limit by age bracket x education; small cells dropped."""
    grouped = (
        clean.groupBy(age_bracket().alias("age_bracket"), F.col("education_label"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("limit_bal").alias("_avg_limit"),
            _rate().alias("_rate"),
        )
        .where(F.col("customers") >= min_count)
    )
    return grouped.select(
        "age_bracket",
        "education_label",
        "customers",
        round_half_away("_avg_limit", 0).alias("avg_credit_limit"),
        round_half_away("_rate", 2).alias("default_rate_pct"),
    ).orderBy(
        F.col("default_rate_pct").desc_nulls_last(),
        F.col("age_bracket").asc_nulls_last(),
        F.col("education_label").asc_nulls_last(),
    )


def behavior_segments(clean: DataFrame) -> DataFrame:
    """Book share, default rate, default share, mean limit and mean utilization by payment segment."""
    grouped = clean.groupBy(payment_segment().alias("payment_segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col(TARGET)).cast("long").alias("_defaults"),
        _rate().alias("_rate"),
        F.avg("limit_bal").alias("_avg_limit"),
        # Utilization has 4 decimals: summing it as integer ten-thousandths makes the mean exact
        # and independent of how rows fall into partitions.
        F.sum(F.rint(F.col("utilization") * 10000.0).cast("long")).alias("_util_e4"),
        F.count("utilization").alias("_util_n"),
    )
    return grouped.select(
        "payment_segment",
        "customers",
        round_half_away(_share("customers"), 1).alias("pct_of_book"),
        round_half_away("_rate", 2).alias("default_rate_pct"),
        round_half_away(_share("_defaults"), 1).alias("pct_of_all_defaults"),
        round_half_away("_avg_limit", 0).alias("avg_credit_limit"),
        round_half_away(F.try_divide(F.col("_util_e4").cast("double"), F.col("_util_n").cast("double")) / 10000.0, 3).alias(
            "avg_utilization"
        ),
    ).orderBy(F.col("payment_segment").asc_nulls_last())


def risk_tier_report(clean: DataFrame) -> DataFrame:
    """Book share, default rate and default share by rule-based risk tier."""
    grouped = with_risk(clean).groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col(TARGET)).cast("long").alias("_defaults"),
        _rate().alias("_rate"),
    )
    return grouped.select(
        "risk_tier",
        "customers",
        round_half_away(_share("customers"), 1).alias("pct_of_book"),
        round_half_away("_rate", 2).alias("default_rate_pct"),
        round_half_away(_share("_defaults"), 1).alias("pct_of_all_defaults"),
    ).orderBy(F.col("risk_tier").asc_nulls_last())


def default_by_age(clean: DataFrame) -> DataFrame:
    """Rate per observed age bracket beside the portfolio rate (one pass over the accounts)."""
    grouped = clean.groupBy(chart_age_bracket().alias("age_bracket")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col(TARGET)).cast("long").alias("_defaults")
    )
    portfolio = percent(F.sum("_defaults").over(_whole()), F.sum("_rows").over(_whole()))
    return (
        grouped.select(
            "age_bracket",
            percent("_defaults", "_rows").alias("default_rate_pct"),
            portfolio.alias("portfolio_rate_pct"),
        )
        .where(F.col("age_bracket").isNotNull())
        .orderBy("age_bracket")
    )


def default_by_education(clean: DataFrame) -> DataFrame:
    """Rate per education label, lowest first; NULL labels dropped."""
    return (
        clean.where(F.col("education_label").isNotNull())
        .groupBy("education_label")
        .agg(_rate().alias("default_rate_pct"))
        .orderBy(F.col("default_rate_pct").asc(), F.col("education_label").asc())
    )


def portfolio_summary(clean: DataFrame) -> DataFrame:
    """Accounts, clean column count and overall default rate, in one aggregate."""
    return clean.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.lit(len(clean.columns)).cast("int").alias("columns"),
        F.coalesce(F.sum(F.when(F.col(TARGET) == 1, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long").alias("defaults"),
    ).withColumn("default_rate_pct", percent("defaults", "accounts"))


def score_distribution(scored: DataFrame, score: str = "risk_score", values: range = range(0, 7)) -> DataFrame:
    """Accounts and defaults per score value; every value of the domain appears, empty ones with 0."""
    spark = scored.sparkSession
    counts = scored.groupBy(F.col(score).alias("risk_score")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.when(F.col(TARGET) == 1, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("defaults"),
    )
    domain = spark.range(values.start, values.stop).select(F.col("id").cast("int").alias("risk_score"))
    # The domain has len(values) rows by construction, so broadcasting it is bounded.
    return (
        F.broadcast(domain)
        .join(counts, "risk_score", "left")
        .select(
            "risk_score",
            F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
            F.coalesce("defaults", F.lit(0)).cast("long").alias("defaults"),
        )
        .withColumn("default_rate_pct", percent("defaults", "customers"))
        .orderBy("risk_score")
    )


def score_distribution_by_outcome(clean: DataFrame) -> DataFrame:
    return score_distribution(with_risk(clean))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_CLEAN = f"WITH clean AS ({CLEAN_ACCOUNTS_SQL})"

# Portfolio rate beside each observed age bracket.
DEFAULT_BY_AGE_SQL = f"""{_CLEAN},
b AS (SELECT default_next_month,
             CASE WHEN age IS NULL OR age < 0 OR age >= 200 THEN NULL
                  WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
                  WHEN age < 55 THEN '45-54' ELSE '55+' END AS age_bracket FROM clean)
SELECT age_bracket, 100.0 * AVG(default_next_month) AS default_rate_pct,
       (SELECT 100.0 * AVG(default_next_month) FROM clean) AS portfolio_rate_pct
FROM b WHERE age_bracket IS NOT NULL GROUP BY age_bracket ORDER BY age_bracket
"""

# Rate per education label.
DEFAULT_BY_EDUCATION_SQL = f"""{_CLEAN}
SELECT education_label, 100.0 * AVG(default_next_month) AS default_rate_pct
FROM clean WHERE education_label IS NOT NULL GROUP BY education_label ORDER BY default_rate_pct
"""

# One-line summary of the clean table.
PORTFOLIO_SUMMARY_SQL = f"""{_CLEAN}
SELECT COUNT(*) AS accounts, 33 AS columns,
       CAST(COALESCE(SUM(CASE WHEN default_next_month = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS defaults,
       100.0 * SUM(CASE WHEN default_next_month = 1 THEN 1 ELSE 0 END) / NULLIF(COUNT(*), 0) AS default_rate_pct
FROM clean
"""

# Accounts and defaults per score value 0..6, over a table `scored` of accounts with their score.
SCORE_DISTRIBUTION_SQL = """WITH dom AS (SELECT CAST(range AS INTEGER) AS risk_score FROM range(0, 7))
SELECT dom.risk_score,
       COUNT(scored.risk_score) AS customers,
       CAST(COALESCE(SUM(CASE WHEN scored.default_next_month = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS defaults,
       100.0 * SUM(CASE WHEN scored.default_next_month = 1 THEN 1 ELSE 0 END) / NULLIF(COUNT(scored.risk_score), 0)
           AS default_rate_pct
FROM dom LEFT JOIN scored ON dom.risk_score = scored.risk_score
GROUP BY dom.risk_score ORDER BY dom.risk_score
"""
