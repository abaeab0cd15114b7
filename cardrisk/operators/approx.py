"""One-pass approximate statistics for books too large to rank exactly.

``percentile_approx`` keeps a Greenwald-Khanna summary per task and merges the
summaries, so quantiles cost one scan and no sort; ``approx_count_distinct``
merges HyperLogLog++ sketches the same way, so a branch holding a large share
of the rows is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.cohorts import TARGET

DECILE_PROBABILITIES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_quantiles(df: DataFrame, col: str, probabilities: list[float] = DECILE_PROBABILITIES,
                     accuracy: int = 10000) -> DataFrame:
    """One row per probability with an approximate quantile (rank error about n / accuracy)."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    summary = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("_q")
    )
    pairs = F.arrays_zip(probs.alias("probability"), F.col("_q").alias(col))
    zipped = summary.select(
        F.inline(
            F.when(F.col("_q").isNull(), F.transform(probs, lambda p: F.struct(p.alias("probability"), F.lit(None).cast("double").alias(col))))
            .otherwise(pairs)
        )
    )
    return zipped.select(F.col("probability").cast("double"), F.col(col).cast("double")).orderBy("probability")


def approx_utilization_quantiles(clean: DataFrame, probabilities: list[float] = DECILE_PROBABILITIES) -> DataFrame:
    return approx_quantiles(clean, "utilization", probabilities)


def approx_utilization_deciles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Default rate by decile with approximate cut points: decile = 1 + cut points strictly below."""
    present = clean.select("utilization", TARGET).where(F.col("utilization").isNotNull())
    probs = F.array(*[F.lit(float(p)) for p in DECILE_PROBABILITIES])
    # A one-row frame holding the nine cut points.
    cuts = present.agg(F.percentile_approx("utilization", probs, accuracy).alias("_cuts"))
    u = F.col("utilization")
    decile = (F.size(F.filter(F.col("_cuts"), lambda c: c < u)) + 1).cast("long")
    per = (
        present.crossJoin(F.broadcast(cuts))
        .withColumn("decile", decile)
        .groupBy("decile", "_cuts")
        .agg(F.count(F.lit(1)).alias("customers"), (F.lit(100.0) * F.avg(TARGET)).alias("default_rate_pct"))
    )
    n_cuts = len(DECILE_PROBABILITIES)
    return per.select(
        "decile",
        F.when(F.col("decile") > 1, F.element_at("_cuts", (F.col("decile") - 1).cast("int"))).alias("cut_low"),
        F.when(F.col("decile") <= n_cuts, F.element_at("_cuts", F.col("decile").cast("int"))).alias("cut_high"),
        "customers",
        "default_rate_pct",
    ).orderBy("decile")


def approx_distinct_accounts_by_branch(statements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts and exact statement rows per branch."""
    return statements.groupBy(F.col("branch_id").cast("long").alias("branch_id")).agg(
        F.approx_count_distinct("account_id", rsd).cast("long").alias("approx_accounts"),
        F.count(F.lit(1)).cast("long").alias("statement_rows"),
    )
