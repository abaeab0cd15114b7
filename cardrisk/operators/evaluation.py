"""Evaluating scores against outcomes: ROC points, AUC, decile lift, cut-offs and calibration.

Scores are first grouped by distinct value (a map-side combined aggregation),
so the ordered work runs on one row per distinct score. Running counts in
descending score order come from ``ranking.running_totals``; nothing is
collected and no stage holds all rows. The decile lift table needs a position
per row and uses ``ranking.global_position``.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.numeric import round_half_even
from cardrisk.operators.cohorts import TARGET, score_distribution, with_risk
from cardrisk.operators.ranking import ceil_tile, global_position, running_totals


def score_counts(scored: DataFrame, score: str, target: str = TARGET) -> DataFrame:
    """Positives and negatives per distinct score."""
    return scored.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.sum(F.when(F.col(target) == 1, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("pos"),
        F.sum(F.when(F.col(target) == 1, F.lit(0)).otherwise(F.lit(1))).cast("long").alias("neg"),
    )


def _ranked_counts(scored: DataFrame, score: str, target: str) -> DataFrame:
    counts = score_counts(scored.where(F.col(score).isNotNull()), score, target)
    return running_totals(counts, [F.col("score").desc()], ["pos", "neg"], total_col="points")


def roc_curve(scored: DataFrame, score: str, target: str = TARGET, model: str = "model", thin: bool = True) -> DataFrame:
    """ROC points from the origin: one per distinct score, fpr and tpr of ``score >= threshold``.

    With ``thin``, an interior point whose false- and true-positive counts have
    zero second difference with its neighbours is dropped (it lies on the segment
    joining them); the origin and the lowest score always stay.
    """
    ranked = _ranked_counts(scored, score, target)
    class_totals = ranked.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    # A one-row frame: the class totals.
    points = ranked.crossJoin(F.broadcast(class_totals))
    if thin:
        # Second difference of a cumulative count at point i is count(i+1) - count(i).
        nxt = ranked.select(
            (F.col("position") - 1).alias("position"), F.col("pos").alias("_next_pos"), F.col("neg").alias("_next_neg")
        )
        points = points.join(nxt, "position", "left").where(
            F.col("_next_pos").isNull() | (F.col("_next_pos") != F.col("pos")) | (F.col("_next_neg") != F.col("neg"))
        )
    curve = points.select(
        F.lit(model).alias("model"),
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("_N").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("_P").cast("double")).alias("tpr"),
        F.col("position"),
    )
    origin = class_totals.select(
        F.lit(model).alias("model"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("_N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("_P") > 0, F.lit(0.0)).alias("tpr"),
        F.lit(0).cast("long").alias("position"),
    )
    return origin.unionByName(curve).orderBy("position").drop("position")


def roc_auc(scored: DataFrame, score: str, target: str = TARGET) -> DataFrame:
    """Exact area under the ROC curve (ties count one half), with the class counts; one row."""
    ranked = _ranked_counts(scored, score, target)
    # Each negative loses to every positive scored strictly higher and ties with those scored equal.
    wins = F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") * 0.5).cast("double")
    agg = ranked.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(wins).alias("_wins"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select("positives", "negatives", F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"))


def lift_table(scored: DataFrame, score: str, target: str = TARGET, id_col: str = "id", k: int = 10) -> DataFrame:
    """Decile lift: rows by score descending (then id, then target), decile = ceil(k r / n).

    Rounding halves to even. ``cum_capture_pct`` sums the already rounded shares.
    """
    rows = scored.select(F.col(id_col), F.col(score).cast("double").alias("_s"), F.col(target).cast("int").alias("_y"))
    order = [F.col("_s").desc_nulls_last(), F.col(id_col).asc_nulls_last(), F.col("_y").asc_nulls_last()]
    ranked = global_position(rows, order, total_col="_n")
    per = (
        ranked.withColumn("decile", ceil_tile("position", "_n", k))
        .groupBy("decile")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("_y").cast("long").alias("defaults"))
    )
    # At most k rows from here on.
    whole = Window.partitionBy()
    down = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    total_defaults = F.sum("defaults").over(whole).cast("double")
    total_rows = F.sum("customers").over(whole).cast("double")
    rate = F.col("defaults").cast("double") / F.col("customers").cast("double")
    share = F.when(F.col("_D") > 0, round_half_even(F.col("defaults").cast("double") / F.col("_D") * 100.0, 1))
    out = per.withColumns({"_D": total_defaults, "_n": total_rows}).withColumn("pct_of_all_defaults", share)
    return out.select(
        F.col("decile").cast("long"),
        F.col("customers").cast("long"),
        F.col("defaults").cast("long"),
        round_half_even(rate * 100.0, 2).alias("default_rate"),
        "pct_of_all_defaults",
        round_half_even(F.sum("pct_of_all_defaults").over(down), 1).alias("cum_capture_pct"),
        F.when(F.col("_D") > 0, round_half_even(rate / (F.col("_D") / F.col("_n")), 2)).alias("lift_vs_random"),
    ).orderBy("decile")


def cost_based_threshold(scored: DataFrame, cost_fn: float = 5.0, cost_fp: float = 1.0, score: str = "risk_score",
                         thresholds: range = range(0, 8)) -> DataFrame:
    """Expected outreach cost per score cut-off; the cheapest (ties to the higher cut-off) is chosen."""
    spark = scored.sparkSession
    dist = score_distribution(scored, score)
    cuts = spark.range(thresholds.start, thresholds.stop).select(F.col("id").cast("int").alias("threshold"))
    # Both sides are bounded by the score domain (a handful of rows).
    pairs = F.broadcast(cuts).crossJoin(F.broadcast(dist))
    flagged = F.col("risk_score") >= F.col("threshold")
    per = pairs.groupBy("threshold").agg(
        F.sum(F.when(flagged, F.col("customers")).otherwise(F.lit(0))).cast("long").alias("flagged"),
        F.sum(F.when(~flagged, F.col("defaults")).otherwise(F.lit(0))).cast("long").alias("false_negatives"),
        F.sum(F.when(flagged, F.col("customers") - F.col("defaults")).otherwise(F.lit(0))).cast("long").alias("false_positives"),
    )
    per = per.withColumn(
        "expected_cost", F.lit(float(cost_fn)) * F.col("false_negatives") + F.lit(float(cost_fp)) * F.col("false_positives")
    )
    best = Window.orderBy(F.col("expected_cost").asc(), F.col("threshold").desc())
    return per.withColumn("chosen", F.row_number().over(best) == 1).orderBy("threshold")


def isotonic_calibration(scored: DataFrame, score: str = "risk_score") -> DataFrame:
    """Monotone (non-decreasing) default probability per score value, customer-weighted (PAVA)."""
    dist = score_distribution(scored, score).where(F.col("customers") > 0)
    rows = dist.select(
        "risk_score",
        "customers",
        (F.col("defaults") / F.col("customers")).alias("observed_rate"),
        F.col("risk_score").cast("double").alias("_x"),
        F.col("customers").cast("double").alias("_w"),
    )
    model = IsotonicRegression(
        featuresCol="_x", labelCol="observed_rate", weightCol="_w", predictionCol="calibrated_rate", isotonic=True
    ).fit(rows)
    return model.transform(rows).select("risk_score", "customers", "observed_rate", "calibrated_rate").orderBy("risk_score")


def platt_calibration(scored: DataFrame, score: str = "risk_score", target: str = TARGET) -> DataFrame:
    """Maximum-likelihood slope and intercept of P(y=1) = sigmoid(a x + b), and the mean log loss.

    The log likelihood only depends on counts per (x, y), so the fit runs on the
    grouped table with counts as weights. NULL parameters when x or y is constant.
    """
    spark = scored.sparkSession
    grouped = (
        scored.where(F.col(score).isNotNull() & F.col(target).isNotNull())
        .groupBy(F.col(score).cast("double").alias("x"), F.col(target).cast("double").alias("y"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    stats = grouped.agg(
        F.countDistinct("x").alias("nx"), F.countDistinct("y").alias("ny"), F.sum("w").alias("n")
    ).first()
    schema = "slope double, intercept double, mean_log_loss double"
    if stats is None or not stats["n"]:
        return spark.createDataFrame([(None, None, None)], schema)
    if stats["nx"] < 2 or stats["ny"] < 2:
        p = grouped.agg((F.sum(F.col("y") * F.col("w")) / F.sum("w")).alias("p")).first()["p"]
        if p in (0.0, 1.0):
            loss = 0.0
        else:
            import math

            loss = -(p * math.log(p) + (1 - p) * math.log(1 - p))
        return spark.createDataFrame([(None, None, float(loss))], schema)
    assembled = VectorAssembler(inputCols=["x"], outputCol="features").transform(grouped)
    model = LogisticRegression(
        featuresCol="features", labelCol="y", weightCol="w", regParam=0.0, standardization=False,
        maxIter=500, tol=1e-12,
    ).fit(assembled)
    a, b = float(model.coefficients[0]), float(model.intercept)
    z = F.lit(a) * F.col("x") + F.lit(b)
    # log sigmoid(z) = -log1p(exp(-z)); log(1 - sigmoid(z)) = -log1p(exp(z)).
    ll = F.when(F.col("y") == 1, -F.log1p(F.exp(-z))).otherwise(-F.log1p(F.exp(z)))
    loss = grouped.agg((-F.sum(ll * F.col("w")) / F.sum("w")).alias("mean_log_loss"))
    return loss.select(F.lit(a).alias("slope"), F.lit(b).alias("intercept"), "mean_log_loss")


def risk_scored(clean: DataFrame) -> DataFrame:
    return with_risk(clean).select("id", TARGET, "risk_score", "utilization")


# --- reference SQL (DuckDB) ---------------------------------------------------------------

# These read a table `scored` (id, default_next_month, risk_score).

# AUC of the rule score by pair counting over distinct score values.
RISK_SCORE_AUC_SQL = """WITH c AS (SELECT risk_score AS s, SUM(CASE WHEN default_next_month = 1 THEN 1 ELSE 0 END) AS pos,
             SUM(CASE WHEN default_next_month = 1 THEN 0 ELSE 1 END) AS neg FROM scored GROUP BY risk_score),
r AS (SELECT s, pos, neg, SUM(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos FROM c)
SELECT CAST(COALESCE(SUM(pos), 0) AS BIGINT) AS positives, CAST(COALESCE(SUM(neg), 0) AS BIGINT) AS negatives,
       CASE WHEN SUM(pos) * SUM(neg) > 0
            THEN SUM(CAST(neg AS DOUBLE) * (cum_pos - pos * 0.5)) / (CAST(SUM(pos) AS DOUBLE) * CAST(SUM(neg) AS DOUBLE))
       END AS auc
FROM r
"""

# ROC points of the rule score with collinear interior points dropped.
RISK_SCORE_ROC_CURVE_SQL = """WITH c AS (SELECT CAST(risk_score AS DOUBLE) AS s, SUM(CASE WHEN default_next_month = 1 THEN 1 ELSE 0 END) AS pos,
             SUM(CASE WHEN default_next_month = 1 THEN 0 ELSE 1 END) AS neg FROM scored GROUP BY risk_score),
r AS (SELECT *, SUM(pos) OVER w AS cum_pos, SUM(neg) OVER w AS cum_neg,
             LEAD(pos) OVER (ORDER BY s DESC) AS next_pos, LEAD(neg) OVER (ORDER BY s DESC) AS next_neg,
             SUM(pos) OVER () AS P, SUM(neg) OVER () AS N
      FROM c WINDOW w AS (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT 'risk_score' AS model, s AS threshold, cum_neg / NULLIF(N, 0) AS fpr, cum_pos / NULLIF(P, 0) AS tpr
FROM r WHERE next_pos IS NULL OR next_pos <> pos OR next_neg <> neg
UNION ALL
SELECT 'risk_score', NULL, CASE WHEN SUM(neg) > 0 THEN 0.0 END, CASE WHEN SUM(pos) > 0 THEN 0.0 END FROM c
"""

# Decile lift of the rule score (rows by score desc, id, target; ties to even).
RISK_SCORE_LIFT_TABLE_SQL = """WITH p AS (SELECT *, ROW_NUMBER() OVER (ORDER BY risk_score DESC, id ASC, default_next_month ASC) AS r, COUNT(*) OVER () AS n
      FROM scored),
d AS (SELECT CAST(ceil(r * 10.0 / n) AS BIGINT) AS decile, COUNT(*) AS customers,
             CAST(SUM(default_next_month) AS BIGINT) AS defaults FROM p GROUP BY 1),
t AS (SELECT *, SUM(defaults) OVER () AS D, SUM(customers) OVER () AS N FROM d),
s AS (SELECT *, CASE WHEN D > 0 THEN round_even(CAST(defaults AS DOUBLE) / D * 100.0 * 10.0, 0) / 10.0 END AS pct
      FROM t)
SELECT decile, customers, defaults,
       round_even(CAST(defaults AS DOUBLE) / customers * 100.0 * 100.0, 0) / 100.0 AS default_rate,
       pct AS pct_of_all_defaults,
       round_even(SUM(pct) OVER (ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 10.0, 0) / 10.0
           AS cum_capture_pct,
       CASE WHEN D > 0 THEN round_even((CAST(defaults AS DOUBLE) / customers) / (CAST(D AS DOUBLE) / N) * 100.0, 0) / 100.0
       END AS lift_vs_random
FROM s ORDER BY decile
"""

# Expected cost per score cut-off with costs 5 (missed defaulter) and 1 (needless contact).
COST_BASED_THRESHOLD_SQL = """WITH t AS (SELECT CAST(range AS INTEGER) AS threshold FROM range(0, 8)),
c AS (SELECT threshold,
             CAST(SUM(CASE WHEN risk_score >= threshold THEN 1 ELSE 0 END) AS BIGINT) AS flagged,
             CAST(SUM(CASE WHEN risk_score < threshold AND default_next_month = 1 THEN 1 ELSE 0 END) AS BIGINT) AS false_negatives,
             CAST(SUM(CASE WHEN risk_score >= threshold AND default_next_month <> 1 THEN 1 ELSE 0 END) AS BIGINT) AS false_positives
      FROM t, scored GROUP BY threshold),
e AS (SELECT *, 5.0 * false_negatives + 1.0 * false_positives AS expected_cost FROM c)
SELECT threshold, flagged, false_negatives, false_positives, CAST(expected_cost AS DOUBLE) AS expected_cost,
       ROW_NUMBER() OVER (ORDER BY expected_cost ASC, threshold DESC) = 1 AS chosen
FROM e ORDER BY threshold
"""
