"""Default models: design matrix, class weights, scaling, logistic regression and boosted trees.

Logistic regression is MLlib's, with L-BFGS (one distributed aggregation per
iteration). Gradient-boosted trees are grown by ``boosting`` (one aggregation of
histograms per level). Only sums and model parameters reach the driver. Feature
statistics for scaling are one aggregate pass over the training rows.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.functions.numeric import round_half_even
from cardrisk.operators import boosting
from cardrisk.operators.cohorts import TARGET

# The 16 numeric model inputs, in model order.
NUMERIC_FEATURES = [
    "limit_bal", "age", "utilization", "max_delay", "n_months_delayed", "delay_trend", "avg_pay_ratio",
    "pay_1", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6", "bill_amt1", "pay_amt1", "pay_amt2",
]
# One-hot indicators; the alphabetically first level of each label (Female, Graduate school, Married) has none.
INDICATORS = [
    ("sex_label", "Male"),
    ("education_label", "High school"),
    ("education_label", "Others"),
    ("education_label", "University"),
    ("marriage_label", "Others"),
    ("marriage_label", "Single"),
]
FEATURE_NAMES = NUMERIC_FEATURES + [f"{col}_{level}" for col, level in INDICATORS]

# Boosted-tree settings of the default model.
BOOSTED_DEFAULTS = dict(trees=400, depth=4, rate=0.05, row_sample=0.9, feature_sample=0.9, seed=42)


def feature_array() -> Column:
    """The 22 features of a clean account as array<double>; NULL avg_pay_ratio becomes 0."""
    values = []
    for name in NUMERIC_FEATURES:
        c = F.col(name).cast("double")
        if name == "avg_pay_ratio":
            c = F.coalesce(c, F.lit(0.0))
        values.append(c)
    for col, level in INDICATORS:
        values.append(F.when(F.col(col) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)))
    return F.array(*values)


def design_matrix(clean: DataFrame) -> DataFrame:
    """id, target and the features (see ``feature_array``)."""
    return clean.select(F.col("id").cast("long"), F.col(TARGET).cast("int"), feature_array().alias("features"))


def class_weights(rows: DataFrame, target: str = TARGET) -> DataFrame:
    """Balanced weights n / (2 n_c) and positive-class scaling n0 / n1, per class present."""
    counts = rows.groupBy(F.col(target).cast("int").alias(target)).agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy()
    n = F.sum("rows").over(whole)
    n0 = F.sum(F.when(F.col(target) == 0, F.col("rows"))).over(whole)
    n1 = F.sum(F.when(F.col(target) == 1, F.col("rows"))).over(whole)
    return counts.select(
        target,
        F.col("rows").cast("long"),
        (n / (F.lit(2.0) * F.col("rows"))).alias("balanced_weight"),
        F.when(F.col(target) == 0, F.lit(1.0)).otherwise(F.try_divide(n0.cast("double"), n1.cast("double"))).alias(
            "scaled_weight"
        ),
    ).orderBy(target)


def with_weight(rows: DataFrame, kind: str, target: str = TARGET) -> DataFrame:
    """Attach the class weight of each row (``balanced`` or ``scaled``); the weight table is one row per class."""
    weights = class_weights(rows, target).select(target, F.col(f"{kind}_weight").alias("weight"))
    return rows.join(F.broadcast(weights), target)


def feature_stats(train: DataFrame, n_features: int = len(FEATURE_NAMES)) -> tuple[list[float], list[float]]:
    """Mean and population deviation of each feature position over non-NULL training values."""
    f = F.col("features")
    aggs = []
    for i in range(n_features):
        aggs += [F.avg(f[i]).alias(f"m{i}"), F.stddev_pop(f[i]).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    means = [row[f"m{i}"] if row[f"m{i}"] is not None else 0.0 for i in range(n_features)]
    devs = [row[f"s{i}"] if row[f"s{i}"] not in (None, 0.0) else 1.0 for i in range(n_features)]
    return means, devs


def standardize(rows: DataFrame, means: list[float], devs: list[float]) -> DataFrame:
    """(x - mean) / deviation element by element; NULL stays NULL."""
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v)) for v in devs])
    scaled = F.zip_with(
        F.zip_with(F.col("features"), m, lambda x, mu: x - mu), s, lambda d, sd: d / sd
    )
    return rows.withColumn("features", scaled)


def complete_rows(rows: DataFrame) -> DataFrame:
    return rows.where(~F.exists("features", lambda x: x.isNull() | F.isnan(x)))


def _training_frame(rows: DataFrame) -> DataFrame:
    """Materialise the training rows once (iterative solvers pass over them many times).

    The checkpoint cuts the lineage, so an iteration never recomputes cleaning
    and scaling, and a lost executor re-reads the checkpoint instead.
    """
    return rows.checkpoint(eager=True)


def fit_logistic(train_std: DataFrame, max_iter: int = 2000, tol: float = 1e-10):
    """Class-balanced logistic regression, L2 with C = 1 and an unpenalised intercept.

    MLlib minimises mean weighted loss + regParam/2 ||b||^2, so regParam = 1 / sum(w)
    gives the objective 0.5 ||b||^2 + sum w_i loss_i. Returns (model, feature count).
    """
    rows = with_weight(complete_rows(train_std), "balanced")
    frame = _training_frame(
        rows.select(array_to_vector("features").alias("vec"), F.col(TARGET).cast("double").alias("label"), "weight")
    )
    total_weight = frame.agg(F.sum("weight")).first()[0] or 1.0
    lr = LogisticRegression(
        featuresCol="vec", labelCol="label", weightCol="weight", regParam=1.0 / total_weight,
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
    )
    return lr.fit(frame)


def coefficient_table(spark: SparkSession, coefficients: list[float], names: list[str] = FEATURE_NAMES) -> DataFrame:
    """Coefficients by descending magnitude, 4 dp (ties to even); no intercept."""
    df = spark.createDataFrame([(n, float(c)) for n, c in zip(names, coefficients)], "feature string, coefficient double")
    return df.select("feature", round_half_even("coefficient", 4).alias("coefficient"), F.abs("coefficient").alias("_mag")) \
        .orderBy(F.col("_mag").desc(), "feature").drop("_mag")


def fingerprint(df: DataFrame, cols: list[str]) -> str:
    """Content fingerprint of a table: row count and an order-free sum of row hashes."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(2147483647))).alias("h"),
    ).first()
    return f"{row['n']}-{row['h']}"


def fit_boosted(train: DataFrame, model_dir: str | None = None, **params) -> boosting.BoostedTrees:
    """Boosted trees on unscaled features, defaulters weighted n0 / n1; every row trains.

    With ``model_dir``, the model is stored under a key made of the parameters and
    a fingerprint of the training rows, and a later call with the same rows and
    parameters loads it instead of training again.
    """
    settings = {**BOOSTED_DEFAULTS, **params}
    spark = train.sparkSession
    path = None
    if model_dir:
        key = hashlib.sha1(f"{sorted(settings.items())}|{boosting.MISSING_INPUT}|{fingerprint(train, ['id', TARGET, 'features'])}".encode()).hexdigest()
        path = f"{model_dir.rstrip('/')}/boosted-trees-{key[:16]}"
        try:
            return boosting.BoostedTrees.load(spark, path)
        except Exception:
            pass
    rows = with_weight(train, "scaled").withColumn("label", F.col(TARGET))
    draw = F.xxhash64(F.lit(settings["seed"]), "id", TARGET, "features")
    model = boosting.fit(rows, draw, **settings)
    if path:
        model.save(spark, path)
    return model


def score(model: boosting.BoostedTrees, rows: DataFrame, keep: list[str] = ("id", TARGET)) -> DataFrame:
    """Probability of default per row; missing features are filled as in training."""
    scored = boosting.with_margin(model, rows, list(keep))
    return scored.select(*keep, (F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("_margin") * -2.0))).alias("p"))


def margin_column(model: boosting.BoostedTrees, rows: DataFrame) -> DataFrame:
    return boosting.with_margin(model, rows, rows.columns)


def logistic_column(coefficients: list[float], intercept: float) -> Column:
    """P(default) of a fitted logistic model as a column expression over standardised features."""
    z = F.lit(float(intercept))
    for i, c in enumerate(coefficients):
        z = z + F.lit(float(c)) * F.coalesce(F.col("features")[i], F.lit(0.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def reason_codes(scaled: DataFrame, coefficients: list[float], names: list[str] = FEATURE_NAMES, top: int = 3) -> DataFrame:
    """The ``top`` features that move each row's log-odds most, with their sign, as ranks from 1.

    A contribution is the coefficient times the standardised value, 0 where that is
    missing. Ties go to the feature name that sorts first. Everything is decided inside
    the row, so nothing is shuffled and repeated rows each get their own codes.
    """
    parts = []
    for i, (name, c) in enumerate(zip(names, coefficients)):
        value = F.coalesce(F.lit(float(c)) * F.nanvl(F.col("features")[i], F.lit(0.0)), F.lit(0.0))
        parts.append(F.struct((F.lit(0.0) - F.abs(value)).alias("order"), F.lit(name).alias("feature"), value.alias("contribution")))
    strongest = F.slice(F.array_sort(F.array(*parts)), 1, top)
    ranked = scaled.select(F.col("id").cast("long").alias("id"), F.posexplode(strongest).alias("pos", "code"))
    return ranked.select(
        "id", (F.col("pos") + 1).cast("int").alias("rank"), "code.feature", "code.contribution",
        (F.col("code.contribution") > 0).alias("raises_risk"),
    )
