"""Modelling jobs: encode, split, train, score, evaluate and explain default models.

One ``ModelRun`` holds the lazily built pieces of a run (design matrix, exact
stratified split, scaling statistics, fitted models) so that a job asking for
several outputs fits each model once. Boosted models are stored under the work
folder keyed by their parameters and a fingerprint of the training rows, so a
later job on the same rows loads instead of retraining.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardrisk.functions.numeric import round_half_even
from cardrisk.operators import evaluation, explain, models, sampling
from cardrisk.operators import statements as st
from cardrisk.operators.cohorts import TARGET, with_risk
from cardrisk.operators.ranking import global_position
from cardrisk.plans.accounts import load_clean
from cardrisk.plans.exports import exported_accounts
from cardrisk.session import work_path
from cardrisk.sources import sinks
from cardrisk.sources.tables import card_accounts, statements

SPLIT_IDENTITY = ["id", TARGET, "features"]


class ModelRun:
    """Design, split and both models of one training run over a design matrix."""

    def __init__(self, spark: SparkSession, design: DataFrame, feature_names: list[str], boosted_params: dict | None = None):
        self.spark = spark
        self.design = design
        self.feature_names = feature_names
        self.boosted_params = boosted_params or {}

    @cached_property
    def split(self) -> DataFrame:
        # The split reads its rows several times, and a design can be costly to derive.
        design = self.design.checkpoint(eager=True)
        return sampling.stratified_split(design, identity=SPLIT_IDENTITY).checkpoint(eager=True)

    @property
    def train(self) -> DataFrame:
        return self.split.where(~F.col("in_test")).drop("in_test")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("in_test")).drop("in_test")

    @cached_property
    def scaling(self) -> tuple[list[float], list[float]]:
        return models.feature_stats(self.train, len(self.feature_names))

    @cached_property
    def logistic(self):
        means, devs = self.scaling
        return models.fit_logistic(models.standardize(self.train, means, devs))

    @cached_property
    def boosted(self):
        return models.fit_boosted(self.train, model_dir=work_path(self.spark, "models"), **self.boosted_params)

    def logistic_scores(self, rows: DataFrame | None = None) -> DataFrame:
        rows = self.test if rows is None else rows
        means, devs = self.scaling
        model = self.logistic
        scaled = models.standardize(rows, means, devs)
        p = models.logistic_column(list(model.coefficients), float(model.intercept))
        return scaled.select("id", TARGET, p.alias("p"))

    def boosted_scores(self, rows: DataFrame | None = None) -> DataFrame:
        return models.score(self.boosted, self.test if rows is None else rows)

    def both_scores(self, rows: DataFrame | None = None) -> DataFrame:
        """Logistic and boosted probabilities side by side, in one pass over the rows."""
        rows = self.test if rows is None else rows
        means, devs = self.scaling
        model = self.logistic
        p = models.logistic_column(list(model.coefficients), float(model.intercept))
        with_logistic = models.standardize(rows.withColumn("_raw", F.col("features")), means, devs).select(
            "id", TARGET, p.alias("p_logistic"), F.col("_raw").alias("features")
        )
        scored = models.score(self.boosted, with_logistic, keep=("id", TARGET, "p_logistic"))
        return scored.select("id", TARGET, "p_logistic", F.col("p").alias("p_boosted"))

    @cached_property
    def tree_tables(self) -> explain.TreeTables:
        return explain.build_tables(self.boosted.nodes, self.boosted.weights)

    def attributions(self, rows: DataFrame | None = None) -> DataFrame:
        """One row per account and feature; of rows that share an id, the one with the least features counts."""
        rows = (self.test if rows is None else rows).groupBy("id").agg(F.min("features").alias("features"))
        return explain.tree_attributions(rows, self.tree_tables, self.feature_names)


def account_run(spark: SparkSession, tables_dir: str, **boosted_params) -> ModelRun:
    design = models.design_matrix(load_clean(spark, tables_dir))
    return ModelRun(spark, design, models.FEATURE_NAMES, boosted_params)


# --- jobs over the clean accounts ---------------------------------------------------------

def design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.design_matrix(load_clean(spark, tables_dir))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Frozen once: the statistics pass and the scaling then read the stored
    # feature arrays instead of re-deriving every feature from the raw columns.
    design = design_matrix(spark, tables_dir).checkpoint(eager=True)
    means, devs = models.feature_stats(design)
    return models.standardize(design, means, devs)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.class_weights(load_clean(spark, tables_dir))


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the balanced logistic model fitted on all standardised rows."""
    scaled = standardize_features(spark, tables_dir)
    model = models.fit_logistic(scaled)
    return models.coefficient_table(spark, list(model.coefficients))


def account_reason_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three inputs that move each account's default score most, by the logistic model of all accounts."""
    scaled = standardize_features(spark, tables_dir)
    return models.reason_codes(scaled, list(models.fit_logistic(scaled).coefficients))


def boosted_tree_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_run(spark, tables_dir).boosted_scores()


def model_roc_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = account_run(spark, tables_dir)
    return roc_curves(run)


def roc_curves(run: ModelRun) -> DataFrame:
    logistic = evaluation.roc_curve(run.logistic_scores(), "p", model="logistic")
    boosted = evaluation.roc_curve(run.boosted_scores(), "p", model="boosted")
    return logistic.unionByName(boosted)


def model_lift_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.lift_table(account_run(spark, tables_dir).boosted_scores(), "p")


def tree_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_run(spark, tables_dir).attributions()


def attribution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explain.attribution_summary(tree_attributions(spark, tables_dir))


def metrics_record(run: ModelRun) -> DataFrame:
    """The one-row held-out evaluation record."""
    test = run.test
    base = test.agg(
        F.count(F.lit(1)).cast("long").alias("test_customers"),
        round_half_even(F.avg(TARGET) * 100.0, 2).alias("base_default_rate_pct"),
    )
    auc_l = evaluation.roc_auc(run.logistic_scores(), "p").select(round_half_even("auc", 4).alias("auc_logistic"))
    auc_b = evaluation.roc_auc(run.boosted_scores(), "p").select(round_half_even("auc", 4).alias("auc_boosted"))
    lift = evaluation.lift_table(run.boosted_scores(), "p").checkpoint(eager=True)
    top = lift.where("decile = 1").select(
        F.col("default_rate").alias("top_decile_default_rate_pct"),
        F.col("pct_of_all_defaults").alias("top_decile_capture_pct"),
        F.col("lift_vs_random").alias("top_decile_lift"),
    )
    top2 = lift.where("decile = 2").select(F.col("cum_capture_pct").alias("top2_decile_cum_capture_pct"))
    # Every part is one row at most; a small test set has no first decile and leaves its figures null.
    for part in (auc_l, auc_b, top, top2):
        base = base.join(part, F.lit(True), "left")
    return base


def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    record = metrics_record(account_run(spark, tables_dir))
    sinks.write_json(record, work_path(spark, "model_reports", "model_metrics"))
    return record


def train_and_evaluate_models(spark: SparkSession, tables_dir: str, sample_size: int = 2000) -> DataFrame:
    """The whole modelling job; every output is stored under the work folder's ``model_reports``."""
    run = account_run(spark, tables_dir)
    out = work_path(spark, "model_reports")
    coefficients = models.coefficient_table(spark, list(run.logistic.coefficients))
    sinks.write_csv(coefficients, f"{out}/logistic_coefficients")
    sinks.write_csv(evaluation.lift_table(run.boosted_scores(), "p"), f"{out}/lift_table")
    sinks.write_csv(roc_curves(run), f"{out}/roc_points", single_file=False)
    sample = sampling.sample_rows(run.test, sample_size, identity=SPLIT_IDENTITY)
    sinks.write_csv(explain.attribution_summary(run.attributions(sample)), f"{out}/attribution_summary")
    record = metrics_record(run)
    sinks.write_json(record, f"{out}/model_metrics")
    return spark.read.json(f"{out}/model_metrics", schema=record.schema)


def population_figures(scores: DataFrame, population: str) -> DataFrame:
    """One row for each model: accounts, default rate, AUC and top decile; null where there is no figure."""
    out = None
    for model in ("logistic", "boosted"):
        p = f"p_{model}"
        row = scores.agg(F.count(F.lit(1)).alias("accounts"), (F.avg(TARGET) * 100.0).alias("base_default_rate_pct"))
        top = evaluation.lift_table(scores, p).where("decile = 1").select(
            F.col("pct_of_all_defaults").alias("top_decile_capture_pct"), F.col("lift_vs_random").alias("top_decile_lift")
        )
        # Each part is one row at most.
        row = row.join(evaluation.roc_auc(scores, p).select("auc"), F.lit(True), "left").join(top, F.lit(True), "left")
        row = row.select(F.lit(population).alias("population"), F.lit(model).alias("model"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def revalidate_models_on_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both default models on held-out accounts and on newly exported ones that they never saw.

    Models, scaling and the values for missing inputs come from the training rows alone.
    """
    run = account_run(spark, tables_dir)
    exported = models.design_matrix(exported_accounts(spark, tables_dir).where(F.col(TARGET).isNotNull()))
    held_out = population_figures(run.both_scores().checkpoint(eager=True), "held_out")
    return held_out.unionByName(population_figures(run.both_scores(exported).checkpoint(eager=True), "exported"))


# --- models on features rebuilt from the statement ledger -------------------------------

LEDGER_FEATURES = (
    [f"pay_{i}" for i in range(1, 7)]
    + [f"bill_amt{i}" for i in range(1, 7)]
    + [f"pay_amt{i}" for i in range(1, 7)]
    + ["max_delay", "n_months_delayed", "delay_trend", "worsening_months", "months_present"]
)


def ledger_design(accounts: DataFrame, resolved: DataFrame, as_of: dt.date) -> DataFrame:
    """Snapshot ids and labels with ledger features as of ``as_of``, null where the ledger has no value."""
    wide = st.statement_history_wide(resolved, as_of)
    feats = st.ledger_account_features(wide).join(wide, "account_id")
    joined = accounts.select(F.col("id").cast("long"), F.col("default_payment_next_month").cast("int").alias(TARGET)).join(
        feats.withColumnRenamed("account_id", "id"), "id", "left"
    )
    values = [F.col(c).cast("double") for c in LEDGER_FEATURES]
    return joined.select("id", TARGET, F.array(*values).alias("features"))


def delinquency_model_from_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    design = ledger_design(card_accounts(spark, tables_dir), st.resolve_statements(statements(spark, tables_dir)),
                           st.SNAPSHOT_CYCLE)
    run = ModelRun(spark, design, LEDGER_FEATURES)
    return run.both_scores()


# --- model-score tiers and time-based validation -----------------------------------------

def score_based_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiers cut from boosted scores beside the rule tiers, on the held-out rows.

    The model tiers take the same number of accounts as the rule tiers (riskiest
    scores first), so the two reports compare concentration at equal outreach.
    """
    run = account_run(spark, tables_dir)
    clean = load_clean(spark, tables_dir)
    test_ids = run.test.select("id", TARGET)
    rule = with_risk(clean).select("id", TARGET, "risk_tier").join(test_ids.distinct(), ["id", TARGET], "left_semi")
    rule = rule.select(TARGET, "risk_tier").checkpoint(eager=True)  # read for the quotas and for the report
    scored = run.boosted_scores()
    ranked = global_position(scored, [F.col("p").desc(), F.col("id"), F.col(TARGET)])
    quotas = rule.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    # Three tiers at most: cumulative quota per tier in tier order.
    quotas = quotas.withColumn("_upto", F.sum("_n").over(Window.orderBy("risk_tier").rowsBetween(Window.unboundedPreceding, 0)))
    tiered = ranked.crossJoin(F.broadcast(quotas.select("risk_tier", "_upto", "_n"))).where(
        (F.col("position") <= F.col("_upto")) & (F.col("position") > F.col("_upto") - F.col("_n"))
    ).select("id", TARGET, "risk_tier", "p")

    def report(df: DataFrame, source: str) -> DataFrame:
        grouped = df.groupBy("risk_tier").agg(
            F.count(F.lit(1)).alias("customers"), F.sum(TARGET).cast("long").alias("_d"),
            (F.lit(100.0) * F.avg(TARGET)).alias("default_rate_pct"),
        )
        whole = Window.partitionBy()
        return grouped.select(
            F.lit(source).alias("tier_source"), "risk_tier", F.col("customers").cast("long"),
            (F.lit(100.0) * F.col("customers") / F.sum("customers").over(whole)).alias("pct_of_book"),
            "default_rate_pct",
            F.try_divide(F.lit(100.0) * F.col("_d"), F.sum("_d").over(whole).cast("double")).alias("pct_of_all_defaults"),
        )

    return report(rule, "rule").unionByName(report(tiered, "model_score")).orderBy(
        "tier_source", "risk_tier"
    )


MISSING_LEDGER_INPUT = 0.0  # what the linear model reads where an account-month has no value; `months_present` tells it apart


def monthly_design(accounts: DataFrame, resolved: DataFrame) -> DataFrame:
    """id, as_of, default label and ledger features of every account-month in the ledger of a labelled account."""
    months = 6
    # Looking back over an account's months in order moves each statement once, not once for every month that reads it.
    account = Window.partitionBy("account_id").orderBy("_month")
    values = [("pay", "status", "int"), ("bill_amt", "bill_amt", "double"), ("pay_amt", "pay_amt", "double")]
    wide = resolved.select(
        "account_id", F.col("cycle_month").alias("as_of"), (F.year("cycle_month") * 12 + F.month("cycle_month")).alias("_month"),
        *[F.col(column).cast(kind).alias(f"{name}_now") for name, column, kind in values],
    ).select(
        "account_id", "as_of",
        *[F.max(f"{name}_now").over(account.rangeBetween(-k, -k)).alias(f"{name}{'_' if name == 'pay' else ''}{k + 1}")
          for name, _, _ in values for k in range(months)],
    )
    pays = [F.col(f"pay_{i}") for i in range(1, months + 1)]
    wide = wide.withColumns(
        {
            "max_delay": F.greatest(*pays),
            "n_months_delayed": sum((F.when(p >= 1, 1).otherwise(0) for p in pays), F.lit(0)),
            "delay_trend": pays[0] - pays[-1],
            "worsening_months": sum((F.when(pays[i] > pays[i + 1], 1).otherwise(0) for i in range(months - 1)), F.lit(0)),
            "months_present": sum((F.when(p.isNotNull(), 1).otherwise(0) for p in pays), F.lit(0)),
        }
    )
    # An account listed more than once has defaulted if any of its rows says so.
    labels = accounts.groupBy(F.col("id").cast("long").alias("account_id")).agg(
        F.max(F.col("default_payment_next_month").cast("int")).alias(TARGET)
    )
    values = [F.coalesce(F.col(c).cast("double"), F.lit(MISSING_LEDGER_INPUT)) for c in LEDGER_FEATURES]
    return wide.join(labels.where(F.col(TARGET).isNotNull()), "account_id").select(
        F.col("account_id").alias("id"), "as_of", TARGET, F.array(*values).alias("features")
    )


def temporal_validation(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2025, 3, 1)) -> DataFrame:
    """Train the default model on account-months up to ``cutoff`` and test it on later ones.

    Statements after the snapshot month show the outcome already, so their months are
    scored as a group of their own, ``after_outcome``.
    """
    design = monthly_design(card_accounts(spark, tables_dir), st.resolve_statements(statements(spark, tables_dir)))
    design = design.checkpoint(eager=True)
    train = design.where(F.col("as_of") <= F.lit(cutoff))
    later = design.where(F.col("as_of") > F.lit(cutoff))
    means, devs = models.feature_stats(train, len(LEDGER_FEATURES))
    model = models.fit_logistic(models.standardize(train, means, devs))
    p = models.logistic_column(list(model.coefficients), float(model.intercept))

    def summary(rows: DataFrame, role: str) -> DataFrame:
        scored = models.standardize(rows, means, devs).select("id", "as_of", TARGET, p.alias("p"))
        stats = scored.agg(
            F.min("as_of").alias("first_month"), F.max("as_of").alias("last_month"),
            F.count(F.lit(1)).cast("long").alias("rows"),
            (F.lit(100.0) * F.avg(TARGET)).alias("default_rate_pct"),
        )
        auc = evaluation.roc_auc(scored, "p").select("auc")
        return stats.join(auc, F.lit(True), "left").select(F.lit(role).alias("role"), "*")

    known = F.col("as_of") <= F.lit(st.SNAPSHOT_CYCLE)
    return summary(train, "train").unionByName(summary(later.where(known), "test")).unionByName(
        summary(later.where(~known), "after_outcome")
    )
