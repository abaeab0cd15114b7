"""Model invariants: exact split quotas, scaling, logistic optimum, boosted scores and additive attributions."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.operators import boosting, evaluation, explain, models
from cardrisk.plans import modelling
from cardrisk.plans.accounts import load_clean
from cardrisk.session import work_path
from oracle import assert_same_rows, duckdb_result


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return load_clean(spark, sf001)


@pytest.fixture(scope="module")
def run(spark, sf001):
    # A short ensemble keeps the test fast; the laws checked do not depend on the tree count.
    return modelling.account_run(spark, sf001, trees=15)


def test_design_matrix_layout(clean):
    design = models.design_matrix(clean)
    assert design.columns == ["id", "default_next_month", "features"]
    row = design.join(clean.select("id", "sex_label", "education_label", "avg_pay_ratio"), "id").first()
    feats = row["features"]
    assert len(feats) == 22 == len(models.FEATURE_NAMES)
    assert feats[16] == (1.0 if row["sex_label"] == "Male" else 0.0)
    assert feats[6] == (row["avg_pay_ratio"] if row["avg_pay_ratio"] is not None else 0.0)


def test_class_weights_match_sql(spark, sf001):
    from cardrisk.operators.prepare import CLEAN_ACCOUNTS_SQL

    sql = f"""WITH clean AS ({CLEAN_ACCOUNTS_SQL}), c AS (SELECT default_next_month, COUNT(*) AS rows FROM clean GROUP BY 1)
    SELECT default_next_month, rows, (SELECT COUNT(*) FROM clean) / (2.0 * rows) AS balanced_weight,
           CASE WHEN default_next_month = 0 THEN 1.0 ELSE
             (SELECT COUNT(*) FROM clean WHERE default_next_month = 0) / (SELECT COUNT(*) FROM clean WHERE default_next_month = 1)
           END AS scaled_weight FROM c"""
    actual = modelling.class_weights(spark, sf001).toPandas()
    assert_same_rows(actual, duckdb_result(sql, sf001))


def test_standardize_uses_training_statistics(run):
    means, devs = run.scaling
    scaled = models.standardize(run.train, means, devs)
    stats = models.feature_stats(scaled)
    assert all(abs(m) < 1e-9 for m in stats[0])
    assert all(abs(s - 1.0) < 1e-9 or s == 1.0 for s in stats[1])


def test_logistic_matches_newton_solution(spark, sf001):
    scaled = modelling.standardize_features(spark, sf001)
    pdf = models.complete_rows(scaled).toPandas()
    x = np.array(list(pdf["features"]), dtype=float)
    y = pdf["default_next_month"].to_numpy(dtype=float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    xb = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(xb.shape[1])
    penalty = np.eye(xb.shape[1])
    penalty[0, 0] = 0.0  # the intercept is not penalised
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) + penalty @ beta
        hess = xb.T @ (xb * (w * p * (1 - p))[:, None]) + penalty
        beta -= np.linalg.solve(hess, grad)
    expected = dict(zip(models.FEATURE_NAMES, np.round(beta[1:], 4)))
    got = {r["feature"]: r["coefficient"] for r in modelling.logistic_coefficients(spark, sf001).collect()}
    for name in models.FEATURE_NAMES:
        assert abs(got[name] - expected[name]) <= 2e-4, name
    magnitudes = [abs(r["coefficient"]) for r in modelling.logistic_coefficients(spark, sf001).collect()]
    assert magnitudes == sorted(magnitudes, reverse=True)


def test_boosted_scores_are_probabilities_and_reproducible(run, spark, sf001):
    scores = run.boosted_scores()
    assert scores.where((F.col("p") < 0) | (F.col("p") > 1) | F.col("p").isNull()).count() == 0
    assert scores.count() == run.test.count()
    auc = evaluation.roc_auc(scores, "p").first()["auc"]
    assert auc > 0.55
    again = modelling.account_run(spark, sf001, trees=15).boosted_scores()
    assert scores.exceptAll(again).count() == 0


def test_attributions_add_up_to_log_odds(run):
    rows = run.test.dropDuplicates(["id"]).limit(200)  # one row per id, so sums by id are per row
    attr = run.attributions(rows)
    sums = attr.groupBy("id").agg(F.sum("attribution").alias("s"), F.first("base_value").alias("b"))
    margins = models.margin_column(run.boosted, rows).select("id", "_margin").dropDuplicates(["id"])
    joined = sums.join(margins, "id").toPandas()
    assert len(joined) > 0
    assert np.allclose(joined["s"] + joined["b"], 2 * joined["_margin"], atol=1e-6)
    used = {leaf_feature for leaf in run.tree_tables.leaves for leaf_feature in leaf.features.tolist()}
    unused = [n for i, n in enumerate(models.FEATURE_NAMES) if i not in used]
    if unused:
        assert attr.where(F.col("feature").isin(unused) & (F.col("attribution") != 0)).count() == 0


def _brute_force_shapley(nodes, x, m):
    """Exact Shapley values of one tree by enumerating all coalitions of m features."""
    by_id = {int(r.id): r for r in nodes.itertuples(index=False)}

    def value(node_id, coalition):
        node = by_id[node_id]
        if node.left < 0:
            return node.prediction
        left, right = by_id[int(node.left)], by_id[int(node.right)]
        if int(node.feature) in coalition:
            goes_left = x[int(node.feature)] <= node.threshold[0]
            return value(int(node.left) if goes_left else int(node.right), coalition)
        total = left.cover + right.cover
        return (left.cover * value(int(node.left), coalition) + right.cover * value(int(node.right), coalition)) / total

    import itertools

    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            weight = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
            for subset in itertools.combinations(others, size):
                s = set(subset)
                phi[i] += weight * (value(0, s | {i}) - value(0, s))
    return phi, value(0, set())


def test_tree_shapley_matches_brute_force():
    import pandas as pd

    # A hand-made depth-3 tree over four features; feature 0 is used twice on one path.
    nodes = pd.DataFrame(
        [
            (0, 0, 0.0, 100.0, 1, 2, 0, [0.5]),
            (0, 1, 0.0, 60.0, 3, 4, 1, [1.0]),
            (0, 2, 0.0, 40.0, 5, 6, 0, [2.0]),
            (0, 3, 0.0, 20.0, 7, 8, 2, [0.0]),
            (0, 4, 1.5, 40.0, -1, -1, -1, [0.0]),
            (0, 5, -0.7, 10.0, -1, -1, -1, [0.0]),
            (0, 6, 2.0, 30.0, -1, -1, -1, [0.0]),
            (0, 7, -1.0, 5.0, -1, -1, -1, [0.0]),
            (0, 8, 0.3, 15.0, -1, -1, -1, [0.0]),
        ],
        columns=["treeID", "id", "prediction", "cover", "left", "right", "feature", "threshold"],
    )
    tables = explain.build_tables(nodes, [0.5])
    rng = np.random.default_rng(3)
    x = rng.normal(scale=2.0, size=(25, 4))
    phi = explain.attributions_of(x, tables)
    for row, got in zip(x, phi):
        expected, base = _brute_force_shapley(nodes, row, 4)
        assert np.allclose(got, 2 * 0.5 * expected, atol=1e-12)
        assert abs(tables.base_value - 2 * 0.5 * base) < 1e-12


def test_attribution_summary_on_fixed_attributions(spark):
    rows = [(i, f, v) for i in range(4) for f, v in (("a", i * 1.0), ("b", -2.0), ("c", 0.5 if i % 2 else -0.5))]
    attr = spark.createDataFrame(rows, "id long, feature string, attribution double")
    out = [(r["feature"], r["rank"]) for r in explain.attribution_summary(attr, top=2).collect()]
    assert out == [("b", 1), ("a", 2)]


def test_trees_learn_from_rows_with_missing_features(spark):
    """Only rows that lack the first feature default here, so a model without them could not tell."""
    width = len(models.FEATURE_NAMES)
    rows = [(k, int(k % 3 == 0), [None if k % 3 == 0 else float(k % 7)] + [1.0] * (width - 1)) for k in range(120)]
    table = spark.createDataFrame(rows, f"id long, {models.TARGET} int, features array<double>")
    model = models.fit_boosted(table, trees=3, depth=2, feature_sample=1.0)
    assert models.score(model, table).where(f"(p > 0.5) != ({models.TARGET} = 1)").isEmpty()


def test_small_test_set_with_repeated_ids_still_has_its_metrics(run, spark):
    rows = run.test.orderBy("id").limit(3)
    small = modelling.ModelRun(spark, run.design, run.feature_names)
    small.__dict__.update(scaling=run.scaling, logistic=run.logistic, boosted=run.boosted, tree_tables=run.tree_tables)
    small.__dict__["split"] = rows.union(rows).withColumn("in_test", F.lit(True))
    record = modelling.metrics_record(small).collect()
    assert len(record) == 1 and record[0].test_customers == 6
    found = small.attributions()
    assert found.count() == found.select("id", "feature").distinct().count() == rows.select("id").distinct().count() * len(run.feature_names)


def test_every_account_month_has_its_default_label(spark):
    months = [dt.date(2025, m, 1) for m in (1, 2, 3)]
    ledger = [(a, m, None if m.month == 2 else 1, 10.0, 5.0) for a in (1, 2, 3) for m in months]
    resolved = spark.createDataFrame(ledger, "account_id long, cycle_month date, status int, bill_amt double, pay_amt double")
    accounts = spark.createDataFrame([(1, 1), (2, 0), (2, 0)], "id long, default_payment_next_month int")
    found = modelling.monthly_design(accounts, resolved).collect()
    assert sorted((r.id, r.as_of, r[models.TARGET]) for r in found) == [(a, m, int(a == 1)) for a in (1, 2) for m in months]
    assert all(x is not None for r in found for x in r.features)


def test_roc_points_are_written_by_partition(run, spark, sf001, monkeypatch):
    points = modelling.roc_curves(run).repartition(3).checkpoint()
    monkeypatch.setattr(modelling, "account_run", lambda *_: run)
    monkeypatch.setattr(modelling, "roc_curves", lambda _: points)
    modelling.train_and_evaluate_models(spark, sf001, sample_size=20)
    stored = spark.read.csv(f"{work_path(spark, 'model_reports')}/roc_points", header=True)
    assert len(stored.inputFiles()) == 3 and stored.count() == points.count()


def test_account_months_look_back_over_gaps_and_new_years(spark):
    months = [dt.date(2024, 9, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 6, 1)]
    ledger = [(1, m, k, 10.0 * k, None) for k, m in enumerate(months)]
    resolved = spark.createDataFrame(ledger, "account_id long, cycle_month date, status int, bill_amt double, pay_amt double")
    accounts = spark.createDataFrame([(1, 1)], "id long, default_payment_next_month int")
    design = modelling.monthly_design(accounts, resolved)
    found = {r.as_of: dict(zip(modelling.LEDGER_FEATURES, r.features)) for r in design.collect()}
    assert [[found[m][f"pay_{i}"] for i in range(1, 7)] for m in months] == [
        [0, 0, 0, 0, 0, 0], [1, 0, 0, 0, 0, 0], [2, 1, 0, 0, 0, 0], [3, 0, 0, 0, 0, 2]
    ]
    assert [found[m]["bill_amt2"] for m in months] == [0, 0, 10, 0]
    assert [found[m]["months_present"] for m in months] == [1, 2, 3, 2]
    # No statement is multiplied before it is shuffled.
    assert "Generate" not in design._jdf.queryExecution().executedPlan().toString()


def test_trees_do_not_depend_on_how_rows_are_partitioned(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 3))
    risky = (x[:, 0] > 0.4) & (x[:, 1] < 0.9) | (rng.random(3000) < 0.1)
    rows = [(k, int(risky[k]), x[k].tolist()) for k in range(3000)]
    table = spark.createDataFrame(rows, f"id long, {models.TARGET} int, features array<double>")
    found = [models.fit_boosted(t, trees=6, depth=3).nodes for t in (table.coalesce(1), table.orderBy(F.desc("id")).repartition(7))]
    assert found[0].equals(found[1])


def test_first_split_is_the_best_of_all_candidates(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(0, 20, size=(600, 4)).astype(float)
    y = (x[:, 2] + rng.normal(size=600) * 4 > 13).astype(int)
    weight = np.where(y == 1, (y == 0).sum() / (y == 1).sum(), 1.0)
    table = spark.createDataFrame([(k, int(y[k]), x[k].tolist()) for k in range(600)], f"id long, {models.TARGET} int, features array<double>")
    model = models.fit_boosted(table, trees=1, depth=1, row_sample=1.0, feature_sample=1.0)

    def spread(feature, threshold):
        sides = [x[:, feature] <= threshold, x[:, feature] > threshold]
        means = [np.average(2 * y[s] - 1, weights=weight[s]) for s in sides]
        return sum((weight[s] * (2 * y[s] - 1 - m) ** 2).sum() for s, m in zip(sides, means)), means

    best = min((spread(f, t + 0.5)[0], f, t + 0.5) for f in range(4) for t in range(19))
    root, *leaves = model.nodes.sort_values("id").itertuples()
    assert (root.feature, root.threshold) == (best[1], [best[2]])
    assert np.allclose([leaf.prediction for leaf in leaves], spread(*best[1:])[1])
    margins = models.margin_column(model, table).orderBy("id").toPandas()["_margin"]
    assert np.allclose(margins, np.where(x[:, best[1]] <= best[2], leaves[0].prediction, leaves[1].prediction))


def test_score_tiers_match_rule_tiers_in_size_and_read_accounts_once(run, spark, sf001, monkeypatch):
    monkeypatch.setattr(modelling, "account_run", lambda *_: run)
    tiers = modelling.score_based_tiers(spark, sf001)
    assert "parquet" not in tiers._jdf.queryExecution().executedPlan().toString().lower()
    found = {(r.tier_source, r.risk_tier): r for r in tiers.collect()}
    sizes = {source: [r.customers for (s, _), r in sorted(found.items()) if s == source] for source in ("rule", "model_score")}
    assert len(sizes["rule"]) == 3 and sizes["model_score"][:2] == sizes["rule"][:2]
    rates = [found["model_score", tier].default_rate_pct for tier in sorted({t for _, t in found})]
    assert rates == sorted(rates, reverse=True)


def test_rows_that_a_tree_cannot_tell_apart_are_matched_once(run, monkeypatch):
    matched = []
    plain = explain._tree_attributions
    monkeypatch.setattr(explain, "_tree_attributions", lambda x, leaves: matched.append(len(x)) or plain(x, leaves))
    x = np.repeat(np.random.default_rng(2).normal(size=(3, len(run.feature_names))), 50, axis=0)
    found = explain.attributions_of(x, run.tree_tables)
    assert max(matched) <= 3
    assert np.allclose(found, sum(plain(x, leaves) for leaves in run.tree_tables.trees))


def test_a_small_table_grows_the_same_trees_in_one_job(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(2000, 3))
    rows = [(k, int(x[k, 0] + x[k, 1] > 0.3), x[k].tolist()) for k in range(2000)]
    table = spark.createDataFrame(rows, f"id long, {models.TARGET} int, features array<double>").repartition(4)

    def fit(group):
        spark.sparkContext.setJobGroup(group, group)
        model = models.fit_boosted(table, trees=9, depth=3)
        return model.nodes, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    small, few = fit("one task")
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 500)
    spread, many = fit("a job for each level")
    assert small.equals(spread)
    assert many - few >= 9 * 3 - 1


def test_trees_asked_together_give_the_sum_of_single_ones():
    rng = np.random.default_rng(9)
    packing = boosting.Packing.of([np.arange(20.0), np.arange(9.0), np.arange(1.0)])
    codes = packing.codes(rng.integers(-1, 20, size=(300, 3)).astype(float))
    trees = []
    for depth in (4, 2, 4, 6, 1, 4, 4, 4, 4):
        splits = {node: (int(f := rng.integers(3)), int(rng.integers(len(packing.edges[f])))) for node in range(2**depth - 1)}
        trees.append(boosting.Tree(0.5, depth, splits, dict(enumerate(rng.normal(size=2 ** (depth + 1) - 1))), {}))
    trees.append(boosting.Tree(0.5, 6, {0: (1, 3)}, {0: 0.0, 1: 1.5, 2: -2.5}, {}))
    together = boosting.steps(trees, packing)
    assert len(together) < len(trees)
    single = sum(boosting.add_trees(np.zeros(300), codes, boosting.steps([tree], packing)) for tree in trees)
    assert np.allclose(boosting.add_trees(np.zeros(300), codes, together), single)


def test_attributions_leave_tasks_as_one_row_for_each_account(run):
    found = run.attributions()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Generate inline" in plan and "MapInArrow" in plan
    features = {r.id: r.features for r in run.test.groupBy("id").agg(F.min("features").alias("features")).collect()}
    for r in found.limit(500).collect():
        value = features[r.id][run.feature_names.index(r.feature)]
        assert r.feature_value == value


def test_the_split_derives_each_row_of_the_design_once(spark):
    derived = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            derived.add(batch.num_rows)
            yield batch

    design = spark.range(400).select("id", (F.col("id") % 4 == 0).cast("int").alias(models.TARGET), F.array(F.col("id").cast("double")).alias("features"))
    run = modelling.ModelRun(spark, design.mapInArrow(count, design.schema), ["x"])
    assert run.test.count() == 80 and run.train.count() == 320
    assert derived.value == 400
