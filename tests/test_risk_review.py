"""Weekly actions, reason codes, drift and the review of the High tier, against plain answers."""

import random

from pyspark.sql import functions as F

from cardrisk.operators import actions, drift, fairness, models
from cardrisk.plans.accounts import load_clean


def test_no_row_is_scored_by_a_model_that_saw_its_id(spark, sf001, monkeypatch):
    def fit(train, **settings):
        return {r.id for r in train.select("id").distinct().collect()}

    def score(seen, rows, keep):  # 1 for an id that the model was trained on
        known = spark.createDataFrame([(k,) for k in seen], "known long")
        return rows.join(known, F.col("id") == F.col("known"), "left").select(*keep, F.col("known").isNotNull().cast("double").alias("p"))

    monkeypatch.setattr(models, "fit_boosted", fit)
    monkeypatch.setattr(models, "score", score)
    clean = load_clean(spark, sf001)
    found = actions.weekly_risk_actions(clean).toPandas()
    assert clean.groupBy("id").count().where("count > 1").count() > 0
    assert len(found) == clean.count() and (found.p == 0).all()
    assert found.offer_plan.sum() == len(found) // 10
    # Equal scores are ranked by id.
    assert found[found.offer_plan].id.max() <= found[~found.offer_plan].id.min()


def test_without_both_outcomes_the_default_rate_is_the_score(spark, sf001):
    good = load_clean(spark, sf001).where("default_next_month = 0").limit(25)
    found = actions.weekly_risk_actions(good).toPandas()
    assert (found.p == 0).all() and found.offer_plan.sum() == 2
    assert actions.weekly_risk_actions(good.limit(0)).count() == 0


def test_reason_codes_keep_signs_and_break_ties_by_name(spark):
    rows = [(1, [1.0, -2.0, 0.5, None]), (1, [1.0, -2.0, 0.5, None]), (2, [None, None, None, None])]
    scaled = spark.createDataFrame(rows, "id long, features array<double>")
    found = [tuple(r) for r in models.reason_codes(scaled, [2.0, 1.0, -1.0, 9.0], ["b", "a", "c", "d"]).collect()]
    once = [(1, 1, "a", -2.0, False), (1, 2, "b", 2.0, True), (1, 3, "c", -0.5, False)]
    assert sorted(found) == sorted(once * 2 + [(2, k, n, 0.0, False) for k, n in enumerate("abc", 1)])


def distance(a, b):
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in [*a, *b])


def test_drift_is_the_exact_distance(spark):
    rng = random.Random(3)
    schema = "tied double, spread double, absent double"
    sides = [[(float(rng.randint(0, top)), rng.gauss(mean, 1), None) for _ in range(n)] + [(None, 0.0, None)] for n, top, mean in ((300, 5, 0), (170, 7, 1))]
    found = {r.feature: r for r in drift.feature_drift(*[spark.createDataFrame(s, schema) for s in sides], ["tied", "spread", "absent"]).collect()}
    for k, name in enumerate(("tied", "spread")):
        book, exported = ([r[k] for r in s if r[k] is not None] for s in sides)
        assert abs(found[name].distance - distance(book, exported)) < 1e-12
        assert abs(found[name].book_mean - sum(book) / len(book)) < 1e-9
    assert found["tied"].exported_missing_pct == 100 / 171
    assert tuple(found["absent"])[1:] == (100.0, 100.0, None, None, None)
    empty = drift.feature_drift(spark.createDataFrame(sides[0], schema), spark.createDataFrame([], schema), ["tied"]).first()
    assert empty.distance is None and empty.exported_missing_pct is None and empty.book_mean is not None


def test_null_labels_and_empty_denominators(spark):
    schema = "sex_label string, education_label string, marriage_label string, age int, max_delay int, utilization double, delay_trend int, default_next_month int"
    flagged, calm = (3, 0.9, 1), (0, 0.1, 0)
    rows = [("Male", None, "Single", 30, *flagged, 0), ("Male", None, "Single", 30, *calm, 0), ("Female", "Others", "Single", 30, *flagged, 0), ("Female", "Others", "Single", 60, *calm, 1)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in fairness.fair_lending_review(spark.createDataFrame(rows, schema)).collect()}
    assert found["education", None] == (2, 1, 50.0, None, 1.0)
    assert found["sex", "Female"] == (2, 1, 100.0, 100.0, 1.0)
    assert found["age", "25-34"] == (3, 2, 200 / 3, None, 1 / 3)
    assert found["age", "55+"] == (1, 0, None, 100.0, 1.0)
    assert sum(v[0] for k, v in found.items() if k[0] == "marriage") == 4
