"""Outreach experiment readout against a brute-force computation in plain Python."""

import math

from pyspark.sql import functions as F

from cardrisk.functions.numeric import normal_cdf
from cardrisk.operators import experiments
from cardrisk.plans.accounts import load_clean


def brute_readout(rows):
    """rows: (tier, arm, cured) -> {tier: (n1, x1, n0, x0, uplift_pts, z, p)} including 'All'."""
    out = {}
    for tier in sorted({r[0] for r in rows}) + [experiments.ALL_TIERS]:
        sel = [r for r in rows if tier == experiments.ALL_TIERS or r[0] == tier]
        n1 = sum(1 for r in sel if r[1] == "contacted")
        x1 = sum(1 for r in sel if r[1] == "contacted" and r[2])
        n0 = sum(1 for r in sel if r[1] == "control")
        x0 = sum(1 for r in sel if r[1] == "control" and r[2])
        p1, p0 = x1 / n1, x0 / n0
        pooled = (x1 + x0) / (n1 + n0)
        z = (p1 - p0) / math.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n0))
        p = math.erfc(abs(z) / math.sqrt(2))
        out[tier] = (n1, x1, n0, x0, round(100 * (p1 - p0), 2), z, p)
    return out


def test_readout_matches_brute_force(spark):
    # Made-up experiment population with uneven arms and cure shares per tier.
    rows = (
        [("1. High", "contacted", i % 3 == 0) for i in range(30)]
        + [("1. High", "control", i % 4 == 0) for i in range(25)]
        + [("2. Medium", "contacted", i % 2 == 0) for i in range(40)]
        + [("2. Medium", "control", i % 5 != 0) for i in range(44)]
    )
    population = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)], "id long, risk_tier string, arm string, cured boolean"
    )
    got = {r.risk_tier: r for r in experiments.outreach_readout(population).collect()}
    want = brute_readout(rows)
    assert set(got) == set(want)
    for tier, (n1, x1, n0, x0, uplift, z, p) in want.items():
        row = got[tier]
        assert (row.contacted_accounts, row.contacted_cured, row.control_accounts, row.control_cured) == (n1, x1, n0, x0)
        assert row.uplift_pts == uplift
        assert abs(row.z_score - z) < 1e-4
        assert abs(row.p_value - p) < 1e-6
        assert row.uplift_ci_low_pts < row.uplift_pts < row.uplift_ci_high_pts


def test_normal_cdf_matches_erf(spark):
    zs = [-4.0, -1.96, -0.5, 0.0, 0.3, 1.0, 2.5, 6.0]
    got = spark.createDataFrame([(z,) for z in zs], "z double").select(normal_cdf("z").alias("p")).collect()
    for z, row in zip(zs, got):
        assert abs(row.p - 0.5 * math.erfc(-z / math.sqrt(2))) < 2e-7


def test_arms_are_seeded_and_balanced(spark, sf001):
    clean = load_clean(spark, sf001)
    a = experiments.experiment_population(clean, seed=7).select("id", "arm")
    b = experiments.experiment_population(clean, seed=7).select("id", "arm")
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg((F.col("arm") == "contacted").cast("double"))).first()[0]
    assert 0.4 < share < 0.6
    readout = experiments.outreach_readout(experiments.experiment_population(clean, seed=7))
    total = readout.where(F.col("risk_tier") == experiments.ALL_TIERS).first()
    assert total.contacted_accounts + total.control_accounts == a.count()
