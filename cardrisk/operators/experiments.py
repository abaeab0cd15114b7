"""Outreach experiment readout: cure rates of contacted versus control accounts.

The experiment population is the accounts in the chosen rule-based risk tiers.
Each account's arm comes from a seeded hash of its id, so the assignment is
random with respect to every account attribute, reproducible from the seed,
needs no shuffle and cannot be skewed by a hot key. An account is cured when it
does not default in the following month.

The readout is one conditional aggregation per tier (contacted and control
counted side by side in the same pass), plus an all-tiers row summed from the
per-tier rows. Each row carries the cure-rate difference in percentage points,
its 95% confidence interval and a two-sided two-proportion z-test (pooled
variance) with its p-value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.numeric import normal_cdf, round_half_away
from cardrisk.operators.cohorts import TIER_HIGH, TIER_MEDIUM, customer_risk_tiers

ARM_CONTACTED = "contacted"
ARM_CONTROL = "control"
ALL_TIERS = "All"
# 97.5% point of the standard normal, for 95% two-sided intervals.
Z_95 = 1.959963984540054

READOUT_COLUMNS = [
    "risk_tier", "contacted_accounts", "contacted_cured", "contacted_cure_rate_pct",
    "control_accounts", "control_cured", "control_cure_rate_pct",
    "uplift_pts", "uplift_ci_low_pts", "uplift_ci_high_pts", "z_score", "p_value",
]


def assign_arm(account_id: Column, seed: int = 2024, contact_share: float = 0.5) -> Column:
    """'contacted' for a seeded-hash share ``contact_share`` of the ids, else 'control'."""
    slot = F.pmod(F.xxhash64(account_id.cast("long"), F.lit(seed)), F.lit(10_000))
    return F.when(slot < F.lit(int(round(contact_share * 10_000))), F.lit(ARM_CONTACTED)).otherwise(F.lit(ARM_CONTROL))


def experiment_population(clean: DataFrame, tiers=(TIER_HIGH, TIER_MEDIUM), seed: int = 2024,
                          contact_share: float = 0.5) -> DataFrame:
    """Accounts of the experiment tiers with their arm and cure flag."""
    tiered = customer_risk_tiers(clean).where(F.col("risk_tier").isin(*tiers))
    return tiered.select(
        "id", "risk_tier",
        assign_arm(F.col("id"), seed, contact_share).alias("arm"),
        (F.col("default_next_month") == 0).alias("cured"),
    )


def _test_columns() -> dict[str, Column]:
    n1, x1 = F.col("contacted_accounts").cast("double"), F.col("contacted_cured").cast("double")
    n0, x0 = F.col("control_accounts").cast("double"), F.col("control_cured").cast("double")
    p1, p0 = F.try_divide(x1, n1), F.try_divide(x0, n0)
    pooled = F.try_divide(x1 + x0, n1 + n0)
    pooled_se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / n1 + F.lit(1.0) / n0))
    diff_se = F.sqrt(p1 * (F.lit(1.0) - p1) / n1 + p0 * (F.lit(1.0) - p0) / n0)
    diff = p1 - p0
    z = F.when(pooled_se > 0, diff / pooled_se)
    return {
        "contacted_cure_rate_pct": round_half_away(F.lit(100.0) * p1, 2),
        "control_cure_rate_pct": round_half_away(F.lit(100.0) * p0, 2),
        "uplift_pts": round_half_away(F.lit(100.0) * diff, 2),
        "uplift_ci_low_pts": round_half_away(F.lit(100.0) * (diff - F.lit(Z_95) * diff_se), 2),
        "uplift_ci_high_pts": round_half_away(F.lit(100.0) * (diff + F.lit(Z_95) * diff_se), 2),
        "z_score": round_half_away(z, 4),
        "p_value": round_half_away(F.lit(2.0) * (F.lit(1.0) - normal_cdf(F.abs(z))), 6),
    }


def outreach_readout(population: DataFrame) -> DataFrame:
    """Per tier and over all tiers: accounts and cures per arm, uplift, interval and test."""
    contacted = F.col("arm") == ARM_CONTACTED
    control = F.col("arm") == ARM_CONTROL
    per_tier = population.groupBy("risk_tier").agg(
        F.count(F.when(contacted, 1)).cast("long").alias("contacted_accounts"),
        F.count(F.when(contacted & F.col("cured"), 1)).cast("long").alias("contacted_cured"),
        F.count(F.when(control, 1)).cast("long").alias("control_accounts"),
        F.count(F.when(control & F.col("cured"), 1)).cast("long").alias("control_cured"),
    )
    counts = ["contacted_accounts", "contacted_cured", "control_accounts", "control_cured"]
    # Summing the (few) tier rows gives the all-tiers row without another pass over the accounts.
    overall = per_tier.agg(*[F.sum(c).cast("long").alias(c) for c in counts]).select(
        F.lit(ALL_TIERS).alias("risk_tier"), *counts
    )
    return per_tier.unionByName(overall).withColumns(_test_columns()).select(*READOUT_COLUMNS)
