"""Weekly actions for the whole book, from rules and from out-of-fold model scores.

An account must not be judged by a model that has learnt its own outcome. So the book is
split into parts by account id, and each part is scored by a model trained on the others.
Rows that share an id fall into the same part.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.operators import models
from cardrisk.operators.cohorts import TARGET, TIER_HIGH, with_risk
from cardrisk.operators.ledger import row_worsening
from cardrisk.operators.ranking import global_position

PARTS = 2
PLAN_SHARE = 10  # one account in so many is offered a payment plan
WATCH_AT = 3


def part_of(account_id: Column, parts: int = PARTS, seed: int = 42) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), account_id.cast("long")), F.lit(parts)).cast("int")


def out_of_fold_scores(rows: DataFrame, parts: int = PARTS, seed: int = 42, model_dir: str | None = None, **boosted) -> DataFrame:
    """``rows`` (id, target, features and any others) with ``p`` in place of ``features``.

    The models are trained side by side. Where the other parts hold no defaulter, or only
    defaulters, no model can be fitted and ``p`` is their default rate.
    """
    rows = rows.withColumn("_part", part_of(F.col("id"), parts, seed)).checkpoint(eager=True)
    counts = {r["_part"]: r for r in rows.groupBy("_part").agg(F.count(TARGET).alias("n"), F.sum(TARGET).alias("bad")).collect()}
    keep = [c for c in rows.columns if c not in ("features", "_part")]

    def scored(part: int) -> DataFrame:
        others = [c for k, c in counts.items() if k != part]
        n, bad = sum(c["n"] for c in others), sum(c["bad"] or 0 for c in others)
        held_out = rows.where(F.col("_part") == part)
        if not 0 < bad < n:
            return held_out.select(*keep, F.lit(bad / n if n else 0.0).alias("p"))
        train = rows.where((F.col("_part") != part) & F.col(TARGET).isNotNull()).select("id", TARGET, "features")
        return models.score(models.fit_boosted(train, model_dir=model_dir, seed=seed, **boosted), held_out, keep=keep)

    with ThreadPoolExecutor(parts) as pool:
        found = list(pool.map(inheritable_thread_target(scored), range(parts)))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def weekly_risk_actions(clean: DataFrame, parts: int = PARTS, seed: int = 42, model_dir: str | None = None, **boosted) -> DataFrame:
    """What to do about each row of the book.

    ``freeze_limit`` for the High risk tier, ``watchlist`` for accounts whose status got
    worse in at least three months, and ``offer_plan`` for the riskiest tenth by ``p``,
    rounded down; equal scores are ranked by id.
    """
    worse, _ = row_worsening()
    rows = with_risk(clean).select(
        F.col("id").cast("long").alias("id"), F.col(TARGET).cast("int").alias(TARGET),
        (F.col("risk_tier") == TIER_HIGH).alias("freeze_limit"), (worse >= WATCH_AT).alias("watchlist"),
        models.feature_array().alias("features"),
    )
    scored = out_of_fold_scores(rows, parts, seed, model_dir, **boosted)
    ranked = global_position(scored, [F.col("p").desc(), F.col("id")], total_col="_n")
    return ranked.select(
        "id", TARGET, "freeze_limit", "watchlist", "p", (F.col("position") * PLAN_SHARE <= F.col("_n")).alias("offer_plan")
    )
