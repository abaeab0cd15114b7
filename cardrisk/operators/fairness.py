"""How the High risk tier treats demographic groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.operators.cohorts import TARGET, TIER_HIGH, age_bracket, with_risk

GROUPINGS = {"sex": "sex_label", "education": "education_label", "marriage": "marriage_label"}


def _percent(part: Column, whole: Column) -> Column:
    return F.try_divide(F.lit(100.0) * part, whole)


def fair_lending_review(clean: DataFrame) -> DataFrame:
    """Per demographic group, good payers that the tier flags and defaulters that it misses.

    All groupings are counted in one pass. ``impact_ratio`` compares the share of a group
    that is not flagged with the best such share of its grouping. A null label is a group
    of its own, and a division by zero gives null.
    """
    groups = [F.struct(F.lit(g).alias("grouping"), F.col(c).alias("group_value")) for g, c in GROUPINGS.items()]
    groups.append(F.struct(F.lit("age").alias("grouping"), age_bracket().alias("group_value")))
    rows = with_risk(clean).select((F.col("risk_tier") == TIER_HIGH).alias("flag"), F.col(TARGET).alias("bad"), F.inline(F.array(*groups)))

    def count(condition: str) -> Column:
        return F.count(F.when(F.expr(condition), 1))

    counted = rows.groupBy("grouping", "group_value").agg(
        F.count(F.lit(1)).alias("customers"),
        count("flag").alias("flagged"),
        _percent(count("flag AND bad = 0"), count("bad = 0")).alias("false_alarm_pct"),
        _percent(count("NOT flag AND bad = 1"), count("bad = 1")).alias("missed_default_pct"),
        (count("NOT flag") / F.count(F.lit(1))).alias("_passed"),
    )
    best = F.max("_passed").over(Window.partitionBy("grouping"))  # a handful of groups
    return counted.withColumn("impact_ratio", F.try_divide("_passed", best)).drop("_passed")
