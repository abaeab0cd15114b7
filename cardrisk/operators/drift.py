"""How far the inputs of the default models have moved between two populations of accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.operators.models import NUMERIC_FEATURES
from cardrisk.operators.ranking import running_totals

_SIDES = ("book", "exported")


def _values(accounts: DataFrame, side: str, features: list[str]) -> DataFrame:
    """(feature, value, book, exported): how many accounts of one side have each value."""
    each = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")).alias("value")) for f in features]))
    counted = accounts.select(each.alias("v")).groupBy("v.feature", "v.value").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("feature", "value", *[(F.col("n") if s == side else F.lit(0).cast("long")).alias(s) for s in _SIDES])


def feature_drift(book: DataFrame, exported: DataFrame, features: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per feature, missing values and means of both populations, and the distance of their distributions.

    The distance is the greatest difference between the shares of accounts at or below
    any value (Kolmogorov-Smirnov), exact over all rows. Equal values are counted
    before they are sorted, and running counts are taken within ranges of values that
    are then chained, so no task sees a whole feature. A population without values gives
    nulls.
    """
    values = _values(book, "book", features).unionByName(_values(exported, "exported", features))
    values = values.groupBy("feature", "value").agg(*[F.sum(s).alias(s) for s in _SIDES]).checkpoint(eager=True)

    def known(side: str) -> Column:
        return F.sum(F.when(F.col("value").isNotNull(), F.col(side)).otherwise(0))

    figures = []
    for s in _SIDES:
        missing = F.sum(F.when(F.col("value").isNull(), F.col(s)).otherwise(0))
        figures += [
            known(s).alias(f"_{s}"),
            F.try_divide(F.lit(100.0) * missing, F.sum(s)).alias(f"{s}_missing_pct"),
            F.try_divide(F.sum(F.col("value") * F.col(s)), known(s)).alias(f"{s}_mean"),
        ]
    # One row per feature. The running counts go through all features in a row, so each starts where the ones before it end.
    per = values.groupBy("feature").agg(*figures)
    before = Window.orderBy("feature").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select("*", *[F.coalesce(F.sum(f"_{s}").over(before), F.lit(0)).alias(f"_before_{s}") for s in _SIDES])

    running = running_totals(values.where("value IS NOT NULL"), [F.col("feature"), F.col("value")], list(_SIDES))
    shares = [F.try_divide((F.col(f"cum_{s}") - F.col(f"_before_{s}")).cast("double"), F.col(f"_{s}")) for s in _SIDES]
    distance = running.join(F.broadcast(per), "feature").groupBy("feature").agg(F.max(F.abs(shares[0] - shares[1])).alias("distance"))

    names = book.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(per, "feature", "left").join(distance, "feature", "left").select(
        "feature", "book_missing_pct", "exported_missing_pct", "book_mean", "exported_mean", "distance"
    )
