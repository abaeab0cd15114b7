"""How delinquency builds up over time: early warnings per account, and curves per opening cohort.

Both work on the resolved statuses, one row per account and month, and bring an
account's months together once. An account has a few dozen months at most, so
neither a busy branch nor a large cohort ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.operators.statements import month_offset

WINDOW_MONTHS = 6
FLAG_AT = 3
LATE = 1
SERIOUS = 3


def _month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def early_warning_lead_times(statuses: DataFrame, months: int = WINDOW_MONTHS, flag_at: int = FLAG_AT) -> DataFrame:
    """Per account, when it was first flagged, when it was first seriously late, and the months between.

    An account is flagged in the first month in which ``flag_at`` of the last ``months``
    months were worse than the month before, that one included in the window. A month
    without a record or status is not worse, and neither is the one after it.
    ``lead_months`` is negative if the flag came too late, and null if one of the two
    never came; accounts with neither are left out.
    """
    by_month = Window.partitionBy("account_id").orderBy("_month")
    numbered = statuses.withColumn("_month", _month_number(F.col("cycle_month")))
    follows = F.lag("_month").over(by_month) == F.col("_month") - 1
    worse = F.when(follows & (F.col("status") > F.lag("status").over(by_month)), 1).otherwise(0)
    # The oldest month of the window has nothing inside it to be worse than.
    recent = F.sum("_worse").over(by_month.rangeBetween(-(months - 2), 0))
    counted = numbered.withColumn("_worse", worse).withColumn("_recent", recent)
    per = counted.groupBy("account_id").agg(
        F.min(F.when(F.col("_recent") >= flag_at, F.col("cycle_month"))).alias("first_flagged_month"),
        F.min(F.when(F.col("status") >= SERIOUS, F.col("cycle_month"))).alias("first_serious_month"),
    )
    return per.where("first_flagged_month IS NOT NULL OR first_serious_month IS NOT NULL").withColumn(
        "lead_months", month_offset(F.col("first_serious_month"), F.col("first_flagged_month"))
    )


def vintage_curves(statuses: DataFrame) -> DataFrame:
    """Per opening month and month on book, how many accounts have ever been late, and seriously late.

    An account opens with its first record and stays in its cohort after its last one.
    Every cohort has a row for each month up to the last one of the feed, also where it
    has no records.
    """

    def first(at_least: int) -> Column:
        return F.min(F.when(F.col("status") >= at_least, F.col("cycle_month")))

    per = statuses.groupBy("account_id").agg(
        F.min("cycle_month").alias("vintage"), F.max("cycle_month").alias("_last"), first(LATE).alias("_late"), first(SERIOUS).alias("_serious")
    )
    # From here on a row stands for all accounts with the same months, so there are few.
    alike = per.groupBy("vintage", "_late", "_serious").agg(F.count(F.lit(1)).alias("_n"), F.max("_last").alias("_last"))
    last = alike.agg(F.max("_last").alias("_end"))
    vintages = alike.select("vintage").distinct().join(F.broadcast(last))
    months = F.explode(F.sequence(F.lit(1), month_offset(F.col("_end"), F.col("vintage")) + 1)).alias("months_on_book")
    calendar = vintages.select("vintage", months)

    def ever(event: str) -> Column:
        return F.sum(F.when(month_offset(F.col(event), F.col("vintage")) < F.col("months_on_book"), F.col("_n")).otherwise(0))

    counted = calendar.join(alike, "vintage").groupBy("vintage", "months_on_book").agg(
        F.sum("_n").alias("accounts"), ever("_late").alias("ever_late"), ever("_serious").alias("ever_serious")
    )
    return counted.select(
        "*",
        (100.0 * F.col("ever_late") / F.col("accounts")).alias("ever_late_pct"),
        (100.0 * F.col("ever_serious") / F.col("accounts")).alias("ever_serious_pct"),
    )
