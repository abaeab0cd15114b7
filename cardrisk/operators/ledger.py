"""The six-month repayment history as a long ledger, and month-over-month deterioration.

``monthly_ledger`` reshapes the wide statuses into one row per account and
month in a single scan (``inline`` of an array of structs; no union of six
scans). ``worsening_months`` needs no ledger at all: the previous month of a
wide row is the adjacent column, so comparing five adjacent pairs inside the
row replaces a per-customer window and its shuffle. Customers are then
combined with one map-side combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.numeric import round_half_away
from cardrisk.operators.cohorts import TARGET
from cardrisk.operators.prepare import STATUS_COLUMNS

BAND_NONE = "0 worsening transitions"
BAND_SOME = "1-2 worsening transitions"
BAND_MANY = "3+ worsening transitions"


def monthly_ledger(clean: DataFrame, status_cols: list[str] = STATUS_COLUMNS) -> DataFrame:
    """One row per input row and month: month_idx 1 is the oldest (pay_6), 6 the newest (pay_1)."""
    n = len(status_cols)
    months = F.array(
        *[
            F.struct(F.lit(n + 1 - (i + 1)).cast("int").alias("month_idx"), F.col(c).cast("int").alias("delay"))
            for i, c in enumerate(status_cols)
        ]
    )
    return clean.select(F.col("id").cast("long"), F.col(TARGET).cast("int"), F.inline(months)).select(
        "id", TARGET, "month_idx", "delay"
    )


def row_worsening(status_cols: list[str] = STATUS_COLUMNS):
    """(worsening months, has a previous month) for one wide row; newest status first."""
    worse = None
    for newer, older in zip(status_cols[:-1], status_cols[1:]):
        term = F.when(F.col(newer) > F.col(older), F.lit(1)).otherwise(F.lit(0))
        worse = term if worse is None else worse + term
    has_prev = F.greatest(*[F.col(c).isNotNull() for c in status_cols[1:]])
    return worse.cast("int"), has_prev


def worsening_months(clean: DataFrame) -> DataFrame:
    """Per customer (id, target): months whose status is strictly above the month before.

    Customers whose five older statuses are all NULL have no previous month and
    are absent. Identical repeated rows count once (the maximum over a
    customer's rows is taken, which is their common value).
    """
    worse, has_prev = row_worsening()
    return (
        clean.where(has_prev)
        .groupBy(F.col("id").cast("long").alias("id"), F.col(TARGET).cast("int").alias(TARGET))
        .agg(F.max(worse).alias("worsening_months"))
    )


def repayment_trend(worsening: str = "worsening_months"):
    w = F.col(worsening)
    return F.when(w == 0, F.lit(BAND_NONE)).when(w <= 2, F.lit(BAND_SOME)).otherwise(F.lit(BAND_MANY))


def deterioration_report(clean: DataFrame) -> DataFrame:
    """Default rate by band of worsening transitions."""
    return (
        worsening_months(clean)
        .groupBy(repayment_trend().alias("repayment_trend"))
        .agg(F.count(F.lit(1)).alias("customers"), (F.lit(100.0) * F.avg(TARGET)).alias("_rate"))
        .select("repayment_trend", "customers", round_half_away("_rate", 2).alias("default_rate_pct"))
        .orderBy("repayment_trend")
    )
