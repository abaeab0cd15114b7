"""Numeric column helpers.

Two rounding rules are in use. Reports round halves away from zero, the SQL
``ROUND`` convention; features and the lift table round halves to even, the
NumPy convention. Both scale first, round to an integer and scale back, so the
result equals what an engine computing ``round(x * 10^d) / 10^d`` in binary
floating point returns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero."""
    scale = float(10**digits)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to the even neighbour."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clip(c: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip to [lo, hi] keeping NULL as NULL (``least``/``greatest`` would not)."""
    c = _col(c)
    out = F.when(c.isNull(), F.lit(None))
    if lo is not None:
        out = out.when(c < F.lit(lo), F.lit(lo))
    if hi is not None:
        out = out.when(c > F.lit(hi), F.lit(hi))
    return out.otherwise(c)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """(100 * numerator) / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * _col(numerator).cast("double"), _col(denominator).cast("double"))


def ceil_div(a: Column | str, b: Column | str) -> Column:
    """Ceiling of a / b for non-negative integers, in exact integer arithmetic."""
    a, b = _col(a).cast("long"), _col(b).cast("long")
    top = a + b - F.lit(1)
    return ((top - top % b) / b).cast("long")


def normal_cdf(z: Column | str) -> Column:
    """Standard normal distribution function, from the erf approximation of Abramowitz and Stegun
    (formula 7.1.26, absolute error below 1.5e-7), in built-in column arithmetic."""
    x = F.abs(_col(z)) / F.lit(2.0**0.5)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * x)
    # Polynomial coefficients a1..a5 of formula 7.1.26.
    coefficients = [0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429]
    poly = F.lit(0.0)
    for a in reversed(coefficients):
        poly = (poly + F.lit(a)) * t
    erf = F.lit(1.0) - poly * F.exp(-x * x)
    return F.when(_col(z) >= 0, (F.lit(1.0) + erf) / 2).otherwise((F.lit(1.0) - erf) / 2)
