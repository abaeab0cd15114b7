"""Column expressions shared by the operators: rounding, clipping and code books."""

from cardrisk.functions.numeric import (
    ceil_div,
    clip,
    nan_to_null,
    percent,
    round_half_away,
    round_half_even,
)
from cardrisk.functions.codes import decode, EDUCATION_LABELS, MARRIAGE_LABELS, SEX_LABELS

__all__ = [
    "ceil_div",
    "clip",
    "nan_to_null",
    "percent",
    "round_half_away",
    "round_half_even",
    "decode",
    "EDUCATION_LABELS",
    "MARRIAGE_LABELS",
    "SEX_LABELS",
]
