"""Code books of the account snapshot and a NULL-safe decoder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Education codes 1-4 and their labels.
EDUCATION_LABELS = {1: "Graduate school", 2: "University", 3: "High school", 4: "Others"}
# Marriage codes 1-3 and their labels.
MARRIAGE_LABELS = {1: "Married", 2: "Single", 3: "Others"}
# Sex codes 1-2 and their labels.
SEX_LABELS = {1: "Male", 2: "Female"}

# Undocumented codes folded into "Others" during cleaning.
EDUCATION_COLLAPSE = {0: 4, 5: 4, 6: 4}
MARRIAGE_COLLAPSE = {0: 3}

# Latest repayment status, clipped to [-1, 3], and its chart label.
STATUS_LABELS = {-1: "Paid in full", 0: "Revolving", 1: "1 mo late", 2: "2 mo late", 3: "3+ mo late"}


def decode(c: Column | str, mapping: Mapping) -> Column:
    """Map codes to values; an unknown code or NULL gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for code, label in mapping.items():
        out = (F.when(c == F.lit(code), F.lit(label))) if out is None else out.when(c == F.lit(code), F.lit(label))
    return out


def recode(c: Column | str, mapping: Mapping) -> Column:
    """Replace listed codes; other values (NULL included) pass through."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for code, new in mapping.items():
        out = F.when(c == F.lit(code), F.lit(new)) if out is None else out.when(c == F.lit(code), F.lit(new))
    return out.otherwise(c)


def sql_case(column: str, mapping: Mapping, default: str = "NULL") -> str:
    """The same decoding as a SQL CASE expression, for reference queries."""
    parts = []
    for code, label in mapping.items():
        value = f"'{label}'" if isinstance(label, str) else str(label)
        parts.append(f"WHEN {column} = {code} THEN {value}")
    return f"CASE {' '.join(parts)} ELSE {default} END"
