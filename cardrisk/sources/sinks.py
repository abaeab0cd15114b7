"""Sinks: Parquet tables, headered CSV reports and JSON records.

Writes always replace the target (``overwrite``), so a rerun leaves exactly
one copy. Small reports may be written as a single file; customer-level data
is written as parallel part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUSTOMER_EXTRACT_COLUMNS = [
    "id", "age", "sex_label", "education_label", "marriage_label", "limit_bal",
    "utilization", "max_delay", "n_months_delayed", "delay_trend", "default_next_month",
]


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` (replacing it) and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Headered, comma-separated, no index. ``single_file`` only for small, bounded reports."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("emptyValue", "").csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines, one object per row with all keys, also those without a value."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_csv(spark, path: str, schema=None):
    """Headered CSV; types come from ``schema`` or are inferred when none is given."""
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def customer_extract(clean: DataFrame) -> DataFrame:
    """The unfiltered 11-column customer extract for the BI folder."""
    return clean.select(*[F.col(c) for c in CUSTOMER_EXTRACT_COLUMNS])


# Customer extract columns of the clean accounts.
CUSTOMER_EXTRACT_SQL_COLUMNS = ", ".join(CUSTOMER_EXTRACT_COLUMNS)
