"""Delimited account exports: a free-text banner, a header, then one record per line.

Spark's CSV reader understands one header line, not a banner above it, and
would silently null out malformed fields. Instead every line is kept as text
with its file and line number, and parsing is a projection of built-in string
functions (split, trim, regular-expression checks, casts): no Python runs per
line, and each line is judged on its own, so the same code serves batch
folders and streams whose lines arrive in any batches.

Per file, line 1 (banner) and line 2 (header) are not records; blank lines and
lines starting with ``#`` are skipped. A record is good when it has exactly 25
comma-separated fields and each non-empty field (blanks around it ignored)
parses as the column's type: whole numbers for integer columns, decimal
numbers for money columns. An empty field is NULL. Bad records go to a
quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.sources.tables import RAW_ACCOUNT_COLUMNS, RAW_ACCOUNT_TYPES

# Whole numbers for integer columns, plain decimals for money columns.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

LINE_KINDS = ("banner", "header", "blank", "comment", "record")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every line of every file under ``path``.

    Each export file holds a bounded number of records (a few thousand), so a
    file is read whole as one value and split into numbered lines; files are
    spread over tasks.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"), F.col("value")
    )
    # A trailing newline ends the last line; it does not start another one.
    text = F.regexp_replace("value", "\r?\n$", "")
    lines = files.select("file_name", F.posexplode(F.split(text, "\r?\n")).alias("_pos", "line"))
    return lines.select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def line_kind(line_no: Column, line: Column) -> Column:
    return (
        F.when(line_no == 1, F.lit("banner"))
        .when(line_no == 2, F.lit("header"))
        .when(F.trim(line) == "", F.lit("blank"))
        .when(F.ltrim(line).startswith("#"), F.lit("comment"))
        .otherwise(F.lit("record"))
    )


def _field_ok(value: Column, sql_type: str) -> Column:
    pattern = DECIMAL_PATTERN if sql_type == "double" else INTEGER_PATTERN
    return (value == "") | (value.rlike(pattern) & value.try_cast(sql_type).isNotNull())


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse every line; adds ``kind``, ``good``, ``reason`` and the 25 typed columns."""
    fields = F.transform(F.split(F.col("line"), ",", -1), lambda f: F.trim(f))
    n = len(RAW_ACCOUNT_COLUMNS)
    staged = lines.select(
        "file_name", "line_no", "line",
        line_kind(F.col("line_no"), F.col("line")).alias("kind"),
        fields.alias("_fields"),
    )
    checks = []
    typed = []
    for i, name in enumerate(RAW_ACCOUNT_COLUMNS):
        value = F.try_element_at(F.col("_fields"), F.lit(i + 1))
        sql_type = RAW_ACCOUNT_TYPES[name]
        checks.append((name, _field_ok(value, sql_type)))
        typed.append(F.when(value != "", value.try_cast(sql_type)).cast(sql_type).alias(name))
    count_ok = F.size("_fields") == n
    reason = F.when(~count_ok, F.concat(F.lit("expected 25 fields, found "), F.size("_fields").cast("string")))
    for name, ok in checks:
        reason = reason.when(~ok, F.lit(f"not a valid {RAW_ACCOUNT_TYPES[name]} in {name}"))
    reason = F.when(F.col("kind") == "record", reason)
    parsed = staged.withColumn("reason", reason)
    parsed = parsed.withColumn("good", (F.col("kind") == "record") & F.col("reason").isNull())
    return parsed.select("file_name", "line_no", "line", "kind", "good", "reason", *typed)


def good_records(parsed: DataFrame) -> DataFrame:
    """Typed accounts of the good record lines, with their file and line."""
    return parsed.where("good").select(
        F.col("file_name"), F.col("line_no").cast("int"), *[F.col(c) for c in RAW_ACCOUNT_COLUMNS]
    )


def bad_records(parsed: DataFrame) -> DataFrame:
    """Quarantine: record lines that failed, with file, line, text and reason."""
    return parsed.where((F.col("kind") == "record") & ~F.col("good")).select("file_name", "line_no", "line", "reason")


def file_report(parsed: DataFrame) -> DataFrame:
    """Per file: good, bad and skipped lines."""
    return parsed.groupBy("file_name").agg(
        F.count(F.when(F.col("good"), 1)).cast("long").alias("good_lines"),
        F.count(F.when((F.col("kind") == "record") & ~F.col("good"), 1)).cast("long").alias("bad_lines"),
        F.count(F.when(F.col("kind") != "record", 1)).cast("long").alias("skipped_lines"),
    )


def _ingest_sql() -> str:
    cols, checks = [], []
    for i, name in enumerate(RAW_ACCOUNT_COLUMNS, start=1):
        t = "BIGINT" if name == "id" else ("DOUBLE" if RAW_ACCOUNT_TYPES[name] == "double" else "INTEGER")
        pattern = DECIMAL_PATTERN if t == "DOUBLE" else INTEGER_PATTERN
        cols.append(f"CAST(NULLIF(f[{i}], '') AS {t}) AS {name}")
        checks.append(f"(f[{i}] = '' OR (regexp_matches(f[{i}], '{pattern}') AND TRY_CAST(f[{i}] AS {t}) IS NOT NULL))")
    return f"""
WITH r AS (SELECT file_name, line_no, list_transform(string_split(line, ','), lambda x: trim(x)) AS f
           FROM export_lines
           WHERE line_no > 2 AND trim(line) <> '' AND NOT starts_with(ltrim(line), '#'))
SELECT file_name, line_no, {", ".join(cols)}
FROM r WHERE len(f) = 25 AND {" AND ".join(checks)}
"""


# Typed good records of every export line.
INGEST_EXPORT_FILES_SQL = _ingest_sql()
