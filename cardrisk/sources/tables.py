"""Reading the portfolio tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw snapshot columns, in their stored order (newest month first; there is no pay_1).
RAW_ACCOUNT_COLUMNS = [
    "id", "limit_bal", "sex", "education", "marriage", "age",
    "pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6",
    "bill_amt1", "bill_amt2", "bill_amt3", "bill_amt4", "bill_amt5", "bill_amt6",
    "pay_amt1", "pay_amt2", "pay_amt3", "pay_amt4", "pay_amt5", "pay_amt6",
    "default_payment_next_month",
]

RAW_ACCOUNT_TYPES = {
    "id": "bigint", "limit_bal": "double", "sex": "int", "education": "int", "marriage": "int", "age": "int",
    **{c: "int" for c in ["pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6"]},
    **{f"bill_amt{i}": "double" for i in range(1, 7)},
    **{f"pay_amt{i}": "double" for i in range(1, 7)},
    "default_payment_next_month": "int",
}

TABLES = ("card_accounts", "statements", "account_changes", "export_lines", "branches")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; Parquet supplies the schema, filters and projections push down."""
    return spark.read.parquet(table_path(tables_dir, name))


def card_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_accounts")


def statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "statements")


def account_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_changes")


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "branches")
