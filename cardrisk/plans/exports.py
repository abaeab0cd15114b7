"""Jobs over delimited account exports. Each takes a session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators import drift
from cardrisk.operators.cohorts import with_risk
from cardrisk.operators.prepare import clean_accounts
from cardrisk.plans import reports
from cardrisk.plans.accounts import load_clean
from cardrisk.session import source_tag, work_path
from cardrisk.sources import exports, sinks
from cardrisk.sources.tables import RAW_ACCOUNT_COLUMNS, card_accounts, export_lines
from cardrisk.streaming.store import read_stored


def ingest(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse lines once (frozen by a checkpoint), store typed accounts, quarantine and per-file counts."""
    parsed = exports.parse_export_lines(lines).checkpoint(eager=True)
    sinks.write_parquet(exports.bad_records(parsed), f"{out_dir}/quarantine")
    sinks.write_parquet(exports.file_report(parsed), f"{out_dir}/file_report")
    return sinks.write_parquet(exports.good_records(parsed), f"{out_dir}/accounts")


def ingest_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest(export_lines(spark, tables_dir), work_path(spark, "export_ingest"))


def ingest_export_folder(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """The same ingestion for a folder of export files on disk."""
    return ingest(exports.read_export_files(spark, path), out_dir)


def new_accounts(parsed: DataFrame, known: DataFrame) -> DataFrame:
    """The exported accounts whose id is not in ``known``, cleaned and tiered, one row per id.

    Of records that share an id but differ, the one that sorts last is taken, so the order
    and the names of the files don't matter. Records without an id are left out.
    """
    others = [c for c in RAW_ACCOUNT_COLUMNS if c != "id"]
    records = parsed.where("good AND id IS NOT NULL").groupBy("id").agg(F.max(F.struct(*others)).alias("r"))
    fresh = records.select("id", *[f"r.{c}" for c in others]).join(known.select("id"), "id", "left_anti")
    return with_risk(clean_accounts(fresh.select(*RAW_ACCOUNT_COLUMNS)))


def exported_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new accounts of the export files of a folder of tables."""
    return new_accounts(exports.parse_export_lines(export_lines(spark, tables_dir)), card_accounts(spark, tables_dir))


def set_aside_lines(parsed: DataFrame) -> DataFrame:
    """Record lines that can't become accounts: malformed ones, and good ones without an id."""
    nameless = parsed.where("good AND id IS NULL").select("file_name", "line_no", "line", F.lit("no id").alias("reason"))
    return exports.bad_records(parsed).unionByName(nameless)


def add_absent(accounts: DataFrame, table: str) -> DataFrame:
    """Append the accounts whose id the stored table lacks, and return the whole table. Repeating it adds nothing."""
    spark = accounts.sparkSession
    stored = spark.read.parquet(table)
    absent = accounts.join(stored.select("id"), "id", "left_anti").select(*stored.columns)
    absent.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def onboard_exported_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take new accounts from the export files into the book and publish its reports again.

    The book is the clean account table of these tables, stored under the work folder and
    started from the snapshot on the first run. Returns the new accounts.
    """
    base = work_path(spark, "books", source_tag(tables_dir))
    parsed = exports.parse_export_lines(export_lines(spark, tables_dir)).checkpoint(eager=True)
    sinks.write_parquet(set_aside_lines(parsed), f"{base}/quarantine")
    fresh = sinks.write_parquet(new_accounts(parsed, card_accounts(spark, tables_dir)), f"{base}/new_accounts")
    if read_stored(spark, f"{base}/accounts") is None:
        sinks.write_parquet(load_clean(spark, tables_dir), f"{base}/accounts")
    reports.publish(add_absent(fresh, f"{base}/accounts"), work_path(spark, "results"), work_path(spark, "bi"))
    return fresh


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each numeric model input has moved between the book and the exported accounts."""
    return drift.feature_drift(load_clean(spark, tables_dir), exported_accounts(spark, tables_dir))
