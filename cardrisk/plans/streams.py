"""Streaming jobs over the tables of a folder, run until the source is drained.

Each job reads its table as a stream, processes everything present with an
``availableNow`` trigger and returns the stored result. Progress lives in a
checkpoint folder keyed by the source, so running the job again resumes where
it stopped and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.sources.tables import card_accounts, table_path
from cardrisk.streaming import jobs
from cardrisk.streaming.store import stream_paths


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_statements_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_path(tables_dir, "statements")
    table, checkpoint = stream_paths(spark, "statements_table", source)
    _drain(jobs.start_statements_to_table(jobs.read_stream(spark, source), table, checkpoint))
    return jobs.stored_statements(spark, table)


def stream_latest_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_path(tables_dir, "statements")
    table, checkpoint = stream_paths(spark, "latest_statements", source)
    _drain(jobs.start_latest_statements(jobs.read_stream(spark, source), table, checkpoint))
    return jobs.stored_latest_statements(spark, table)


def stream_monthly_delinquency_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_path(tables_dir, "statements")
    table, checkpoint = stream_paths(spark, "monthly_delinquency_counts", source)
    _drain(
        jobs.start_monthly_delinquency_counts(
            jobs.read_stream(spark, source), f"{table}/resolved", f"{table}/counts", checkpoint
        )
    )
    return jobs.stored_monthly_counts(spark, f"{table}/counts")


def stream_delinquency_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_path(tables_dir, "statements")
    table, checkpoint = stream_paths(spark, "delinquency_alerts", source)
    _drain(
        jobs.start_delinquency_alerts(jobs.read_stream(spark, source), f"{table}/alerts", f"{table}/delivered", checkpoint)
    )
    return jobs.stored_alerts(spark, f"{table}/alerts")


def stream_account_changes_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_path(tables_dir, "account_changes")
    base, checkpoint = stream_paths(spark, "account_changes_merge", source)
    stream = jobs.read_stream(spark, source)
    _drain(jobs.start_account_changes_merge(card_accounts(spark, tables_dir), stream, base, checkpoint))
    return jobs.stored_accounts(spark, base)


def stream_account_change_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge both change feeds into one account table and return the changes that had to be set aside."""
    base, _ = stream_paths(spark, "account_change_quarantine", tables_dir)
    out = None
    for feed in ("account_changes", "branch_changes"):
        source = table_path(tables_dir, feed)
        path, checkpoint = stream_paths(spark, f"{feed}_quarantine", source)
        _drain(jobs.start_change_quarantine(card_accounts(spark, tables_dir), jobs.read_stream(spark, source), base, path, checkpoint))
        found = jobs.stored_set_aside(spark, path, feed)
        out = found if out is None else out.unionByName(found)
    return out


def stream_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_path(tables_dir, "export_lines")
    base, checkpoint = stream_paths(spark, "export_ingest", source)
    _drain(jobs.start_export_ingest(jobs.read_stream(spark, source), base, checkpoint))
    return jobs.stored_export_records(spark, base)
