"""Publishing the cohort reports and gathering them into a long evidence table."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.operators import cohorts, distributions, evaluation, ledger
from cardrisk.operators.publication import compare_published
from cardrisk.plans.accounts import load_clean, prepare_accounts
from cardrisk.session import work_path
from cardrisk.sources import sinks

# The five cohort reports, by name, with their builders over the clean table.
COHORT_REPORTS = {
    "behavior_segments": cohorts.behavior_segments,
    "default_by_demographics": cohorts.default_by_demographics,
    "deterioration_report": ledger.deterioration_report,
    "risk_tier_report": cohorts.risk_tier_report,
    "utilization_deciles": distributions.utilization_deciles,
}

# Key columns of every report gathered into the evidence table.
REPORT_KEYS = {
    "default_by_demographics": ["age_bracket", "education_label"],
    "behavior_segments": ["payment_segment"],
    "utilization_deciles": ["utilization_decile"],
    "deterioration_report": ["repayment_trend"],
    "risk_tier_report": ["risk_tier"],
    "risk_score_lift_table": ["decile"],
    "risk_score_auc": [],
}

SMALL_REPORT = 1_000_000  # rows up to which a report is one file

_NUMERIC = ("int", "bigint", "double", "float", "smallint", "tinyint")


def query_view(df: DataFrame, sql: str, name: str = "credit") -> DataFrame:
    """Expose ``df`` as the temporary view ``name`` and run ``sql`` (CTEs allowed) over it.

    The SQL is planned by Catalyst like any DataFrame query, so filters and
    column selections reach the scan behind the view.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def read_sql_reports(spark: SparkSession, folder: str) -> dict[str, str]:
    """Report name -> SQL text for every ``*.sql`` file of a folder (one small text per report)."""
    files = spark.read.text(f"{folder.rstrip('/')}/*.sql", wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)\.sql$", 1).alias("name"), F.col("value").alias("sql")
    )
    return {r["name"]: r["sql"] for r in files.collect()}


def publish(clean: DataFrame, results_dir: str, bi_dir: str, sql_reports: dict[str, str] | None = None,
            view: str = "credit") -> DataFrame:
    """Run the five cohort reports, plus any SQL reports over the view ``view``, in name order;
    store each in both folders; return row counts.

    Each report is small and is frozen once (checkpointed) so both stored copies
    are written from the same rows. Reruns overwrite earlier outputs.
    """
    spark = clean.sparkSession
    builders = dict(COHORT_REPORTS)
    for name, sql in (sql_reports or {}).items():
        builders[name] = lambda df, sql=sql: query_view(df, sql, view)
    counts = []
    for name in sorted(builders):
        report = builders[name](clean).checkpoint(eager=True)
        sinks.write_csv(report, f"{results_dir}/{name}")
        sinks.write_csv(report, f"{bi_dir}/{name}")
        counts.append((name, report.count()))
    sinks.write_csv(sinks.customer_extract(clean), f"{bi_dir}/customer_level", single_file=False)
    return spark.createDataFrame(counts, "report string, rows bigint")


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = prepare_accounts(spark, tables_dir)
    return publish(clean, work_path(spark, "results"), work_path(spark, "bi"))


def long_facts(report: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """One row per (report row, numeric column): report, row_key, metric, value."""
    metrics = [c for c, t in report.dtypes if c not in keys and t in _NUMERIC]
    row_key = (
        F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys else F.lit("")
    )
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return report.select(F.lit(name).alias("report"), row_key.alias("row_key"), F.inline(pairs))


def evidence_table(clean: DataFrame) -> DataFrame:
    """Every aggregate report as long facts, for a written risk memo; no account-level rows."""
    scored = evaluation.risk_scored(clean)
    reports = {
        "default_by_demographics": cohorts.default_by_demographics(clean),
        "behavior_segments": cohorts.behavior_segments(clean),
        "utilization_deciles": distributions.utilization_deciles(clean),
        "deterioration_report": ledger.deterioration_report(clean),
        "risk_tier_report": cohorts.risk_tier_report(clean),
        "risk_score_lift_table": evaluation.lift_table(scored, "risk_score"),
        "risk_score_auc": evaluation.roc_auc(scored, "risk_score"),
    }
    out = None
    for name, df in reports.items():
        facts = long_facts(df, name, REPORT_KEYS[name])
        out = facts if out is None else out.unionByName(facts)
    return out


def evidence_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evidence_table(load_clean(spark, tables_dir))


def own_sql_reports() -> dict[str, str]:
    """The SQL reports that come with the library, by name."""
    return {f.stem: f.read_text(encoding="utf-8") for f in (Path(__file__).parent.parent / "sql").glob("*.sql")}


def report_facts(report: DataFrame, name: str) -> DataFrame:
    """One row per (report row, numeric column), without being told the keys: all other columns name the row."""
    numbers = [f.name for f in report.schema.fields if isinstance(f.dataType, T.NumericType)]
    texts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("NULL")) for c in report.columns if c not in numbers]
    facts = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"`{c}`").cast("double").alias("value")) for c in numbers])
    if not numbers:
        facts = facts.cast("array<struct<metric: string, value: double>>")
    return report.select(F.lit(name).alias("report"), F.concat_ws(" | ", *texts).alias("row_key"), F.inline(facts))


def publish_sql_reports(clean: DataFrame, sql_reports: dict[str, str], results_dir: str, bi_dir: str, view: str = "credit") -> DataFrame:
    """Run SQL reports over the view ``view`` in name order, store each in both folders, and return all results as long facts.

    Each result is frozen before it is written, so both copies and the facts come from the
    same rows. A result of many rows is written by several tasks. Earlier outputs are replaced.
    """
    facts = clean.sparkSession.createDataFrame([], "report string, row_key string, metric string, value double")
    for name in sorted(sql_reports):
        report = query_view(clean, sql_reports[name], view).checkpoint(eager=True)
        small = report.count() <= SMALL_REPORT
        for folder in (results_dir, bi_dir):
            sinks.write_csv(report, f"{folder}/{name}", single_file=small)
        facts = facts.unionByName(report_facts(report, name))
    return facts


def run_sql_reports(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Run every SQL file of ``folder`` over the clean accounts; without a folder, those of the library."""
    found = read_sql_reports(spark, folder) if folder else own_sql_reports()
    return publish_sql_reports(load_clean(spark, tables_dir), found, work_path(spark, "results"), work_path(spark, "bi"))


def verify_published_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean accounts as delimited files, read them back without a schema and compare."""
    clean, path = load_clean(spark, tables_dir), work_path(spark, "published_accounts")
    sinks.write_csv(clean, path, single_file=False)
    return compare_published(clean, sinks.read_csv(spark, path))
