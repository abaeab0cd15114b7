"""The text operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.llm import alignment, copies, decontaminate, lines, mixing, passages, personal_data, phrases, secrets, simhash, toxicity
from cardrisk.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints that differ in at most 3 bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_distance=3)


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, plain and disguised."""
    return personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document quotes the benchmark, and which items."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontaminate.contamination(documents, benchmark)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document. A document counts as a repository and its source as the owner."""
    return secrets.find_secrets(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier place in the corpus has already."""
    return passages.remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def repeated_lines_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every document that nearly repeat an earlier line of the corpus."""
    return lines.line_report(read_table(spark, tables_dir, "documents"))


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learnt from the labelled ones outside the test fold."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return toxicity.score_documents(documents, labels)


MIXTURE = {"high_quality": 0.9, "low_quality": 0.08, "toxic": 0.02}


def documents_mixed_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use every document so that the domains get the token shares of `MIXTURE`."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return mixing.mix(documents.select("doc_id", "text"), labels, mixing.label_domain(), MIXTURE).drop("text")


def copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of every set of equal texts: the one with the largest id."""
    return copies.exact_copies(read_table(spark, tables_dir, "documents"), keep="largest")


def token_links_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers overlap in every document."""
    return alignment.token_links(read_table(spark, tables_dir, "documents"))


def collocations_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"), per_lang=2000)
