"""Cleaning a corpus for training, stage by stage.

Each stage takes what the one before it kept and returns documents in the same
columns; the last adds how often to use each document. `run` applies all of them,
each stage's result stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm import decontaminate, lines, mixing, simhash, toxicity
from cardrisk.llm.common import stored
from cardrisk.sources.tables import read_table

# Token shares of the final mixture. Toxic documents are gone by then.
MIXTURE = {"high_quality": 0.95, "low_quality": 0.05}


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't read as toxic."""
    return toxicity.without_toxic(docs, read_table(spark, tables_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that nearly repeat an earlier line."""
    cut = lines.remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most 3 bits."""
    return simhash.keep_one_per_group(docs, shingle=3, max_distance=3)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return decontaminate.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the rate at which to use each for the token shares of `MIXTURE`."""
    return mixing.mix(docs, read_table(spark, tables_dir, "labels"), mixing.label_quality(), MIXTURE)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("mixing to target weights", mix_domains),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
