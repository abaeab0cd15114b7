"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.session import fresh_work_path


def stored(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write `df` to a new table in the shared work folder and read it back.

    This cuts the lineage: later stages, and retries after a lost executor, read
    the stored rows instead of computing them again.

    `options` are those of the Parquet writer. A task reads thousands of rows at once, but never
    more than a row group, so rows with long arrays need a small `parquet.block.size`.
    """
    return _written(df, fresh_work_path(df.sparkSession, name), **options)


def _written(df: DataFrame, path: str, **options: str | int) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that one job stores on its way, as `stored` does, and deletes at the end of a `with` block.

    Each table's shuffle files are deleted as soon as it is written, so the job needs disk
    for its largest step and not for all of them. What leaves the block must not read these tables.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        path = fresh_work_path(self._spark, name)
        self._paths.append(path)
        with shuffles_deleted(self._spark):
            return _written(df, path)

    def __exit__(self, *_: object) -> None:
        for path in self._paths:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside delete their shuffle files when they end."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def unused_name(df: DataFrame, base: str) -> str:
    """A column name like `base` that `df` does not have yet, whatever its case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = "_" + name
    return name


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose id is not in the only column of `ids`; rows without an id stay."""
    name = unused_name(docs, "_rejected_id")
    ids = ids.toDF(name)
    return docs.join(ids, F.col(id_col) == F.col(name), "left_anti")


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. For long arrays sorting is many times faster than `np.unique`."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
