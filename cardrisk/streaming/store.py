"""Stored Parquet tables that streaming jobs merge micro-batches into.

Parquet has no in-place update, so a merge rewrites only the partitions a
micro-batch touches: the rows of those partitions are read (the partition
filter prunes the scan), combined with the batch, frozen with a reliable
``checkpoint()`` in the session's checkpoint folder (so the write no longer
reads the files it replaces), and written back with dynamic partition
overwrite. Every merge in this package is idempotent (maximum, minimum, set
union, replacement by key), so a micro-batch that is replayed after a failure
gives the same table as one that ran once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.session import checkpoint_dir, source_tag, work_path

# Key buckets of a stored table: enough that one bucket stays a modest rewrite.
KEY_BUCKETS = 64


def key_bucket(key: Column, buckets: int = KEY_BUCKETS) -> Column:
    """Stable bucket of a key (a hash, not the key's own value, so adjacent ids spread out)."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no file in it
            return None
        raise


def stored_partitions(spark: SparkSession, path: str, column: str, values: list) -> DataFrame | None:
    """Rows of the stored table in the partitions ``column`` IN ``values`` (pruned at the scan)."""
    stored = read_stored(spark, path)
    if stored is None or not values:
        return None
    return stored.where(F.col(column).isin(values))


def touched_values(batch: DataFrame, column: str) -> list:
    """Distinct partition values of a batch; bounded by the partition count (months or buckets)."""
    return [r[0] for r in batch.select(column).distinct().collect()]


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], touched: list | None = None) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay as they are.

    ``touched`` lists values of the only partition column that are to be replaced even if
    ``df`` has no row left for them. Such a partition gets a single row of nulls, which
    readers of the table leave out.
    """
    frozen = df.checkpoint(eager=True)
    emptied = set(touched or ()) - set(touched_values(frozen, partition_by[0]) if touched else ())
    if emptied:
        nulls = df.sparkSession.createDataFrame([(v,) for v in emptied], df.select(partition_by[0]).schema)
        frozen = frozen.unionByName(nulls, allowMissingColumns=True)
    (
        frozen.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def stream_paths(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(table folder, checkpoint folder) of a streaming job over one source.

    The folders are keyed by the source path, so the same job over another set
    of tables never resumes from this one's progress.
    """
    checkpoint_dir(spark)
    base = work_path(spark, "streams", f"{job}-{source_tag(source)}")
    return f"{base}/table", f"{base}/checkpoint"
