"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cardrisk") -> SparkSession:
    """A local session for development and tests.

    Adaptive execution is on (it coalesces small shuffles and converts joins to
    broadcast at runtime from measured sizes); the web UI is off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("CARDRISK_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder where jobs keep checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the directory already set on
    the SparkContext). A cluster must name a shared folder there. Only a local
    session without one gets a fresh private folder, because a machine-local
    folder is only safe when driver and executors share the machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (for example on HDFS or an object store)"
        )
    folder = tempfile.mkdtemp(prefix="cardrisk-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().removeprefix("file:")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, beside the checkpoint files.

    With ``spark.checkpoint.dir`` set, it is the same in every application, so stored
    tables and the progress of streams outlive a restart. (Spark gives the checkpoint files
    themselves a new subfolder each time.) Two applications that share the setting share
    these tables.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")
    return "/".join([root, "tables", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of a job."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def source_tag(source: str) -> str:
    """A short name for a source path, so that what is stored for one source is never taken for another's."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
