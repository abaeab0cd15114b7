"""Structured Streaming jobs over the statement feed, the change feed and export lines.

Every job reads its source with the file stream source, keeps its progress in
a checkpoint folder and writes to a stored table, so it can be stopped and
restarted at any point without losing or repeating records:

* ``start_statements_to_table``: streaming de-duplication on ``statement_id``
  (the state store remembers the ids already written) into a Parquet file
  sink, whose commit log makes every micro-batch land exactly once.
* ``start_latest_statements``: per micro-batch, folds the new records of each
  (account, month) into the stored resolved table: the latest record by
  (``posted_at``, ``statement_id``) and the set of statement ids seen. Both are
  order-free merges, so a correction that arrived before an older record is
  never overwritten by it.
* ``start_monthly_delinquency_counts``: the same resolved table, then the
  monthly counts of the months a micro-batch touched are recomputed from it.
* ``start_delinquency_alerts``: the first alert per account is delivered once
  to an alert folder; the alert table keeps each account's earliest serious
  month and status.
* ``start_account_changes_merge``: valid changes are logged by account bucket
  and every account a micro-batch touches is recomputed from its snapshot row
  and its whole logged history, so late changes land in effect order.
* ``start_export_ingest``: each line is judged on its own, good records and
  quarantined lines are written per micro-batch.

Runs triggered with ``AVAILABLE_NOW`` process everything present and stop;
a processing-time trigger keeps the same job running continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrisk.operators import changes as ch
from cardrisk.operators import statements as st
from cardrisk.sources import exports
from cardrisk.sources.tables import RAW_ACCOUNT_COLUMNS
from cardrisk.streaming.store import (
    key_bucket,
    overwrite_partitions,
    read_stored,
    stored_partitions,
    touched_values,
)

AVAILABLE_NOW = {"availableNow": True}

STATEMENT_COLUMNS = [
    "statement_id", "account_id", "branch_id", "cycle_month", "status", "bill_amt", "pay_amt",
    "currency", "posted_at",
]
# Record fields compared newest-first: the latest posted_at wins, ties to the larger statement_id.
_RECORD = ["posted_at", "statement_id", "branch_id", "status", "bill_amt", "pay_amt", "currency"]
ALERT_COLUMNS = ["account_id", "alert_cycle_month", "alert_status"]
COUNT_COLUMNS = ["cycle_month", "accounts", "pct_delinquent", "pct_serious"]
ACCOUNT_COLUMNS = ["id", *ch.ATTRIBUTES, "last_changed_at"]


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet table (file or folder of files) as a stream; the schema comes from its footers."""
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    target = path.rstrip("/")
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(target):
        # The stream source watches folders: watch the file's folder, filtered to its name.
        folder, _, name = target.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(target)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


# Statement ingestion ---------------------------------------------------------------------------


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_statements_to_table(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each statement once (re-sends dropped) to a Parquet table partitioned by cycle month.

    The de-duplication state holds every statement id seen, so unless the
    session already names a state store it uses RocksDB, which keeps the state
    on local disk per partition instead of in executor memory.
    """
    spark = stream.sparkSession
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    writer = (
        stream.select(*STATEMENT_COLUMNS)
        .dropDuplicates(["statement_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("cycle_month")
        .option("path", table)
    )
    return _start(writer, checkpoint, trigger)


def stored_statements(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*STATEMENT_COLUMNS)


# Resolved statements ----------------------------------------------------------------------------


def merge_resolved(batch: DataFrame, table: str) -> list:
    """Fold one micro-batch into the stored resolved table; returns the months it touched."""
    incoming = (
        batch.dropDuplicates(["statement_id"])
        .groupBy("account_id", "cycle_month")
        .agg(F.max(F.struct(*_RECORD)).alias("record"), F.collect_set("statement_id").alias("statement_ids"))
    ).persist()
    months = touched_values(incoming, "cycle_month")
    if months:
        stored = stored_partitions(batch.sparkSession, table, "cycle_month", months)
        both = incoming if stored is None else stored.select(*incoming.columns).unionByName(incoming)
        merged = both.groupBy("account_id", "cycle_month").agg(
            F.max("record").alias("record"),
            F.array_distinct(F.flatten(F.collect_list("statement_ids"))).alias("statement_ids"),
        )
        overwrite_partitions(merged, table, ["cycle_month"])
    incoming.unpersist()
    return months


def resolved_view(stored: DataFrame) -> DataFrame:
    """The stored resolved table in the columns of the batch resolution."""
    return stored.select(
        F.col("account_id").cast("long"),
        F.col("cycle_month"),
        F.col("record.statement_id").cast("long").alias("statement_id"),
        F.col("record.branch_id").cast("long").alias("branch_id"),
        F.col("record.status").cast("int").alias("status"),
        F.col("record.bill_amt").cast("double").alias("bill_amt"),
        F.col("record.pay_amt").cast("double").alias("pay_amt"),
        F.upper(F.trim(F.col("record.currency"))).alias("currency"),
        F.col("record.posted_at").alias("posted_at"),
        F.size("statement_ids").cast("long").alias("versions"),
    )


def start_latest_statements(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_resolved(batch, table)

    return _start(stream.writeStream.foreachBatch(upsert), checkpoint, trigger)


def stored_latest_statements(spark: SparkSession, table: str) -> DataFrame:
    return resolved_view(spark.read.parquet(table))


# Monthly delinquency counts ---------------------------------------------------------------------


def start_monthly_delinquency_counts(
    stream: DataFrame, resolved_table: str, counts_table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Counts per month, recomputed for the months each micro-batch touched, from the resolved table."""

    def update(batch: DataFrame, batch_id: int) -> None:
        months = merge_resolved(batch, resolved_table)
        if not months:
            return
        rows = resolved_view(stored_partitions(batch.sparkSession, resolved_table, "cycle_month", months))
        counts = st.monthly_portfolio_trend(rows).select(*COUNT_COLUMNS)
        overwrite_partitions(counts, counts_table, ["cycle_month"])

    return _start(stream.writeStream.foreachBatch(update), checkpoint, trigger)


def stored_monthly_counts(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*COUNT_COLUMNS)


# Delinquency alerts -----------------------------------------------------------------------------


def merge_alerts(batch: DataFrame, batch_id: int, table: str, deliveries: str, serious_status: int = 3) -> None:
    """Fold one micro-batch into the alert table and deliver the accounts it saw first.

    The alert table keeps, per account, the earliest serious month (greatest
    status in it) and the micro-batch that first saw the account. The accounts
    first seen by micro-batch N are written to ``deliveries/batch_id=N``; a
    replayed micro-batch rewrites the same folder, so each alert is delivered
    once and is never withdrawn.
    """
    spark = batch.sparkSession
    # The smallest (month, -status) is the earliest month with its greatest status.
    incoming = (
        batch.where(F.col("status") >= serious_status)
        .groupBy("account_id")
        .agg(F.min(F.struct(F.col("cycle_month"), (-F.col("status")).alias("neg_status"))).alias("first"))
        .withColumn("first_batch", F.lit(batch_id).cast("long"))
        .withColumn("bucket", key_bucket(F.col("account_id")))
    ).persist()
    buckets = touched_values(incoming, "bucket")
    if buckets:
        stored = stored_partitions(spark, table, "bucket", buckets)
        both = incoming if stored is None else stored.select(*incoming.columns).unionByName(incoming)
        merged = both.groupBy("account_id", "bucket").agg(
            F.min("first").alias("first"), F.min("first_batch").alias("first_batch")
        )
        overwrite_partitions(merged, table, ["bucket"])
        new = stored_partitions(spark, table, "bucket", buckets).where(F.col("first_batch") == batch_id)
        alerts_view(new).write.mode("overwrite").parquet(f"{deliveries}/batch_id={batch_id}")
    incoming.unpersist()


def start_delinquency_alerts(
    stream: DataFrame, table: str, deliveries: str, checkpoint: str, trigger: dict | None = None,
    serious_status: int = 3,
) -> StreamingQuery:
    """One alert per account the first time a record shows ``serious_status`` or more months late."""

    def update(batch: DataFrame, batch_id: int) -> None:
        merge_alerts(batch, batch_id, table, deliveries, serious_status)

    return _start(stream.writeStream.foreachBatch(update), checkpoint, trigger)


def alerts_view(stored: DataFrame) -> DataFrame:
    return stored.select(
        F.col("account_id").cast("long"),
        F.col("first.cycle_month").alias("alert_cycle_month"),
        (-F.col("first.neg_status")).cast("int").alias("alert_status"),
    )


def stored_alerts(spark: SparkSession, table: str) -> DataFrame:
    return alerts_view(spark.read.parquet(table))


def delivered_alerts(spark: SparkSession, deliveries: str) -> DataFrame:
    """Every alert delivered so far, with the micro-batch that delivered it."""
    return spark.read.parquet(deliveries)


# Account change merge ---------------------------------------------------------------------------


def initialise_accounts(accounts: DataFrame, table: str, start_table: str) -> None:
    """Seed the stored account table (and the kept snapshot rows) from the snapshot, once."""
    spark = accounts.sparkSession
    if read_stored(spark, table) is not None:
        return
    start = ch.snapshot_start(accounts).withColumn("bucket", key_bucket(F.col("account_id")))
    start.write.mode("overwrite").partitionBy("bucket").parquet(start_table)
    current = spark.read.parquet(start_table).select(
        F.col("account_id").alias("id"),
        *[F.col(f"start_{a}").alias(a) for a in ch.ATTRIBUTES],
        F.lit(None).cast("timestamp_ntz").alias("last_changed_at"),
        "bucket",
    )
    current.write.mode("overwrite").partitionBy("bucket").parquet(table)


def account_folders(base: str) -> tuple[str, str, str, str]:
    """(current table, snapshot rows, change log, quarantine) under ``base``."""
    return tuple(f"{base}/{p}" for p in ("accounts", "start", "log", "quarantine"))


def merge_account_changes(batch: DataFrame, batch_id: int, base: str, set_aside: bool = True) -> None:
    """Fold one micro-batch of changes into the stored account table under ``base``.

    Valid changes are added to the log (one row per change_id); every account
    the micro-batch touches is recomputed from its snapshot row and its whole
    logged history, so the result does not depend on arrival order and a
    replayed micro-batch changes nothing. Unless ``set_aside`` is off, changes with an
    unknown op are stored per micro-batch.
    """
    spark = batch.sparkSession
    table, start_table, log, quarantine = account_folders(base)
    if set_aside:
        ch.quarantined_changes(batch).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
    incoming = ch.valid_changes(batch).withColumn("bucket", key_bucket(F.col("account_id"))).persist()
    buckets = touched_values(incoming, "bucket")
    if buckets:
        logged = stored_partitions(spark, log, "bucket", buckets)
        both = incoming if logged is None else logged.select(*incoming.columns).unionByName(incoming)
        overwrite_partitions(both.dropDuplicates(["change_id"]), log, ["bucket"])

        touched = incoming.select("account_id").distinct()
        history = stored_partitions(spark, log, "bucket", buckets).join(touched, "account_id", "left_semi")
        start = (
            stored_partitions(spark, start_table, "bucket", buckets)
            .join(touched, "account_id", "left_semi")
            .select(F.col("account_id").alias("id"), *[F.col(f"start_{a}").alias(a) for a in ch.ATTRIBUTES])
        )
        recomputed = ch.apply_changes(start, history.drop("bucket")).withColumn("bucket", key_bucket(F.col("id")))
        kept = stored_partitions(spark, table, "bucket", buckets).where("id is not null").join(
            touched.withColumnRenamed("account_id", "id"), "id", "left_anti"
        )
        overwrite_partitions(kept.select(*ACCOUNT_COLUMNS, "bucket").unionByName(recomputed), table, ["bucket"], touched=buckets)
    incoming.unpersist()


def start_account_changes_merge(
    accounts: DataFrame, stream: DataFrame, base: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Merge the change feed into the stored account table under ``base`` as changes arrive.

    Folders under ``base``: ``accounts`` (current table), ``start`` (snapshot
    rows), ``log`` (valid changes, one row per change_id) and ``quarantine``
    (changes whose op is not I, U or D, per micro-batch).
    """
    table, start_table, _, _ = account_folders(base)
    initialise_accounts(accounts, table, start_table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_account_changes(batch, batch_id, base)

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, trigger)


CHANGE_COLUMNS = ["change_id", "batch_id", "account_id", "op", "changed_at", "received_at", *ch.ATTRIBUTES, "note"]


def set_aside_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store the changes of a micro-batch whose op is unknown, unless an earlier one brought them.

    The table is partitioned by ``batch_id``. A replayed micro-batch looks only at the
    partitions before its own and replaces that one, so it stores the same rows again.
    """
    found = ch.quarantined_changes(batch).drop("reason").dropDuplicates(["change_id"])
    stored = read_stored(batch.sparkSession, path)
    if stored is not None:
        found = found.join(stored.where(F.col("batch_id") < batch_id).select("change_id"), "change_id", "left_anti")
    overwrite_partitions(found.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])


def start_change_quarantine(
    accounts: DataFrame, stream: DataFrame, base: str, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Merge a change feed into the account table under ``base``, and keep what can't be merged at ``path``.

    Several feeds may share ``base`` if one runs after the other; each needs its own
    ``path`` and ``checkpoint``.
    """
    table, start_table, _, _ = account_folders(base)
    initialise_accounts(accounts, table, start_table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        set_aside_changes(batch, batch_id, path)
        merge_account_changes(batch, batch_id, base, set_aside=False)

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, trigger)


def stored_set_aside(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """The changes of one feed that were set aside, as they came."""
    stored = read_stored(spark, path)
    if stored is None:
        types = {"change_id": "bigint", "batch_id": "bigint", "account_id": "bigint", "op": "string", "note": "string"}
        types |= {"changed_at": "timestamp_ntz", "received_at": "timestamp_ntz"} | ch.ATTRIBUTE_TYPES
        stored = spark.createDataFrame([], ", ".join(f"{c} {types[c]}" for c in CHANGE_COLUMNS))
    return stored.select(F.lit(feed).alias("feed"), *[F.col(c).cast("long") if c == "batch_id" else F.col(c) for c in CHANGE_COLUMNS])


def stored_accounts(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/accounts").where("id is not null").select(*ACCOUNT_COLUMNS)


# Export ingestion -------------------------------------------------------------------------------


def start_export_ingest(stream: DataFrame, base: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Type good record lines into ``base/accounts`` and quarantine bad ones in ``base/quarantine``.

    Each micro-batch writes its own ``batch_id`` partition of both tables with
    dynamic partition overwrite, so a replayed micro-batch replaces, never adds.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = exports.parse_export_lines(batch).persist()
        for rows, folder in ((exports.good_records(parsed), "accounts"), (exports.bad_records(parsed), "quarantine")):
            (
                rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(f"{base}/{folder}")
            )
        parsed.unpersist()

    return _start(stream.writeStream.foreachBatch(ingest), checkpoint, trigger)


def stored_export_records(spark: SparkSession, base: str) -> DataFrame:
    rows = read_stored(spark, f"{base}/accounts")
    if rows is None:
        return exports.good_records(exports.parse_export_lines(spark.createDataFrame([], "file_name string, line_no int, line string")))
    return rows.select("file_name", F.col("line_no").cast("int"), *RAW_ACCOUNT_COLUMNS)


def stored_export_quarantine(spark: SparkSession, base: str) -> DataFrame | None:
    return read_stored(spark, f"{base}/quarantine")


# Reference SQL of what the stored tables hold once the whole feed has streamed in.

# One row per distinct statement_id (re-sends are exact copies).
STATEMENTS_TO_TABLE_SQL = """
SELECT DISTINCT statement_id, account_id, branch_id, cycle_month, status, bill_amt, pay_amt, currency, posted_at
FROM statements
"""

# Monthly counts over the resolved ledger (latest record per account and month).
MONTHLY_DELINQUENCY_COUNTS_SQL = f"""WITH {st._resolved_sql()}
SELECT cycle_month, COUNT(*) AS accounts,
       100.0 * COUNT(CASE WHEN status >= 1 THEN 1 END) / NULLIF(COUNT(status), 0) AS pct_delinquent,
       100.0 * COUNT(CASE WHEN status >= 3 THEN 1 END) / NULLIF(COUNT(status), 0) AS pct_serious
FROM resolved GROUP BY cycle_month
"""

# Per account with any serious record: its earliest serious month and the greatest status in it.
DELINQUENCY_ALERTS_SQL = """
WITH first AS (SELECT account_id, MIN(cycle_month) AS alert_cycle_month FROM statements WHERE status >= 3 GROUP BY account_id)
SELECT f.account_id, f.alert_cycle_month, MAX(s.status) AS alert_status
FROM first f JOIN statements s ON s.account_id = f.account_id AND s.cycle_month = f.alert_cycle_month
GROUP BY f.account_id, f.alert_cycle_month
"""
