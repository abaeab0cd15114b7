"""Applying the account change feed to the snapshot.

Changes are inserts (I), updates (U) and deletes (D) of four attributes, with
NULL meaning "unchanged". They arrive late and repeated, so the result is
defined by effect order (``changed_at``, ties by ``change_id``), never by
arrival order:

* U sets its non-NULL values on an existing account; on an absent one it is ignored.
* I creates an absent account (values not given are NULL), else acts as U.
* D removes the account.

The fold is expressed with window functions over each account's changes, one
shuffle on ``account_id`` that the joins and aggregations after it reuse:

* whether the account exists before a change is decided by the last I or D
  before it (or by the snapshot when there is none);
* a D, or an I on an absent account, starts a new "epoch" of the account;
* an attribute's final value is the last non-NULL value set by an applied
  change in the final epoch, else the snapshot value when there never was a
  reset, else NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ["limit_bal", "education", "marriage", "age"]
ATTRIBUTE_TYPES = {"limit_bal": "double", "education": "int", "marriage": "int", "age": "int"}
VALID_OPS = ("I", "U", "D")


def snapshot_start(accounts: DataFrame) -> DataFrame:
    """One starting row per account id; repeated ids with different values keep one consistent row."""
    best = F.max(F.struct(*[F.col(a).cast(ATTRIBUTE_TYPES[a]).alias(a) for a in ATTRIBUTES])).alias("_s")
    return accounts.groupBy(F.col("id").cast("long").alias("account_id")).agg(best).select(
        "account_id", *[F.col(f"_s.{a}").alias(f"start_{a}") for a in ATTRIBUTES]
    )


def normalize_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (copies collapse) with the op trimmed and upper-cased in ``op_norm``."""
    deduped = changes.dropDuplicates(["change_id"])
    return deduped.withColumn("op_norm", F.upper(F.trim(F.col("op"))))


def valid_changes(changes: DataFrame, as_of=None) -> DataFrame:
    rows = normalize_changes(changes).where(F.col("op_norm").isin(*VALID_OPS))
    if as_of is not None:
        rows = rows.where(F.col("changed_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return rows.select(
        F.col("account_id").cast("long"),
        F.col("change_id").cast("long"),
        "changed_at",
        F.col("op_norm").alias("op"),
        *[F.col(a).cast(ATTRIBUTE_TYPES[a]).alias(a) for a in ATTRIBUTES],
    )


def quarantined_changes(changes: DataFrame) -> DataFrame:
    """Changes whose op is not I, U or D after trimming, with the reason."""
    return (
        normalize_changes(changes)
        .where(~F.col("op_norm").isin(*VALID_OPS) | F.col("op_norm").isNull())
        .drop("op_norm")
        .withColumn("reason", F.lit("unknown op"))
    )


def _order() -> list[Column]:
    return [F.col("changed_at"), F.col("change_id")]


def change_steps(start: DataFrame, changes: DataFrame) -> DataFrame:
    """Each change with ``exists_before``, ``applied``, ``exists_after`` and its ``epoch``."""
    keyed = changes.join(
        start.select("account_id", F.lit(True).alias("_start_exists")), "account_id", "left"
    ).withColumn("_start_exists", F.coalesce("_start_exists", F.lit(False)))
    w = Window.partitionBy("account_id").orderBy(*_order())
    last_id_op = F.last(F.when(F.col("op").isin("I", "D"), F.col("op")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    steps = keyed.withColumn(
        "exists_before", F.when(last_id_op.isNull(), F.col("_start_exists")).otherwise(last_id_op == F.lit("I"))
    )
    op = F.col("op")
    steps = steps.withColumns(
        {
            "applied": (op == "I") | (op == "D") | ((op == "U") & F.col("exists_before")),
            "exists_after": F.when(op == "I", True).when(op == "D", False).otherwise(F.col("exists_before")),
            "_reset": ((op == "D") | ((op == "I") & ~F.col("exists_before"))).cast("int"),
        }
    )
    steps = steps.withColumn("epoch", F.sum("_reset").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return steps.drop("_reset")


def apply_changes(accounts: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """Each account's current attributes after applying the change feed (in effect order)."""
    start = snapshot_start(accounts)
    steps = change_steps(start, valid_changes(changes, as_of))
    whole = Window.partitionBy("account_id")
    steps = steps.withColumn("_final_epoch", F.max("epoch").over(whole))
    order = F.struct(*_order())
    setter = F.col("applied") & (F.col("op") != "D") & (F.col("epoch") == F.col("_final_epoch"))
    aggs = [
        F.max_by("exists_after", order).alias("_exists"),
        F.max("_final_epoch").alias("_epoch"),
        F.max(F.when(F.col("applied"), F.col("changed_at"))).alias("last_changed_at"),
    ]
    for a in ATTRIBUTES:
        sets = setter & F.col(a).isNotNull()
        aggs.append(F.max_by(F.when(sets, F.col(a)), F.when(sets, order)).alias(f"_set_{a}"))
        aggs.append(F.max(sets).alias(f"_has_{a}"))
    folded = steps.groupBy("account_id").agg(*aggs)
    # Accounts without changes keep their snapshot row; accounts only in the feed exist if created.
    out = start.withColumn("_in_start", F.lit(True)).join(folded, "account_id", "full")
    out = out.withColumn(
        "_alive", F.when(F.col("_exists").isNull(), F.coalesce(F.col("_in_start"), F.lit(False))).otherwise(F.col("_exists"))
    ).where(F.col("_alive"))
    cols = [F.col("account_id").cast("long").alias("id")]
    for a in ATTRIBUTES:
        value = (
            F.when(F.coalesce(F.col(f"_has_{a}"), F.lit(False)), F.col(f"_set_{a}"))
            .when(F.coalesce(F.col("_epoch"), F.lit(0)) == 0, F.col(f"start_{a}"))
            .otherwise(F.lit(None))
        )
        cols.append(value.cast(ATTRIBUTE_TYPES[a]).alias(a))
    cols.append(F.col("last_changed_at"))
    return out.select(*cols)


def attribute_history(accounts: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """Versions of each account's attributes with validity intervals (valid_to NULL = current)."""
    start = snapshot_start(accounts)
    steps = change_steps(start, valid_changes(changes, as_of)).join(start, "account_id", "left")
    in_epoch = Window.partitionBy("account_id", "epoch").orderBy(*_order()).rowsBetween(Window.unboundedPreceding, 0)
    setter = F.col("applied") & (F.col("op") != "D")
    values = {}
    for a in ATTRIBUTES:
        last_set = F.last(F.when(setter, F.col(a)), ignorenulls=True).over(in_epoch)
        values[f"v_{a}"] = F.coalesce(last_set, F.when(F.col("epoch") == 0, F.col(f"start_{a}")))
    applied = steps.where("applied").withColumns(values)
    by_account = Window.partitionBy("account_id").orderBy(*_order())
    applied = applied.withColumn("valid_to", F.lead("changed_at").over(by_account))
    versions = applied.where(F.col("op") != "D").select(
        F.col("account_id").alias("id"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        *[F.col(f"v_{a}").cast(ATTRIBUTE_TYPES[a]).alias(a) for a in ATTRIBUTES],
    )
    first_event = applied.groupBy("account_id").agg(F.min("changed_at").alias("_first"))
    initial = start.join(first_event, "account_id", "left").select(
        F.col("account_id").alias("id"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.col("_first").alias("valid_to"),
        *[F.col(f"start_{a}").cast(ATTRIBUTE_TYPES[a]).alias(a) for a in ATTRIBUTES],
    )
    return initial.unionByName(versions).withColumn("is_current", F.col("valid_to").isNull())


def late_change_report(changes: DataFrame, accounts: DataFrame, late_days: int = 7) -> DataFrame:
    """Per month of effect: rows, repeats, late arrivals, orphans and malformed ops."""
    per_change = changes.groupBy("change_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("account_id").alias("account_id"),
        F.first("op").alias("op"),
        F.first("changed_at").alias("changed_at"),
        F.first("received_at").alias("received_at"),
    )
    known = accounts.select(F.col("id").cast("long").alias("account_id")).distinct().withColumn("_known", F.lit(True))
    flagged = per_change.join(known, "account_id", "left")
    norm = F.upper(F.trim(F.col("op")))
    late = F.col("received_at") > F.col("changed_at") + F.make_dt_interval(F.lit(late_days))
    bad_op = ~norm.isin(*VALID_OPS) | (F.col("op") != norm)
    return flagged.groupBy(F.trunc("changed_at", "month").cast("date").alias("month")).agg(
        F.sum("_copies").cast("long").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.count(F.when(late, 1)).cast("long").alias("late_changes"),
        F.count(F.when(F.col("_known").isNull(), 1)).cast("long").alias("orphan_changes"),
        F.count(F.when(bad_op, 1)).cast("long").alias("bad_op"),
    )


def refresh_snapshot(accounts: DataFrame, current: DataFrame) -> DataFrame:
    """Snapshot rows of surviving ids with their current attributes; rows of deleted ids are dropped."""
    attrs = current.select(F.col("id").cast("long").alias("_cid"), *[F.col(a).alias(f"_new_{a}") for a in ATTRIBUTES])
    joined = accounts.join(attrs, F.col("id") == F.col("_cid"), "inner")
    return joined.select(
        *[F.col(f"_new_{c}").alias(c) if c in ATTRIBUTES else F.col(c) for c in accounts.columns]
    )


# --- reference SQL (DuckDB) ---------------------------------------------------------------

# Late, repeated, orphaned and malformed changes per month of effect (7 days' grace).
LATE_CHANGE_REPORT_SQL = """
WITH c AS (SELECT change_id, COUNT(*) AS copies, any_value(account_id) AS account_id, any_value(op) AS op,
                  any_value(changed_at) AS changed_at, any_value(received_at) AS received_at
           FROM account_changes GROUP BY change_id),
f AS (SELECT c.*, k.id IS NULL AS orphan FROM c LEFT JOIN (SELECT DISTINCT id FROM card_accounts) k ON c.account_id = k.id)
SELECT CAST(date_trunc('month', changed_at) AS DATE) AS month,
       CAST(SUM(copies) AS BIGINT) AS rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows,
       COUNT(*) FILTER (WHERE received_at > changed_at + INTERVAL 7 DAY) AS late_changes,
       COUNT(*) FILTER (WHERE orphan) AS orphan_changes,
       COUNT(*) FILTER (WHERE upper(trim(op)) NOT IN ('I', 'U', 'D') OR op <> upper(trim(op))) AS bad_op
FROM f GROUP BY 1
"""
