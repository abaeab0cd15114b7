"""Exact global positions and tiles without a single-partition stage.

A window ``row_number().over(Window.orderBy(...))`` moves every row to one task.
``global_position`` instead range-partitions the rows on the ordering (Spark
samples the bounds once), sorts each partition locally and tags every row with
its partition and its index inside the partition. That tagging is checkpointed
to the shared checkpoint folder so the partition assignment is fixed. The row
count of each partition (one small row per partition) is prefix-summed and
broadcast back, and a row's global position is its partition's offset plus its
local index. Equal sort keys always land in the same partition, and adding the
row's identity to the ordering lets a heavily tied value spread over many
partitions.

Tile rules on top of positions (``r`` = position, ``n`` = rows, ``k`` = tiles):

* ``ntile``: SQL NTILE; the first ``n mod k`` tiles get one extra row.
* ``quantile_tile``: ``max(1, ceil((r - 1) k / (n - 1)))``, 1 when ``n = 1``
  (the rank-based quantile cut used by charts).
* ``ceil_tile``: ``ceil(r k / n)`` (score deciles of the lift table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.numeric import ceil_div
from cardrisk.session import checkpoint_dir

_PART = "_rank_part"
_MONO = "_rank_mono"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _tag(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort on ``order``; tag rows with partition and local index; freeze."""
    checkpoint_dir(df.sparkSession)
    return (
        df.repartitionByRange(_partitions(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def global_position(
    df: DataFrame,
    order: list[Column],
    position_col: str = "position",
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the exact 1-based position of each row in ``order`` (and optionally the row count).

    ``order`` must be a total order for a deterministic answer; rows tied on all
    of it get consecutive positions in an unspecified order.
    """
    tagged = _tag(df, order, partitions)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rank_rows"))
    # One row per partition: the offset table is bounded by the partition count.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART,
        F.coalesce(F.sum("_rank_rows").over(before), F.lit(0)).cast("long").alias("_rank_offset"),
        F.sum("_rank_rows").over(Window.partitionBy()).cast("long").alias("_rank_total"),
    )
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), _LOCAL_BITS)
    out = tagged.join(F.broadcast(offsets), _PART).withColumn(
        position_col, (F.col("_rank_offset") + local + F.lit(1)).cast("long")
    )
    if total_col:
        out = out.withColumn(total_col, F.col("_rank_total"))
    return out.drop(_PART, _MONO, "_rank_offset", "_rank_total")


def ntile(position: Column | str, n: Column | str, k: int) -> Column:
    """SQL NTILE(k) from a 1-based position among n rows."""
    r = (F.col(position) if isinstance(position, str) else position).cast("long")
    n = (F.col(n) if isinstance(n, str) else n).cast("long")
    q = (n - n % k) / k
    q = q.cast("long")
    m = n % k
    big = m * (q + 1)
    first = ((r - 1) - (r - 1) % (q + 1)) / (q + 1) + 1
    rest_r = r - 1 - big
    rest = m + F.when(q > 0, (rest_r - rest_r % q) / q).otherwise(F.lit(0)) + 1
    return F.when(r <= big, first).otherwise(rest).cast("long")


def quantile_tile(position: Column | str, n: Column | str, k: int) -> Column:
    """``max(1, ceil((r - 1) k / (n - 1)))``; 1 when n = 1."""
    r = (F.col(position) if isinstance(position, str) else position).cast("long")
    n = (F.col(n) if isinstance(n, str) else n).cast("long")
    tile = ceil_div((r - 1) * k, n - 1)
    return F.when(n <= 1, F.lit(1).cast("long")).otherwise(F.greatest(F.lit(1).cast("long"), tile))


def ceil_tile(position: Column | str, n: Column | str, k: int) -> Column:
    """``ceil(r k / n)``."""
    r = (F.col(position) if isinstance(position, str) else position).cast("long")
    n = (F.col(n) if isinstance(n, str) else n).cast("long")
    return ceil_div(r * k, n)


def running_totals(
    df: DataFrame,
    order: list[Column],
    sums: list[str],
    position_col: str = "position",
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the position and, for each column in ``sums``, its inclusive running total ``cum_<col>``.

    Same scheme as ``global_position``: running sums inside each range partition
    plus the prefix-summed totals of the earlier partitions.
    """
    tagged = _tag(df, order, partitions)
    totals = tagged.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_rank_rows"), *[F.sum(c).alias(f"_part_{c}") for c in sums]
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PART,
        F.coalesce(F.sum("_rank_rows").over(before), F.lit(0)).cast("long").alias("_rank_offset"),
        F.sum("_rank_rows").over(Window.partitionBy()).cast("long").alias("_rank_total"),
        *[F.coalesce(F.sum(f"_part_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    inside = Window.partitionBy(_PART).orderBy(_MONO).rowsBetween(Window.unboundedPreceding, 0)
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), _LOCAL_BITS)
    out = tagged.withColumns({f"_loc_{c}": F.sum(c).over(inside) for c in sums})
    out = out.join(F.broadcast(offsets), _PART).withColumn(
        position_col, (F.col("_rank_offset") + local + F.lit(1)).cast("long")
    )
    out = out.withColumns({f"cum_{c}": F.col(f"_off_{c}") + F.col(f"_loc_{c}") for c in sums})
    if total_col:
        out = out.withColumn(total_col, F.col("_rank_total"))
    drop = [_PART, _MONO, "_rank_offset", "_rank_total"] + [f"_off_{c}" for c in sums] + [f"_loc_{c}" for c in sums]
    return out.drop(*drop)
