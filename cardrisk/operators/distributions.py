"""Utilization tiles, the status x quintile matrix and limit histograms.

Tiles rest on ``ranking.global_position`` (exact, no single-partition stage).
Histogram bounds are one tiny aggregate per outcome class; bins are computed
row by row and counted with a map-side combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.codes import STATUS_LABELS
from cardrisk.functions.numeric import clip, round_half_away
from cardrisk.operators.cohorts import TARGET
from cardrisk.operators.prepare import CLEAN_ACCOUNTS_SQL
from cardrisk.operators.ranking import global_position, ntile, quantile_tile

# Full tie-break after (utilization, id): repeated ids with different rows still get a fixed order.
_TIE_BREAK = ["default_next_month", "limit_bal", "pay_1", "bill_amt1"]


def utilization_order(nulls_last: bool = True) -> list:
    u = F.col("utilization")
    first = u.asc_nulls_last() if nulls_last else u.asc_nulls_first()
    return [first, F.col("id").asc()] + [F.col(c).asc_nulls_last() for c in _TIE_BREAK]


def utilization_rank(clean: DataFrame) -> DataFrame:
    """Exact 1-based position of every row by utilization (NULLs last), then id."""
    cols = ["id", "utilization", *_TIE_BREAK]
    ranked = global_position(clean.select(*cols), utilization_order())
    return ranked.select(F.col("id").cast("long"), "utilization", "position")


def utilization_deciles(clean: DataFrame, k: int = 10) -> DataFrame:
    """Default rate by NTILE(k) over utilization (NULLs last, then id), with each tile's range."""
    cols = ["id", "utilization", *_TIE_BREAK]
    ranked = global_position(clean.select(*cols), utilization_order(), total_col="_n")
    tiled = ranked.withColumn("utilization_decile", ntile("position", "_n", k))
    return (
        tiled.groupBy("utilization_decile")
        .agg(
            F.min("utilization").alias("_umin"),
            F.max("utilization").alias("_umax"),
            F.count(F.lit(1)).alias("customers"),
            (F.lit(100.0) * F.avg(TARGET)).alias("_rate"),
        )
        .select(
            F.col("utilization_decile").cast("long"),
            round_half_away("_umin", 2).alias("util_min"),
            round_half_away("_umax", 2).alias("util_max"),
            "customers",
            round_half_away("_rate", 2).alias("default_rate_pct"),
        )
        .orderBy("utilization_decile")
    )


def _quantile_tiles(clean: DataFrame, k: int, extra: list[str], tile_col: str) -> DataFrame:
    cols = ["id", "utilization", *sorted(set(_TIE_BREAK + extra))]
    present = clean.select(*cols).where(F.col("utilization").isNotNull())
    ranked = global_position(present, utilization_order(), total_col="_n")
    return ranked.withColumn(tile_col, quantile_tile("position", "_n", k))


def utilization_curve(clean: DataFrame, k: int = 10) -> DataFrame:
    """Default rate per rank-based quantile tile of utilization (NULL utilization dropped)."""
    tiled = _quantile_tiles(clean, k, [], "util_decile")
    return (
        tiled.groupBy("util_decile")
        .agg((F.lit(100.0) * F.avg(TARGET)).alias("default_rate_pct"))
        .select(F.col("util_decile").cast("long"), "default_rate_pct")
        .orderBy("util_decile")
    )


def status_utilization_matrix(clean: DataFrame, k: int = 5) -> DataFrame:
    """Default rate by latest status (clipped to [-1, 3]) x utilization quintile; always five rows."""
    spark = clean.sparkSession
    tiled = _quantile_tiles(clean, k, ["pay_1"], "quintile")
    status = clip(F.col("pay_1"), -1, 3).cast("int")
    cells = (
        tiled.where(F.col("pay_1").isNotNull())
        .groupBy(status.alias("status_code"))
        .pivot("quintile", list(range(1, k + 1)))
        .agg(F.lit(100.0) * F.avg(TARGET))
    )
    domain = spark.createDataFrame(
        [(code, label, pos) for pos, (code, label) in enumerate(STATUS_LABELS.items())],
        "status_code int, status string, _pos int",
    )
    # The domain holds five rows by construction.
    out = F.broadcast(domain).join(cells, "status_code", "left")
    return out.orderBy("_pos").select(
        "status", *[F.col(str(q)).cast("double").alias(f"Q{q}") for q in range(1, k + 1)]
    )


def density_histogram(df: DataFrame, value: str, by: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram per group over the group's own range; every bin appears.

    Bin b holds lo + (b-1)w <= x < lo + b*w, the last bin also x = hi; a constant
    group is widened to [x - 0.5, x + 0.5]. density = count / (group rows * w).
    """
    rows = df.select(F.col(by).alias("_g"), F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    bounds = rows.groupBy("_g").agg(
        F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"), F.count(F.lit(1)).alias("_rows")
    )
    bounds = bounds.select(
        "_g",
        "_rows",
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / float(bins))
    # One row per group of the (few-valued) grouping column.
    b = F.broadcast(bounds)
    lo, w = F.col("_lo"), F.col("_w")
    guess = (F.floor((F.col("_x") - lo) / w) + 1).cast("long")
    guess = F.least(F.greatest(guess, F.lit(1).cast("long")), F.lit(bins).cast("long"))
    edge_lo = lo + (guess - 1).cast("double") * w
    edge_hi = lo + guess.cast("double") * w
    fixed = (
        F.when(F.col("_x") < edge_lo, guess - 1).when((F.col("_x") >= edge_hi) & (guess < bins), guess + 1).otherwise(guess)
    )
    counts = (
        rows.join(b, "_g")
        .withColumn("bin", F.least(F.greatest(fixed, F.lit(1).cast("long")), F.lit(bins).cast("long")))
        .groupBy("_g", "bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(bins).cast("long"))))
    out = grid.join(counts, ["_g", "bin"], "left").select(
        F.col("_g").alias(by),
        "bin",
        (F.col("_lo") + (F.col("bin") - 1).cast("double") * F.col("_w")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin").cast("double") * F.col("_w")).alias("bin_hi"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.try_divide(F.coalesce("customers", F.lit(0)).cast("double"), F.col("_rows") * F.col("_w")).alias("density"),
    )
    return out.orderBy(by, "bin")


def limit_distribution(clean: DataFrame, bins: int = 40) -> DataFrame:
    """Density of the credit limit in thousands, separately for defaulters and non-defaulters."""
    scaled = clean.select(F.col(TARGET).cast("int").alias(TARGET), (F.col("limit_bal") / 1000.0).alias("x"))
    return density_histogram(scaled, "x", TARGET, bins)


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_CLEAN = f"WITH clean AS ({CLEAN_ACCOUNTS_SQL})"
_ORDER = "utilization ASC NULLS LAST, id ASC, default_next_month ASC NULLS LAST, limit_bal ASC NULLS LAST, pay_1 ASC NULLS LAST, bill_amt1 ASC NULLS LAST"

# Position of every row by utilization then id.
UTILIZATION_RANK_SQL = f"""{_CLEAN}
SELECT id, utilization, ROW_NUMBER() OVER (ORDER BY {_ORDER}) AS position FROM clean
"""

_QTILE = "CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST(ceil((r - 1) * {k} / (n - 1)) AS BIGINT)) END"

# Rank-based quantile deciles of utilization.
UTILIZATION_CURVE_SQL = f"""{_CLEAN},
p AS (SELECT *, ROW_NUMBER() OVER (ORDER BY {_ORDER}) AS r, COUNT(*) OVER () AS n FROM clean WHERE utilization IS NOT NULL)
SELECT {_QTILE.format(k=10)} AS util_decile, 100.0 * AVG(default_next_month) AS default_rate_pct
FROM p GROUP BY 1 ORDER BY 1
"""

# Latest status x utilization quintile.
STATUS_UTILIZATION_MATRIX_SQL = f"""{_CLEAN},
p AS (SELECT *, ROW_NUMBER() OVER (ORDER BY {_ORDER}) AS r, COUNT(*) OVER () AS n FROM clean WHERE utilization IS NOT NULL),
t AS (SELECT default_next_month, {_QTILE.format(k=5)} AS q,
             CASE WHEN pay_1 < -1 THEN -1 WHEN pay_1 > 3 THEN 3 ELSE pay_1 END AS code
      FROM p WHERE pay_1 IS NOT NULL),
dom AS (SELECT * FROM (VALUES (-1, 'Paid in full', 0), (0, 'Revolving', 1), (1, '1 mo late', 2),
                              (2, '2 mo late', 3), (3, '3+ mo late', 4)) AS v(code, status, pos))
SELECT dom.status,
       100.0 * AVG(CASE WHEN q = 1 THEN default_next_month END) AS Q1,
       100.0 * AVG(CASE WHEN q = 2 THEN default_next_month END) AS Q2,
       100.0 * AVG(CASE WHEN q = 3 THEN default_next_month END) AS Q3,
       100.0 * AVG(CASE WHEN q = 4 THEN default_next_month END) AS Q4,
       100.0 * AVG(CASE WHEN q = 5 THEN default_next_month END) AS Q5
FROM dom LEFT JOIN t ON dom.code = t.code GROUP BY dom.status, dom.pos ORDER BY dom.pos
"""

# Limit histogram, 40 bins per outcome class.
LIMIT_DISTRIBUTION_SQL = f"""{_CLEAN},
x AS (SELECT default_next_month AS g, limit_bal / 1000.0 AS x FROM clean WHERE limit_bal IS NOT NULL),
b0 AS (SELECT g, MIN(x) AS lo0, MAX(x) AS hi0, COUNT(*) AS n FROM x GROUP BY g),
b AS (SELECT g, n, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
bw AS (SELECT *, (hi - lo) / 40.0 AS w FROM b),
grid AS (SELECT g, n, lo, hi, w, CAST(range AS BIGINT) AS bin, lo + (range - 1) * w AS bin_lo, lo + range * w AS bin_hi
         FROM bw, range(1, 41))
SELECT grid.g AS default_next_month, grid.bin, grid.bin_lo, grid.bin_hi,
       COUNT(x.x) AS customers, COUNT(x.x) / (grid.n * grid.w) AS density
FROM grid LEFT JOIN x ON x.g = grid.g AND x.x >= grid.bin_lo AND (x.x < grid.bin_hi OR (grid.bin = 40 AND x.x <= grid.hi))
GROUP BY grid.g, grid.bin, grid.bin_lo, grid.bin_hi, grid.n, grid.w ORDER BY 1, 2
"""
