"""Additive per-feature attributions of a boosted-tree model (path-dependent tree Shapley values).

For one tree, the value of a coalition S of features at row x is the expected
leaf value when the features in S follow x and the others follow the training
cover at each split. Per leaf this is a product over the distinct features on
the leaf's path: an indicator ``o_j`` (x satisfies all of feature j's
conditions on the path) for j in S, and a cover fraction ``z_j`` for j not in
S. The Shapley value of feature i from that leaf is therefore

    v_leaf * sum_{S subset of U minus i} |S|! (d-|S|-1)! / d! * (o_i - z_i)
             * prod_{j in S} o_j * prod_{j not in S, j != i} z_j

with U the path's d distinct features. ``o`` only takes 2^d values and a leaf
of a depth-4 tree has d <= 4, so each leaf's contributions are tabulated once
on the driver for every match pattern (the model is small and bounded by its
tree count and depth). On the executors each Arrow batch of rows computes its
match pattern per leaf with vectorised comparisons, once for all rows that a tree
does not tell apart, and adds the looked-up contributions: no per-row Python.

The boosted model predicts ``sigmoid(2 * margin)`` with
``margin = sum_t w_t * tree_t(x)``, so attributions and the base value are
scaled by ``2 w_t`` to be in log-odds.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.boosting import feature_rows


@dataclass
class LeafTable:
    features: np.ndarray  # distinct feature indices on the path, shape (d,)
    conditions: list  # per distinct feature: list of (threshold, goes_left)
    contributions: np.ndarray  # shape (2^d, d): contribution per match pattern


@dataclass
class TreeTables:
    base_value: float  # expected log-odds of the ensemble
    trees: list  # for each tree, a LeafTable for every leaf (scaled to log-odds)

    @property
    def leaves(self) -> list:
        return [leaf for tree in self.trees for leaf in tree]


def _leaf_contributions(z: np.ndarray) -> np.ndarray:
    """Contribution table (2^d, d) of a leaf with unit value and zero fractions z."""
    d = len(z)
    weights = [math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)]
    table = np.zeros((2**d, d))
    for pattern in range(2**d):
        o = np.array([(pattern >> j) & 1 for j in range(d)], dtype=float)
        for i in range(d):
            others = [j for j in range(d) if j != i]
            total = 0.0
            for size in range(d):
                for subset in itertools.combinations(others, size):
                    inside = np.prod([o[j] for j in subset]) if subset else 1.0
                    rest = [j for j in others if j not in subset]
                    outside = np.prod([z[j] for j in rest]) if rest else 1.0
                    total += weights[size] * inside * outside
            table[pattern, i] = total * (o[i] - z[i])
    return table


def build_tables(nodes: pd.DataFrame, tree_weights: list[float]) -> TreeTables:
    """Walk every tree once on the driver and tabulate each leaf's contributions."""
    trees = []
    base = 0.0
    for tree_id, tree in nodes.groupby("treeID"):
        scale = 2.0 * tree_weights[int(tree_id)]
        by_id = {int(r.id): r for r in tree.itertuples(index=False)}
        leaves = []
        stack = [(0, [])]  # (node id, path of (feature, threshold, goes_left, fraction))
        while stack:
            node_id, path = stack.pop()
            node = by_id[node_id]
            if node.left < 0:
                feats = sorted({p[0] for p in path})
                conds = [[(p[1], p[2]) for p in path if p[0] == f] for f in feats]
                z = np.array([np.prod([p[3] for p in path if p[0] == f]) for f in feats]) if feats else np.zeros(0)
                value = scale * float(node.prediction)
                base += value * (float(np.prod(z)) if len(z) else 1.0)
                table = _leaf_contributions(z) * value if feats else np.zeros((1, 0))
                leaves.append(LeafTable(np.array(feats, dtype=int), conds, table))
                continue
            left, right = by_id[int(node.left)], by_id[int(node.right)]
            total = float(left.cover) + float(right.cover)
            lf = float(left.cover) / total if total > 0 else 0.5
            threshold = float(node.threshold[0])
            feature = int(node.feature)
            stack.append((int(node.left), path + [(feature, threshold, True, lf)]))
            stack.append((int(node.right), path + [(feature, threshold, False, 1.0 - lf)]))
        trees.append(leaves)
    return TreeTables(base, trees)


def attributions_of(x: np.ndarray, tables: TreeTables) -> np.ndarray:
    """Attribution matrix (rows, features) for a batch of feature rows; NaN goes right.

    Rows on the same side of all splits of a tree get the same from it, so its leaves
    are matched once for each such group of rows.
    """
    phi = np.zeros(x.shape)
    columns = np.ascontiguousarray(x.T)
    for leaves in tables.trees:
        splits = {(f, t) for leaf in leaves for f, conds in zip(leaf.features, leaf.conditions) for t, _ in conds}
        sides = np.zeros(len(x), dtype=np.int64)
        for k, (f, threshold) in enumerate(splits):
            sides |= (columns[f] <= threshold).astype(np.int64) << k
        if len(splits) < 16:  # a list with a place for each combination needs no sorting
            one = np.full(2 ** len(splits), -1)
            one[sides] = np.arange(len(x))
            found = np.flatnonzero(one >= 0)
            first = one[found]
            one[found] = np.arange(len(found))
            group = one[sides]
        else:
            _, first, group = np.unique(sides, return_index=True, return_inverse=True)
        phi += _tree_attributions(x[first], leaves)[group]
    return phi


def _tree_attributions(x: np.ndarray, leaves: list) -> np.ndarray:
    n, m = x.shape
    phi = np.zeros((n, m))
    for leaf in leaves:
        d = len(leaf.features)
        if d == 0:
            continue
        pattern = np.zeros(n, dtype=np.int64)
        for j, conds in enumerate(leaf.conditions):
            col = x[:, leaf.features[j]]
            ok = np.ones(n, dtype=bool)
            for threshold, goes_left in conds:
                with np.errstate(invalid="ignore"):
                    left = col <= threshold
                ok &= left if goes_left else ~left
            pattern |= ok.astype(np.int64) << j
        phi[:, leaf.features] += leaf.contributions[pattern]
    return phi


def tree_attributions(rows: DataFrame, tables: TreeTables, feature_names: list[str]) -> DataFrame:
    """Long table (id, feature, feature_value, attribution, base_value) for every row and feature."""
    width = len(feature_names)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phi = attributions_of(feature_rows(batch["features"], width), tables)
            lists = pa.ListArray.from_arrays(np.arange(len(phi) + 1, dtype=np.int32) * width, phi.reshape(-1))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["features"], lists], ["id", "features", "attributions"])

    # Tasks return one row for each account. Spark makes the long table, without Python strings.
    wide = rows.select(F.col("id").cast("long").alias("id"), "features").mapInArrow(
        per_batch, "id long, features array<double>, attributions array<double>"
    )
    zipped = F.arrays_zip(F.array(*[F.lit(name) for name in feature_names]), "features", "attributions")
    long = wide.select("id", F.inline(zipped).alias("feature", "feature_value", "attribution"))
    return long.select(
        "id", "feature", F.when(~F.isnan("feature_value"), F.col("feature_value")).alias("feature_value"), "attribution",
        F.lit(float(tables.base_value)).alias("base_value"),
    )


def attribution_summary(attributions: DataFrame, top: int = 12) -> DataFrame:
    """Features ranked by mean absolute attribution; the top ``top``."""
    from pyspark.sql import Window

    means = attributions.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    # One row per feature (22) from here on.
    ranked = means.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("mean_abs_attribution").desc(), F.col("feature").asc()))
    )
    return ranked.where(F.col("rank") <= top).select("feature", "mean_abs_attribution", F.col("rank").cast("long")).orderBy("rank")
