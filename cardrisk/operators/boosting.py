"""Gradient-boosted trees for a yes-or-no outcome, grown by short passes over packed rows.

Each feature is cut into at most ``BINS`` ranges once. The ranges of several features
then share one small number, so one count over that number gives the histograms of all of
them. A level of a tree takes one Spark job: every task adds up weights and residuals per
node and range over its rows, and only these sums reach the driver, which picks the splits.
Of two sister nodes only the lighter one is counted; the other has the rest of their parent.
A table of at most ``BLOCK_ROWS`` rows lies in one task, which then grows all trees in one job.

The loss is the binomial deviance in the form that MLlib uses: labels are -1 and 1, the
first tree fits them directly, later ones fit ``4y / (1 + exp(2ym))`` at the margin m and
count ``rate`` times, and the probability is ``1 / (1 + exp(-2m))``.

Residuals and weights are rounded to a unit so small that their sums stay exact. Order and
partitioning of the rows thus don't matter: equal rows and settings give equal trees.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

BINS = 32
EDGE_ROWS = 50_000  # candidate thresholds come from about so many rows, picked by hash; every row trains
GROUP_CELLS = 1024  # one number holds the ranges of features with at most so many combinations; their sums fit a core's cache
BLOCK_ROWS = 20_000  # small enough to spread evenly over tasks
MAX_DEPTH = 6  # the answers to all splits of a tree fit into one 64-bit number
KEEP = 4  # margins are kept after so many trees; reading and writing them takes longer than adding up a few trees
REBASE = 48  # after so many trees, margins start again from the stored rows, which keeps lineages short

# What trees read in place of a missing input, in training, scoring and attribution alike.
# It lies below all real values, so a split can set missing inputs apart.
MISSING_INPUT = -1e9


def feature_rows(features: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of feature lists as a matrix, missing values filled."""
    x = features.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(features), width)
    return np.where(np.isnan(x), MISSING_INPUT, x)


def candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """At most ``BINS - 1`` thresholds that lie between values and part them evenly."""
    ordered = np.sort(values)
    distinct = np.unique(ordered)
    if len(distinct) <= BINS:
        return (distinct[:-1] + distinct[1:]) / 2
    cuts = np.unique(ordered[np.arange(1, BINS) * len(ordered) // BINS])
    after = np.searchsorted(distinct, cuts, side="right")
    return ((cuts + distinct[np.minimum(after, len(distinct) - 1)]) / 2)[after < len(distinct)]


@dataclass(frozen=True)
class Packing:
    """How the ranges of all features are packed into a few numbers for each row."""

    edges: tuple[np.ndarray, ...]  # ascending thresholds of each feature
    groups: tuple[tuple[int, ...], ...]  # the features that share a number

    @classmethod
    def of(cls, edges: list[np.ndarray]) -> Packing:
        groups: list[list[int]] = []
        cells: list[int] = []
        for f in sorted(range(len(edges)), key=lambda f: -len(edges[f])):
            size = len(edges[f]) + 1
            g = next((g for g, used in enumerate(cells) if used * size <= GROUP_CELLS), len(groups))
            if g == len(groups):
                groups.append([])
                cells.append(1)
            groups[g].append(f)
            cells[g] *= size
        return cls(tuple(edges), tuple(map(tuple, groups)))

    def shape(self, group: int) -> tuple[int, ...]:
        return tuple(len(self.edges[f]) + 1 for f in self.groups[group])

    def codes(self, x: np.ndarray) -> np.ndarray:
        """The packed numbers of feature rows, one line for each group."""
        ranges = [np.searchsorted(edges, x[:, f]) for f, edges in enumerate(self.edges)]
        return np.array([np.ravel_multi_index([ranges[f] for f in features], self.shape(g))
                         for g, features in enumerate(self.groups)], dtype=np.uint16)

    def answers(self, splits: dict[int, tuple[int, int]]) -> list[tuple[int, np.ndarray]]:
        """For each group in use, a table from its number to the splits that send such a row right, as bits.

        ``splits`` maps bits, which are the nodes if there is one tree, to a feature and the last range that goes left.
        """
        tables = []
        kind = np.uint16 if max(splits, default=0) < 16 else np.int64  # short numbers are read faster
        for g, features in enumerate(self.groups):
            asked = {node: s for node, s in splits.items() if s[0] in features}
            if asked:
                ranges = np.indices(self.shape(g)).reshape(len(features), -1)
                tables.append((g, sum((ranges[features.index(f)] > last).astype(kind) << kind(node)
                                      for node, (f, last) in asked.items())))
        return tables


def _descend(bits: np.ndarray, level: int) -> np.ndarray:
    node = np.zeros(len(bits), dtype=np.int64)
    for _ in range(level):
        node = 2 * node + 1 + (bits >> node & 1)
    return node - (2**level - 1)


@cache
def _descents(level: int) -> np.ndarray:
    return _descend(np.arange(2 ** (2**level - 1)), level).astype(np.uint8)


def answers_of(codes: np.ndarray, answers: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The splits that send each row right, as bits."""
    bits = np.zeros(codes.shape[1], dtype=answers[0][1].dtype if answers else np.int64)
    for g, table in answers:
        bits |= table[codes[g]]
    return bits


def places(bits: np.ndarray, level: int) -> np.ndarray:
    """Where each row stands among the nodes of a level, from the left. Below a leaf, rows go left."""
    return _descents(level)[bits] if level <= 4 else _descend(bits, level)


@dataclass(frozen=True)
class Tree:
    """Nodes are numbered by level from 0; the children of k are 2k + 1 and 2k + 2."""

    weight: float
    depth: int
    splits: dict[int, tuple[int, int]]  # node -> feature and last range that goes left
    means: dict[int, float]
    covers: dict[int, float]

    def values(self) -> np.ndarray:
        """The weighted prediction at each place of the lowest level."""
        found = np.zeros(2**self.depth)
        for node, mean in self.means.items():
            if node not in self.splits:
                while node < 2**self.depth - 1:
                    node = 2 * node + 1
                found[node - (2**self.depth - 1)] = self.weight * mean
        return found


def steps(trees: list[Tree], packing: Packing) -> list[tuple]:
    """What ``add_trees`` needs to know. Trees whose splits fit into one number are asked together."""
    together: list[list[tuple[int, Tree]]] = []
    end = 64
    for tree in trees:
        splits = 2**tree.depth - 1
        if end + splits > 63:
            together.append([])
            end = 0
        together[-1].append((end, tree))
        end += splits
    return [(packing.answers({start + node: split for start, tree in some for node, split in tree.splits.items()}),
             [(start, tree.depth, tree.values()) for start, tree in some]) for some in together]


def add_trees(margin: np.ndarray, codes: np.ndarray, grown: list[tuple]) -> np.ndarray:
    for answers, trees in grown:
        bits = answers_of(codes, answers)
        for start, depth, values in trees:
            own = 2 ** (2**depth - 1) - 1 & np.iinfo(bits.dtype).max
            margin = margin + values[places(bits >> start & own, depth)]
    return margin


# --- work inside tasks -------------------------------------------------------------------

def _pack(batches: Iterator[pa.RecordBatch], packing: Packing) -> Iterator[pa.RecordBatch]:
    def block(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = [np.concatenate(p, axis=-1).tobytes() for p in zip(*parts)]
        return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], ["codes", "draw", "signed"])

    parts, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            codes = packing.codes(feature_rows(batch["features"], len(packing.edges)))
            draw = batch["draw"].to_numpy(zero_copy_only=False).astype(np.uint32)
            parts.append((codes, draw, batch["signed"].to_numpy(zero_copy_only=False)))
            rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield block(parts)
            parts, rows = [], 0
    if parts:
        yield block(parts)


def _unpack(block, packing: Packing) -> tuple[np.ndarray, ...]:
    """Packed numbers (a line for each group), draws, weights signed by the label, and margins of 0."""
    draw = np.frombuffer(block["draw"], np.uint32)
    codes = np.frombuffer(block["codes"], np.uint16).reshape(len(packing.groups), len(draw))
    return codes, draw, np.frombuffer(block["signed"], float), np.zeros(len(draw))


def _advance(blocks: Iterator[tuple[np.ndarray, ...]], packing: Packing, trees: list[Tree]) -> Iterator[tuple[np.ndarray, ...]]:
    grown = steps(trees, packing)
    for codes, draw, signed, margin in blocks:
        yield codes, draw, signed, add_trees(margin, codes, grown)


@dataclass(frozen=True)
class Pass:
    """Sums over some nodes of a level: weights and weighted residuals by node, feature and range."""

    packing: Packing
    recent: list[Tree]  # those that the margins lack
    splits: dict[int, tuple[int, int]]
    level: int
    counted: list[int]  # places of the nodes to sum up
    first: bool
    unit: float
    factor: int  # odd; it mixes the rows' draws anew for each tree
    row_sample: float

    def __call__(self, blocks: Iterator[tuple[np.ndarray, ...]]) -> Iterator[np.ndarray]:
        nodes = len(self.counted)
        slots = np.full(2**self.level, -1)
        slots[self.counted] = np.arange(nodes)
        answers = self.packing.answers(self.splits)
        sizes = [math.prod(self.packing.shape(g)) for g in range(len(self.packing.groups))]
        joint = [np.zeros((2, nodes * size)) for size in sizes]
        for codes, draw, signed, margin in _advance(blocks, self.packing, self.recent):
            slot = slots[places(answers_of(codes, answers), self.level)]
            taken = slot >= 0
            if self.row_sample < 1:
                taken &= draw * np.uint32(self.factor) < np.uint32(self.row_sample * 2**32)
            taken = np.flatnonzero(taken)
            slot, signed, margin = slot[taken], signed[taken], margin[taken]
            weight, label = np.abs(signed), np.sign(signed)
            residual = label if self.first else 4 * label / (1 + np.exp(2 * label * margin))
            rounded = [np.rint(v / self.unit) * self.unit for v in (weight, weight * residual)]
            for g, size in enumerate(sizes):
                cell = slot * size + codes[g][taken]
                for k, v in enumerate(rounded):
                    joint[g][k] += np.bincount(cell, v, minlength=nodes * size)
        out = np.zeros((2, nodes, len(self.packing.edges), BINS))
        for g, features in enumerate(self.packing.groups):
            sums = joint[g].reshape(2, nodes, *self.packing.shape(g))
            for axis, f in enumerate(features, 2):
                others = tuple(a for a in range(2, sums.ndim) if a != axis)
                out[:, :, f, : sums.shape[axis]] = sums.sum(axis=others)
        yield out


# --- choosing splits ---------------------------------------------------------------------

def best_split(sums: np.ndarray, allowed: np.ndarray) -> tuple[int, int] | None:
    """The allowed feature and range that lower a node's variance most; None if no split does."""
    left = sums.cumsum(axis=-1)[..., :-1]
    whole = sums.sum(axis=-1, keepdims=True)
    right = whole - left
    both = (left[0] > 0) & (right[0] > 0) & allowed[:, None]
    if not both.any():
        return None
    before = whole[1, 0, 0] ** 2 / whole[0, 0, 0]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(both, left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - before, -np.inf)
    feature, last = np.unravel_index(np.argmax(gain), gain.shape)
    return (int(feature), int(last)) if gain[feature, last] > 1e-12 * before else None


def _grow(sum_up: Callable[[Pass], np.ndarray], recent: list[Tree], packing: Packing, rng: np.random.Generator, *, weight: float, first: bool, depth: int, unit: float,
          row_sample: float, feature_sample: float) -> Tree:
    splits: dict[int, tuple[int, int]] = {}
    means: dict[int, float] = {}
    covers: dict[int, float] = {}
    factor = int(rng.integers(2**31)) * 2 + 1
    width = len(packing.edges)
    parents: dict[int, np.ndarray] = {}
    for level in range(depth):
        first_node = 2**level - 1
        counted = [min(2 * k + 1, 2 * k + 2, key=covers.__getitem__) for k in sorted(parents) if k in splits] if level else [0]
        if not counted:
            break
        one_pass = Pass(packing, recent, splits, level, [k - first_node for k in counted], first, unit, factor, row_sample)
        sums = sum_up(one_pass)
        found_sums = {node: sums[:, k] for k, node in enumerate(counted)}
        if level:
            found_sums |= {node + 1 if node % 2 else node - 1: parents[(node - 1) // 2] - own for node, own in found_sums.items()}
        parents = found_sums
        splits = dict(splits)
        for node, of_node in sorted(found_sums.items()):
            total = of_node[:, 0].sum(axis=-1)
            covers[node], means[node] = float(total[0]), float(total[1] / total[0]) if total[0] else 0.0
            allowed = rng.permutation(width) < math.ceil(feature_sample * width)
            found = best_split(of_node, allowed) if total[0] else None
            if found:
                splits[node] = found
                left = of_node[:, found[0], : found[1] + 1].sum(axis=-1)
                for child, (w, r) in ((2 * node + 1, left), (2 * node + 2, total - left)):
                    covers[child], means[child] = float(w), float(r / w)
    return Tree(weight, depth, splits, means, covers)


def _grow_in_task(blocks: Iterator[tuple[np.ndarray, ...]], packing: Packing, trees: int, rate: float, seed: int, **settings) -> Iterator[Tree]:
    """All trees over the blocks of one task, which are held in memory."""
    held = list(blocks)
    rng = np.random.default_rng(seed)
    for k in range(trees):
        tree = _grow(lambda one_pass: next(one_pass(iter(held))), [], packing, rng, weight=rate if k else 1.0, first=k == 0, **settings)
        held = list(_advance(iter(held), packing, [tree]))
        yield tree


# --- fitting and scoring -------------------------------------------------------------------

def fit(rows: DataFrame, draw: Column, trees: int, depth: int, rate: float, row_sample: float, feature_sample: float,
        seed: int) -> BoostedTrees:
    """Trees fitted to ``rows`` (features, label 0 or 1, weight).

    ``draw`` is a hash of the row, from which the sample of each tree is taken. ``rows`` is
    read three times, to weigh it, to find thresholds and to pack it; trees read packed rows.
    """
    if not 0 < depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 1 and {MAX_DEPTH}, not {depth}")
    spark = rows.sparkSession
    rows = rows.select(
        "features", F.pmod(draw, F.lit(2**32)).alias("draw"),
        F.when(F.col("label") == 1, F.col("weight")).otherwise(-F.col("weight")).cast("double").alias("signed"),
    )
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.abs("signed")).alias("weight")).first()
    if not total["weight"]:
        raise ValueError("there are no rows to train on")
    picked = rows.where(F.col("draw") < F.lit(int(min(1.0, EDGE_ROWS / total["n"]) * 2**32))).select("features").toArrow()
    features = picked["features"].combine_chunks()
    x = feature_rows(features, len(features[0]))
    packing = Packing.of([candidate_thresholds(x[:, f]) for f in range(x.shape[1])])

    cores = spark.sparkContext.defaultParallelism
    tasks = max(1, min(cores, total["n"] // 20_000), total["n"] // 5_000_000)
    packed = rows.mapInArrow(partial(_pack, packing=packing), "codes binary, draw binary, signed binary")
    packed = packed.repartition(tasks).checkpoint(eager=True).rdd
    settings = dict(depth=depth, row_sample=row_sample, feature_sample=feature_sample,
                    unit=2.0 ** (math.ceil(math.log2(4 * total["weight"])) - 52))
    packed = packed.map(partial(_unpack, packing=packing))
    if total["n"] <= BLOCK_ROWS:  # one task has all rows anyway, and starting a job for each level would take far longer
        return BoostedTrees.of(packed.mapPartitions(partial(_grow_in_task, packing=packing, trees=trees, rate=rate, seed=seed, **settings)).collect(), packing)
    rng = np.random.default_rng(seed)
    grown: list[Tree] = []
    state = before = None
    for k in range(trees):
        if k % KEEP == 0:
            before = state
            missing = grown[-KEEP:] if k % REBASE else list(grown)
            state = (before if k % REBASE else packed).mapPartitions(partial(_advance, packing=packing, trees=missing))
            state.persist(StorageLevel.MEMORY_AND_DISK)
        grown.append(_grow(lambda one_pass: state.mapPartitions(one_pass).reduce(np.add), grown[k - k % KEEP:], packing, rng, weight=rate if k else 1.0, first=k == 0, **settings))
        if k % KEEP == 0 and before is not None:
            before.unpersist()
    if state is not None:
        state.unpersist()
    return BoostedTrees.of(grown, packing)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model as one row for each node."""

    nodes: pd.DataFrame  # treeID, id, prediction, cover, left, right, feature, threshold; -1 and [] at leaves
    weights: list[float]

    @classmethod
    def of(cls, trees: list[Tree], packing: Packing) -> BoostedTrees:
        rows = []
        for t, tree in enumerate(trees):
            for node in sorted(tree.means):
                feature, last = tree.splits.get(node, (-1, -1))
                children = (2 * node + 1, 2 * node + 2) if feature >= 0 else (-1, -1)
                threshold = [float(packing.edges[feature][last])] if feature >= 0 else []
                rows.append((t, node, tree.means[node], tree.covers[node], *children, feature, threshold))
        names = ["treeID", "id", "prediction", "cover", "left", "right", "feature", "threshold"]
        return cls(pd.DataFrame(rows, columns=names), [tree.weight for tree in trees])

    def trees(self, width: int) -> tuple[Packing, list[Tree]]:
        """The trees again, over ranges between the thresholds that they use."""
        inner = self.nodes[self.nodes["feature"] >= 0]
        used = {f: np.unique([t[0] for t in own]) for f, own in inner.groupby("feature")["threshold"]}
        packing = Packing.of([used.get(f, np.zeros(0)) for f in range(width)])
        found = []
        for t, own in self.nodes.groupby("treeID"):
            splits = {int(r.id): (int(r.feature), int(np.searchsorted(used[r.feature], r.threshold[0])))
                      for r in own.itertuples() if r.feature >= 0}
            depth = int(own["id"].max() + 1).bit_length() - 1
            found.append(Tree(self.weights[int(t)], depth, splits, dict(zip(own["id"], own["prediction"])), {}))
        return packing, found

    def save(self, spark, path: str) -> None:
        nodes = self.nodes.assign(weight=[self.weights[t] for t in self.nodes["treeID"]])
        schema = ("treeID int, id int, prediction double, cover double, left int, right int, feature int, "
                  "threshold array<double>, weight double")
        spark.createDataFrame(nodes.values.tolist(), schema).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark, path: str) -> BoostedTrees:
        nodes = spark.read.parquet(path).orderBy("treeID", "id").toPandas()
        return cls(nodes.drop(columns="weight"), nodes.groupby("treeID")["weight"].first().tolist())


def with_margin(model: BoostedTrees, rows: DataFrame, keep: list[str], margin: str = "_margin") -> DataFrame:
    """The columns ``keep`` of ``rows`` and the model's margin, which is half the log-odds."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packing = None
        for batch in batches:
            if not batch.num_rows:
                continue
            features = batch.column(batch.num_columns - 1)
            if packing is None:
                packing, trees = model.trees(len(features[0]))
                grown = steps(trees, packing)
            codes = packing.codes(feature_rows(features, len(packing.edges)))
            total = add_trees(np.zeros(batch.num_rows), codes, grown)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(total)], [*keep, margin])

    framed = rows.select(*keep, F.col("features").alias("_features"))
    schema = StructType([*framed.schema.fields[:-1], StructField(margin, DoubleType())])
    return framed.mapInArrow(add, schema)
