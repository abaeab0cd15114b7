"""Mixing documents so that domains get the shares of tokens that are asked for.

Most documents carry no domain label. A classifier trained on the labelled ones gives
every document a probability for each domain, and its tokens count towards all domains
by these probabilities. The result is a rate for each document, how often to use it on
average. Starting from 1, projected gradient steps change the nonnegative rates until the
expected domain totals match the targets. Each step takes one pass over the corpus that
sums the domains' totals; a document's rate follows from its probabilities and the few
numbers that each step had for the domains, so no rates are stored on the way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import stored, unused_name
from cardrisk.llm.terms import features, labelled_sample, telling_terms

MAX_LABELLED = 10_000  # labelled texts to learn the domains from
MAX_TERMS = 100  # typical terms of each domain
RIDGE = 1e-4  # domains with less than about this share of the tokens are hardly raised, or few texts would be used very often
TOLERANCE = 0.002  # largest accepted gap between a domain's share and its target
MAX_STEPS = 100
PATIENCE = 10  # steps without getting closer after which a target counts as out of reach


def fit_domains(x: np.ndarray, y: np.ndarray, domains: int, penalty: float = 1.0, steps: int = 300) -> np.ndarray:
    """Weights (features + constant, domains) of a softmax regression, by accelerated gradient steps."""
    x = np.column_stack([x, np.ones(len(x))])
    target = np.eye(domains)[y]
    w = ahead = np.zeros((x.shape[1], domains))
    rate = 2 / (np.linalg.norm(x, 2) ** 2 + penalty)
    for k in range(steps):
        slope = x.T @ (softmax(x @ ahead) - target) + penalty * ahead
        after = ahead - rate * slope
        ahead, w = after + k / (k + 3) * (after - w), after
    return w


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _inputs(texts: pa.Array, vocabulary: dict[str, int]) -> np.ndarray:
    """For each domain whether any of its terms occurs and how many do, and the style with its square roots."""
    found = features(texts, vocabulary)
    width = max(vocabulary.values(), default=-1) + 1
    counts, style = found[:, :width], found[:, width:]
    return np.column_stack([counts > 0, np.log1p(counts), style, np.sqrt(np.clip(style, 0, None))])


def domain_posteriors(
    docs: DataFrame, labels: DataFrame, domain: Column, domains: list[str], id_col: str, text_col: str, max_labelled: int = MAX_LABELLED
) -> Column:
    """A column {tokens, p}: the words of a text and its probability for each of `domains`."""
    known = labels.withColumn("_domain", domain).where(F.col("_domain").isin(domains))
    classes = {f"d{k}": (F.col("_domain") == name).cast("int") for k, name in enumerate(domains)}
    sample = labelled_sample(docs, known, classes, max_labelled, id_col, text_col)
    vocabulary = {t: k for k in range(len(domains)) for t in telling_terms(sample, f"d{k}", MAX_TERMS)}
    vocabulary |= {f"\n{k}": k for k in range(len(domains))}  # keeps a column for a domain without terms

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([pa.array(_inputs(part.column(0), vocabulary).tolist()), part.column(1)], names=["x", "y"])

    number = F.coalesce(*[F.when(F.col(f"d{k}") == 1, k) for k in range(len(domains))])
    found = sample.select("text", number.alias("y")).mapInArrow(describe, "x array<double>, y int").toArrow()
    if found.num_rows:
        x, y = np.array(found["x"].to_pylist()), found["y"].to_numpy()
        scale = x.std(axis=0) + 1e-3
        weights = fit_domains(x / scale, y, len(domains))
    else:  # without labels all domains are equally likely
        scale, weights = 1.0, None

    def apply(texts: pa.Array) -> pa.Array:
        rows = []
        for start in range(0, len(texts), 1000):
            part = texts.slice(start, 1000)
            x = _inputs(part, vocabulary)
            z = np.zeros((len(x), len(domains))) if weights is None else np.column_stack([x / scale, np.ones(len(x))]) @ weights
            words = [len((t.as_py() or "").split()) for t in part]
            rows += [{"tokens": n, "p": p} for n, p in zip(words, softmax(z).tolist(), strict=True)]
        return pa.array(rows, type=pa.struct([("tokens", pa.int64()), ("p", pa.list_(pa.float64()))]))

    return F.arrow_udf(apply, "tokens bigint, p array<double>").asNondeterministic()(F.col(text_col).cast("string"))


RESULTS = ("mix_tokens", "mix_posterior", "mix_rate", "mix_copies", "mix_shares")


def rates(p: np.ndarray, slopes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How often to use each document after the steps along `slopes`, and the point where the next slope is taken.

    `p` holds the probabilities of each document. Steps carry momentum, and no rate falls below 0.
    """
    rate = ahead = np.ones(len(p))
    for k, slope in enumerate(slopes):
        after = np.maximum(0, ahead - p @ slope)
        ahead, rate = after + k / (k + 3) * (after - rate), after
    return rate, ahead


def fit_rates(weighted: DataFrame, target: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The slopes of the steps for (tokens, p) rows, and the shares of all tokens that the rates reach.

    The squared gaps between shares and targets are minimised, measured so that rare and
    common domains close theirs equally fast. Steps end once every domain is within the
    tolerance. If some target can't be reached, as for a domain that no text belongs to,
    the closest rates found are returned.
    """
    k = len(target)

    def summed(terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all rows of what `terms` makes of a batch of tokens and probabilities."""

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(terms(b.column(0).to_numpy(), b.column(1).flatten().to_numpy().reshape(-1, k)) for b in batches if b.num_rows)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["k", "value"])

        found = weighted.select("tokens", "p").mapInArrow(sums, "k int, value double").groupBy("k").agg(F.sum("value")).orderBy("k").collect()
        return np.array([r[1] for r in found])

    start = summed(lambda tokens, p: np.concatenate([[tokens.sum()], ((p * tokens[:, None]).T @ p).ravel()]))
    if not len(start) or not start[0]:
        return [], np.zeros(k)
    total = start[0]
    scale = np.linalg.inv(start[1:].reshape(k, k) / total + RIDGE * np.eye(k))

    slopes: list[np.ndarray] = []
    best = (np.inf, 0, np.zeros(k))
    while True:
        steps = list(slopes)
        shares, ahead = summed(lambda tokens, p: np.concatenate([p.T @ (tokens * r) for r in rates(p, steps)])).reshape(2, k) / total
        gap = np.abs(shares - target).max()
        if gap < best[0] * 0.99:
            best = (gap, len(slopes), shares)
        if gap < TOLERANCE or len(slopes) >= min(MAX_STEPS, best[1] + PATIENCE):
            return slopes[: best[1]], best[2]
        slopes.append(scale @ (ahead - target))


def mix(
    docs: DataFrame,
    labels: DataFrame,
    domain: Column,
    targets: dict[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """`docs` with `mix_tokens`, `mix_posterior`, `mix_rate`, `mix_copies` and `mix_shares`.

    `domain` is a column of `labels` that names the domain of a labelled document, and
    `targets` gives each domain's weight in the mixture, which has as many tokens as
    `docs`. `mix_rate` says how often to use a document on average and `mix_copies`
    rounds it up or down by a hash of the id, so that totals stay right. `mix_shares`,
    the same in every row, holds the share of `mix_tokens` that each domain reaches by
    the rates; a target that the texts can't fill shows there. Input columns with one of these five names are
    replaced; all others stay. No row is dropped; a null or empty text has no tokens and
    the rate of its posterior.
    """
    total = sum(targets.values())
    wanted = np.array([w / total for w in targets.values()])
    name = unused_name(docs, "_mix")
    found = domain_posteriors(docs, labels, domain, list(targets), id_col, text_col)
    kept = [c for c in docs.columns if c.lower() not in RESULTS]
    scored = stored(docs.select(*[F.col(f"`{c}`") for c in kept], found.alias(name)), "mixed-documents")
    slopes, shares = fit_rates(scored.select(f"{name}.tokens", f"{name}.p"), wanted)

    def final(posteriors: pa.Array) -> pa.Array:
        return pa.array(rates(posteriors.flatten().to_numpy().reshape(-1, len(wanted)), slopes)[0])

    rate = F.arrow_udf(final, "double").asNondeterministic()(F.col(f"{name}.p"))
    chance = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_003)) / 1_000_003.0
    return scored.withColumn("mix_rate", rate).select(
        *[F.col(f"`{c}`") for c in kept],
        F.col(f"{name}.tokens").alias("mix_tokens"),
        F.map_from_arrays(F.array(*[F.lit(d) for d in targets]), F.col(f"{name}.p")).alias("mix_posterior"),
        "mix_rate",
        (F.floor("mix_rate") + (chance < F.col("mix_rate") - F.floor("mix_rate")).cast("int")).cast("long").alias("mix_copies"),
        F.create_map(*[F.lit(x) for pair in zip(targets, shares.tolist(), strict=True) for x in pair]).alias("mix_shares"),
    )


def label_domain() -> Column:
    """The domain of a row of the labels table: toxic, or else of high or low quality."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "high_quality").when(F.col("quality") == 0, "low_quality")


def label_quality() -> Column:
    """The domain of a row of the labels table by quality alone."""
    return F.when(F.col("quality") == 1, "high_quality").when(F.col("quality") == 0, "low_quality")
