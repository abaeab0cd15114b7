"""Scoring texts for toxicity with weak supervision.

Voters are simple rules: one for each insulting word or word family found in labelled
texts, and some for the style of a text. A generative model assumes that a text is
toxic or not and that each voter then fires at its own rate. It learns these rates, and
how much voters repeat each other, by expectation maximisation, and turns the votes and
the possibly wrong labels into a probability for each text. A linear classifier trained
on those probabilities scores the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.terms import STYLE, features, labelled_sample, telling_terms

MAX_LABELLED = 20_000  # labelled texts to learn from
MAX_TERMS = 150
# A style voter fires above this value; see terms.STYLE.
STYLE_THRESHOLDS = np.array([0.5, 0.02, 0.1, 0.8, 0.02, 0.4, 0.3])
LABEL_ACCURACY = 0.98  # how often an annotator is assumed to be right


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The probability that each text is toxic, from votes (texts x voters, 0 or 1) and labels.

    Voters that fire together more often than their rates explain share their weight.
    """
    y = np.where(labels == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    annotator = np.log(y / (1 - y))
    for _ in range(rounds):
        rates = [(votes.T @ w + 0.5) / (w.sum() + 1) for w in (y, 1 - y)]
        rest = votes - np.outer(y, rates[0]) - np.outer(1 - y, rates[1])
        scale = np.sqrt((rest**2).mean(axis=0)) + 1e-6
        correlation = np.clip((rest.T @ rest) / len(votes) / np.outer(scale, scale), 0, 1)
        weight = 1 / np.maximum(correlation.sum(axis=1), 1)
        fired, silent = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        odds = annotator + np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)) + votes @ (weight * fired) + (1 - votes) @ (weight * silent)
        y = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return y


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights (the last one constant) of a ridge logistic regression on probabilities `y`, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        change = np.linalg.solve(curve, slope)
        w -= change * min(1.0, 5 / (np.abs(change).max() + 1e-9))
        if np.abs(change).max() < 1e-6:
            break
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the number of known terms in a text and its style votes."""

    vocabulary: dict[str, int]
    weights: list[float]

    def scores(self, texts: pa.Array) -> np.ndarray:
        x = inputs(texts, self.vocabulary)
        return 1 / (1 + np.exp(-np.clip(x @ np.array(self.weights[:-1]) + self.weights[-1], -30, 30)))


def inputs(texts: pa.Array, vocabulary: dict[str, int]) -> np.ndarray:
    """Votes of the terms and of the style rules on each text."""
    found = features(texts, vocabulary)
    width = found.shape[1] - len(STYLE)
    return np.column_stack([found[:, :width] > 0, found[:, width:] > STYLE_THRESHOLDS]).astype(float)


def learn(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """A model from at most `max_labelled` of the labelled documents; without labels every text scores near 0."""
    known = labels.where(F.col(label_col).isNotNull())
    sample = labelled_sample(docs, known, {"y": (F.col(label_col) == 1).cast("int")}, max_labelled, id_col, text_col)
    terms = telling_terms(sample, "y", MAX_TERMS)
    vocabulary = {t: k for k, t in enumerate(terms)}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = inputs(part.column(0), vocabulary).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows]), part.column(1)], names=["votes", "y"])

    found = sample.select("text", "y").mapInArrow(vote, "votes binary, y int").toArrow()
    width = len(terms) + len(STYLE)
    if not found.num_rows:
        return ToxicityModel({}, [0.0] * len(STYLE) + [-5.0])
    votes = np.frombuffer(b"".join(found["votes"].to_pylist()), dtype=np.uint8).reshape(-1, width).astype(float)
    return ToxicityModel(vocabulary, fit_logistic(votes, label_model(votes, found["y"].to_numpy())).tolist())


def score(model: ToxicityModel, text: Column) -> Column:
    """The toxicity (0 to 1) of a text column; null counts as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        parts = [model.scores(texts.slice(k, 1000)) for k in range(0, len(texts), 1000)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return F.arrow_udf(apply, "double").asNondeterministic()(text.cast("string"))


def is_held_out(id_: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is kept for testing and never learnt from."""
    return F.crc32(id_.cast("string").cast("binary")) % folds == 0


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """One row per document: `held_out`, `score` (0 to 1) and `predicted` (1 from 0.5).

    Labels of held-out documents, and of documents without an id, are not used. Scores
    depend on the text alone, so equal texts score alike; null counts as empty.
    """
    model = learn(docs, labels.where(~is_held_out(F.col(id_col))), id_col, text_col, label_col)
    return docs.select(
        id_col, F.coalesce(is_held_out(F.col(id_col)), F.lit(False)).alias("held_out"), score(model, F.col(text_col)).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """The rows of `docs` that score under 0.5, with all their columns."""
    model = learn(docs, labels.where(~is_held_out(F.col(id_col))), id_col, text_col, label_col)
    return docs.where(score(model, F.col(text_col)) < 0.5)
