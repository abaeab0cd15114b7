"""Words and word beginnings that tell labelled texts apart, and their use as features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import sorted_distinct, stored

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)  # beginnings that stand for all words of a family
MAX_CANDIDATES = 3_000
MIN_SHARE = 0.5
COVER = 4  # terms wanted in each text, since a new text may have only one of them
STYLE = ("capitals", "exclamations", "digits", "repetition", "symbols", "brevity", "long_words")


def labelled_sample(docs: DataFrame, labels: DataFrame, classes: dict[str, Column], limit: int, id_col: str, text_col: str) -> DataFrame:
    """(text, *classes) of at most `limit` labelled documents, the ones with the smallest id hashes.

    The sample of labels is small by its limit, so the documents are scanned, not shuffled.
    """
    ids = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), *[c.alias(n) for n, c in classes.items()])
    chosen = ids.orderBy(F.xxhash64("_id"), "_id").limit(limit)
    joined = docs.select(F.col(id_col).alias("_text_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return stored(joined.join(F.broadcast(chosen), F.col("_text_id") == F.col("_id")).drop("_text_id", "_id"), "labelled-sample")


def _word_lists(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lower-cased words without surrounding punctuation, and the row of each."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    words = pc.utf8_trim(split.flatten(), characters=".,;:!?\"'()[]{}|*")
    return words, pc.list_parent_indices(split).to_numpy(zero_copy_only=False)


def distinct_terms(texts: pa.Array) -> tuple[np.ndarray, list[str]]:
    """(row, term) without repetition: each text's words, and the beginnings of its longer words with a "*"."""
    words, row = _word_lists(texts)
    coded = words.dictionary_encode()
    names: dict[str, int] = {}
    of_word = [
        [names.setdefault(t, len(names)) for t in (w, *(w[:n] + "*" for n in STEM_LENGTHS if len(w) > n))] for w in coded.dictionary.to_numpy(zero_copy_only=False)
    ]
    count = np.array([len(t) for t in of_word], dtype=np.int64)
    flat = np.array([t for terms in of_word for t in terms], dtype=np.int64)
    start = np.cumsum(count) - count
    pairs = sorted_distinct(row.astype(np.int64) << 32 | coded.indices.to_numpy(zero_copy_only=False))
    row, word = pairs >> 32, pairs & 0xFFFFFFFF
    n = count[word]
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[word], n)
    pairs = sorted_distinct(np.repeat(row, n) << 32 | flat[at])
    spelled = list(names)
    return pairs >> 32, [spelled[t] for t in pairs & 0xFFFFFFFF]


def telling_terms(sample: DataFrame, label: str, limit: int, min_texts: int = 3) -> list[str]:
    """At most `limit` terms that are typical of texts with `label` 1 and together occur in most of them.

    A term is typical if the share of such texts among those that have it surely exceeds
    the base rate, by the lower end of its confidence interval.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                row, term = distinct_terms(part.column(0))
                yield pa.RecordBatch.from_arrays([pa.array(term, pa.string()), part.column(1).take(pa.array(row))], names=["term", "y"])

    found = sample.select("text", F.col(label).cast("int").alias("y")).mapInArrow(terms, "term string, y int")
    counts = found.groupBy("term").agg(F.count("*").alias("n"), F.sum("y").alias("k")).where((F.col("n") >= min_texts) & (F.col("term") != ""))
    base = sample.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    share, z = F.col("k") / F.col("n"), 1.96
    spread = F.sqrt((share * (1 - share) + z * z / (4 * F.col("n"))) / F.col("n"))
    low = (share + z * z / (2 * F.col("n")) - z * spread) / (1 + z * z / F.col("n"))
    ranked = counts.withColumn("low", low).where(F.col("low") > max(base, MIN_SHARE)).orderBy(F.desc("low"), F.length("term"), "term")
    candidates = [r["term"] for r in ranked.select("term").limit(MAX_CANDIDATES).collect()]
    return _covering(sample.where(F.col(label) == 1), candidates, limit)


def _covering(sample: DataFrame, terms: list[str], limit: int) -> list[str]:
    """Terms that between them occur `COVER` times in most texts of the sample.

    Each is the one that adds the most texts which don't have as many yet.
    """
    known = {t: k for k, t in enumerate(terms)}

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                row, term = distinct_terms(part.column(0))
                hits = [(r, known[t]) for r, t in zip(row, term, strict=True) if t in known]
                rows, found = zip(*hits, strict=True) if hits else ((), ())
                texts = part.column(1).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([texts, pa.array(found, pa.int32())], names=["text", "term"])

    # Copies of one text count once, so that its own rare words don't look typical.
    texts = sample.select("text", F.xxhash64("text").alias("key"))
    found = texts.mapInArrow(occurrences, "text bigint, term int").distinct().toArrow()
    inside: dict[int, set[int]] = {}
    for text, term in zip(found["text"].to_pylist(), found["term"].to_pylist(), strict=True):
        inside.setdefault(term, set()).add(text)
    chosen: list[str] = []
    times: dict[int, int] = {}
    while inside and len(chosen) < limit:
        best = min(inside, key=lambda t: (-len(inside[t]), t))
        if len(inside[best]) < 2:
            break
        chosen.append(terms[best])
        for text in inside[best]:
            times[text] = times.get(text, 0) + 1
        covered = {text for text in inside.pop(best) if times[text] >= COVER}
        inside = {t: left for t, texts in inside.items() if (left := texts - covered)}
    return chosen


def features(texts: pa.Array, vocabulary: dict[str, int]) -> np.ndarray:
    """A row of numbers for each text: for each column of the vocabulary how many of its terms occur, then style.

    The style numbers lie between 0 and 1 and describe the text as a whole. Only the
    distinct words are looked up, so long texts cost little more than reading them.
    """
    width = max(vocabulary.values(), default=-1) + 1
    out = np.zeros((len(texts), width + len(STYLE)))
    words, row = _word_lists(texts)
    coded = words.dictionary_encode()
    codes, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_numpy(zero_copy_only=False)
    hits = []
    for k, w in enumerate(distinct):
        for term in (w, *(w[:n] + "*" for n in STEM_LENGTHS if len(w) > n)):
            if term in vocabulary:
                hits.append((k, vocabulary[term]))
    pairs = sorted_distinct(row.astype(np.int64) << 32 | codes)
    if hits:
        word, column = np.array(hits).T
        order = np.searchsorted(word, np.arange(len(distinct) + 1))
        n = np.diff(order)[pairs & 0xFFFFFFFF]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(order[pairs & 0xFFFFFFFF], n)
        np.add.at(out, (np.repeat(pairs >> 32, n), column[at]), 1)
    total = np.maximum(np.bincount(row, minlength=len(texts)), 1)
    size = np.maximum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False), 1)
    long_word = np.array([len(w) > 12 for w in distinct], dtype=float)

    def share(pattern: str) -> np.ndarray:
        return pc.fill_null(pc.count_substring_regex(texts, pattern), 0).to_numpy(zero_copy_only=False) / size

    style = (
        share("[A-Z]"),
        share("!"),
        share("[0-9]"),
        1 - np.bincount((pairs >> 32).astype(np.int64), minlength=len(texts)) / total,
        share(r"[|{}<>\[\]=]"),
        1 / np.sqrt(total),
        np.bincount(row, weights=long_word[codes], minlength=len(texts)) / total,
    )
    out[:, width:] = np.column_stack(style)
    return out
