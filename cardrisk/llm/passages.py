"""Removing repeated passages: runs of sentences that another place has already.

Every sentence starts a span: the shortest run from there on that has several
sentences and enough words. Equal spans are found across the whole corpus by their
hashes, and a sentence goes if a span that covers it occurred earlier. Long sentences
are cut into pieces that count as sentences, at places that depend only on the words
nearby, so that a passage is cut alike wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.llm.common import Scratch, shuffles_deleted, stored, unused_name

MIN_SENTENCES = 3
MIN_WORDS = 20
CUT_WINDOW = 8  # of so many words in a row without a boundary, one starts a new piece; a power of two
SLICE_BYTES = 2 << 20
_WORD = re.compile(r"[^\t-\r\x20]+")
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _least(values: np.ndarray, window: int) -> np.ndarray:
    """The position of the first smallest value of every `window` values in a row."""
    at, width = np.arange(len(values)), 1
    while width < window:
        left, right = at[:-width], at[width:]
        at = np.where(values[left] <= values[right], left, right)
        width *= 2
    return at


def _powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Sentences:
    """The sentences of a batch of texts, and the pieces of long ones, as runs of words.

    Text copied from the web often lost its full stops, so commas, line ends and a capital
    after a small letter end a sentence too. A passage pasted into one is then still found.
    `first` holds the first word of each sentence and, at the end, the number of words;
    those of text k are `first[bounds[k]:bounds[k + 1]]`.
    """

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
        row_of_line = pc.list_parent_indices(lines).to_numpy(zero_copy_only=False)
        split = pc.ascii_split_whitespace(lines.flatten())
        full = pc.greater(pc.binary_length(split.flatten()), 0)
        words = split.flatten().filter(full).dictionary_encode()
        line = pc.list_parent_indices(split).filter(full).to_numpy(zero_copy_only=False)
        code, known = words.indices.to_numpy(zero_copy_only=False), words.dictionary
        digest = xxhash.xxh3_64_intdigest
        lower = pc.utf8_lower(known).to_numpy(zero_copy_only=False)
        self.hashes = np.fromiter((digest(w) for w in lower), dtype=np.uint64, count=len(known))[code]

        def words_like(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(known, pattern).to_numpy(zero_copy_only=False)[code]

        starts = np.ones(len(code), dtype=bool)
        lowered = words_like("[a-zß-ÿ]$")[:-1] & words_like("^[A-ZÀ-ÖØ-Þ]")[1:]
        starts[1:] = (line[1:] != line[:-1]) | words_like("[.!?,;:]$")[:-1] | lowered
        if len(code) >= CUT_WINDOW:
            # A long sentence is cut before the word with the smallest hash of every window inside it.
            sentence = np.cumsum(starts)
            inside = sentence[: 1 - CUT_WINDOW] == sentence[CUT_WINDOW - 1 :]
            starts[_least(self.hashes, CUT_WINDOW)[inside]] = True
        begin = np.flatnonzero(starts)
        self.first = np.append(begin, len(code))
        self.row = row_of_line[line[begin]]
        self.bounds = np.searchsorted(self.row, np.arange(len(texts) + 1))

    def spans(self, min_sentences: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, hash, first sentence, number of sentences) of the span that starts at each sentence.

        Case and white space don't matter. The last sentences of a text, which have too
        little text after them, start none.
        """
        begin = np.arange(len(self.row))
        end = np.maximum(begin + min_sentences, np.searchsorted(self.first, self.first[:-1] + min_words))
        fits = end <= self.bounds[self.row + 1]
        begin, end, row = begin[fits], end[fits], self.row[fits]
        # A polynomial of the word hashes. Differences of running sums give it for every run of words.
        powers, inverses = (_powers(base, len(self.hashes) + 1) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        sums = np.append(np.uint64(0), np.cumsum(self.hashes * powers[:-1], dtype=np.uint64))
        a, b = self.first[begin], self.first[end]
        digest = (sums[b] - sums[a]) * inverses[a]
        digest ^= digest >> np.uint64(32)
        return row, (digest * np.uint64(_BASE)).view(np.int64), begin - self.bounds[row], end - begin


def repeated_spans(
    docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text", min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS
) -> DataFrame:
    """(id, start, length, first_id) of every span that occurred earlier, in order of id and sentence."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.nbytes, 1)))
            for k in range(0, batch.num_rows, rows):
                part = batch.slice(k, rows)
                row, digest, start, length = Sentences(part.column(1)).spans(min_sentences, min_words)
                columns = [part.column(0).take(pa.array(row)), pa.array(digest), pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "hash", "start", "length"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)]).add("hash", "long").add("start", "integer").add("length", "integer")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = scratch.stored(texts.mapInArrow(hashed, schema), "spans")
    # Most spans occur once. Only the first places of the others are kept and joined.
    first = found.groupBy("hash").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("copies"))
    first = scratch.stored(first.where("copies > 1").drop("copies"), "first-spans")
    return found.join(first, "hash").where(F.struct("id", "start") > F.col("first")).select("id", "start", "length", F.col("first.id").alias("first_id"))


def _without(text: str, first: np.ndarray, covered: list[dict[str, int]]) -> tuple[str, int]:
    """The text without the sentences in the (start, length) runs, and how many those are.

    `first` holds the first word of each sentence and, at the end, the number of words.
    """
    gone = np.zeros(len(first) - 1, dtype=bool)
    for run in covered:
        gone[run["start"] : run["start"] + run["length"]] = True
    words = [m.span() for m in _WORD.finditer(text)]
    out, last = [], 0
    for k in np.flatnonzero(gone):
        out.append(text[last : words[first[k]][0]])
        last = words[first[k + 1] - 1][1]
    return "".join([*out, text[last:]]).strip(), int(gone.sum())


def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Each text without the sentences in its runs, and how many those are."""
    left, removed = texts.to_pylist(), [0] * len(texts)
    affected = np.flatnonzero(pc.fill_null(pc.greater(pc.list_value_length(runs), 0), False).to_numpy(zero_copy_only=False))
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)[affected], dtype=np.int64)
    for part in np.split(affected, np.flatnonzero(np.diff(size // SLICE_BYTES)) + 1):
        found = Sentences(texts.take(pa.array(part)))
        for k, row in enumerate(part):
            first = found.first[found.bounds[k] : found.bounds[k + 1] + 1]
            if len(first) > 1:
                left[row], removed[row] = _without(left[row], first - first[0], runs[row].as_py())
    return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(removed, pa.int64())], names=["text", "n_removed"])


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS
) -> DataFrame:
    """`docs` without the sentences that a repeated span covers, except at its first place.

    The text column holds what is left, and three columns follow: `n_removed`
    (sentences), `n_repeated` (spans that occurred earlier) and `first_doc_id` (the
    smallest id that had one of them first). The first place is the one with the
    smallest id and, within a document, the earliest. All rows stay, those without an id
    or text unchanged; rows that share an id are treated alike. Equal texts under
    different ids keep their sentences once.
    """
    key, runs, first = (unused_name(docs, n) for n in ("_span_id", "_covered", "_first_id"))
    with Scratch(docs.sparkSession) as scratch, shuffles_deleted(docs.sparkSession):
        found = repeated_spans(docs, scratch, id_col, text_col, min_sentences, min_words)
        each = F.collect_set(F.struct("start", "length")).alias(runs)
        per_doc = stored(found.groupBy(F.col("id").alias(key)).agg(each, F.min("first_id").alias(first)), "repeated-spans")

    left = F.arrow_udf(_cut, "text string, n_removed bigint").asNondeterministic()
    joined = docs.drop("n_removed", "n_repeated", "first_doc_id").join(per_doc, F.col(id_col) == F.col(key), "left")
    columns = [c for c in docs.columns if c.lower() not in ("n_removed", "n_repeated", "first_doc_id")]
    return joined.withColumn(key, left(F.col(text_col).cast("string"), F.col(runs))).select(
        *[F.col(key)["text"].alias(c) if c == text_col else F.col(f"`{c}`") for c in columns],
        F.col(key)["n_removed"].alias("n_removed"),
        F.coalesce(F.size(runs), F.lit(0)).cast("long").alias("n_repeated"),
        F.col(first).alias("first_doc_id"),
    )
