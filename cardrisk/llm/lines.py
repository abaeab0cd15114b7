"""Removing lines that nearly repeat an earlier line: an exact set-similarity join.

A line is the set of its words. Words are ordered by rarity over the whole corpus, and
two sets can only be as similar as asked if they share one of their first, rarest words
(prefix filter). Pairs that share one are dropped if their sizes (length filter), the
words left after the shared one (positional filter) or a 64-bit parity signature show
that the overlap is too small. The Jaccard similarity of the rest is computed from the
words themselves.

Equal sets meet first, so a line with many copies is compared once. Then each line is
compared with a few early lines that chose the same words of their prefixes, its leaders. In a large group of near
copies this finds a match for almost all, and only the others are compared with all lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import Scratch, shuffles_deleted, sorted_distinct, stored, unused_name

SIMILARITY = 0.8
RARITY_SLOTS = 1 << 22  # words are counted by hash; a shared slot only makes the order less sharp
SLICE_BYTES = 3 << 20
LEADERS = 16  # lines that others with the same word are compared with first


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes; a longer text is a batch of its own."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * size / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class Words:
    """The words of a batch of texts, line by line, as codes into a list of distinct words."""

    def __init__(self, texts: pa.Array, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None):
        """`wanted`, if given, tells from the rows and line numbers which lines to read."""
        lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
        self.row = pc.list_parent_indices(lines).to_numpy(zero_copy_only=False)
        self.number = np.arange(len(self.row)) - np.searchsorted(self.row, np.arange(len(texts)))[self.row]
        lines = lines.flatten()
        if wanted is not None:
            chosen = np.flatnonzero(wanted(self.row, self.number))
            lines, self.row, self.number = lines.take(pa.array(chosen)), self.row[chosen], self.number[chosen]
        split = pc.utf8_split_whitespace(pc.utf8_lower(lines))
        words = split.flatten()
        parent = pc.list_parent_indices(split)
        full = pc.greater(pc.binary_length(words), 0)
        coded = words.filter(full).dictionary_encode()
        digest = xxhash.xxh3_64_intdigest
        self.hashes = np.fromiter((digest(w) for w in coded.dictionary.to_numpy(zero_copy_only=False)), dtype=np.uint64, count=len(coded.dictionary))
        self.codes = coded.indices.to_numpy(zero_copy_only=False)
        self.line = parent.filter(full).to_numpy(zero_copy_only=False)

    def sets(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct words of each line in `order` (a rank for each code): codes, starts of lines, line indexes."""
        by_rank = np.argsort(order)
        keys = sorted_distinct(self.line.astype(np.int64) << 32 | order[self.codes])
        lines, starts = np.unique(keys >> 32, return_index=True)
        return by_rank[keys & 0xFFFFFFFF], starts, lines


def word_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often the words of each slot occur in the corpus; beyond 65535 the order hardly matters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_SLOTS, dtype=np.int32)
        for batch in slices(batches):
            words = Words(batch.column(0))
            found = np.bincount(words.codes, minlength=len(words.hashes))
            np.add.at(total, words.hashes % np.uint64(RARITY_SLOTS), found)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(total[slot].astype(np.int64))], names=["slot", "n"])

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(F.least(F.sum("n"), F.lit(65535)).alias("n")).toArrow()
    counts = np.zeros(RARITY_SLOTS, dtype=np.uint16)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def line_sets(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """(id, line, set, size, signature, prefix) of every line that has words; line numbers start at 0.

    An element of `prefix` holds 32 bits of the hash of a word, and its position in the order.
    """
    counts = word_counts(docs, text_col)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column(1))
            if not len(words.codes):
                continue
            order = np.empty(len(words.hashes), dtype=np.int64)
            order[np.lexsort((words.hashes, counts[words.hashes % np.uint64(RARITY_SLOTS)]))] = np.arange(len(order))
            codes, starts, lines = words.sets(order)
            hashes = words.hashes[codes]
            sizes = np.diff(np.append(starts, len(codes)))
            prefix = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
            offsets = np.concatenate([[0], np.cumsum(prefix)])
            position = np.arange(offsets[-1]) - np.repeat(offsets[:-1], prefix)
            chosen = position + np.repeat(starts, prefix)
            # A word that the corpus has only once can't be shared.
            shared = counts[hashes[chosen] % np.uint64(RARITY_SLOTS)] > 1
            entries = ((hashes[chosen] << np.uint64(32)).view(np.int64) | position)[shared]
            offsets = np.concatenate([[0], np.cumsum(shared)])[offsets]
            mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(words.row[lines])),
                    pa.array(words.number[lines].astype(np.int32)),
                    pa.array(np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), starts).view(np.int64)),
                    pa.array(sizes.astype(np.int32)),
                    pa.array(np.bitwise_xor.reduceat(np.uint64(1) << (hashes >> np.uint64(58)), starts).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(entries)),
                ],
                names=["id", "line", "set", "size", "signature", "prefix"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, line int, set bigint, size int, signature bigint, prefix array<bigint>"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(describe, schema)


def _overlap(similarity: float) -> Column:
    """How many words two lines must share."""
    return F.ceil((F.col("size") + F.col("size2")) * (similarity / (1 + similarity)) - 1e-9)


def possible(similarity: float) -> Column:
    """The length and signature filters for a pair of lines, the second with names ending in 2."""
    differ = F.bit_count(F.col("signature").bitwiseXOR(F.col("signature2")))
    return (F.least("size", "size2") >= similarity * F.greatest("size", "size2") - 1e-9) & (
        differ <= F.col("size") + F.col("size2") - 2 * _overlap(similarity)
    )


def enough_left(similarity: float) -> Column:
    """The positional filter. It holds for the first word that two lines share, not for each."""
    return F.least(F.col("size") - F.col("pos"), F.col("size2") - F.col("pos2")) >= _overlap(similarity)


_STEP = 7919  # spreads the lines of one document over the filter


def words_of_lines(docs: DataFrame, id_col: str, text_col: str, lines: DataFrame) -> DataFrame:
    """(id, line, words) of the given (id, line) pairs, words as hashes, and of few others.

    The pairs become a bit filter of bounded size that the scan of the texts applies, so
    the texts themselves are not shuffled.
    """
    size = 1 << min(27, max(16, (16 * lines.count()).bit_length()))
    home = F.pmod(F.xxhash64("id"), F.lit(size))
    bit = (home + F.col("line") * F.lit(_STEP).cast("long")) % size
    rows = lines.select(F.floor(bit / 8).cast("int").alias("byte"), F.call_function("shiftleft", F.lit(1), (bit % 8).cast("int")).alias("bits"))
    found = rows.groupBy("byte").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(size // 8, dtype=np.uint8)
    bits[found["byte"].to_numpy()] = found["bits"].to_numpy()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            homes = batch.column(2).to_numpy()

            def wanted(row: np.ndarray, number: np.ndarray) -> np.ndarray:
                at = (homes[row] + number * _STEP) % size
                return bits[at >> 3] >> (at & 7) & 1

            words = Words(batch.column(1), wanted)
            if len(words.codes):
                codes, starts, found = words.sets(np.arange(len(words.hashes)))
                offsets = pa.array(np.append(starts, len(codes)).astype(np.int32))
                sets = pa.ListArray.from_arrays(offsets, pa.array(words.hashes[codes].view(np.int64)))
                ids, numbers = batch.column(0).take(pa.array(words.row[found])), pa.array(words.number[found].astype(np.int32))
                yield pa.RecordBatch.from_arrays([ids, numbers, sets], names=["id", "line", "words"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("home", home)
    return texts.mapInArrow(read, f"id {kind}, line int, words array<bigint>").dropDuplicates(["id", "line"])


def _entries(lines: DataFrame, *columns: str) -> DataFrame:
    """A row with `pos` and `word` for each word in the prefix of each line."""
    each = lines.select(*columns, F.explode("prefix").alias("word"))
    return each.select(*columns, F.col("word").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias("pos"), F.shiftright("word", 32).cast("int").alias("word"))


def _second(df: DataFrame) -> DataFrame:
    """The same table under names that end in 2."""
    return df.toDF(*[f"{c}2" for c in df.columns])


def verified(docs: DataFrame, id_col: str, text_col: str, pairs: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """The (id, line, id2, line2) pairs whose words are similar enough, with their similarity."""
    with Scratch(docs.sparkSession) as own:
        pairs = own.stored(pairs.distinct(), "line-pairs")
        ends = pairs.select("id", "line").union(pairs.select("id2", "line2")).distinct()
        words = own.stored(words_of_lines(docs, id_col, text_col, ends), "line-words")
        shared = F.size(F.array_intersect("words", "words2"))
        alike = shared / (F.size("words") + F.size("words2") - shared)
        return scratch.stored(
            pairs.join(words, ["id", "line"])
            .join(_second(words), ["id2", "line2"])
            .select("id", "line", "id2", "line2", alike.alias("similarity"))
            .where(F.col("similarity") >= similarity - 1e-9),
            "line-matches",
        )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(id, line, first_id, first_line, similarity) of every line with words.

    `first_id` and `first_line` name an earlier line that is at least `similarity` alike
    (the earliest of those found), and are null for lines that have none. Earlier means
    a smaller id or, in one document, a smaller line number, counted from 0. Words are
    compared without case and repetition. Documents without an id are left out.
    """
    docs = docs.where(F.col(id_col).isNotNull())
    with Scratch(docs.sparkSession) as scratch, shuffles_deleted(docs.sparkSession):
        lines = stored(line_sets(docs, id_col, text_col, similarity), "lines")
        earliest = stored(_earliest_matches(docs, id_col, text_col, lines, similarity, scratch), "earliest-matches")

    first = F.min(F.struct("id", "line")).alias("same")
    origin = lines.groupBy("set").agg(first).select("set", "same.id", "same.line").join(earliest, ["id", "line"], "left")
    same = F.struct(F.col("id").alias("id2"), F.col("line").alias("line2"), F.lit(1.0).alias("similarity")).alias("same")
    found = lines.select("set", "id", "line").join(origin.select("set", same, "near"), "set")
    copied = F.struct("id", "line") > F.struct("same.id2", "same.line2")
    source = F.coalesce("near", F.when(copied, F.col("same")))
    return found.select(
        "id", "line", source["id2"].alias("first_id"), source["line2"].alias("first_line"), source["similarity"].alias("similarity")
    )


def _earliest_matches(docs: DataFrame, id_col: str, text_col: str, lines: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """(id, line, near) of the first line of each set that has a similar earlier one of another set."""
    described = F.struct("id", "line", "size", "signature", "prefix")
    firsts = scratch.stored(lines.groupBy("set").agg(F.min(described).alias("f")).select("f.*"), "distinct-lines")
    entry = ["id", "line", "size", "signature", "pos"]
    later = F.struct("id", "line") > F.struct("id2", "line2")
    pair = ["id", "line", "id2", "line2"]

    # Near copies mostly agree on the words with the least and the greatest hash, while their
    # rarest words are often the ones that differ. Lines fall into a few classes, and the first
    # of each class that chose a word leads all lines that did.
    few = F.array_distinct(F.array(F.array_min("prefix"), F.array_max("prefix"), F.get("prefix", F.lit(0))))
    chosen = _entries(firsts.where(F.size("prefix") > 0).withColumn("prefix", few), *entry[:-1])
    leaders = chosen.groupBy("word", F.pmod(F.xxhash64("id", "line"), F.lit(LEADERS)).alias("class")).agg(F.min(F.struct(*entry)).alias("lead"))
    leaders = _second(leaders.select("lead.*", "word"))
    led = chosen.join(leaders, (F.col("word") == F.col("word2")) & later & possible(similarity))
    easy = verified(docs, id_col, text_col, led.select(pair), similarity, scratch)

    # Both sides of this join are the same rows, so they are shuffled once.
    open_ = firsts.join(easy.select("id", "line", F.lit(True).alias("matched")).distinct(), ["id", "line"], "left")
    entries = _entries(open_, "id", "line", "size", "signature", "matched")
    both = entries.join(_second(entries), (F.col("word") == F.col("word2")) & F.col("matched").isNull() & later & possible(similarity) & enough_left(similarity))
    hard = verified(docs, id_col, text_col, both.select(pair), similarity, scratch)
    return easy.union(hard).groupBy("id", "line").agg(F.min(F.struct("id2", "line2", "similarity")).alias("near"))


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: `n_lines` (with words), `n_removed`, `first_doc_id` and `removed`.

    `removed` lists the lines that repeat an earlier one, with that line and the
    similarity; `first_doc_id` is the smallest id among their documents. Null and
    wordless texts have no lines. Rows that share an id count as one document.
    """
    match = F.when(F.col("first_id").isNotNull(), F.struct("line", "first_id", "first_line", "similarity"))
    report = repeated_lines(docs, id_col, text_col, similarity).groupBy("id").agg(
        F.count_distinct("line").alias("n_lines"), F.min("first_id").alias("first_doc_id"), F.array_sort(F.collect_set(match)).alias("removed")
    )
    ids = docs.select(F.col(id_col).alias("id"))
    return ids.join(report, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        "first_doc_id",
        "removed",
    )


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """`docs` with every line taken out of the text column that repeats an earlier line.

    All rows and columns stay. A text of which nothing is left becomes empty; blank lines
    and texts without an id are kept.
    """
    key, gone = unused_name(docs, "_line_id"), unused_name(docs, "_gone")
    found = repeated_lines(docs, id_col, text_col, similarity).where(F.col("first_id").isNotNull())
    removed = found.groupBy("id").agg(F.collect_set("line").alias(gone)).withColumnRenamed("id", key)
    left = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains(gone, i)), "\n")
    text = F.when(F.col(gone).isNull(), F.col(text_col)).when(F.trim(left) == "", "").otherwise(left)
    return docs.join(removed, F.col(id_col) == F.col(key), "left").withColumn(text_col, text).drop(key, gone)
