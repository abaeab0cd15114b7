"""Phrases whose words stand together more often than their parts suggest.

Phrases are counted level by level: words first, then pairs whose words are frequent,
then longer phrases whose parts are. A task counts in a HAT-trie: hash containers of
phrases under a shallow trie of word ids, where the phrases of a frequent beginning get a
container of their own. When the trie is full, whole subtrees leave it as sorted runs, and
the runs of all tasks are merged in the partition of their prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.common import stored
from cardrisk.llm.lines import slices

MIN_COUNT = 10
COVERED = 0.5
HELD_PHRASES = 450_000  # phrases that a task counts before it gives up subtrees
BURST = 200_000  # phrases in a shared container before frequent beginnings leave it
FILTER_BITS = 1 << 27  # 16 MB; phrases that share a bit are counted in vain, never lost
MERGED_TOP = 64  # groups whose best phrases are ranked apart first

# What each byte counts as: A to Z as small letters, tabs as spaces, and .,;:!? and line ends as the end of a piece.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[ord("A") : ord("Z") + 1] += 32
_BYTES[ord("\t")] = ord(" ")
_BYTES[[*b".,;:!?\n\x0b\x0c\r"]] = ord("\n")


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words of all texts in order, with the text and the piece of each; pieces are numbered through."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if ends[0] == ends[-1]:
        return pa.array([], pa.binary()).dictionary_encode(), np.empty(0, np.int64), np.empty(0, np.int64)
    data = _BYTES[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    first = ends[:-1][ends[1:] > ends[:-1]]
    in_word, new_piece = (data != ord(" ")) & (data != ord("\n")), data == ord("\n")
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    begins[first] = in_word[first]
    new_piece[first] = True
    at = np.flatnonzero(begins)
    stops = in_word.copy()
    stops[:-1] &= ~in_word[1:] | begins[1:]
    letters = data[in_word]
    offsets = np.cumsum(np.append(0, np.flatnonzero(stops) + 1 - at), dtype=np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode(), np.searchsorted(ends, at, side="right") - 1, np.searchsorted(np.flatnonzero(new_piece), at, side="right")


def _mix(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase with one more word."""
    mixed = (before ^ word) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(31))


def _hashes(values: list) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(v) for v in values], dtype=np.uint64)


class PhraseTrie:
    """Counts of phrases of `length` words, as packed word ids."""

    def __init__(self, length: int, held: int):
        self.length, self.held = length, held
        self.bits = 63 // length
        self.clear()

    def clear(self) -> None:
        self.ids: dict[tuple[str, bytes], int] = {}
        self.shared: dict[int, int] = {}
        self.own: dict[int, dict[int, int]] = {}  # containers of single first words
        self.next_burst = BURST

    def word_ids(self, words: list[tuple[str, bytes]]) -> np.ndarray:
        ids = self.ids
        found = list(map(ids.get, words))
        for k, known in enumerate(found):
            if known is None:
                found[k] = ids[words[k]] = len(ids)
        return np.array(found, dtype=np.int64)

    def room_for(self, words: int) -> bool:
        """Whether so many new words still get an id."""
        return len(self.ids) + words < 1 << self.bits

    def add(self, phrases: np.ndarray, times: np.ndarray) -> None:
        """Count distinct phrases, sorted by their ids."""
        first = phrases >> self.bits * (self.length - 1)
        starts = np.flatnonzero(np.diff(first, prepend=-1))
        apart = [k for k, f in enumerate(first[starts].tolist()) if f in self.own]
        ends = np.append(starts[1:], len(phrases))
        rest = np.ones(len(phrases), dtype=bool)
        for k in apart:
            part = slice(starts[k], ends[k])
            self._count(self.own[int(first[starts[k]])], phrases[part], times[part])
            rest[part] = False
        self._count(self.shared, phrases[rest], times[rest])
        if len(self.shared) > self.next_burst and self.length > 1:
            self._burst()

    @staticmethod
    def _count(container: dict[int, int], phrases: np.ndarray, times: np.ndarray) -> None:
        new = dict(zip(phrases.tolist(), times.tolist(), strict=True))
        for phrase in new.keys() & container.keys():
            new[phrase] += container[phrase]
        container.update(new)

    def _burst(self) -> None:
        """Give the first words that have a hundredth of the shared container their own."""
        phrases, times = self._arrays(self.shared)
        first = phrases >> self.bits * (self.length - 1)
        order = np.argsort(first, kind="stable")
        frequent, starts, n = np.unique(first[order], return_index=True, return_counts=True)
        stay = np.ones(len(phrases), dtype=bool)
        for k in np.flatnonzero(n > len(phrases) // 100).tolist():
            moving = order[starts[k] : starts[k] + n[k]]
            self.own[int(frequent[k])] = dict(zip(phrases[moving].tolist(), times[moving].tolist(), strict=True))
            stay[moving] = False
        self.shared = dict(zip(phrases[stay].tolist(), times[stay].tolist(), strict=True))
        self.next_burst = 2 * max(len(self.shared), BURST)

    @staticmethod
    def _arrays(container: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        keys, values = (np.fromiter(v, dtype=np.int64, count=len(container)) for v in (container, container.values()))
        return keys, values

    def runs(self, everything: bool = False) -> Iterator[pa.RecordBatch]:
        """The largest subtrees as sorted runs if the trie is too full, or all of them."""
        total = len(self.shared) + sum(map(len, self.own.values()))
        if not total or (not everything and total <= self.held):
            return
        langs, words = (pa.array(v, t) for v, t in zip(zip(*self.ids, strict=True), (pa.string(), pa.binary()), strict=True))
        by_name = pc.sort_indices(words)
        rank = np.empty(len(words), dtype=np.int64)
        rank[by_name.to_numpy()] = np.arange(len(words))
        langs, words = langs.take(by_name), words.take(by_name)
        for first in [None, *sorted(self.own, key=lambda f: -len(self.own[f]))]:
            container = self.shared if first is None else self.own.pop(first)
            if first is None:
                self.shared, self.next_burst = {}, BURST
            total -= len(container)
            yield self._run(container, rank, langs, words)
            if not everything and total <= self.held // 2:
                return

    def _run(self, container: dict[int, int], rank: np.ndarray, langs: pa.Array, words: pa.Array) -> pa.RecordBatch:
        phrases, times = self._arrays(container)
        mask = (1 << self.bits) - 1
        ranked = np.zeros(len(phrases), dtype=np.int64)
        for k in reversed(range(self.length)):
            ranked = ranked << self.bits | rank[phrases >> self.bits * k & mask]
        order = np.argsort(ranked)
        ranked = ranked[order]
        spelled = [pa.array(ranked >> self.bits * k & mask) for k in reversed(range(self.length))]
        parts = [words.take(k) for k in spelled]
        columns = {"lang": langs.take(spelled[0]), "prefix": parts[0] if self.length == 1 else pc.binary_join_element_wise(*parts[:2], b" ")}
        if self.length > 2:
            columns["rest"] = pc.binary_join_element_wise(*parts[2:], b" ")
        columns = {name: column.cast(pa.string()) for name, column in columns.items()}
        return pa.RecordBatch.from_pydict(columns | {"n": pa.array(times[order])})


def _filter_of(phrases: DataFrame) -> np.ndarray:
    """A bit for the hash of each (lang, phrase), in `FILTER_BITS` bits whatever the number of phrases."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, phrases = batch.column(0).dictionary_encode(), batch.column(1).to_pylist()
            split = [p.encode().split(b" ") for p in phrases]
            found = _hashes(langs.dictionary.to_pylist())[langs.indices.to_numpy()] if phrases else np.empty(0, np.uint64)
            for words in zip(*split, strict=True):
                found = _mix(found, _hashes(words))
            bit = (found % np.uint64(FILTER_BITS)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bit >> 6), pa.array(np.uint64(1) << (bit & 63).astype(np.uint64)).view(pa.int64())], names=["at", "bits"])

    found = phrases.select("lang", "phrase").mapInArrow(bits, "at bigint, bits bigint").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def phrase_counts(texts: DataFrame, length: int, shorter: DataFrame | None = None, held: int = HELD_PHRASES) -> DataFrame:
    """(lang, phrase, n) of the phrases of `length` words in the (lang, text) rows of `texts`.

    With `shorter`, the frequent phrases of one word less, phrases with another beginning
    or end are left out, and perhaps a few more are counted.
    """
    spark = texts.sparkSession
    frequent = None if shorter is None else spark.sparkContext.broadcast(_filter_of(shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(length, held)
        for batch in slices(batches):
            words, row, piece = words_of(batch.column(1))
            if len(words) < length:
                continue
            langs = batch.column(0).dictionary_encode()
            lang, spelled = langs.indices.to_numpy()[row].astype(np.int64), words.dictionary.to_pylist()
            code = words.indices.to_numpy()
            starts = np.flatnonzero(piece[length - 1 :] == piece[: len(piece) - length + 1])
            if frequent is not None:
                hashes = _hashes(spelled)[code]
                known = _hashes(langs.dictionary.to_pylist())[lang[: len(code) - length + 2]]
                for k in range(length - 1):
                    known = _mix(known, hashes[k : k + len(known)])
                bit = known % np.uint64(FILTER_BITS)
                passed = (frequent.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                starts = starts[passed[starts] & passed[starts + 1]]
            used = np.zeros(len(code), dtype=bool)
            for k in range(length):
                used[starts + k] = True
            used = np.flatnonzero(used)
            pairs, of_word = np.unique(lang[used] << 32 | code[used], return_inverse=True)
            if not trie.room_for(len(pairs)):
                yield from trie.runs(everything=True)
                trie.clear()
            names = langs.dictionary.to_pylist()
            ids = np.zeros(len(code), dtype=np.int64)
            ids[used] = trie.word_ids([(names[p >> 32], spelled[p & 0xFFFFFFFF]) for p in pairs.tolist()])[of_word]
            phrases = np.zeros(len(starts), dtype=np.int64)
            for k in range(length):
                phrases = phrases << trie.bits | ids[starts + k]
            trie.add(*np.unique(phrases, return_counts=True))
            yield from trie.runs()
        yield from trie.runs(everything=True)

    parts = ["prefix", "rest"] if length > 2 else ["prefix"]
    runs = texts.mapInArrow(count, f"lang string, {' string, '.join(parts)} string, n bigint")
    merged = runs.repartition("lang", "prefix").groupBy("lang", *parts).agg(F.sum("n").alias("n"))
    return merged.select("lang", F.concat_ws(" ", *parts).alias("phrase"), "n")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact while the counts stay below 10**14."""
    wide = [c.cast("decimal(14,0)") for c in (a, a, left, right)]
    return F.call_function("div", wide[0] * wide[1] * F.lit(1_000_000).cast("decimal(7,0)"), wide[2] * wide[3])


def _weakest_cut(candidates: DataFrame, counts: DataFrame, max_words: int) -> DataFrame:
    """`candidates` with `l`, `r` and `score` of the cut that scores lowest, the earliest of several."""
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    cuts = candidates.select("lang", "phrase", "a", F.split("phrase", " ").alias("words")).select("*", cut)
    parts = cuts.select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.lit(max_words)), " ").alias("right"),
    )
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = parts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    return scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")).select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )


def _not_part_of_longer(candidates: DataFrame, covered: float) -> DataFrame:
    """`candidates` without those of which a longer candidate has at least the share `covered`."""
    words = F.split("phrase", " ")
    lengths = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")
    inner = candidates.select("lang", "a", words.alias("words")).where(F.size("words") > 2).select("*", lengths)
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("at"))
    inner = inner.select("lang", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("phrase"), F.col("a").alias("longer"))
    longest = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = F.col("longer").isNull() | (100 * F.col("longer") < round(100 * covered) * F.col("a"))
    return candidates.join(longest, ["lang", "phrase"], "left").where(kept).drop("longer")


def collocations(
    docs: DataFrame,
    per_lang: int = 2000,
    lang_col: str = "lang",
    text_col: str = "text",
    max_words: int = 3,
    min_count: int = MIN_COUNT,
    covered: float = COVERED,
    held: int = HELD_PHRASES,
) -> DataFrame:
    """The phrases of each language that hold together best: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A to Z) and end a phrase at `.,;:!?` and line ends; words are
    split at spaces and tabs. A phrase of 2 to `max_words` words that occurs `a` times, at
    least `min_count`, is judged by its weakest cut into a first part with `l` and a second
    with `r` occurrences: floor(1000000 * a * a / (l * r)). A phrase is left out if a longer
    frequent one that contains it has the share `covered` of its occurrences. The best
    `per_lang` follow by score, then `a`, then phrase; `n` counts all words of the language.
    Rows without a language are "und", null texts are empty, repeated rows count each, and
    no words give an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    words = stored(phrase_counts(texts, 1, held=held), "phrase-counts")
    levels = [words.where(F.col("n") >= min_count)]
    for length in range(2, max_words + 1):
        counted = phrase_counts(texts, length, levels[-1], held)
        levels.append(stored(counted.where(F.col("n") >= min_count), "phrase-counts"))
    counts, candidates = levels[0], None
    for level in levels[1:]:
        counts = counts.unionByName(level)
        candidates = level if candidates is None else candidates.unionByName(level)
    candidates = candidates.withColumnRenamed("n", "a")
    scored = _weakest_cut(_not_part_of_longer(candidates, covered), counts, max_words)

    # The best of each part of a language first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(MERGED_TOP))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= per_lang)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= per_lang)
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
