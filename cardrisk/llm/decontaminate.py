"""Removing training documents that quote a benchmark, by suffix arrays.

Every batch of documents becomes a shard with a suffix array: the positions of
its words, sorted by the words that follow. Each suffix of each benchmark item is
looked up in the shard by binary search, which gives all places where its first
words occur verbatim. Places that continue each other are joined to the longest
matches. The benchmark is read in blocks of bounded size, so neither it nor a
shard has to fit into memory whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import unused_name

WINDOW = 10
BLOCK_WORDS = 500_000  # benchmark words searched at a time
SHARD_BYTES = 16 << 20  # text in one suffix array; a longer document is an array of its own

# Words hold a-z, 0-9 and everything beyond ASCII; all other bytes separate them.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

MATCH = pa.struct([("item_id", pa.string()), ("item_start", pa.int32()), ("doc_start", pa.int32()), ("words", pa.int32())])
FOUND = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(MATCH))])
FOUND_DDL = "struct<n_words:bigint,matches:array<struct<item_id:string,item_start:int,doc_start:int,words:int>>>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case; null has none."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Suffixes:
    """The suffixes of the benchmark items in one block that start a window, by their first words.

    Where an item repeats a window within itself, only the first place is kept.
    """

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        items = [(key, words) for key, words in items if words]
        self.vocabulary: dict[bytes, int] = {}
        starts: dict[tuple[int, ...], dict[int, int]] = {}
        self.keys = [key for key, _ in items]
        for n, (_, words) in enumerate(items):
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            for i in range(max(1, len(codes) - window + 1)):
                starts.setdefault(tuple(codes[i : i + window]), {}).setdefault(n, i)
        prefixes = list(starts)
        self.length = np.array([len(p) for p in prefixes], dtype=np.int64)
        self.words = np.zeros((len(prefixes), window), dtype=np.int32)
        for row, prefix in zip(self.words, prefixes, strict=True):
            row[: len(prefix)] = prefix
        self.places = [np.array(list(starts[p].items()), dtype=np.int64) for p in prefixes]
        self.window = window


def suffix_array(codes: np.ndarray, depth: int, shortest: int) -> np.ndarray:
    """Positions in `codes` sorted by the `depth` words from there on.

    Word 0 stands for any word that the benchmark lacks. Positions with such a word
    among the first `shortest` can't start a match and are left out.
    """
    known = np.concatenate([codes > 0, np.zeros(shortest, dtype=bool)])
    total = np.concatenate([[0], np.cumsum(known)])
    at = np.flatnonzero(total[shortest : shortest + len(codes)] - total[: len(codes)] == shortest)
    padded = np.concatenate([codes, np.zeros(depth, dtype=codes.dtype)])
    return at[np.lexsort([padded[at + k] for k in range(depth - 1, -1, -1)])] if len(at) else at


def search(codes: np.ndarray, order: np.ndarray, suffixes: Suffixes, after: bool) -> np.ndarray:
    """For every benchmark suffix, its first place in `order`, or the place `after` its last match."""
    padded = np.concatenate([codes, np.zeros(suffixes.window, dtype=codes.dtype)])
    low = np.zeros(len(suffixes.length), dtype=np.int64)
    high = np.full(len(suffixes.length), len(order), dtype=np.int64)
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        at, sign = order[middle], np.zeros(len(open_), dtype=np.int8)
        for k in range(suffixes.window):
            differ = np.sign(padded[at + k] - suffixes.words[open_, k]) * (suffixes.length[open_] > k)
            sign = np.where(sign == 0, differ, sign)
        right = sign < 0 if not after else sign <= 0
        low[open_[right]], high[open_[~right]] = middle[right] + 1, middle[~right]
    return low


def shard_matches(texts: list[str | None], suffixes: Suffixes) -> tuple[list[int], list[list[dict]]]:
    """Word counts of the texts, and for each text its longest verbatim matches with the block's items."""
    get, parts, sizes = suffixes.vocabulary.get, [], []
    for text in texts:
        words = words_of(text)
        parts.append(np.fromiter((get(w, 0) for w in words), dtype=np.int32, count=len(words)))
        sizes.append(len(words))
    found: list[list[dict]] = [[] for _ in texts]
    if not len(suffixes.length) or not sum(sizes):
        return sizes, found
    # One unknown word between documents keeps matches inside them.
    codes = np.concatenate([x for p in parts for x in (p, np.zeros(1, dtype=np.int32))])
    starts = np.concatenate([[0], np.cumsum(np.array(sizes) + 1)[:-1]])
    order = suffix_array(codes, suffixes.window, int(suffixes.length.min()))
    first, last = search(codes, order, suffixes, after=False), search(codes, order, suffixes, after=True)
    rows = []
    for q in np.flatnonzero(last > first):
        at, places = order[first[q] : last[q]], suffixes.places[q]
        rows.append(
            np.column_stack(
                [np.repeat(places, len(at), axis=0), np.tile(at, len(places)), np.full(len(at) * len(places), suffixes.length[q])]
            )
        )
    if not rows:
        return sizes, found
    hits = pd.DataFrame(np.concatenate(rows), columns=["item", "i", "at", "n"])
    hits["shift"] = hits["at"] - hits["i"]
    hits = hits.sort_values(["item", "shift", "i"], ignore_index=True)
    new = (hits[["item", "shift"]].diff().ne(0).any(axis=1) | hits["i"].diff().ne(1)).cumsum()
    runs = hits.groupby(new).agg(item=("item", "first"), i=("i", "first"), at=("at", "first"), last=("i", "last"), n=("n", "last"))
    doc = np.searchsorted(starts, runs["at"], side="right") - 1
    for d, r in zip(doc, runs.itertuples(), strict=True):
        found[d].append(
            {"item_id": suffixes.keys[r.item], "item_start": r.i, "doc_start": int(r.at - starts[d]), "words": r.last - r.i + r.n}
        )
    return sizes, found


def shards(texts: pa.Array, size: int = SHARD_BYTES) -> Iterator[list[str | None]]:
    """Consecutive texts in groups of about `size` characters."""
    part, held = [], 0
    for value in texts:
        text = value.as_py()
        if part and held + len(text or "") > size:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text or "")
    if part:
        yield part


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int, words: int) -> Iterator[Suffixes]:
    """The benchmark in blocks of about `words` words, read one partition at a time; at least one block."""
    block, held = [], 0
    for key, text in benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        if held >= words:
            yield Suffixes(block, window)
            block, held = [], 0
        block.append((key, words_of(text)))
        held += len(block[-1][1])
    yield Suffixes(block, window)


def _searched(text_col: str, suffixes: Suffixes) -> Column:
    """Word count and matches of each text with one block of the benchmark."""

    def search_shards(texts: pa.Array) -> pa.Array:
        rows = []
        for part in shards(texts):
            sizes, found = shard_matches(part, suffixes)
            rows += [{"n_words": n, "matches": m} for n, m in zip(sizes, found, strict=True)]
        return pa.array(rows, type=FOUND)

    return F.arrow_udf(search_shards, FOUND_DDL).asNondeterministic()(F.col(text_col).cast("string"))


def with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """`docs` with a column `benchmark_matches`: {n_words, matches}.

    `matches` lists the longest verbatim runs of at least `window` words that a
    document shares with a benchmark item (an item of fewer words must occur whole):
    the item's id as text, where the run starts in the item and in the document, and
    its length. Documents are not shuffled; each block of the benchmark takes one more
    pass over the text. Null and wordless texts and items match nothing, an empty
    benchmark gives empty lists, and equal items are all reported. An older column of
    that name is replaced.
    """
    out = docs.drop("benchmark_matches")
    columns, found = out.columns, []
    for suffixes in benchmark_blocks(benchmark, item_id_col, item_text_col, window, block_words):
        found.append(unused_name(out, "_matches"))
        out = out.withColumn(found[-1], _searched(text_col, suffixes))
    matches = F.flatten(F.array(*[F.col(name)["matches"] for name in found]))
    return out.select(
        *[F.col(f"`{c}`") for c in columns],
        F.struct(F.col(found[0])["n_words"].alias("n_words"), matches.alias("matches")).alias("benchmark_matches"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options: object) -> DataFrame:
    """The rows of `docs` that share no window with the benchmark; see `with_matches`."""
    return with_matches(docs, benchmark, text_col, **options).where(F.size("benchmark_matches.matches") == 0).drop("benchmark_matches")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """One row per document: its words, how many lie in a match, and the benchmark items that it quotes.

    `items_sha256` is the digest of the item ids, sorted as text and joined by commas.
    """
    matches = F.col("benchmark_matches.matches")
    hit = F.array_distinct(
        F.flatten(F.transform(matches, lambda m: F.sequence(m["doc_start"], m["doc_start"] + m["words"] - 1)))
    )
    return (
        with_matches(docs, benchmark, **options)
        .withColumn("_items", F.array_sort(F.array_distinct(matches["item_id"])))
        .select(
            id_col,
            F.col("benchmark_matches.n_words").alias("n_words"),
            F.size(hit).cast("long").alias("n_hit"),
            F.size("_items").cast("long").alias("n_items"),
            F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
            (F.size(matches) > 0).alias("contaminated"),
            matches.alias("matches"),
        )
    )
