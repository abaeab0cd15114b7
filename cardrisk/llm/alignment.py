"""Aligning the tokens of two tokenizers over the same texts.

Each text is tokenised whole by a byte-level BPE (A) and by a piece model (B), and both
token sequences are laid over its bytes. Where tokens of both end at one byte and the
next ones start with a space, the text is cut into windows, mostly single words. A window
is known by its token ids, so its alignment is worked out once and looked up afterwards.

How often two token ids overlap is counted over the whole corpus. Documents are handled in
blocks, and every block gets only the counts of the id pairs that occur in it, so neither
the counts nor the documents have to fit anywhere as a whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.llm.common import stored
from cardrisk.llm.lines import slices

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
BLOCK_BYTES = 3 << 19  # text whose id pairs are counted together
TEXTS_AT_ONCE = 120
TEXTS_IN_ROW = 20
# A task holds a whole row group of stored blocks in memory. Small groups compress less well, which zstd makes up for.
STORED_BLOCKS = {"parquet.block.size": 4 << 20, "compression": "zstd"}
KNOWN_WINDOWS = 250_000  # a task forgets its windows beyond so many, which costs time only
_OF_B = 1 << 24  # added to the ids of B where both stand in one list


def _byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte: itself if it is visible in Latin-1, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


# How the byte-level tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GAP = 50_000  # white space in a row that this pattern can't get through
_LONG_GAP = re.compile(rf"\s{{{GAP}}}")


class Vocabularies:
    """Both tokenizers, and the bytes of each of their tokens. Made from the contents of the two files."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        described, of = json.loads(byte_level), _byte_level_alphabet()
        special = {t["content"] for t in described["added_tokens"]}
        ranks = {bytes(of[c] for c in t): k for t, k in described["model"]["vocab"].items() if t not in special}
        self.a = Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.file_a = byte_level
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.bytes_a[k] = token
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k) else self.b.id_to_piece(k).replace("▁", " ").encode()
            for k in range(self.b.get_piece_size())
        ]
        self.length_a, self.length_b = (np.array([len(t) for t in v], dtype=np.int64) for v in (self.bytes_a, self.bytes_b))
        self.all_bytes_b, self.starts_b = np.frombuffer(b"".join(self.bytes_b), dtype=np.uint8), np.append(0, np.cumsum(self.length_b))
        self.spaced_a = np.array([t.startswith(b" ") for t in self.bytes_a])

    def _encode_with_gaps(self, text: str) -> list[int]:
        """The same tokens of A, found more slowly but without a limit for runs of white space."""
        from tokenizers import Tokenizer

        patient = Tokenizer.from_str(self.file_a)
        patient.encode_special_tokens = True  # their strings in a text are ordinary text
        return patient.encode(text, add_special_tokens=False).ids

    def _spelled_by_b(self, tokens: np.ndarray) -> bytes:
        return self.all_bytes_b[_ranges(self.starts_b, tokens)[0]].tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of a space and the text; none if the tokens of A or B don't spell exactly that."""
        if text:
            spaced = " " + text
            gaps = len(spaced) > GAP and _LONG_GAP.search(spaced)
            found = self._encode_with_gaps(spaced) if gaps else self.a.encode_ordinary(spaced), self.b.encode(text, num_threads=1)
            (a, b), whole = (np.fromiter(f, dtype=np.int32, count=len(f)) for f in found), spaced.encode()
            # A merges the bytes of the text and can't change them, so their number tells enough.
            if self.length_a[a].sum() == len(whole) and self._spelled_by_b(b) == whole:
                return a, b
        return np.empty(0, np.int32), np.empty(0, np.int32)


class Aligner:
    """Aligns texts window by window and remembers the windows seen."""

    def __init__(self, vocabularies: Vocabularies):
        self.known = vocabularies
        # The id of each token, spelled out, before each of the three marks that can follow it.
        self.names = [str(k) + mark for k in range(max(len(vocabularies.bytes_a), len(vocabularies.bytes_b))) for mark in ",|;"]
        self.name_length = np.array([len(n) for n in self.names])
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.spelled: list[str] = []
        self.pairs, self.starts = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]

    def alignments(self) -> tuple[np.ndarray, np.ndarray]:
        """The id pairs of all known windows, and where those of each window start."""
        self.pairs, self.starts = [np.concatenate(self.pairs)], [np.concatenate(self.starts)]
        return self.pairs[0], self.starts[0]

    def windows(self, encoded: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of each window of several texts in order; then for each text its windows, its groups and the groups spelled out."""
        a, b = (np.concatenate([e[k] for e in encoded]) for k in (0, 1))
        if not len(a):
            return np.empty(0, np.int32), *np.zeros((2, len(encoded)), np.int64), np.full(len(encoded), "", object)
        # In all texts, A and B spell the same bytes. `over_a` is the token of B over the last byte of each of A.
        ends_a, ends_b = np.cumsum(self.known.length_a[a]), np.cumsum(self.known.length_b[b])
        over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
        last_a = np.flatnonzero(ends_b[over_a] == ends_a)  # of each group
        last_b = over_a[last_a]

        # All tokens group by group, those of A first.
        place_a = np.arange(len(a)) + np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))
        place_b = np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        token, link, mark = np.empty(len(a) + len(b), np.int32), np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int32)
        token[place_a], token[place_b] = a, b | _OF_B
        mark[place_a[last_a]], mark[place_b[last_b]] = 1, 2
        # Two tokens overlap where one of them ends within the other or with it.
        link[place_a], link[place_b] = a.astype(np.int64) << 32 | b[over_a], a[over_b].astype(np.int64) << 32 | b
        link = link[mark < 2]

        anchors = np.flatnonzero(np.append(self.known.spaced_a[a[last_a[:-1] + 1]], True))
        cuts = np.append(0, place_b[last_b[anchors]] + 1)
        raw, at = token.tobytes(), (4 * cuts).tolist()
        keys = [raw[i:j] for i, j in zip(at, at[1:], strict=False)]
        found, new, number = list(map(self.number.get, keys)), [], self.number
        for k, known in enumerate(found):
            if known is None:
                known = number.get(keys[k])  # an earlier text may just have had it
                if known is None:
                    known = number[keys[k]] = len(number)
                    new.append(k)
                found[k] = known
        new = np.array(new, dtype=np.int64)
        chosen, ends = _ranges(cuts - np.append(0, anchors + 1), new)
        self.pairs.append(link[chosen])
        self.starts.append(self.starts[-1][-1] + ends if len(ends) else ends)
        chosen, ends = _ranges(cuts, new)
        name = 3 * (token[chosen] & ~_OF_B) + mark[chosen]
        spelled, stops = "".join(map(self.names.__getitem__, name.tolist())), np.append(0, np.cumsum(self.name_length[name]))[np.append(0, ends)].tolist()
        self.spelled.extend(spelled[i : j - 1] for i, j in zip(stops, stops[1:], strict=False))

        last = np.cumsum([len(e[0]) for e in encoded]) - 1
        n_windows, n_groups = (np.diff(np.searchsorted(v, last, side="right"), prepend=0) for v in (last_a[anchors], last_a))
        stops = np.append(0, np.cumsum(n_windows)).tolist()
        texts = [";".join(map(self.spelled.__getitem__, found[i:j])) for i, j in zip(stops, stops[1:], strict=False)]
        return np.array(found, dtype=np.int32), n_windows, n_groups, np.array(texts, dtype=object)


def _ranges(stops: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places from stops[k] to stops[k + 1] for each chosen k, one after the other, and where each run of them ends."""
    sizes = stops[chosen + 1] - stops[chosen]
    ends = np.cumsum(sizes)
    return np.arange(sizes.sum()) + np.repeat(stops[chosen] - (ends - sizes), sizes), ends


def _files(folder: str | None, byte_level: str, pieces: str) -> tuple[str, bytes]:
    """The contents of the two vocabulary files; they travel to the executors with the job."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, pieces), "rb") as b:
        return a.read(), b.read()


def token_groups(
    docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text", byte_level: str = BYTE_LEVEL, pieces: str = PIECES
) -> DataFrame:
    """(id, groups): the whole alignment of every document, such as "5,6|7;8|9,10".

    A group is the shortest run of tokens after which A and B end at the same byte: ids of
    A, a bar, ids of B. It is empty for texts without tokens (see `token_links`).
    """
    files = _files(folder, byte_level, pieces)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(Vocabularies(*files))
        for batch in slices(batches):
            spelled = aligner.windows([aligner.known.encode(t.as_py()) for t in batch.column(1)])[3]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spelled, pa.string())], names=[id_col, "groups"])
            if len(aligner.number) > KNOWN_WINDOWS:
                aligner.forget()

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("groups", T.StringType())])
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(spell, schema)


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _aligned_blocks(docs: DataFrame, files: tuple[str, bytes], id_col: str, text_col: str) -> DataFrame:
    """Several rows for each block of documents, small enough to be shuffled in little memory.

    The first row of a block holds the distinct id pairs of the block, `codes`, which occur
    `n` times in it. The pairs of window k are those of `pair` from `starts[k]` on, and
    `pair` points into `codes`. In the other rows, `docs` describes some of the documents,
    and `windows` the windows of all of them in order.
    """
    document = T.StructType([T.StructField("id", docs.schema[id_col].dataType)])
    for name in _COUNTS:
        document = document.add(name, "long")
    document = document.add("groups_sha256", "string").add("n_windows", "long")
    schema = T.StructType().add("block", "long").add("docs", T.ArrayType(document))
    for name, kind in (("windows", T.IntegerType()), ("starts", T.IntegerType()), ("pair", T.IntegerType()), ("codes", T.LongType()), ("n", T.LongType())):
        schema = schema.add(name, T.ArrayType(kind))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(Vocabularies(*files))
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, BLOCK_BYTES):
            ids, sizes_a, sizes_b, parts = batch.column(0), [], [], []
            for k in range(0, len(ids), TEXTS_AT_ONCE):
                encoded = [aligner.known.encode(t.as_py()) for t in batch.column(1).slice(k, TEXTS_AT_ONCE)]
                sizes_a += [len(a) for a, _ in encoded]
                sizes_b += [len(b) for _, b in encoded]
                *numbers, spelled = aligner.windows(encoded)
                parts.append((*numbers, [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in spelled]))
            if not parts:
                continue
            used, n_windows, n_groups, digests = map(np.concatenate, zip(*parts, strict=True))
            n_a, n_b = np.array(sizes_a), np.array(sizes_b)
            distinct, windows, times = np.unique(used, return_inverse=True, return_counts=True)
            pairs, first = aligner.alignments()
            sizes = first[distinct + 1] - first[distinct]
            starts = np.cumsum(sizes) - sizes
            chosen = np.arange(sizes.sum()) + np.repeat(first[distinct] - starts, sizes)
            codes, pair = np.unique(pairs[chosen], return_inverse=True)
            n = np.bincount(pair, weights=np.repeat(times, sizes), minlength=len(codes)).astype(np.int64)
            # In a group, every token but the first adds one overlap.
            columns = [pa.array(c) for c in (n_a, n_b, n_groups, n_a + n_b - n_groups, digests, n_windows)]
            described = pa.StructArray.from_arrays([ids, *columns], names=["id", *_COUNTS, "groups_sha256", "n_windows"])
            stops = np.append(np.arange(0, len(ids), TEXTS_IN_ROW), len(ids))
            offsets = {"docs": np.append(0, stops), "windows": np.append(0, np.append(0, np.cumsum(n_windows))[stops])}
            values = {"docs": described, "windows": windows.astype(np.int32), "starts": starts.astype(np.int32), "pair": pair.astype(np.int32), "codes": codes, "n": n}
            arrays = []
            for name, value in values.items():
                at = offsets.get(name, np.append(0, np.full(len(stops), len(value))))
                arrays.append(pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), value if isinstance(value, pa.Array) else pa.array(value)))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(stops), block)), *arrays], names=schema.names)
            block += 1
            if len(aligner.number) > KNOWN_WINDOWS:
                aligner.forget()

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(read, schema)


def token_links(
    docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text", byte_level: str = BYTE_LEVEL, pieces: str = PIECES
) -> DataFrame:
    """How the tokens of every document overlap, and how usual those overlaps are in the corpus.

    Columns: the id, `n_a`, `n_b`, `n_groups` (see `token_groups`), `n_links` (overlapping
    pairs of tokens), `n_best` (links with the id of A that the id of B overlaps most often
    in the corpus, ties included), `count_sum` (over the links, how often their id pair is
    linked in the corpus) and `groups_sha256`. Null and empty texts, and texts that one of
    the tokenizers does not keep byte for byte, have no tokens: zeros and an empty digest.
    Every row is answered, whether or not its id is null or repeated. `folder` holds the
    vocabulary files; the default is named by the environment variable TOKENIZER_DIR.
    """
    found = stored(_aligned_blocks(docs, _files(folder, byte_level, pieces), id_col, text_col), "aligned-blocks", **STORED_BLOCKS)
    pairs = found.select("block", F.posexplode(F.arrays_zip("codes", "n"))).select("block", "pos", "col.codes", "col.n")
    counts = stored(pairs.groupBy("codes").agg(F.sum("n").alias("count")), "pair-counts")
    id_b = F.col("codes").bitwiseAND(F.lit(0xFFFFFFFF))
    best = counts.groupBy(id_b.alias("b")).agg(F.max("count").alias("most"))
    judged = counts.join(best, id_b == F.col("b")).select("codes", "count", (F.col("count") == F.col("most")).alias("best"))
    of_block = pairs.select("block", "pos", "codes").join(judged, "codes").select("block", "pos", "count", "best")

    document = found.schema["docs"].dataType.elementType
    schema = T.StructType([T.StructField(id_col, document["id"].dataType), *[document[n] for n in _COUNTS]])
    schema = schema.add("n_best", "long").add("count_sum", "long").add("groups_sha256", "string")

    def total(block: pa.Table, judged: pa.Table) -> pa.Table:
        described = block["docs"].combine_chunks().flatten()
        windows, starts, pair = (block[c].combine_chunks().flatten().to_numpy() for c in ("windows", "starts", "pair"))
        of_doc = np.repeat(np.arange(len(described)), described.field("n_windows").to_numpy())
        sums = []
        for name in ("best", "count"):
            value = np.zeros(judged.num_rows, dtype=np.int64)
            value[judged["pos"].to_numpy()] = judged[name].to_numpy()
            of_window = np.add.reduceat(value[pair], starts) if len(starts) else value
            sum_ = np.zeros(len(described), dtype=np.int64)
            np.add.at(sum_, of_doc, of_window[windows])
            sums.append(pa.array(sum_))
        columns = [described.field(n) for n in ("id", *_COUNTS)]
        return pa.Table.from_arrays([*columns, *sums, described.field("groups_sha256")], names=schema.names)

    documents = found.drop("codes", "n").withColumnRenamed("block", "of").groupBy("of")
    return documents.cogroup(of_block.groupBy("block")).applyInArrow(total, schema)
