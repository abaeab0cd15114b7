"""Exact copies: the row that stays of every set of equal texts.

Whole texts are compared, byte for byte, in compressed tries (Patricia tries). Each
task inserts the texts that it reads, so that a text with many copies leaves the task
once. The texts left then go to the partition of their length and content hash, where a
second trie brings together what the tasks found. The end of a text in a trie knows the
owner: the copy with the smallest id, or with the largest if so asked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.llm.common import stored, without_ids
from cardrisk.llm.lines import slices

HELD_BYTES = 12 << 20  # text that the tries of one task hold before they give up a subtree
BATCH_BYTES = 1 << 20


def shared_length(label: bytes, text: bytes, at: int) -> int:
    """How many bytes `label` and `text` from `at` on have in common, found by halving."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A node of a compressed trie: the bytes that lead to it, and what is known of the text that ends here."""

    __slots__ = ("children", "label", "value")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.value = None


class Trie:
    """Texts that share their common beginnings."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def end_of(self, text: bytes) -> Node:
        """The node where `text` ends, made if it is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                return child
            if not text.startswith(child.label, at):
                shared = shared_length(child.label, text, at)
                fork = node.children[text[at]] = Node(child.label[:shared])
                fork.children[child.label[shared]] = child
                child.label = child.label[shared:]
                child = fork
            node, at = child, at + len(child.label)
        return node

    def texts(self) -> Iterator[tuple[bytes, list]]:
        """Every text with its value."""
        open_ = [(self.root, b"")]
        while open_:
            node, before = open_.pop()
            text = before + node.label
            if node.value is not None:
                yield text, node.value
            open_.extend((child, text) for child in node.children.values())


def _owner(a: tuple, b: tuple, largest: bool) -> tuple:
    """Which of two (id, row) stays; a row without an id only if there is no other, and of equal ids the first row."""
    if a[0] == b[0]:
        return min(a, b, key=lambda x: x[1])
    if a[0] is None or b[0] is None:
        return b if a[0] is None else a
    return a if (a[0] > b[0]) == largest else b


class LocalCopies:
    """Tries of the texts that one task has read, one for each length.

    A value is [group, owner, number of copies]. Beyond `held_bytes` the largest
    subtrees leave; a text that comes again later starts a new group.
    """

    def __init__(self, first_group: int, largest: bool, held_bytes: int):
        self.next_group, self.largest, self.limit = first_group, largest, held_bytes
        self.by_length: dict[int, Trie] = {}
        self.held: dict[int, int] = {}
        self.total = 0

    def add(self, text: bytes, row: tuple) -> int:
        """The group of the text."""
        node = self.by_length.setdefault(len(text), Trie()).end_of(text)
        if node.value is None:
            node.value = [self.next_group, row, 1]
            self.next_group += 1
            size = len(text) + 200
            self.held[len(text)] = self.held.get(len(text), 0) + size
            self.total += size
        else:
            node.value[1:] = _owner(node.value[1], row, self.largest), node.value[2] + 1
        return node.value[0]

    def leaving(self, everything: bool = False) -> Iterator[tuple[bytes, list]]:
        """The texts of the subtrees that have to go, all of them at the end of a task."""
        if everything or self.total > self.limit:
            for length in sorted(self.held, key=self.held.get, reverse=True):
                yield from self.by_length.pop(length).texts()
                self.total -= self.held.pop(length)
                if not everything and self.total <= self.limit // 2:
                    return


def _local_groups(docs: DataFrame, id_col: str, text_col: str, largest: bool, held_bytes: int) -> DataFrame:
    """(id, row, group, text, copies): a row without `copies` for each document, and one with text for each group of a task."""
    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", kind)]).add("row", "long").add("group", "long").add("text", "binary").add("copies", "long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        found, row = LocalCopies(first, largest, held_bytes), first
        id_type = None

        def groups(leaving: Iterator[tuple[bytes, list]]) -> Iterator[pa.RecordBatch]:
            part, size = [], 0
            for text, (group, (id_, at), copies) in leaving:
                part.append((id_, at, group, text, copies))
                size += len(text)
                if size > BATCH_BYTES:
                    yield batch_of(part)
                    part, size = [], 0
            if part:
                yield batch_of(part)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = (id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=schema.names)

        for batch in slices(batches):
            id_type = batch.schema.field(0).type
            rows = []
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                # For bytes, lower() changes A to Z only.
                rows.append((id_, row, found.add((text.as_py() or b"").lower(), (id_, row)), None, None))
                row += 1
                yield from groups(found.leaving())
            if rows:
                yield batch_of(rows)
        if id_type is not None:
            yield from groups(found.leaving(everything=True))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(read, schema)


def _owners(groups: DataFrame, largest: bool) -> DataFrame:
    """(group, keep_id, keep_row, group_size, text_sha256) of each group, after equal texts of all tasks have met.

    Within a partition the texts come in order of length and hash. Those that agree in both
    form a subtree, which leaves memory as soon as it is complete.
    """
    schema = T.StructType([T.StructField("group", T.LongType()), T.StructField("keep_id", groups.schema["id"].dataType)])
    schema = schema.add("keep_row", "long").add("group_size", "long").add("text_sha256", "string")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, now, id_type = Trie(), None, None

        def finished() -> list[tuple]:
            out = []
            for text, (owner, copies, members) in trie.texts():
                digest = hashlib.sha256(text).hexdigest()
                out += [(group, *owner, copies, digest) for group in members]
            return out

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = (pa.int64(), id_type, pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=schema.names)

        rows: list[tuple] = []
        for batch in batches:
            id_type = batch.schema.field(0).type
            small = [c.to_pylist() for c in (batch.column(k) for k in (0, 1, 2, 4, 5, 6))]
            for id_, row, group, copies, length, digest, text in zip(*small, batch.column(3), strict=True):
                if (length, digest) != now:
                    rows += finished()
                    trie, now = Trie(), (length, digest)
                node = trie.end_of(text.as_py())
                if node.value is None:
                    node.value = [(id_, row), copies, [group]]
                else:
                    node.value[0] = _owner(node.value[0], (id_, row), largest)
                    node.value[1] += copies
                    node.value[2].append(group)
            if rows:
                yield batch_of(rows)
                rows = []
        if rows := rows + finished():
            yield batch_of(rows)

    keyed = groups.select("id", "row", "group", "text", "copies", F.octet_length("text").alias("length"), F.xxhash64("text").alias("hash"))
    return keyed.repartition("length", "hash").sortWithinPartitions("length", "hash").mapInArrow(merge, schema)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", held_bytes: int = HELD_BYTES) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) of every row of `docs`.

    Texts are equal if they agree after lower-casing A to Z; a null text counts as empty.
    Of equal texts the row with the smallest id stays, or with the largest if `keep` is
    "largest". Of rows that also share the id, exactly one is `kept`; rows without an id
    stay only if no equal text has one. `text_sha256` is that of the lower-cased text. An
    empty table gives an empty result. Other columns of `docs` play no part.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    found = stored(_local_groups(docs, id_col, text_col, keep == "largest", held_bytes), "copies")
    rows = found.where("copies IS NULL").select("id", "row", "group")
    return rows.join(_owners(found.where("copies IS NOT NULL"), keep == "largest"), "group").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """`docs` without the ids whose text is kept under another id. Rows without an id and repeated rows of a kept id stay."""
    found = exact_copies(docs, id_col, text_col, keep).where(F.col(id_col).isNotNull())
    return without_ids(docs, found.where(F.col(id_col) != F.col("keep_id")).select(id_col).distinct(), id_col)
