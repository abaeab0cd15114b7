"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is embedded as a point: its bits are cut into segments of two, and
a segment's bit count (0, 1 or 2) is one coordinate. A changed bit moves the
point by one step, so the Manhattan distance of two points never exceeds the
number of differing bits. The points are therefore joined within that distance
on a grid, and only the pairs that remain are compared bit by bit.

For the grid the coordinates are dealt into `max_distance // 2 + 1` blocks. Two
points within `max_distance` are at most one step apart in at least one block, so
it is enough to look up each point's own cell and the cells one step up, block by
block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.llm.common import stored, without_ids
from cardrisk.llm.components import smallest_reachable

SEED = 42
_EVEN_BITS = np.uint64(0x5555555555555555)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as an unsigned 64-bit number.

    A-Z is lower-cased and words end at ASCII white space. A text with fewer words
    than a shingle is one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(b" ".join(words[i : i + shingle]), SEED) for i in range(count)), dtype="<u8", count=count
    )
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, 8192):
        part = hashes[start : start + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def bit_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Bit counts of the 32 segments, packed in unary (0: 00, 1: 01, 2: 11).

    In this form the Manhattan distance of two points is the number of bits in
    which their packed values differ.
    """
    low, high = fingerprints & _EVEN_BITS, (fingerprints >> np.uint64(1)) & _EVEN_BITS
    return ((low & high) << np.uint64(1)) | low | high


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint, point) of every document, both numbers as signed 64-bit values."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            columns = [batch.column(0), pa.array(found.view(np.int64)), pa.array(bit_counts(found).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "fingerprint", "point"])

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("fingerprint", T.LongType()),
            T.StructField("point", T.LongType()),
        ]
    )
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(apply, schema)


def close_pairs(points: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct fingerprints in `points` that differ in 1 to `max_distance` bits."""
    blocks = max_distance // 2 + 1
    width = -(-32 // blocks)  # coordinates in a block
    masks = [sum(3 << (2 * c) for c in range(k * width, min(32, (k + 1) * width))) for k in range(blocks)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    cells = F.explode(
        F.array(*[F.struct(F.lit(k).alias("block"), F.col("point").bitwiseAND(F.lit(m)).alias("cell")) for k, m in enumerate(signed)])
    )
    homes = points.select("fingerprint", "point", cells.alias("c")).select("fingerprint", "point", "c.block", "c.cell")
    # Step -1 is the cell itself; step i raises coordinate i of the block by one, unless it is 2 already.
    steps = homes.withColumn("step", F.explode(F.sequence(F.lit(-1), F.lit(width - 1))))
    shift = (F.col("block") * width + F.col("step")) * 2
    count = F.expr(f"cast(shiftrightunsigned(cell, cast((block * {width} + step) * 2 as int)) & 3 as int)")
    raised = F.expr(f"cell | shiftleft(1L, cast((block * {width} + step) * 2 as int) + least(level, 1))")
    probes = (
        steps.where((F.col("step") < 0) | (shift < 64))
        .withColumn("level", F.when(F.col("step") < 0, 0).otherwise(count))
        .where("level < 2 or step < 0")
        .select(
            F.col("fingerprint").alias("f"),
            F.col("point").alias("p"),
            "block",
            F.when(F.col("step") < 0, F.col("cell")).otherwise(raised).alias("cell"),
        )
    )
    differ = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("f")))
    within = F.bit_count(F.col("point").bitwiseXOR(F.col("p"))) <= max_distance
    same = (homes["block"] == probes["block"]) & (homes["cell"] == probes["cell"])
    return (
        homes.join(probes, same & within & (differ <= max_distance) & (differ > 0))
        .select(F.least("fingerprint", "f").alias("a"), F.greatest("fingerprint", "f").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `max_distance` bits.

    Returns one row per document: the id, `fingerprint` (16 hex digits) and
    `component_id`, the smallest id that it can reach. Documents with equal
    fingerprints meet before any pairs are formed, so a large group of copies costs
    no more than one document. A null text counts as empty, and all empty texts are
    one group. A document without an id is returned and linked, but never names a
    group. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    classes = stored(prints.groupBy("fingerprint", "point").agg(F.min("id").alias("first")), "fingerprint-classes")
    groups = smallest_reachable(close_pairs(classes, max_distance))
    grouped = classes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """The rows of `docs` without the near duplicates of a document with a smaller id.

    All columns are kept. Rows that share one id stay or go together, and rows
    without an id stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, max_distance)
    return without_ids(docs, found.where(F.col(id_col) != F.col("component_id")).select(id_col), id_col)
