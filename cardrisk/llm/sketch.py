"""Document fingerprints: the smallest hashes of a text's word shingles.

A bottom-k sketch keeps the k smallest distinct shingle hashes. Sketches of parts
merge into the sketch of the whole, and two sketches estimate how alike two texts
are, how much of one the other contains, and how many distinct shingles a text has.
Everything is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.common import unused_name

SHINGLE = 5
SIZE = 128
_HASHES = 2.0**64


def words(text: Column) -> Column:
    """The lower-cased words of a text; null has none."""
    trimmed = F.btrim(F.lower(text.cast("string")), F.lit(" \t\n\r\f\x0b"))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))


def sketch_of_words(words_col: str, shingle: int = SHINGLE, size: int = SIZE) -> Column:
    """The bottom-`size` sketch of a word array: ascending hashes, fewer for short texts.

    A text with fewer words than a shingle is one shingle; a text without words has
    an empty sketch.
    """
    w, n = F.col(words_col), F.size(words_col)
    hashes = F.transform(F.sequence(F.lit(0), n - shingle), lambda i: F.xxhash64(*[w[i + k] for k in range(shingle)]))
    whole = F.array(F.xxhash64(F.array_join(w, " ")))
    return F.when(n == 0, F.array().cast("array<bigint>")).when(n < shingle, whole).otherwise(smallest(hashes, size))


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(left: Column, right: Column, size: int = SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return smallest(F.concat(left, right), size)


def resemblance(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimated shared part (0 to 1) of all shingles of two texts; two wordless texts are alike."""

    def shared(both: Column) -> Column:
        count = F.size(F.array_intersect(F.array_intersect(both, left), right))
        return F.when(F.size(both) == 0, 1.0).otherwise(count / F.size(both))

    return F.element_at(F.transform(F.array(merged(left, right, size)), shared), 1)  # sorts the hashes only once


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact for texts with fewer than `size`."""
    largest = F.element_at(sketch, size).cast("double") + _HASHES / 2
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) * _HASHES / largest)


def containment(part: Column, whole: Column, size: int = SIZE) -> Column:
    """Estimated share (0 to 1) of the shingles of `part` that `whole` has too; a wordless part is contained."""
    alike = resemblance(part, whole, size)
    total = distinct_shingles(merged(part, whole, size), size)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), alike * total / distinct_shingles(part, size)))


def as_text(sketch: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def merge_groups(sketches: DataFrame, group_cols: list[str], sketch_col: str, size: int = SIZE) -> DataFrame:
    """One merged sketch for each group of rows.

    Only the `size` smallest hashes of a group leave each task, so a group may hold
    any share of the rows. Null and empty sketches add nothing; a group of only those
    is left out.
    """
    rank = unused_name(sketches, "_rank")
    hashes = sketches.select(*group_cols, F.explode(sketch_col).alias(sketch_col)).distinct()
    first = hashes.withColumn(rank, F.row_number().over(Window.partitionBy(*group_cols).orderBy(sketch_col))).where(F.col(rank) <= size)
    return first.groupBy(*group_cols).agg(F.sort_array(F.collect_list(sketch_col)).alias(sketch_col))


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """`docs` with the sketch of each text's five-word shingles in column `name`."""
    split = unused_name(docs, "_words")
    return docs.withColumn(split, words(F.col(text_col))).withColumn(name, sketch_of_words(split, size=size)).drop(split)
