"""Checking published delimited files against the table that they were written from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cell(value: Column) -> Column:
    """A cell as text, and as a number where it is one, so that 5 equals 5.0 and long ids stay exact."""
    text = value.cast("string")
    exact, rough = text.try_cast("decimal(38,10)"), text.try_cast("double")
    return F.struct(exact.alias("exact"), rough.alias("rough"), F.when(rough.isNull(), text).alias("text"))


def _cells(table: DataFrame, published: bool) -> DataFrame:
    """(position, cell, kept, found) with the number of equal cells of each column, on one of the two sides."""
    cells = F.posexplode(F.array(*[_cell(F.col(f"`{c}`")) for c in table.columns])).alias("at", "cell")
    counted = table.select(cells).groupBy("at", "cell").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    return counted.select("at", "cell", (none if published else F.col("n")).alias("kept"), (F.col("n") if published else none).alias("found"))


def compare_published(original: DataFrame, published: DataFrame) -> DataFrame:
    """One row per published column: its place, name, kind, filled and distinct cells, and how many cells were lost.

    Columns are compared by place, as multisets of cells: each cell of the original pairs
    with one equal cell of the published column, and null with null. Equal cells are counted
    before they are shuffled. Names and kinds are those found in the files.
    """
    cells = _cells(original, False).unionByName(_cells(published, True)).groupBy("at", "cell").agg(F.sum("kept").alias("kept"), F.sum("found").alias("found"))
    filled = F.col("cell.text").isNotNull() | F.col("cell.rough").isNotNull()
    per = cells.groupBy("at").agg(
        F.sum(F.when(filled, F.col("found")).otherwise(0)).alias("filled_cells"),
        F.count(F.when(filled & (F.col("found") > 0), 1)).alias("distinct_values"),
        F.sum(F.greatest(F.col("kept") - F.col("found"), F.lit(0))).alias("lost_values"),
    )
    header = [
        (k, f.name, "number" if isinstance(f.dataType, T.NumericType) else "text") for k, f in enumerate(published.schema.fields)
    ]
    names = published.sparkSession.createDataFrame(header, "at int, column_name string, kind string")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("filled_cells", "distinct_values", "lost_values")]
    return names.join(per, "at", "left").select((F.col("at") + 1).alias("position"), "column_name", "kind", *counts)
