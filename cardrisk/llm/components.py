"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.common import stored


def smallest_reachable(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component): the smallest node that each linked node can reach, itself included.

    Every round gives a node the smallest component among its neighbours and then
    follows that component's own component, so chains shorten by at least half a
    round. Only aggregates and joins on nodes are used and each round is stored, so
    neither a node with many links nor a lost executor is a problem. Links with a
    null end are ignored; an empty table gives an empty result.
    """
    a, b = F.col(left), F.col(right)
    links = links.where(a.isNotNull() & b.isNotNull() & (a != b))
    links = stored(
        links.select(a.alias("node"), b.alias("other")).union(links.select(b, a)).distinct(), "links"
    )
    found = stored(
        links.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("component")),
        "components",
    )
    while True:
        near = (
            links.join(found.withColumnRenamed("node", "other"), "other")
            .select("node", "component")
            .union(found)
            .groupBy("node")
            .agg(F.min("component").alias("component"))
        )
        far = found.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = stored(
            near.join(far, "component", "left").select("node", F.least("component", "next").alias("component")), "components"
        )
        before = found.select("node", F.col("component").alias("before"))
        if after.join(before, "node").where("component < before").isEmpty():
            return after
        found = after
