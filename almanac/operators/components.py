"""Connected components of a graph given as a table of links.

Each round every component points to its smallest neighbour, the pointers are
followed to their ends, and the links are redrawn between the components that
are left.  The links that remain shrink by a constant factor per round, so
long chains take a number of rounds that grows with the logarithm of their
length.  Each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.storage import stored


def _follow_to_ends(pointers: DataFrame) -> DataFrame:
    """Replace every ``parent`` by the end of its chain, halving the chains
    each time.  Pointers lead to smaller nodes, so there are no cycles."""
    while True:
        up = pointers.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = stored(
            pointers.join(up, "parent", "left").select(
                "node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")
            )
        )
        pointers = jumped.select("node", "parent")
        if jumped.filter("moved").isEmpty():
            return pointers


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link to another node;
    ``component`` is the smallest node reachable.

    Links have no direction; repeated links, links of a node to itself and
    links with a NULL end change nothing."""
    edges = stored(
        links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .filter("a < b and a is not null and b is not null")
        .distinct()
    )
    labels = None
    while not edges.isEmpty():
        hooks = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent"))
        pointers = _follow_to_ends(stored(hooks))
        if labels is None:
            labels = pointers.select("node", F.col("parent").alias("component"))
        else:
            above = pointers.select(F.col("node").alias("component"), F.col("parent").alias("above"))
            merged = labels.join(above, "component", "left").select(
                "node", F.coalesce("above", "component").alias("component")
            )
            # a component that hooks now was an end until now, so it has no row yet
            labels = merged.unionByName(pointers.select("node", F.col("parent").alias("component")))
        labels = stored(labels)
        to = pointers.withColumnRenamed("parent", "to")
        redrawn = (
            edges.join(to.withColumnRenamed("node", "a"), "a", "left")
            .withColumn("a", F.coalesce("to", "a")).drop("to")
            .join(to.withColumnRenamed("node", "b"), "b")
            .select(F.least("a", "to").alias("a"), F.greatest("a", "to").alias("b"))
        )
        edges = stored(redrawn.filter("a < b").distinct())
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = labels.select(F.col("component").alias("node"), "component").distinct()
    return labels.unionByName(roots)
