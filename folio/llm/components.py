"""Connected groups of a link table, by repeated contraction.

Every round points each node to its smallest neighbour, follows the pointers
to their ends and merges the nodes that meet, so the number of rounds grows
with the logarithm of the longest chain of links, not with its length.  All
steps are aggregates with map-side combining and equi-joins between stored
tables, whose hot keys Spark's adaptive execution can split; no group is ever
held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.tables import stored


def _follow(pointers: DataFrame) -> DataFrame:
    """Replace each node's pointer by the end of its chain of pointers."""
    while True:
        ends = pointers.select(F.col("node").alias("_at"), F.col("to").alias("_end"))
        moved = stored(pointers.join(ends, F.col("to") == F.col("_at"), "left")
                       .select("node", F.coalesce("_end", "to").alias("to"),
                               (F.col("_end") < F.col("to")).alias("_moved")), "pointers")
        pointers = moved.select("node", "to")
        if moved.where("_moved").isEmpty():
            return pointers


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` of every node in ``links``; the component is its smallest node.

    ``a`` and ``b`` name the linked nodes (any ordered type).  Links that are
    null on a side, that repeat or that join a node to itself change nothing.
    An empty link table gives an empty result.
    """
    links = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                   .where(F.col("a") != F.col("b")).distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_near"))
        pointers = _follow(stored(nearest.select("node", F.least("node", "_near").alias("to")), "nearest"))
        ends = pointers.select(F.col("node").alias("_at"), F.col("to").alias("_end"))
        if labels is None:
            labels = pointers.select("node", F.col("to").alias("component"))
        else:
            labels = stored(labels.join(ends, F.col("component") == F.col("_at"), "left")
                            .select("node", F.coalesce("_end", "component").alias("component")), "labels")
        links = stored(links.join(ends, F.col("a") == F.col("_at")).select(F.col("_end").alias("a"), "b")
                       .join(ends, F.col("b") == F.col("_at")).select("a", F.col("_end").alias("b"))
                       .where("a != b").distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
