"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.storage import stored


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """Every neighbour (column ``b``) of a node ``a``, next to the least of them and ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(least, "a").select("a", "b", F.least("a", "low").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the least node it knows."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _linked_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the least of them."""
    linked = _linked_to_least(edges)
    smaller = linked.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smaller.unionByName(linked.select("a", F.col("low").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node reachable from it, for nodes with a link.

    ``edges`` has two columns of one orderable type; direction, repeats and
    links from a node to itself do not matter.  Alternating star contraction
    takes a number of passes that grows with the logarithm of the longest
    chain.  Nodes are only ever aggregated and joined, never gathered, so a
    node with very many links costs no more than its rows.
    """
    a, b = edges.columns
    oriented = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    current, state = stored(oriented, "components"), None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        current = stored(_small_star(_large_star(current).distinct()).distinct(), "components")
