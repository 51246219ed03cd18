"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``; a component is named by its smallest node.

    Nodes are values of any type that can be ordered.  Rows with a NULL end and
    links of a node to itself are ignored; an empty table has no components.

    Links are rewritten until each node points at the smallest node it can reach:
    larger neighbours of a node move to its smallest neighbour, then smaller ones
    do.  The smallest neighbour is a grouped minimum, combined before the shuffle,
    so a node with very many links costs no task more than its share.  The number
    of rewrites grows with the logarithm of the number of nodes.
    """
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links = stored(links.distinct(), "component-links")
    seen = _fingerprint(links)
    while seen[0]:
        links = stored(_small_star(_large_star(links)), "component-links")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at its smallest neighbour (or at itself)."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    moved = both.where(F.col("other") > F.col("node")).join(least, "node")
    return moved.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()
