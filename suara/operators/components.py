"""Connected components of a link table, by rounds of joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suara.session import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _both_ways(links: DataFrame) -> DataFrame:
    turned = links.select(F.col("other").alias("node"), F.col("node").alias("other"))
    return links.unionByName(turned)


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links (node, other)`` with the smallest node they reach.

    Returns ``(node, component)`` for every node with a link to another one. Each round
    hangs a node's larger neighbours, then its smaller ones, onto the smallest of them, so
    the number of rounds grows with the logarithm of the longest chain. The smallest neighbours
    are computed before the links are joined with them, so that adaptive execution can split
    the links of a node that has very many. Links with a null
    end and links of a node to itself say nothing and are ignored.
    """
    pairs = links.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    pairs, before = stored(pairs.distinct()), None
    while True:
        both = _both_ways(pairs)
        least = stored(_smallest_neighbour(both).select("node", F.least("node", "least").alias("least")))
        larger = both.where("other > node").join(least, "node")
        hung = larger.select(F.col("other").alias("node"), F.col("least").alias("other"))
        hung = stored(hung.distinct())
        least = stored(_smallest_neighbour(hung))
        smaller = hung.join(least, "node")
        moved = smaller.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        pairs = stored(least.select("node", F.col("least").alias("other")).unionByName(moved).distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return pairs.select("node", F.col("other").alias("component")).unionByName(roots)
