"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a long, b long); component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours
    its smallest neighbour, then every node links itself and its smaller neighbours to the
    smallest of them.  That takes few rounds even on long chains, and each round is a
    handful of grouped minima and merge joins, so no table of nodes is broadcast.  Links with a null end and loops are ignored.
    """
    links = stored(_down(links.select("a", "b").where("a is not null and b is not null")))
    before = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = _down(both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(_down(smaller.unionByName(least.withColumnRenamed("m", "b"))))
        after = _digest(links)
        if after == before:
            break
        before = after
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
