"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betaweave.llm.shared import written


def _tie_larger(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the smallest node among it and its neighbours."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.filter("b > a").join(least, "a").select(F.least("least", "a").alias("a"), "b").distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of those."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    others = links.join(least, "b").filter("a > least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return others.union(least.select(F.col("least").alias("a"), "b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node, component``, named by its smallest node.

    ``links`` has integer columns ``a`` and ``b``, in any order and with repeats; a link with a null or
    from a node to itself counts for nothing. Passes tie nodes to ever smaller ones in reach until every node
    hangs on the smallest of its component; no pass adds links.
    """
    links = links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = written(links, "links")
    while True:
        hubs = links.select(F.col("a").alias("node")).distinct()
        shared = links.groupBy("b").count().filter("count > 1")
        if shared.isEmpty() and links.join(hubs, links["b"] == hubs["node"], "left_semi").isEmpty():
            ends = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
            return ends.union(hubs.select("node", F.col("node").alias("component")))
        links = written(_tie_smaller(written(_tie_larger(links), "links")), "links")
