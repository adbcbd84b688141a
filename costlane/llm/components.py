"""Connected components of a link table by alternating star contraction.

Each step replaces a node's links by links to its smallest neighbour, using
only a minimum per node and a join. No component is ever gathered in one place,
and the number of steps grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from costlane.llm.spool import Spool


def _contract(links: DataFrame) -> DataFrame:
    """One step over links (a, b) with a > b: a node's larger neighbours, then
    its smaller ones, are linked to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = (both.where("b > a").join(least, "a")
             .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
    root = large.groupBy("a").agg(F.min("b").alias("least"))
    return (large.join(root, "a")
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
                    .alias("link"))
            .select("link.*").where("a > b").distinct())


def components(links: DataFrame, spool: Spool) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node
    that it reaches. Repeated links, links in both directions and links of a
    node to itself are allowed; null ends are ignored."""
    links = spool.table(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = spool.table(_contract(links), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
