"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: one row (``node``, ``component``) per node.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of a node to
    itself don't matter, and links with a null end are ignored. Alternating star
    contraction: every node hands its neighbours to its smallest neighbour, until each
    component is a star around its smallest node. The number of rounds grows with the
    logarithm of the longest path. A node with very many links is aggregated before
    it is shuffled. The aggregate is stored before it is joined, so that Spark can split the
    links of such a node over several tasks.
    """
    forward = links.where(F.col("a") != F.col("b"))
    edges = forward.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        least = stored(least, "least-neighbours")
        larger = both.join(least, "a").where(F.col("b") > F.col("a"))
        larger = larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        low = F.col("low").alias("b")
        ends = F.array(F.struct("a", low), F.struct(F.col("b").alias("a"), low))
        moved = larger.join(least, "a").select(F.inline(ends))
        edges = stored(moved.where(F.col("a") != F.col("b")).distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
