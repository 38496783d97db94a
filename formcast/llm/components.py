"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any number of links.

    ``links`` has columns ``a`` and ``b`` of one sortable type; the order within a link and repeated
    links do not matter. Every node of a link is returned once.

    Links are rewired to ever smaller neighbours, first those to larger nodes, then those to smaller
    ones, until each node hangs on its root. The number of rounds grows with the logarithm of the
    longest chain, and each round's table is written to the shared folder.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "components")
        wide = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .distinct(), "components")
        least = stored(wide.groupBy("a").agg(F.min("b").alias("low")), "components")
        edges = stored(wide.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct(), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("a")).distinct()
    return edges.union(roots.select("a", F.col("a").alias("b"))).toDF("node", "root")
