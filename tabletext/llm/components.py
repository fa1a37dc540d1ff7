"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletext.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) for every
    node of ``links`` (``a``, ``b``, both whole numbers, in any order).

    Each pass hangs every node's neighbours under the smallest of them, first
    the greater ones, then the smaller ones, until all links lead to a
    component's smallest node. The number of passes grows with the logarithm
    of the longest path. Repeated links and links from a node to itself do no
    harm; nodes whose only link leads to themselves are left out.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        outward = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        outward = outward.distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        ).alias("link")).select("link.*").where("a != b").distinct()
        moved = stored(inward, "links")
        # Done once no node has two links up and no upper node a link of its own.
        tops = moved.select(F.col("b").alias("a")).distinct()
        if (moved.groupBy("a").count().where("count > 1").isEmpty()
                and moved.join(tops, "a", "left_semi").isEmpty()):
            break
        links = moved
    return moved.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops.select("a", "a"))
