"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every linked node.

    ``links`` has ids ``a`` and ``b``; order, repeats and loops don't matter, and
    nodes without a link to another don't appear.  In turns, every node hands its
    larger, then its smaller neighbours to the smallest one, until each component
    is a star around its smallest node.  That takes about as many steps as the
    number of nodes has digits, and no step gathers a component in one place.
    """
    edges = stored(_oriented(links, "a", "b"), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b").distinct()))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = _oriented(both.join(least, "a").where("b > a"), "b", "least")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        edges = stored(_oriented(smaller.select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        )).alias("e")).select("e.*"), "a", "b"), "links")


def _oriented(links: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller node ``b``."""
    return (links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
            .where("a <> b").distinct())
