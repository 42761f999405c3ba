"""Connected components of a large graph of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmeter.llm.tables import stored


def _towards_least(links: DataFrame, upwards: bool) -> DataFrame:
    """Link each node's neighbours to the least of them and of the node itself.

    ``upwards`` moves the neighbours above a node, otherwise the node and those below it.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    seen = both if upwards else links
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    # By joining on another expression, neither side is shuffled as grouped, so Spark can split frequent nodes.
    same = F.negative(seen["a"]) == F.negative(F.col("node"))
    near = seen.join(least.withColumnRenamed("a", "node"), same)
    moved = near.where(F.col("b") > F.col("a")) if upwards else near
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not upwards:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it reaches; that least node itself has no row.

    ``links`` has two long columns ``a`` and ``b`` in any order and with any repetition. Stars
    around the least node grow until nothing moves, which takes about as many steps as the
    logarithm of the longest path. Frequent nodes are pre-aggregated and joined, never gathered.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    links = stored(links.where("a <> b").select(a.alias("a"), b.alias("b")).distinct(), "links")
    mark = None
    while True:
        links = stored(_towards_least(_towards_least(links, upwards=True), upwards=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
