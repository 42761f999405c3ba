"""Comparing the members of groups of any size with each other, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmeter.llm.components import components
from tripmeter.llm.tables import joined_to_groups, stored

DEALT = ["group", "low", "high", "node"]


def spanning_group_links(members: DataFrame, block: int, linked: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links ``a``, ``b`` that connect what all links within groups connect.

    ``members`` has the long columns ``group``, ``node`` and ``size``, and ``group_size``, the sum of
    ``size`` in the group or more. ``linked`` finds links among rows (``DEALT``) that agree in all but
    ``node``, and meets at most about two blocks of size ``block`` at once.

    Groups of one block meet at once. In a larger one, each block first meets alone, joined by the
    group's least member. That connects most of a group of near copies and moves each member once.
    Then only members that are still apart from the least one meet all others, block by block.
    """
    members = members.select("group", "node", "size", "group_size")
    small = members.where(F.col("group_size") <= block)
    small = small.select("group", F.lit(0).alias("low"), F.lit(0).alias("high"), "node")
    large = stored(members.where(F.col("group_size") > block), "large-groups")
    total = large.count()
    if not total:
        return linked(small)

    heads = large.groupBy("group").agg(F.min("node").alias("head"), F.count("*").alias("members"))
    heads = stored(heads, "heads")
    blocks = F.ceil(F.col("group_size") / block).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    places = F.when(F.col("node") == F.col("head"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))
    alone = joined_to_groups(large, heads, "group", "members", total).withColumn("low", F.explode(places))
    alone = alone.withColumn("high", F.col("low")).select(DEALT)
    links = stored(linked(small.unionByName(alone)), "block-links")

    parts = stored(components(links), "parts")
    head_parts = parts.select(F.col("node").alias("head"), F.col("component").alias("head_part"))
    heads = heads.join(head_parts, "head", "left").withColumn("head_part", F.coalesce("head_part", "head"))
    placed = joined_to_groups(large, heads, "group", "members", total).join(parts, "node", "left")
    apart = F.coalesce("component", "node") != F.col("head_part")
    placed = stored(placed.select("group", "node", "size", "group_size", apart.alias("apart")), "placed")
    rest = placed.groupBy("group").agg(
        F.count("*").alias("members"), F.ceil(F.sum(F.when(F.col("apart"), F.col("size"))) / block).cast("int").alias("rest")
    )
    rest = stored(rest.where("rest > 0"), "apart")
    own = F.when(F.col("apart"), F.pmod(F.xxhash64("node"), F.col("rest"))).otherwise(F.col("rest") + own).cast("int")
    others = F.sequence(F.lit(0), F.col("rest") + F.when(F.col("apart"), blocks).otherwise(0) - 1)
    pairs = F.transform(others, lambda i: F.struct(F.least(own, i).alias("low"), F.greatest(own, i).alias("high")))
    late = joined_to_groups(placed, rest, "group", "members", total).withColumn("pair", F.explode(pairs))
    return links.unionByName(linked(late.select("group", "pair.*", "node")))
