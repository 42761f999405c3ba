"""Mixing the sources of a corpus to target weights by repeating or leaving out whole documents.

Each source gets a target number of words. Its documents then all expect the same number of copies
(target over size of the source); running totals of these expectations, shifted by one random
offset, cross a whole number as often as a document is taken. Documents are ordered by size, so that
each stretch of equal sizes gives its fair share and the words taken come near the target.

The running total is a rank times a constant. Ranks come from counts per source, size class and
salt, so a source with a third of all documents is ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmeter.llm import tables

SALT_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_copies: float = 2
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn and share ``share`` times all
    sizes by them. No target exceeds ``most_copies`` times its source's size; what that leaves over
    is shared again by weight. Only one row per source is ordered, never documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    weighed = weighed.withColumn("most", F.col("source_size") * float(most_copies))
    # Sources reach their limit in the order of limit over weight; the level at which the rest
    # shares rises with each that does, and falls behind the last one.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    sharing = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", left / sharing)
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def mixed(docs: DataFrame, seed: int = 1, **targets) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``: how often each row is taken.

    ``targets`` are the options of ``source_targets``. The same rows and seed give the same copies.
    Null and empty texts have size 0. Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "_class", "_salt", "_before")
    sized = docs.withColumn("size", word_count(F.col("text")))
    slim = tables.stored(sized.select("doc_id", "source", "size"), "sizes")
    goals = tables.stored(source_targets(slim, **targets), "targets")
    salts = 1 + slim.count() // SALT_ROWS
    size_class = F.floor(F.log2(F.col("size") + 1.0) * 100)
    salt = F.pmod(F.xxhash64("doc_id", "size"), F.lit(salts))
    keys = [size_class.alias("_class"), salt.alias("_salt")]
    counts = slim.groupBy("source", *keys).count()
    before = Window.partitionBy("source").orderBy("_class", "_salt").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    starts = counts.join(goals.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    starts = starts.select(F.col("source").alias("_source"), "_class", "_salt", "_before", "source_size", "target")
    dealt = sized.select("*", *keys)
    place = Window.partitionBy("source", "_class", "_salt").orderBy("size", "doc_id")
    ranked = dealt.withColumn("_rank", F.row_number().over(place)).alias("d")
    same = (
        F.col("d.source").eqNullSafe(F.col("s._source"))
        & (F.col("d._class") == F.col("s._class"))
        & (F.col("d._salt") == F.col("s._salt"))
    )
    joined = ranked.join(starts.alias("s"), same)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset")), F.lit(1 << 30)) / float(1 << 30)
    rank = F.col("_before") + F.col("_rank")
    copies = F.floor(expected * rank + offset) - F.floor(expected * (rank - 1) + offset)
    return joined.select("d.*", "source_size", "target", copies.cast("int").alias("copies")).drop("_class", "_salt", "_rank")
