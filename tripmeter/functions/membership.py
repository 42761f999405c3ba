"""Leaving out rows that can't match before they are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bits take 8 MB at most. The more distinct keys there are, the more other rows pass.
BITS = 2**26


def may_match(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose 64-bit ``key`` is in the single column of ``keys``, and a few others.

    Each key sets one bit of a bitmap that every task gets, so the rows stay where they are. No matching
    row is lost; what must match exactly is left to the caller.
    """
    place = lambda value: F.pmod(value, F.lit(BITS))
    places = keys.select(place(F.col(keys.columns[0])).alias("_place"))
    bits = places.groupBy(F.bitmap_bucket_number("_place").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")
    )
    placed = rows.withColumn("_place", place(key)).withColumn("_part", F.bitmap_bucket_number("_place"))
    at = F.bitmap_bit_position("_place")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = placed.join(F.broadcast(bits), "_part").where(F.getbit(byte, (at % 8).cast("int")) == 1)
    return found.select(*rows.columns)
