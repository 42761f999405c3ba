"""Rows that may match a set of keys."""

from pyspark.sql import functions as F

from tripmeter.functions.membership import may_match


def test_matching_rows_stay_and_most_others_go(spark):
    rows = spark.range(20_000).withColumn("key", F.xxhash64("id"))
    keys = rows.where("id % 10 = 0").select("key")
    left = may_match(rows, F.col("key"), keys)
    assert left.columns == ["id", "key"]
    assert left.where("id % 10 = 0").count() == 2000 and left.count() < 2100
    assert may_match(rows, F.col("key"), keys.limit(0)).count() == 0
