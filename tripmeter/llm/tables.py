"""Reading, keying and storing of the tables that the corpus jobs share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmeter.sources.checkpoints import checkpoint_folder

NO_ID = -(2**63)
ROW = "_row"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone; rows without an id share ``NO_ID``, so that none is lost."""
    return docs.select(
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("doc_id"),
        docs["text"].cast("string").alias("text"),
    )


def told_apart(docs: DataFrame) -> DataFrame:
    """``identified`` with ``row``, which tells documents of the same ``doc_id`` apart.

    Each row without an id is a document of its own and gets a number, stored so that it stays the
    same however often the table is read. Rows that repeat both id and text are one document.
    """
    texts = identified(docs.where("doc_id is not null")).withColumn("row", F.xxhash64("text"))
    others = identified(docs.where("doc_id is null")).withColumn("row", F.monotonically_increasing_id())
    return texts.unionByName(stored(others.select(texts.columns), "without-id"))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number of its own for every row, in the order of ids, null first.

    Ids serve as numbers where each row has one of its own. Otherwise the rows are sorted by id,
    numbered and stored, so that the numbers stay the same however often the table is read.
    """
    number = F.col("doc_id").cast("long")
    ids = docs.groupBy(number.alias("id")).count()
    if ids.where((F.col("count") > 1) | F.col("id").isNull() | (F.col("id") == NO_ID)).isEmpty():
        return docs.withColumn(ROW, number)
    order = [number, F.col(ROW)]  # the place in the table spreads rows with the same id over tasks
    placed = docs.withColumn(ROW, F.monotonically_increasing_id())
    ranked = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranked.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def original_id(name: str = "doc_id") -> Column:
    """The id as it was before ``identified``, null where there was none."""
    return F.nullif(F.col(name), F.lit(NO_ID)).alias(name)


def joined_to_groups(rows: DataFrame, groups: DataFrame, key: str | list[str], size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with the one row per ``key`` of ``groups``; ``size`` counts a key's rows.

    ``total`` is the number of rows. Keys with over a thousandth of them are fewer than a thousand, so
    these are broadcast and their rows stay where they are. Only other rows are shuffled to their keys.
    """
    large = F.col(size) * 1000 > total
    hot = F.broadcast(groups.where(large))
    rest = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(groups.where(~large), key))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once into the session's checkpoint folder and read it back.

    This cuts the lineage: later steps don't repeat the work, and a lost executor costs only the
    step that ran on it. All executors must reach the folder (``spark.checkpoint.dir``).
    """
    spark, folder = df.sparkSession, checkpoint_folder(df.sparkSession)
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
