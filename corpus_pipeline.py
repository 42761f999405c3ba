"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept. All but
the last return the columns of ``docs``; the last returns the place of every piece of every document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmeter.llm import exact_duplicates as exact
from tripmeter.llm import mixing, near_duplicates, queries, tables, toxicity


def _keep(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` for which ``decide`` returns a true ``kept``.

    It sees each row under an id of its own, so rows without an id or with the same one are decided
    separately.
    """
    rows = tables.numbered(docs)
    decisions = decide(rows.withColumn("doc_id", F.col(tables.ROW)))
    chosen = decisions.where("kept").select(F.col("doc_id").alias("_kept_row"))
    return rows.join(chosen, F.col(tables.ROW) == F.col("_kept_row"), "left_semi").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.5; labels come from the ``labels`` table."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.fitted(docs, labels)
    return _keep(docs, lambda rows: model.scores(rows).withColumn("kept", F.col("score") < 0.5))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    return _keep(docs, lambda rows: exact.exact_duplicates(*exact.split_by_age(rows)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return _keep(docs, near_duplicates.near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: left out, once or twice.

    Other columns travel in one of their own, so that their names don't meet those of the mix.
    """
    used = ["doc_id", "text", "source"]
    others = F.struct(F.lit(0).alias("_none"), *(c for c in docs.columns if c not in used)).alias("others")
    mixed = mixing.mixed(docs.select(*used, others)).where("copies > 0")
    repeated = mixed.select(*used, "others", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*(c if c in used else F.col("others")[c].alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 2048 tokens."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next reads it."""
    docs = tables.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
