"""The corpus jobs over whole tables of a folder, one summary row per document or piece."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmeter.llm import exact_duplicates as exact
from tripmeter.llm import (
    collocations,
    fingerprints,
    mixing,
    near_duplicates,
    near_vectors,
    packing,
    repeated_lines,
    repeated_passages,
    secret_scan,
    tables,
    tokens,
    toxicity,
    turn_repair,
)

TOKENIZER = "byte_bpe_50k.json"


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates: five-word shingles, similarity 0.75 or more."""
    return near_duplicates.near_duplicates(tables.documents(spark, tables_dir), percent=75)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts, the newer half of the table arriving on top of the older."""
    return exact.exact_duplicates(*exact.split_by_age(tables.documents(spark, tables_dir)))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts of the known formats, and all spans with the models' finds."""
    found = secret_scan.secret_spans(tables.documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secret_scan.span_list(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_list(F.concat("known", "random")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how alike it stays when half of the text is replaced."""
    return fingerprints.with_edits(tables.documents(spark, tables_dir))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when every 100-byte string stays only where it first starts."""
    kept = repeated_passages.without_repeats(tables.documents(spark, tables_dir), length=100)
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sources_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    mix = mixing.mixed(tables.documents(spark, tables_dir), weights=(5, 2, 1), share=1.5, most_copies=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def documents_packed(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens.

    The tokenizer file defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return packed_pieces(tables.documents(spark, tables_dir), tokenizer_path)


def packed_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = tokens.token_pieces(docs, path, length=2048)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed(tables.stored(checked, "pieces"), capacity=2048).withColumn("doc_id", tables.original_id())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learnt from the labelled documents outside a held-out fifth."""
    docs = tables.documents(spark, tables_dir)
    scores = toxicity.fitted(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")).scores(docs)
    return scores.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def shared_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when lines that ten or more documents share are dropped."""
    kept = repeated_lines.without_shared_lines(tables.documents(spark, tables_dir), min_documents=10)
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's group of near duplicates: cosine 0.95 or more, whatever the labels."""
    return near_vectors.near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), cosine=0.95)


def phrases_of_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language."""
    return collocations.collocations(tables.documents(spark, tables_dir), top=2000, min_count=10, inside_percent=50)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per conversation of turns that follow each other, hashed as they stream by."""
    conversation, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is None or conv_id != conversation:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id, hashlib.sha256(f"{role}:{text}".encode())
            else:
                digest.update(f"\n{role}:{text}".encode())
        ids, hashes = zip(*done) if done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversations_repaired(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair cost, audit and digest of the repaired turns for each ``conv_id`` of ``conversations``.

    Conversations without any row in ``turns`` have no faults and an empty repair.
    """
    found = tables.stored(turn_repair.audits(turns), "audits")
    digests = turn_repair.repaired(turns, found).mapInArrow(_digests, "conv_id long, sha256 string")
    joined = (
        conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
        .join(found, F.col("id").eqNullSafe(found["conv_id"]), "left").drop("conv_id")
        .join(digests, F.col("id").eqNullSafe(digests["conv_id"]), "left")
    )
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return joined.select(
        F.col("id").alias("conv_id"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
