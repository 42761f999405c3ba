"""Removal of lines that many documents share, such as menus, notices and licence headers.

Lines are compared by a key: the line without white space at its ends and with A-Z in lower case.
Texts stay where they are; what travels is a 128-bit hash per line, and what comes back is a sparse
bitmap per document that says which of its lines go.

Hashes are range-partitioned together with the document, and sorted by hash, document and position.
So a line that stands in a third of all documents spreads over many tasks, each of which streams
its first occurrence in every document and passes on one count per line. Hashed lines are stored, so
that texts are split only once for them. Every step is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmeter.llm import tables

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD_BITS = 63


def lines(text: Column) -> Column:
    """The lines of a text, split at line feeds; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_places(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``position`` and 128-bit hash (``high``, ``low``) of every line with a key.

    ``alone`` is the row's number where it has no id, else 0: with ``doc_id`` it says what counts as
    one document.
    """
    lowered = texts.select("doc_id", "row", F.posexplode(lines(F.translate("text", _UPPER, _LOWER))))
    keyed = lowered.select("doc_id", "row", F.col("pos").alias("position"), F.trim("col", F.lit(_SPACE)).alias("key"))
    alone = F.when(F.col("doc_id") == tables.NO_ID, F.col("row")).otherwise(F.lit(0))
    return keyed.where("key <> ''").select(
        F.xxhash64("key").alias("high"),
        F.xxhash64(F.lit(1), "key").alias("low"),
        "doc_id",
        alone.alias("alone"),
        "row",
        "position",
    )


def drop_bitmaps(texts: DataFrame, min_documents: int, keep_first: bool = False) -> DataFrame:
    """Per document that loses lines: ``doc_id``, ``row`` and ``drops``, a map from word number to bits.

    ``texts`` are as ``tables.told_apart`` returns them. Bit b of word w stands for line ``63 * w + b``. Lines whose key at least ``min_documents``
    documents hold are dropped; with ``keep_first`` the first one, by id and position, stays.
    """
    order = ["high", "low", "doc_id", "alone"]
    places = tables.stored(line_places(texts), "lines")
    ranged = places.repartitionByRange(*order).sortWithinPartitions(*order, "row", "position")
    firsts = ranged.groupBy(*order).agg(F.min(F.struct("row", "position")).alias("place"), F.count("*").alias("places"))
    shared = (
        firsts.groupBy("high", "low")
        .agg(
            F.count("*").alias("documents"),
            F.sum("places").alias("places"),
            F.min(F.struct("doc_id", "place")).alias("first"),
        )
        .where(F.col("documents") >= min_documents)
    )
    shared = tables.stored(shared, "shared-lines")
    dropped = tables.joined_to_groups(places, shared, ["high", "low"], "places", places.count())
    if keep_first:
        dropped = dropped.where(F.struct("doc_id", F.struct("row", "position")) != F.col("first"))
    bit = F.expr(f"shiftleft(1L, cast(position % {WORD_BITS} as int))")
    words = dropped.groupBy("doc_id", "row", F.expr(f"position div {WORD_BITS}").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("doc_id", "row").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("drops"))


def without_shared_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """Every document without the lines that at least ``min_documents`` documents share.

    Returns ``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``kept``, the other lines joined by
    line feeds. Lines of white space alone have no key and always stay. Rows that share an id count
    as one document when documents are counted.
    """
    texts = tables.told_apart(docs)
    joined = texts.join(drop_bitmaps(texts, min_documents, keep_first), ["doc_id", "row"], "left")

    def stays(_: Column, position: Column) -> Column:
        bits = F.coalesce(F.element_at("drops", F.floor(position / WORD_BITS)), F.lit(0))
        return F.getbit(bits, position % WORD_BITS) == 0

    whole = lines(F.col("text"))
    kept = F.when(F.col("drops").isNull(), whole).otherwise(F.filter(whole, stays))
    return joined.select("doc_id", F.size(whole).alias("n_lines"), kept.alias("kept")).select(
        tables.original_id(),
        F.col("n_lines").cast("long"),
        (F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("kept"),
    )
