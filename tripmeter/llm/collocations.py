"""Phrases of two and three words that occur together far more often than their parts suggest.

A phrase that occurs ``a`` times scores ``a * a / (l * r)``, where ``l`` and ``r`` count its first and
its remaining words, cut where that is least. Per language the best phrases are wanted, without those
that mostly stand inside a longer phrase. Counting every phrase of three words would cost most of the
work, so phrases grow from their prefixes, best first:

1. One pass over the texts counts all words and pairs.
2. A pair that occurs ``a`` times after a word seen ``l`` times bounds every phrase that continues it:
   none scores more than ``a / l``. A first guess at the score that still makes the list opens the
   pairs whose bound reaches it, and those whose continuation may contain a listed pair.
3. A second pass counts continuations of open pairs only. If enough phrases survive above the guess,
   nothing unopened can change the list. Otherwise the guess is lowered, and newly opened pairs follow.

Batches of texts are counted where they lie; only sums travel. Open pairs reach the tasks as a bit table
of fixed size, which lets a few others through. An exact join removes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmeter.llm import tables
from tripmeter.llm.text_arrays import LOWER, mixed, slices, text_bytes, word_bounds, word_hashes

SLICE_BYTES = 2 << 20
FILTER_BITS = 25
PARTS = 64
MOST_LANGUAGES = 10_000
ONE = 1_000_000
COUNTS = "lang string, phrase string, count long"

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_BREAKS
_IN_WORD[[0x20, 0x09]] = False
_PLACES = mixed(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1)


class Words:
    """The words of a batch of texts: exact codes, and which of them follow each other within a piece."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column("text"))
        data = LOWER[data]
        starts, ends = word_bounds(data, offsets, _IN_WORD)
        text = np.searchsorted(offsets, starts, side="right") - 1
        self.piece = np.cumsum(_BREAKS[data], dtype=np.int32)[starts] + text
        self.bytes = data, starts, ends

        bounds = np.concatenate([[0], np.cumsum(ends - starts)])
        letters = data[_IN_WORD[data]]
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
        words = words.dictionary_encode()
        langs = batch.column("lang").dictionary_encode()
        self.words, self.langs = words.dictionary, langs.dictionary
        self.lang = langs.indices.to_numpy()[text].astype(np.int64)
        self.codes = self.lang * len(self.words) + words.indices.to_numpy()

    def slots(self) -> np.ndarray:
        """A hash of each word and the next one, as a place in the table of open pairs."""
        lang = word_hashes(*_ends_to_end(self.langs))[self.lang[:-1]]
        word = word_hashes(*self.bytes)
        both = word[:-1] * _PLACES[0] + word[1:] * _PLACES[1] + lang * _PLACES[2]
        return (mixed(both) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def counted(self, length: int, starts: np.ndarray | None = None) -> pa.RecordBatch:
        """How often each phrase of ``length`` words occurs, by language, of those that begin at ``starts``."""
        last = len(self.codes) - length + 1
        starts = np.arange(max(0, last)) if starts is None else starts[starts < last]
        starts = starts[self.piece[starts] == self.piece[starts + length - 1]]
        size, keys = len(self.langs) * max(1, len(self.words)), self.codes[starts]
        for i in range(1, length):
            keys = np.unique(keys, return_inverse=True)[1] * size + self.codes[starts + i]
        _, first, count = np.unique(keys, return_index=True, return_counts=True)
        at = starts[first]
        parts = [self.words.take(pa.array(self.codes[at + i] % max(1, len(self.words)))) for i in range(length)]
        space = pa.scalar(b" ", pa.large_binary())
        phrase = pc.binary_join_element_wise(*parts, space) if length > 1 else parts[0]
        return _counts(self.langs.take(pa.array(self.lang[at])), phrase, count)


def _ends_to_end(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(strings)
    return data, offsets[:-1], offsets[1:]


def _counts(lang: pa.Array, phrase: pa.Array, count: np.ndarray) -> pa.RecordBatch:
    columns = [lang, phrase.cast(pa.large_string()).cast(pa.string()), pa.array(count.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "count"])


def _words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs; an empty phrase counts all words of a language."""
    for batch in slices(batches, "text", SLICE_BYTES):
        words = Words(batch)
        yield _counts(words.langs, pa.array([b""] * len(words.langs)), np.bincount(words.lang, minlength=len(words.langs)))
        yield words.counted(1)
        yield words.counted(2)


def _continued(batches: Iterator[pa.RecordBatch], opened: Broadcast) -> Iterator[pa.RecordBatch]:
    table = np.frombuffer(opened.value, dtype=np.uint8)
    for batch in slices(batches, "text", SLICE_BYTES):
        words = Words(batch)
        slots = words.slots()
        yield words.counted(3, np.flatnonzero(table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1))


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words(batch)
        slots = words.slots()[words.piece[1:] == words.piece[:-1]] if len(words.codes) else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(slots))], ["slot"])


def _bit_table(pairs: DataFrame) -> Broadcast:
    """Marks the slots of ``pairs``; 4 MB, however many there are."""
    slots = pairs.select("lang", F.col("phrase").alias("text")).mapInArrow(_slots, "slot long")
    marks = slots.groupBy(F.expr("slot div 8").alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(slot % 8 as int))")).alias("bits"))
    marks = marks.toPandas()
    table = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
    table[marks["at"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.uint8)
    return pairs.sparkSession.sparkContext.broadcast(table.tobytes())


def _continuations(texts: DataFrame, pairs: DataFrame, min_count: int) -> DataFrame:
    """Phrases of three words that continue ``pairs`` and occur at least ``min_count`` times."""
    opened = _bit_table(pairs)
    counted = (
        texts.mapInArrow(partial(_continued, opened=opened), COUNTS)
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("a"))
        .where(F.col("a") >= min_count)
    )
    begin = F.substring_index("phrase", " ", 2)
    return counted.join(pairs.select("lang", F.col("phrase").alias("begin")), [counted["lang"] == pairs["lang"], begin == F.col("begin")], "left_semi")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``score`` in millionths, and the counts ``l`` and ``r`` at their weakest cut.

    Scores are whole numbers, rounded down. Decimals keep products beyond 64 bits exact.
    """
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, regexp_count(phrase, ' '))")).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(count)), ["lang", side])
    score = F.expr(f"cast(a as decimal(38,0)) * a * {ONE} div (cast(l as decimal(38,0)) * r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _guess(pairs: DataFrame, wanted: int) -> DataFrame:
    """Per language a score that at least ``wanted`` pairs reach, 0 where there are fewer.

    Scores are counted in classes, of which a language has 1300 at most. The result is broadcast unless
    there are over ``MOST_LANGUAGES``.
    """
    best_first = Window.partitionBy("lang").orderBy(F.desc("class"))
    classes = pairs.groupBy("lang", F.floor(64 * F.log2(F.col("score") + 1)).alias("class"))
    classes = classes.agg(F.count("*").alias("count"), F.min("score").alias("score"))
    classes = classes.withColumn("reached", F.sum("count").over(best_first))
    reached = F.max(F.when(F.col("reached") >= wanted, F.col("score")))
    guesses = tables.stored(classes.groupBy("lang").agg(F.coalesce(reached, F.lit(0)).alias("guess")), "guesses")
    return F.broadcast(guesses) if guesses.count() <= MOST_LANGUAGES else guesses


def _worth_opening(pairs: DataFrame, guesses: DataFrame, percent: int) -> DataFrame:
    """Pairs that a phrase above the guess, or one that holds a pair above it, may begin with."""
    rated = pairs.join(guesses, "lang").select("*", F.split("phrase", " ").alias("w"))
    above = rated.where("score >= guess").groupBy("lang", F.col("w")[0].alias("next")).agg(F.min("a").alias("least"))
    rated = rated.withColumn("next", F.col("w")[1]).join(above, ["lang", "next"], "left")
    bound = F.expr(f"cast(a as decimal(38,0)) * {ONE} div l") >= F.col("guess")
    return rated.where(bound | (100 * F.col("a") >= percent * F.col("least"))).select("lang", "phrase")


def _first_rows(phrases: DataFrame, top: int) -> DataFrame:
    """The ``top`` best phrases of each language with their ``rank``, chosen in parts first."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = phrases.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    best = parts.where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return best.withColumn("rank", rank).where(F.col("rank") <= top).drop("part")


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 10, inside_percent: int = 50) -> DataFrame:
    """Per ``lang`` the ``top`` phrases that occur ``min_count`` times at least, with ``rank`` from 1.

    Also ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts, the words ``n`` of the
    language and ``score`` in millionths. A phrase is left out if a longer one of that many occurrences
    holds it in at least ``inside_percent`` of its own. Ties go to the more frequent, then to the
    first by code point. Words are in lower case (A to Z only) and never reach over punctuation or
    line ends. A null language counts as ``und``; null and empty texts have no words.
    """
    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"), docs["text"].cast("string").alias("text"))
    counts = texts.mapInArrow(_words_and_pairs, COUNTS).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    counts = tables.stored(counts.where((F.col("count") >= min_count) | (F.col("phrase") == "")), "word-counts")
    pairs = counts.where(F.contains("phrase", F.lit(" "))).withColumnRenamed("count", "a")
    pairs = tables.stored(_scored(pairs, counts), "word-pairs")
    longer, opened, wanted = pairs.limit(0), pairs.limit(0), 3 * top
    while True:
        guesses = _guess(pairs, wanted)
        new = _worth_opening(pairs, guesses, inside_percent).join(opened, ["lang", "phrase"], "left_anti")
        new = tables.stored(new, "opened-pairs")
        longer = tables.stored(longer.unionByName(_scored(_continuations(texts, new, min_count), counts)), "longer-phrases")
        opened = opened.select("lang", "phrase").unionByName(new)

        parts = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
        held = longer.select("lang", parts.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
        free = pairs.join(held, ["lang", "phrase"], "left").where(
            F.col("inside").isNull() | (100 * F.col("inside") < inside_percent * F.col("a"))
        )
        listed = free.drop("inside").unionByName(longer).join(guesses, "lang").where("score >= guess")
        listed = tables.stored(listed, "listed-phrases")
        found = listed.groupBy("lang").agg(F.count("*").alias("found"))
        open_lists = guesses.join(found, "lang", "left").where((F.col("guess") > 0) & (F.coalesce("found", F.lit(0)) < top))
        if open_lists.isEmpty():
            break
        wanted *= 4
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return _first_rows(listed, top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
