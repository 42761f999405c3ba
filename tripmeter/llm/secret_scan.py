"""Secrets in texts: known formats, and random strings that read unlike ordinary identifiers.

Three formats are always reported: assigned credentials, access keys and long hexadecimal strings.
Two first-order character models then judge the other long tokens: one learnt from random keys, the
other from ordinary words. A token is reported when the first explains it better by a clear margin of
log-likelihood. Everything runs as DataFrame expressions, in time proportional to the length of a text;
positions are in characters.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmeter.llm import tables

#: Patterns of the known formats; a match also needs the length below it.
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_VALUE_CHARS = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"

TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
WORD = r"[A-Za-z0-9_]{6,}"
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ALPHABET = LOWER + UPPER + DIGITS + "+/_=-"
#: Characters that keys are commonly drawn from.
KEY_ALPHABETS = (DIGITS + "abcdef", LOWER, LOWER + DIGITS, UPPER + DIGITS, LOWER + UPPER + DIGITS, LOWER + UPPER + DIGITS + "+/", LOWER + UPPER + DIGITS + "_-")
KEYS, KEY_CHARS = 7000, 32
MARGIN = 12.0
PRIOR_PAIRS = 20
SAMPLE_DOCUMENTS = 5000
BLOCK = 256
KINDS = ("assign", "access", "hex", "random")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often inner functions mention it."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(numbers: Column) -> Column:
    """0 and the running sums of a short array."""
    zero = F.array(F.lit(0))
    return F.aggregate(numbers, zero, lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))


def running_sums(numbers: Column) -> Column:
    """Running sums of an array of any length.

    Appending to an array copies it, so sums are built within blocks and then raised by the blocks before.
    """

    def in_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda start: _running(F.slice(numbers, start, BLOCK)))

    def raised(blocks: Column) -> Column:
        before = F.slice(_running(F.transform(blocks, lambda sums: F.element_at(sums, -1))), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(blocks, before, lambda sums, n: F.transform(F.slice(sums, F.lit(2), F.size(sums) - 1), lambda x: x + n))
        )

    return _bound(_bound(numbers, in_blocks), raised)


def located(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost non-overlapping matches as an array of ``start``, ``end``, ``kind`` and ``match``.

    The pieces between matches and the matches themselves add up to the positions.
    """
    none = F.array().cast("array<struct<start:int,end:int,kind:string,match:string>>")

    def spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        ends = running_sums(F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)))
        span = lambda end, match: F.struct(
            (end - F.length(match)).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), match.alias("match")
        )
        return F.zip_with(ends, matches, span)

    found = _bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def _blanked(text: Column) -> Column:
    """``text`` with spaces in place of the known formats, so that tokens keep their positions."""
    assigned = ASSIGNED.removesuffix("+)") + f"{{{ASSIGNED_VALUE_CHARS},}})"
    known = f"{assigned}|{ACCESS_KEY}|{HEXADECIMAL}"
    spaces = F.transform(F.regexp_extract_all(text, F.lit(known), F.lit(0)), lambda match: F.repeat(F.lit(" "), F.length(match)))
    parts = F.zip_with(F.split(text, known, -1), spaces, lambda gap, blank: F.concat(gap, F.coalesce(blank, F.lit(""))))
    return F.array_join(parts, "")


def known_formats(text: Column) -> Column:
    """Spans of the three known formats, in the order assign, access, hex."""
    value = lambda s: F.regexp_extract(s["match"], "^" + ASSIGNED, 2)
    assigned = F.filter(located(text, ASSIGNED, "assign"), lambda s: F.length(value(s)) >= ASSIGNED_VALUE_CHARS)
    return F.concat(assigned, located(text, ACCESS_KEY, "access"), located(text, HEXADECIMAL, "hex"))


def _pairs(token: Column, pair: Callable[[Column, Column], Column]) -> Column:
    """``pair`` of every two neighbouring characters."""
    use = lambda chars: F.zip_with(F.slice(chars, F.lit(1), F.size(chars) - 1), F.slice(chars, F.lit(2), F.size(chars)), pair)
    return _bound(F.split(token, ""), use)


def _pair_counts(tokens: DataFrame) -> dict[tuple[str, str], int]:
    """How often one character follows another; at most the square of the alphabet comes back."""
    pairs = tokens.where(F.length("token") > 1).select(F.explode(_pairs(F.col("token"), lambda a, b: F.concat(a, b))).alias("pair"))
    return {tuple(r["pair"]): r["count"] for r in pairs.groupBy("pair").count().collect()}


def random_keys(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Random strings (``token``) over all of ``KEY_ALPHABETS`` in turn; the same seed gives the same ones."""
    letters = F.element_at(F.array(*map(F.lit, KEY_ALPHABETS)), (F.col("id") % len(KEY_ALPHABETS) + 1).cast("int"))
    chance = lambda i: F.pmod(F.xxhash64(F.lit(seed), F.col("id"), i), F.length(letters)).cast("int")
    chars = F.transform(F.sequence(F.lit(1), F.lit(KEY_CHARS)), lambda i: F.substring(letters, chance(i) + 1, F.lit(1)))
    return spark.range(KEYS).select(F.array_join(chars, "").alias("token"))


def _log_chances(counts: dict[tuple[str, str], int]) -> list[float]:
    """Log probability of each character after each other one.

    Rare pairs lean on how often the second character occurs at all, with the weight of
    ``PRIOR_PAIRS`` pairs.
    """
    after, before = Counter(), Counter()
    for (a, b), count in counts.items():
        before[a] += count
        after[b] += count
    total = sum(after.values()) + 0.5 * len(ALPHABET)
    usual = {b: (after[b] + 0.5) / total for b in ALPHABET}
    chance = lambda a, b: (counts.get((a, b), 0) + PRIOR_PAIRS * usual[b]) / (before[a] + PRIOR_PAIRS)
    return [log(chance(a, b)) for a in ALPHABET for b in ALPHABET]


def log_ratios(secrets: DataFrame, words: DataFrame) -> list[float]:
    """For each pair of characters, how much likelier it is in secrets than in words, as a log ratio.

    Both inputs have one column, ``token``.
    """
    secret, word = (_log_chances(_pair_counts(tokens)) for tokens in (secrets, words))
    return [round(s - w, 4) for s, w in zip(secret, word)]


def trained(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> list[float]:
    """Log ratios learnt from random keys, and from about ``sample_documents`` documents, fewer if there are fewer.

    The samples of secrets are ``random_keys``, since the secrets of a corpus seldom show all that keys
    can be drawn from. Ordinary are words outside the known formats that two documents hold at least,
    since a random string hardly comes twice.
    """
    texts = tables.identified(docs)
    share = min(1.0, sample_documents / max(1, texts.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = texts.where(chosen).withColumn("text", F.coalesce("text", F.lit("")))
    rest = F.regexp_replace("text", f"{ASSIGNED}|{ACCESS_KEY}|{HEXADECIMAL}", " ")
    word = F.explode(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0)))
    words = sample.select("doc_id", word.alias("token")).distinct().groupBy("token").count().where("count > 1")
    return log_ratios(random_keys(docs.sparkSession), words.select("token"))


def likelihood_ratio(token: Column, ratios: list[float]) -> Column:
    """Sum of the log ratios over a token's neighbouring characters."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    code = lambda char: F.position(char, F.lit(ALPHABET)) - 1
    pairs = _pairs(token, lambda a, b: F.get(table, code(a) * len(ALPHABET) + code(b)))
    return F.aggregate(pairs, F.lit(0.0), lambda total, ratio: total + ratio)


def secret_spans(docs: DataFrame, ratios: list[float] | None = None, margin: float = MARGIN) -> DataFrame:
    """Per document ``doc_id``, ``known`` and ``random``: arrays of spans with ``start``, ``end``, ``kind``.

    ``known`` holds the known formats, ``random`` the further tokens that the character models find,
    none of which overlaps a known span. Both are ordered by start. ``ratios`` come from ``trained``,
    which by default learns from ``docs``. Null and empty texts have no spans.
    """
    ratios = trained(docs) if ratios is None else ratios
    texts = tables.identified(docs).withColumn("text", F.coalesce("text", F.lit("")))
    order = lambda s: F.struct(
        s["start"].alias("start"),
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
        s["end"].alias("end"),
        s["kind"].alias("kind"),
    )
    found = texts.select(
        "doc_id",
        F.array_sort(F.transform(known_formats(F.col("text")), order)).alias("known"),
        located(_blanked(F.col("text")), TOKEN, "random").alias("tokens"),
    )
    free = lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
    random = F.filter("tokens", lambda t: (likelihood_ratio(t["match"], ratios) > margin) & free(t))
    return found.select(tables.original_id(), "known", F.transform(random, order).alias("random"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in order of start and kind."""
    parts = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(parts, ",")
