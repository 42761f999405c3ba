"""Training texts from event logs of conversations, with the parts that count for the loss.

A log tells how each message came about: streamed deltas add to its text, an edit or a regeneration
starts it anew. Folding keeps what was said last. The template then marks every turn as
``### role: text</turn>``; a backslash breaks up these marks inside texts and roles, so the turns can
be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
RESTARTS = ("edit", "regenerate")


def escaped(text: Column) -> Column:
    """A text in which no mark of the template occurs."""
    return F.regexp_replace(text, r"(\\|#(?=##)|<(?=/turn>))", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def folded(events: DataFrame) -> DataFrame:
    """Final messages (``conv_id``, ``message``, ``role``, ``text``) from a log of events.

    Events have ``conv_id``, ``message`` (a message's place in its conversation), ``sequence``,
    ``action``, ``role`` and ``text``. ``edit`` and ``regenerate`` discard what the message had
    before; every other action appends. The last role given counts. Null texts add nothing. An event
    delivered twice counts once. A long conversation is folded message by message, not as a whole.
    """
    restart = F.max(F.when(F.col("action").isin(*RESTARTS), F.col("sequence")))
    once = events.select("conv_id", "message", "sequence", "action", "role", "text").distinct()
    entry = F.struct("sequence", "role", F.coalesce("text", F.lit("")).alias("text"))
    messages = once.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(entry)).alias("entries"), restart.alias("restart")
    )
    given = F.filter("entries", lambda e: e["role"].isNotNull())
    last = F.filter("entries", lambda e: F.col("restart").isNull() | (e["sequence"] >= F.col("restart")))
    return messages.select(
        "conv_id",
        "message",
        F.try_element_at(given, F.lit(-1))["role"].alias("role"),
        F.array_join(F.transform(last, lambda e: e["text"]), "").alias("text"),
    )


def rendered(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` of every conversation.

    ``loss_spans`` are the character ranges (start, end) of the learned role's texts, as escaped in
    ``formatted``. A null role counts as empty, as does a null text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    header = F.concat(F.lit("### "), F.replace(escaped(role), F.lit(":"), F.lit("\\:")), F.lit(": "))
    turns = messages.select(
        "conv_id", "message", role.alias("role"), header.alias("header"), escaped(text).alias("body")
    ).withColumn("turn", F.concat("header", "body", F.lit(TURN_END)))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("header")
    placed = turns.withColumn("start", start)
    span = F.struct(F.col("start"), (F.col("start") + F.length("body")).alias("end"))
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", "start", "turn"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learned_role, span))).alias("loss_spans"),
    )
    return whole.select("conv_id", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    turns = F.split(formatted, TURN_END, -1)
    head = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$"
    return F.transform(
        F.slice(turns, F.lit(1), F.size(turns) - 1),
        lambda turn: F.struct(
            unescaped(F.regexp_extract(turn, head, 1)).alias("role"),
            unescaped(F.regexp_extract(turn, head, 2)).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    parts = F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    return F.array_join(parts, "")
