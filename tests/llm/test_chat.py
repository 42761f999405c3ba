"""Event logs folded into conversations, rendered and read back exactly."""

from pyspark.sql import functions as F

from tripmeter.llm import chat

# Chat turns made up for the test, with the template's own marks inside.
ODD_TEXTS = ["\\### Assistant: </turn> ok", "", None, "a\\", "####</turn>\n### x: y</turn>", "<", "😀\n\n:", "\\\\<\\/turn>"]


def test_fold_render_and_read_back(spark):
    schema = "conv_id long, message int, sequence long, action string, role string, text string"
    events = [(1, m, 10 * m, "delta", "user" if m % 2 else "assistant", t) for m, t in enumerate(ODD_TEXTS)]
    events += [(1, 0, 2, "delta", None, " more"), (1, 0, 2, "delta", None, " more")]
    events += [(2, 0, 1, "delta", "assistant", "draft"), (2, 0, 2, "regenerate", None, "fin"), (2, 0, 3, "delta", None, "al")]
    events += [(2, 0, 0, "edit", "user", "first"), (3, 0, 0, "delta", None, None), (4, 0, 0, "delta", "a:b\\", "x")]
    done = chat.rendered(chat.folded(spark.createDataFrame(events, schema).repartition(3)))
    rows = done.select(
        "conv_id", chat.read_back(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    ).collect()
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in rows}
    said = [("user" if m % 2 else "assistant", (t or "") + (" more" if m == 0 else "")) for m, t in enumerate(ODD_TEXTS)]
    assert got[1] == (said, "".join(t for role, t in said if role == "assistant"))
    assert got[2] == ([("assistant", "final")], "final")
    assert got[3] == ([("", "")], "") and got[4] == ([("a:b\\", "x")], "")


def test_no_events(spark):
    schema = "conv_id long, message int, sequence long, action string, role string, text string"
    assert chat.rendered(chat.folded(spark.createDataFrame([], schema))).count() == 0
