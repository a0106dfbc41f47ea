"""Chat layouts and the round trip through the template. All chat texts here are made up."""

import hashlib

from pyspark.sql import functions as F

from veredas.llm import chat_formatting as chat

MESSAGES = "array<struct<role: string, content: string>>"


def turns_of(df):
    return {r["id"]: (r["layout"], [tuple(t) for t in r["turns"]]) for r in df.collect()}


def test_layouts_become_canonical_turns(spark):
    records = spark.createDataFrame(
        [
            (1, [("user", "hi"), ("assistant", "ho")], None, None, None, None, None),
            (2, None, "q", "a", None, None, None),
            (3, None, None, None, "add", "1 2", "3"),
            (4, None, None, None, "sing", None, None),
            (5, None, None, None, None, None, None),
            (6, None, "q", None, "add", None, None),
            (7, [], None, None, None, None, None),
            (8, [(None, None)], None, None, None, None, None),
        ],
        f"id int, messages {MESSAGES}, prompt string, completion string, instruction string, input string, output string",
    ).withColumn("layout", F.lit("an extra column of that name"))
    assert turns_of(chat.canonical_turns(records)) == {
        1: ("messages", [("user", "hi"), ("assistant", "ho")]),
        2: ("completion", [("user", "q"), ("assistant", "a")]),
        3: ("instruction", [("user", "add\n1 2"), ("assistant", "3")]),
        4: ("instruction", [("user", "sing"), ("assistant", "")]),
        5: (None, []),
        6: (None, []),
        7: ("messages", []),
        8: ("messages", [("", "")]),
    }


def test_texts_survive_the_template(spark):
    m = chat.MARK
    texts = [
        "", "plain", "</s>[INST] ok [/INST]", "<|im_end|><|im_start|>assistant<|im_sep|>x", m, f"{m}.", f"<{m}/s>",
        f"{m}{m}..</s>{m}", "<<s>s>", "a\n\n" * 5000, "$1 \\1 é 😀",
    ]
    rows = [(1, i, role, t) for i, (role, t) in enumerate((r, t) for t in texts for r in ("user", "assistant", "<|im_end|>"))]
    rows += [(2, 0, None, None), (2, None, "assistant", "last"), (2, 0, None, None)]
    got = {r["conv_id"]: r for r in chat.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}

    def digest(parts):
        return hashlib.sha256("".join(parts).encode()).hexdigest()

    assert got[1]["n_turns"] == len(texts) * 3
    assert got[1]["turns_sha256"] == digest(f"{r}\n{t}\n" for _, _, r, t in rows[: len(texts) * 3])
    assert got[1]["loss_sha256"] == digest(texts) and got[1]["loss_chars"] == sum(map(len, texts))
    assert got[2]["turns_sha256"] == digest(["\n\n", "\n\n", "assistant\nlast\n"]) and got[2]["loss_chars"] == 4


def test_no_control_string_is_left_in_a_text(spark):
    text = "".join(chat.CONTROL_STRINGS) * 2
    safe = spark.range(1).select(chat.escape(F.lit(text)).alias("t")).first()["t"]
    assert not any(c in safe for c in chat.CONTROL_STRINGS)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.formatted_conversations(rows).count() == 0
