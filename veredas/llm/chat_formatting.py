"""Turns chat records of many layouts into one training format with a loss mask.

Data sets store conversations as prompt and completion, as instruction, input and output, or as
lists of messages under various names. A record's layout is recognised by its fingerprint: the
hash of the nested field paths that it fills. The fingerprint selects a declarative mapping, an
SQL expression that yields canonical turns, and a template renders those. Texts are escaped, so
that nothing a text says can end its turn or open another, and the original can be read back.

Everything is an expression on one row; only gathering turn rows into records shuffles.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Strings that this or other common chat templates give a meaning.
CONTROL_STRINGS = [START, BODY, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

#: Goes after the first character of a control string inside a text. A text's own marks are
#: followed by a full stop, so the two can be told apart.
MARK = "␛"

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Field paths that records of one kind fill, and the SQL expression of their turns."""

    name: str
    paths: tuple[str, ...]
    turns: str


def _turn(role: str, field: str) -> str:
    return f"named_struct('role', '{role}', 'text', {field})"


def _messages(field: str, role: str, text: str) -> str:
    return f"transform({field}, m -> named_struct('role', m.{role}, 'text', m.{text}))"


LAYOUTS = [
    Layout("messages", ("messages[].content", "messages[].role"), _messages("messages", "role", "content")),
    Layout("turns", ("turns[].role", "turns[].text"), _messages("turns", "role", "text")),
    Layout("shares", ("conversations[].from", "conversations[].value"), _messages("conversations", "from", "value")),
    Layout(
        "completion",
        ("completion", "prompt", "system"),
        f"filter(array({_turn('system', 'system')}, {_turn('user', 'prompt')}, {_turn('assistant', 'completion')}), "
        "t -> t.role <> 'system' OR t.text IS NOT NULL)",
    ),
    Layout(
        "instruction",
        ("input", "instruction", "output"),
        f"array({_turn('user', 'concat_ws(chr(10), instruction, input)')}, {_turn('assistant', 'output')})",
    ),
]


def field_paths(schema: T.StructType) -> dict[str, str]:
    """The nested field paths of ``schema``, each with the SQL name of the column that fills it."""
    found = {}

    def walk(kind: T.DataType, path: str, column: str) -> None:
        if isinstance(kind, T.StructType):
            for f in kind.fields:
                walk(f.dataType, f"{path}.{f.name}" if path else f.name, column or f"`{f.name}`")
        elif isinstance(kind, T.ArrayType):
            walk(kind.elementType, f"{path}[]", column)
        else:
            found[path] = column

    walk(schema, "", "")
    return found


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def canonical_turns(records: DataFrame, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` (the name of the layout found) and ``turns``, a list of role
    and text, which replace columns of these names.

    Only columns that some layout names count for the fingerprint, so ids and other extra
    columns don't matter. A record may leave any of its layout's columns null. A record that
    fills none, or columns of two layouts, has a null layout and no turns. Null roles and texts
    become empty."""
    known = {p for layout in layouts for p in layout.paths}
    paths = {p: c for p, c in field_paths(records.schema).items() if p in known}
    filled = [F.when(F.expr(f"{paths[p]} IS NOT NULL"), F.lit(p)) for p in sorted(paths)]
    absent = {p: F.lit(None).cast("string") for p in known if "[]" not in p and p not in paths}
    found = F.sha2(F.concat_ws("\n", *filled), 256)

    name, turns = F.lit(None).cast("string"), F.expr(f"CAST(array() AS {TURNS})")
    for layout in layouts:
        if any("[]" in p and p not in paths for p in layout.paths):
            continue
        # A column of nested fields is null as a whole or not at all.
        columns = sorted({paths[p] for p in layout.paths if p in paths})
        prints = [
            fingerprint(p for p in layout.paths if paths.get(p) in some)
            for n in range(1, len(columns) + 1)
            for some in combinations(columns, n)
        ]
        name = F.when(found.isin(prints), F.lit(layout.name)).otherwise(name)
        turns = F.when(found.isin(prints), F.expr(layout.turns).cast(TURNS)).otherwise(turns)

    plain = F.transform(
        turns,
        lambda t: F.struct(
            F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")
        ),
    )
    return records.withColumns(absent).withColumns({"layout": name, "turns": plain}).drop(*absent)


def escape(text: Column) -> Column:
    """``text`` without a working control string."""
    text = F.replace(text, F.lit(MARK), F.lit(f"{MARK}."))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(control[0] + MARK + control[1:]))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, f"{MARK}(?!\\.)|(?<={MARK})\\.", "")


def format_turns(records: DataFrame, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``records`` with ``formatted`` and ``loss_spans``, made from the column ``turns``.

    ``loss_spans`` lists where the texts of ``loss_roles`` stand in ``formatted``: a start,
    counted in characters from 0, and a length. A record without turns has an empty text."""
    safe = F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text"), t["role"].isin(*loss_roles).alias("loss")))
    columns = [c for c in records.columns if c not in ("formatted", "loss_spans")]
    framed = records.select(*[F.col(f"`{c}`") for c in columns], safe.alias("safe"))

    spans = F.aggregate(
        "safe",
        F.expr("named_struct('at', 0, 'spans', CAST(array() AS array<struct<start: int, length: int>>))"),
        lambda state, t: F.struct(
            (state["at"] + F.char_length(t["role"]) + F.char_length(t["text"]) + len(START + BODY + END)).alias("at"),
            F.when(
                t["loss"],
                F.array_append(
                    state["spans"],
                    F.struct(
                        (state["at"] + F.char_length(t["role"]) + len(START + BODY)).alias("start"),
                        F.char_length(t["text"]).alias("length"),
                    ),
                ),
            )
            .otherwise(state["spans"])
            .alias("spans"),
        ),
        lambda state: state["spans"],
    )
    rendered = F.transform("safe", lambda t: F.concat(F.lit(START), t["role"], F.lit(BODY), t["text"], F.lit(END)))
    return framed.select(
        *[F.col(f"`{c}`") for c in columns],
        F.array_join(rendered, "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds, as they were before formatting."""
    pieces = F.filter(F.split(formatted, END.replace("|", "\\|")), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(len(START) + 1)), BODY, 1)).alias("role"),
            unescape(F.substring_index(p, BODY, -1)).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting, with nothing between."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), ""
    )


def formatted_conversations(turn_rows: DataFrame) -> DataFrame:
    """Formats conversations stored as one row per turn, and reads the result back.

    ``turn_rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows of a conversation go by
    ``turn``; those without one come last, and ties go by role, then text. Per conversation: its
    number of turns, digests of the turns and of the text under the loss mask as read back from
    the formatted text, and the lengths of both. A conversation becomes one text, so it has to
    fit in a task's memory."""
    order = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text")
    records = (
        turn_rows.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(order)).alias("rows"))
        .select("conv_id", F.expr("transform(rows, r -> named_struct('role', r.role, 'text', r.text))").alias("turns"))
    )
    formatted = format_turns(canonical_turns(records)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), "loss_spans"
    )
    loss = read_loss_text(F.col("formatted"), F.col("loss_spans"))
    return formatted.select("conv_id", "formatted", "turns", loss.alias("loss")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256
        ).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
