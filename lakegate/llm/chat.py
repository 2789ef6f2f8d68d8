"""Chat records of many layouts as canonical turns, and turns as training text.

Each layout is declared as data: which fields hold which turns. A row's layout is
recognised by a fingerprint, the hash of the paths of the nested fields that it
fills, so rows of several layouts may share one table. Only fields that some
layout names count; other columns never disturb it.

The training text marks every turn. Control strings inside a text, those of this
template and of other common ones, are escaped by a backslash after their first
character, which can be undone exactly.

Results for odd input: null texts and roles are empty; turns without a number
come first, ties are ordered by role and text, and repeated rows are repeated
turns; a row that fits no layout has null turns and null text. One conversation
is one row, so it must fit in memory.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Each:
    """Every element of an array is a turn."""

    array: str
    role: str
    text: str

    @property
    def paths(self) -> tuple[str, ...]:
        return (f"{self.array}[].{self.role}", f"{self.array}[].{self.text}")


@dataclass(frozen=True)
class Said:
    """One turn of a fixed role, from one field or several joined by an empty line."""

    role: str
    paths: tuple[str, ...]


#: Field layouts that are recognised.
LAYOUTS: tuple[tuple[Each | Said, ...], ...] = (
    (Each("turns", "role", "text"),),
    (Each("messages", "role", "content"),),
    (Each("conversations", "from", "value"),),
    (Said("user", ("prompt",)), Said("assistant", ("response",))),
    (Said("user", ("prompt",)), Said("assistant", ("completion",))),
    (Said("user", ("question",)), Said("assistant", ("answer",))),
    (Said("user", ("instruction",)), Said("assistant", ("output",))),
    (Said("user", ("instruction", "input")), Said("assistant", ("output",))),
    (Said("system", ("system",)), Said("user", ("prompt",)), Said("assistant", ("response",))),
)
#: Other names of roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string: <|name|>, <s>, </s>, [INST], [/INST].
_CONTROL_REST = r"(?:\|\w*\|>|/?s>|/?INST\])"


def field_paths(kind: T.DataType, at: str = "") -> list[str]:
    """Paths of all leaf fields, such as ``messages[].role``."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    return [at]


def fingerprint(paths) -> str:
    """The hash that stands for a set of filled field paths."""
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()


def row_fingerprint(records: DataFrame, layouts=LAYOUTS) -> Column:
    """The fingerprint of the fields, among those that ``layouts`` name, that a row fills."""
    named = {p for layout in layouts for part in layout for p in part.paths}
    there = sorted(named & set(field_paths(records.schema)))
    filled = [F.when(F.col(p.split("[]")[0]).isNotNull(), F.lit(p)) for p in there]
    return F.sha2(F.concat_ws(",", *filled), 256)


def _turn(role: Column, text: Column) -> Column:
    role = F.coalesce(role.cast("string"), F.lit(""))
    for other, name in ROLES.items():
        role = F.when(role == other, name).otherwise(role)
    return F.struct(role.alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _part(part: Each | Said) -> Column:
    if isinstance(part, Each):
        return F.transform(part.array, lambda t: _turn(t[part.role], t[part.text]))
    return F.array(_turn(F.lit(part.role), F.concat_ws("\n\n", *(F.col(p).cast("string") for p in part.paths))))


def _turns(layout: tuple[Each | Said, ...]) -> Column:
    return F.concat(*map(_part, layout))


def canonical_turns(records: DataFrame, layouts=LAYOUTS, column: str = "chat") -> DataFrame:
    """Add each record's turns, an array of (role, text), by the layout its fingerprint selects."""
    there = set(field_paths(records.schema))
    usable = [x for x in layouts if all(p in there for part in x for p in part.paths)]
    found = row_fingerprint(records, layouts)
    choices = [F.when(found == fingerprint(p for part in x for p in part.paths), _turns(x)) for x in usable]
    empty = F.lit(None).cast("array<struct<role: string, text: string>>")
    return records.withColumn(column, F.coalesce(*choices, empty))


def gather_turns(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """One record per conversation, with ``turns`` in order, from one row per turn (turn, role, text)."""
    return rows.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(?=\\*{_CONTROL_REST})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*{_CONTROL_REST})", "$1")


def format_chat(records: DataFrame, chat: str = "chat") -> DataFrame:
    """Add ``segments`` and ``formatted``.

    ``segments`` is an array of (text, loss) whose texts make up ``formatted``;
    ``loss`` marks what a model is trained to say: the assistant's texts.
    """
    parts = F.flatten(
        F.transform(
            chat,
            lambda t: F.array(
                F.struct(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
                F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return records.withColumn("segments", parts).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns, an array of (role, text), that a training text was made from."""
    said = F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != "")
    return F.transform(
        F.transform(said, lambda x: F.split(x, r"<\|text\|>")),
        lambda x: F.struct(
            unescape(F.substring(x[0], len(TURN) + 1, 2**31 - 1)).alias("role"), unescape(x[1]).alias("text")
        ),
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given by turn and report what can be read back from the training text.

    Returns conv_id, n_turns, turns_sha256 (role and text, each with a line feed,
    of every turn), loss_chars and loss_sha256 (the trained texts, joined) and
    formatted_chars.
    """
    chats = format_chat(canonical_turns(gather_turns(rows))).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("trained"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
