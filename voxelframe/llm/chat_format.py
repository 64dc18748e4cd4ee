"""Brings prompt, instruction and message layouts into one chat format, with a mask for the loss.

Sources name and nest their fields differently. The nested field paths that a row fills are its
schema; a hash of them, its fingerprint, selects a declared mapping, which turns the row into
(role, text) turns. A template then joins the turns. Control strings inside texts are escaped, so a
text can't open or close a turn, and the original can be read back. Only DataFrame operations are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN_START, ROLE_END, TURN_END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that steer this template or other common ones; none is left whole inside a text.
CONTROL_STRINGS = (TURN_START, ROLE_END, TURN_END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A source layout: the field paths that its rows fill, and the turns as a SQL expression."""

    paths: tuple[str, ...]
    turns: str

    def fingerprint(self) -> Column:
        return F.xxhash64(F.lit(",".join(sorted(self.paths))))


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', {text})"


LAYOUTS = (
    Layout(("messages[].content", "messages[].role"), f"transform(messages, m -> {_turn('m.role', 'm.content')})"),
    Layout(("conversations[].from", "conversations[].value"), "transform(conversations, m -> " + _turn(
        "case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end", "m.value") + ")"),
    Layout(("completion", "prompt"), f"array({_turn("'user'", 'prompt')}, {_turn("'assistant'", 'completion')})"),
    Layout(("instruction", "output"), f"array({_turn("'user'", 'instruction')}, {_turn("'assistant'", 'output')})"),
    Layout(("input", "instruction", "output"),
           f"array({_turn("'user'", "concat_ws(repeat(char(10), 2), instruction, input)")}, {_turn("'assistant'", 'output')})"),
)


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """The paths of all fields without fields of their own; ``[]`` stands for an array's elements."""
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    return field_paths(kind.elementType, f"{path}[]") if isinstance(kind, ArrayType) else [path]


def fingerprint(rows: DataFrame, known: set[str]) -> Column:
    """The hash of those of a row's field paths that some layout knows and whose column is not null."""
    paths = [(p, p.split("[")[0].split(".")[0]) for p in sorted(field_paths(rows.schema)) if p in known]
    return F.xxhash64(F.concat_ws(",", *(F.when(F.col(f"`{column}`").isNotNull(), F.lit(p)) for p, column in paths)))


def canonical_turns(rows: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``rows`` with ``turns``, an array of (role, text), by the layout whose fields each row fills.

    A table may mix layouts: fields of the others are null. Fields that no layout names are ignored,
    so extra columns don't matter. A row that fits no layout has null ``turns``. Null roles and texts
    become empty. A column named ``turns`` is overwritten.
    """
    rows = rows.drop("turns")
    present = set(field_paths(rows.schema))
    mark, turns = fingerprint(rows, {p for layout in layouts for p in layout.paths}), F.lit(None).cast(TURNS)
    for layout in layouts:
        if present.issuperset(layout.paths):
            turns = F.when(mark == layout.fingerprint(), F.expr(layout.turns).cast(TURNS)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return rows.withColumn("turns", filled)


def escape(text: Column) -> Column:
    """Double every backslash, then put one behind the first character of every control string."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape``: a backslash goes and the character behind it stays."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chat(rows: DataFrame) -> DataFrame:
    """``rows`` with ``formatted`` and ``loss_runs``, made from ``turns``.

    ``formatted`` is the whole conversation. ``loss_runs`` covers it with one (skip, learn,
    after) entry per turn, in code points: ``skip`` characters are context, the next ``learn`` ones, the
    text of an assistant's turn, are under the loss, and ``after`` ones are context again. For other
    roles ``learn`` is 0. No turns give the empty string.
    """
    parts = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), F.concat(
        F.lit(TURN_START), escape(t["role"]), F.lit(ROLE_END)).alias("head"), escape(t["text"]).alias("body")))
    learns = lambda p: p["role"] == "assistant"
    runs = F.transform("parts", lambda p: F.struct(
        (F.length(p["head"]) + F.when(learns(p), 0).otherwise(F.length(p["body"]) + len(TURN_END))).alias("skip"),
        F.when(learns(p), F.length(p["body"])).otherwise(0).alias("learn"),
        F.when(learns(p), len(TURN_END)).otherwise(0).alias("after")))
    return (rows.withColumn("parts", parts)
            .withColumn("formatted", F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))), ""))
            .withColumn("loss_runs", runs).drop("parts"))


def read_chat(rows: DataFrame) -> DataFrame:
    """``rows`` with ``read_turns`` and ``loss_text``, read back from ``formatted`` and ``loss_runs`` alone."""
    pieces = F.slice(F.split("formatted", r"<\|turn\|>"), 2, F.greatest(F.lit(1), F.size("loss_runs")))
    body = lambda p: F.substr(p, F.lit(1), F.length(p) - len(TURN_END))
    head = lambda p: F.substring_index(p, ROLE_END, 1)
    turns = F.transform("pieces", lambda p: F.struct(
        unescape(head(p)).alias("role"), unescape(F.substr(body(p), F.length(head(p)) + len(ROLE_END) + 1)).alias("text")))
    # Each run begins at a turn's start mark, which the split took away.
    learned = F.zip_with("pieces", "loss_runs", lambda p, r: unescape(F.substr(p, r["skip"] - len(TURN_START) + 1, r["learn"])))
    return rows.withColumn("pieces", pieces).withColumn("read_turns", turns).withColumn("loss_text", F.array_join(learned, "")).drop("pieces")


def conversation_messages(turns: DataFrame) -> DataFrame:
    """One row per conversation from one row per turn (conv_id, turn, role, text): conv_id, messages.

    Ties in ``turn`` go by role, then text; null turns come first. Repeated rows stay.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
            .select("conv_id", F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["content"].alias("content"))).alias("messages")))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the formatted text and its mask."""
    out = read_chat(format_chat(canonical_turns(conversation_messages(turns))))
    text = F.array_join(F.transform("read_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select("conv_id", F.size("read_turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                      F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                      F.length("formatted").cast("long").alias("formatted_chars"))
