r"""Render conversations in an instruction template that can be read back exactly.

A turn of the assistant is ``<s>text</s>``; any other turn is ``[INST]role``, a line
break, ``text[/INST]``. A text may itself contain these control strings. Every turn is
therefore rendered, parsed again and compared with its source; where they differ, a
backslash is put inside each control string of the text (``<\/s>``), one more than it
already has, which the parser takes out again. Texts without control strings stay as
they are. A role is written on one line: a line break in it becomes ``<n>``, and a role
that holds ``<n>`` itself is escaped in the same way.

Null texts and roles count as empty. Turns are ordered by ``turn``, null first, then by
role and text, so that ties have one order; repeated rows are repeated turns. A null
``conv_id`` is a conversation of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
#: A control string is one of two openers, any number of escapes, and the rest.
CONTROL = r"(\[|<)(\\*)(/?(?:INST\]|s>))"
ESCAPED = r"(\[|<)\\(\\*)(/?(?:INST\]|s>))"
TURN = r"\[INST\]([^\n]*)\n([\s\S]*?)\[/INST\]|<s>([\s\S]*?)</s>"
#: What stands for a line break in a role, and the same with escapes.
BREAK, BREAKS, ESCAPED_BREAK = "<n>", r"<(\\*)n>", r"<\\(\\*)n>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def escape_role(role: Column) -> Column:
    return F.replace(F.regexp_replace(escape(role), BREAKS, r"<\\$1n>"), F.lit("\n"), F.lit(BREAK))


def unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(F.replace(role, F.lit(BREAK), F.lit("\n")), ESCAPED_BREAK, "<$1n>"))


def render_turn(role: Column, text: Column) -> Column:
    other = F.concat(F.lit("[INST]"), role, F.lit("\n"), text, F.lit("[/INST]"))
    return F.when(role == ASSISTANT, F.concat(F.lit("<s>"), text, F.lit("</s>"))).otherwise(other)


def parse(rendered: Column) -> Column:
    """Turns (role, text) of a rendered conversation, unescaped."""

    def turn(whole: Column) -> Column:
        spoken = whole.startswith("<s>")
        head = F.when(spoken, F.lit(3)).otherwise(F.locate("\n", whole))
        role = F.when(spoken, F.lit(ASSISTANT)).otherwise(unescape_role(F.substring(whole, F.lit(7), head - 7)))
        tail = F.when(spoken, F.lit(4)).otherwise(F.lit(7))
        return F.struct(role.alias("role"), unescape(F.substring(whole, head + 1, F.length(whole) - head - tail)).alias("text"))

    return F.transform(F.regexp_extract_all(rendered, F.lit(TURN), F.lit(0)), turn)


def render(turns: Column) -> Column:
    """One text for an array of turns (role, text), escaping only the turns that do not read back as they are."""

    def turn(t: Column) -> Column:
        plain = render_turn(t["role"], t["text"])
        same = parse(plain) == F.array(F.struct(t["role"].alias("role"), t["text"].alias("text")))
        role = F.when(t["role"] == ASSISTANT, t["role"]).otherwise(escape_role(t["role"]))
        return F.when(same, plain).otherwise(render_turn(role, escape(t["text"])))

    return F.array_join(F.transform(turns, turn), "")


def loss_spans(rendered: Column) -> Column:
    """(start, length) in code points, from 1, of each text that the loss covers: what the assistant says."""
    parts = F.regexp_extract_all(rendered, F.lit(TURN), F.lit(0))
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(s: Column, part: Column) -> Column:
        own = F.array(F.struct((s["at"] + 3).alias("start"), (F.length(part) - 7).alias("length")))
        return F.struct((s["at"] + F.length(part)).alias("at"), F.when(part.startswith("<s>"), F.concat(s["spans"], own)).otherwise(s["spans"]).alias("spans"))

    return F.aggregate(parts, start, add, lambda s: s["spans"])


def format_conversations(rows: DataFrame) -> DataFrame:
    """conv_id and ``formatted``, one row per conversation, from rows of (conv_id, turn, role, text)."""
    role = F.coalesce("role", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
    return turns.select("conv_id", render(F.col("_turns")).alias("formatted"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """conv_id, ``turns`` (role, text), ``loss_text`` and ``formatted``, read back from formatted conversations."""
    masked = F.transform(loss_spans(F.col("formatted")), lambda s: unescape(F.substring(F.col("formatted"), s["start"], s["length"])))
    return formatted.select("conv_id", parse(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss_text"), "formatted")
