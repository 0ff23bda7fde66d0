"""Conversations as training text: turn order checked, control strings escaped, loss on chosen roles only."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Template:
    """What stands around a turn, which roles are learned, and which role may follow which state."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: (state, role) -> state; anything else is out of order.
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "ready",
        ("start", "user"): "asked",
        ("ready", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })
    #: Strings that some tokenizer or chat format reads as control, as a pattern: the first character, then the rest.
    control: str = r"(<)(?=\||/?s>)|(\[)(?=/?INST\])"


def escaped(text: Column, template: Template) -> Column:
    """A backslash after the first character of each control string; backslashes are doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), template.control, "$1$2\\\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """`conv_id`, `segments` (text and whether it carries loss), `formatted` and `in_order` of each conversation.

    Rows (conv_id, turn, role, text) are ordered by turn, then role and text, so repeated rows stay next
    to each other and null turns come first.  Null roles and texts are empty.  Rows without conv_id form
    one conversation.  Turns out of order are formatted too; `in_order` tells whether all moves were
    allowed.  A conversation is one text, so its rows meet in one task.
    """
    turns = rows.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                            F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    def parts(row: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(template.turn), escaped(row["role"], template), F.lit(template.text)), F.lit(False)),
            piece(escaped(row["text"], template), row["role"].isin(*template.learned)),
            piece(F.lit(template.end), F.lit(False)))

    moves = F.create_map(*[F.lit(x) for (state, role), after in template.moves.items() for x in (f"{state} {role}", after)])
    state = F.aggregate(F.col("turns.role"), F.lit("start"),
                        lambda at, role: F.coalesce(F.get(F.array(moves[F.concat_ws(" ", at, role)]), F.lit(0)), F.lit("out of order")))
    segments = talks.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"), (state != "out of order").alias("in_order"))
    return segments.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "in_order")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    quoted = [rf"\Q{x}\E" for x in (template.turn, template.text, template.end)]
    pattern = F.lit("(?s){}(.*?){}(.*?){}".format(*quoted))
    roles, texts = (F.transform(F.regexp_extract_all(formatted, pattern, F.lit(i)), unescaped) for i in (1, 2))
    return F.arrays_zip(roles.alias("role"), texts.alias("text"))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as the conversation's rows had it."""
    return F.array_join(F.transform(F.filter(segments, lambda x: x["loss"]), lambda x: unescaped(x["text"])), "")
