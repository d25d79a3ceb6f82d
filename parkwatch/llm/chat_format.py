r"""Chat formatting: conversations to training text with loss flags.

A declarative template names the roles, which role may follow which (a finite
state machine whose state is the last role) and which roles the model learns.
Every turn is written as

    <|turn|>ROLE<|text|>TEXT<|end|>

Inside roles and texts a backslash becomes ``\\`` and ``<|`` becomes ``<\|``, so
no text can open or close a turn and ``read_back`` restores every character.
All of it is built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


@dataclass(frozen=True)
class Template:
    """``follows`` maps each role to the roles allowed after it; "" stands for the start."""

    follows: dict[str, tuple[str, ...]]
    learned: tuple[str, ...]
    last: tuple[str, ...]


ASSISTANT = Template(
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    learned=("assistant",), last=("assistant",))


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def valid_order(turns: Column, template: Template) -> Column:
    """Whether the roles walk the template's state machine to one of its last roles."""
    moves = F.create_map(*[F.lit(x) for state, roles in template.follows.items()
                           for role in roles for x in (f"{state}\n{role}", role)])
    end = F.aggregate(turns, F.lit(""), lambda state, turn: F.when(
        state.isNotNull(), F.try_element_at(moves, F.concat(state, F.lit("\n"), turn["role"]))))
    return F.coalesce(end.isin(*template.last), F.lit(False))


def format_chats(turns: DataFrame, template: Template = ASSISTANT, conv: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, segments (array of text and loss flag), formatted, valid.

    Turns are ordered by number; equal numbers by role, then text, and repeated
    rows stay as repeated turns.  A null role or text is an empty one; a null id
    is a conversation of its own.  Conversations whose roles come in an order the
    template does not allow are formatted too and have ``valid`` false.
    Other columns are not carried, so their names cannot clash.
    """
    rows = turns.select(F.col(conv), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("said"))
    chats = rows.groupBy(conv).agg(F.sort_array(F.collect_list("said")).alias("said"))
    segments = F.flatten(F.transform("said", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.learned).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    return (chats.select(conv, segments.alias("segments"), valid_order(F.col("said"), template).alias("valid"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_back(formatted: Column) -> Column:
    """The turns (array of role and text) that a formatted conversation holds."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(part, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(part, TEXT, -1), END, 1)).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss flag, in order, without escapes."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, learned text and lengths, as digests."""
    chats = format_chats(turns).select("*", read_back(F.col("formatted")).alias("back"),
                                       learned_text(F.col("segments")).alias("learned"))
    spoken = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("back").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
