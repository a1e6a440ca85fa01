"""Conversations as training text, with typed content parts and a loss mask.

A message is a list of parts: text, images, audio and documents.  Each part is
visited in order; text is escaped, and an attachment leaves a placeholder in the
text and an entry with its reference and the tokens that it will take up once a
model expands the placeholder.

The markers that structure a conversation can't come from its texts.  Wherever a
text holds one, or a similar control string of common chat templates, a
backslash goes in after its first character; unescaping takes one away, so every
text can be read back as it was.  All of it is built-in functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
CONTROLS = [TURN, TEXT, PART, END, *PLACEHOLDERS.values(), "<s>", "</s>", "[INST]", "[/INST]"]
#: Type of a message's parts; what a kind doesn't have is null.
PART_TYPE = "array<struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"


def _places(backslash: str) -> str:
    """Pattern for the place after a control string's first character, past which any backslashes and its rest follow."""
    return "|".join(rf"(?<={re.escape(first)}){backslash}(?=\\*(?:{'|'.join(re.escape(c[1:]) for c in CONTROLS if c[0] == first)}))"
                    for first in sorted({c[0] for c in CONTROLS}))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _places(""), r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _places(r"\\"), "")


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment takes up: one for each 28 x 28 pixels, 1/25 second or 1/256 page begun; 0 for text."""
    size = F.when(part.kind == "image", F.ceil(part.width / 28) * F.ceil(part.height / 28)) \
        .when(part.kind == "audio", F.ceil(part.seconds * 25)).when(part.kind == "document", part.pages.cast("long") * 256)
    return F.coalesce(size, F.lit(0)).cast("long")


def text_parts(text: Column) -> Column:
    """A message of text alone, as parts."""
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in
               [("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")]]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *nothing))


def format_conversations(rows: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(conv_id, segments, attachments) for each conversation of `rows` (conv_id, turn, role, parts).

    segments: text and loss; their texts, one after the other, are the
    formatted conversation, and loss marks the messages of trained roles.
    attachments: kind, ref and tokens in the order of their placeholders.
    Messages go by turn, null first, then by role and text.  Null roles, texts
    and parts count as empty, and rows without conv_id form one conversation.
    A part of an unknown kind is treated as text.  Other columns are left out.
    """
    marker = F.create_map(*(F.lit(x) for pair in PLACEHOLDERS.items() for x in pair))
    attached = lambda p: F.coalesce(p.kind.isin(*PLACEHOLDERS), F.lit(False))
    visit = lambda p: F.when(attached(p), marker[p.kind]).otherwise(escape(F.coalesce(p.text, F.lit(""))))
    references = F.transform(F.filter("parts", attached), lambda p: F.struct(p.kind.alias("kind"), p.ref.alias("ref"), expanded_tokens(p).alias("tokens")))
    role = F.coalesce("role", F.lit(""))
    messages = rows.select("conv_id", F.struct(
        "turn", role.alias("role"), F.coalesce(F.array_join(F.transform("parts", visit), PART), F.lit("")).alias("body"),
        F.coalesce(references, F.expr("array()")).alias("attachments")).alias("message"))
    sorted_ = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    segments = F.flatten(F.transform("messages", lambda m: F.array(
        segment(F.concat(F.lit(TURN), escape(m.role), F.lit(TEXT)), no), segment(m.body, m.role.isin(*trained_roles)), segment(F.lit(END), no))))
    return sorted_.select("conv_id", segments.alias("segments"), F.flatten(F.transform("messages", lambda m: m.attachments)).alias("attachments"))


def formatted(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def messages_of(text: Column) -> Column:
    """Role and text of each message, read back from a formatted conversation of text messages."""
    turns = F.filter(F.split(text, re.escape(END)), lambda t: t != "")
    halves = F.transform(turns, lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), re.escape(TEXT)))
    return F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """One row per formatted conversation of text messages, with checksums of what is read back from it.

    turns_sha256 covers role, line end, text and line end of each message, and
    loss_sha256 all text under the loss mask.
    """
    read = conversations.select("conv_id", formatted(F.col("segments")).alias("text"), trained_text(F.col("segments")).alias("loss"), "attachments")
    messages = messages_of(F.col("text"))
    lines = F.array_join(F.transform(messages, lambda m: F.concat(m.role, F.lit("\n"), m.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size(messages).cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"), F.size("attachments").alias("n_attachments"))
