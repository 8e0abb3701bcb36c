"""Chat formatting: turn conversations into one training text each, with a loss mask.

A turn's content is a list of typed parts.  Text parts are written out, with control strings
in them escaped so that no text can pass for markup.  Image, audio and document parts become
placeholders, in order; what they refer to and how many tokens they will expand to is recorded
beside the text.  Every step can be read back from the formatted text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|line|>"
PARTS = "array<struct<kind: string, text: string, reference: string, amount: double>>"

# Tokens that a placeholder expands to, per unit of ``amount``: one per 28 x 28 pixels of an
# image, 12.5 per second of audio, 500 per page of a document.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 12.5, "document": 500.0}


def text_part(text: str | Column) -> Column:
    """Content that consists of one text; null is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("reference"),
                            F.lit(None).cast("double").alias("amount"))).cast(PARTS)


def escape(text: Column) -> Column:
    """Break up every ``<|`` by a backslash; a broken one gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _flatten(parts: Column, kinds: Sequence[str]) -> Column:
    """Content as text: escaped texts and placeholders in order.

    Texts that follow each other are escaped as one, so that no control string arises between them.
    """
    def add(so_far: Column, part: Column) -> Column:
        unknown = F.raise_error(F.concat(F.lit("unknown kind of content: "), part["kind"])).cast("string")
        placeholder = F.when(part["kind"].isin(*kinds), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(unknown)
        return F.when(_is_text(part), F.struct(
            so_far["done"].alias("done"), F.concat(so_far["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))).otherwise(
            F.struct(F.concat(so_far["done"], escape(so_far["open"]), placeholder).alias("done"), F.lit("").alias("open")))

    return F.aggregate(parts, F.struct(F.lit("").alias("done"), F.lit("").alias("open")), add,
                       lambda so_far: F.concat(so_far["done"], escape(so_far["open"])))


def _attachments(parts: Column, rates: Mapping[str, float]) -> Column:
    """Kind, reference and expanded token count of each part that isn't text."""
    per_unit = F.create_map(*(F.lit(x) for pair in rates.items() for x in pair))
    return F.transform(F.filter(parts, lambda p: ~_is_text(p)), lambda p: F.struct(
        p["kind"].alias("kind"), p["reference"].alias("reference"),
        F.ceil(F.coalesce(p["amount"] * per_unit[p["kind"]], F.lit(1.0))).alias("n_tokens")))


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts", trained_role: str = "assistant",
                         rates: Mapping[str, float] = TOKENS_PER_UNIT) -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted, loss_spans, attachments.

    Turns follow their number, null first; equal numbers are ordered by role and content, and
    repeated rows all stay.  Null parts are no content.  ``loss_spans`` holds (start, length) in characters, from 1, of what
    the trained role says.  A null role is empty.  Parts must be of type ``PARTS``; a null kind is
    text, the other kinds are the keys of ``rates``, and any further one fails the job.  A conversation ends up in one row, so it must fit
    in memory.
    """
    given = F.coalesce(F.col(parts), F.array().cast(PARTS))
    name = F.replace(escape(F.coalesce(F.col(role), F.lit(""))), F.lit("\n"), F.lit(LINE_BREAK))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), name.alias("role"),
                        _flatten(given, sorted(rates)).alias("content"), _attachments(given, rates).alias("attachments"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    head = F.concat(F.lit(START), F.col("role"), F.lit("\n"))
    rows = (rows.withColumn("head", head).withColumn("whole", F.concat("head", "content", F.lit(END + "\n")))
            .withColumn("place", F.row_number().over(order))
            .withColumn("until", F.sum(F.length("whole")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("start", F.col("until") - F.length("whole") + F.length("head") + 1))
    said = F.when(F.col("role") == trained_role,
                  F.struct(F.col("start").cast("int").alias("start"), F.length("content").alias("length")))
    return (rows.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("place", "whole", "attachments"))).alias("all"),
        F.array_sort(F.collect_list(said)).alias("loss_spans"))
        .select("conv_id", "n_turns", F.array_join("all.whole", "").alias("formatted"), "loss_spans",
                F.flatten("all.attachments").alias("attachments")))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted text as (role, text), with placeholders left in place."""
    def turn(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        role = F.substring(piece, F.lit(len(START) + 1), line - (len(START) + 1))
        return F.struct(unescape(F.replace(role, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
                        unescape(F.substring(piece, line + 1, F.length(piece))).alias("text"))

    pieces = F.split(F.col(formatted), r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def loss_text(formatted: str, loss_spans: str) -> Column:
    """All text under the loss mask, unescaped and without placeholders, one after the other."""
    def said(span: Column) -> Column:
        text = F.substring(F.col(formatted), span["start"], span["length"])
        return unescape(F.regexp_replace(text, r"<\|[a-z]+\|>", ""))
    return F.array_join(F.transform(loss_spans, said), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what the formatted text says.

    Columns: conv_id, n_turns, turns_sha256 (role and text of each turn, each followed by a line
    feed), loss_chars, loss_sha256, formatted_chars.
    """
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.withColumn("turns", read_turns("formatted"))
            .withColumn("loss", loss_text("formatted", "loss_spans"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"),
                    F.size("attachments").cast("long").alias("n_attachments")))
