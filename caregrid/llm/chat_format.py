"""Chat formatting: an event log folded into messages, then rendered.

An event has a conversation, the message it belongs to, its place ``seq`` in
the log, a role, a text and a kind:

- ``message`` opens a message with its text,
- ``delta`` appends text to the message, as a streamed answer does,
- ``edit`` replaces the message's text,
- ``regenerate`` drops the text so far; later deltas write the new answer.

A rendered turn is ``<|start|>role<|text|>text<|end|>``. Inside roles and texts
a backslash is doubled and ``<|`` becomes ``<\\|``, so a text can hold any
control string and still be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: conv_id, message, seq (of the first event), role, text.

    Reads conv_id, message, seq, kind, role and text; other columns are
    ignored. NULL texts and roles count as empty, an unknown or NULL kind as
    ``message``, and a NULL ``seq`` comes first. Events with one ``seq`` are
    taken in order of kind (openings first), role and text, so the result does
    not depend on how rows arrive. Each ``message`` event opens a message of
    its own, also when the log repeats it; later events go to the latest one.
    Work is split by message, so one long conversation spreads over tasks.
    """
    kind = F.when(F.col("kind").isin("delta", "edit", "regenerate"), F.col("kind")).otherwise("message")
    log = events.select(
        "conv_id", "message", "seq", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), kind.alias("kind"),
        (kind != "message").alias("later"))
    upto = (Window.partitionBy("conv_id", "message").orderBy("seq", "later", "kind", "role", "text")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    log = (log
           .withColumn("opening", F.count(F.when(~F.col("later"), 1)).over(upto))
           .withColumn("version", F.count(F.when(F.col("kind") != "delta", 1)).over(upto))
           .withColumn("place", F.count(F.lit(1)).over(upto)))
    part = F.struct("version", "place", F.when(F.col("kind") == "regenerate", "").otherwise(F.col("text")).alias("text"))
    last = F.filter("parts", lambda p: p["version"] == F.col("last_version"))
    return (log.groupBy("conv_id", "message", "opening")
            .agg(F.min_by("seq", "place").alias("seq"), F.min_by("role", "place").alias("role"),
                 F.max("version").alias("last_version"), F.sort_array(F.collect_list(part)).alias("parts"))
            .select("conv_id", "message", "seq", "role",
                    F.array_join(F.transform(last, lambda p: p["text"]), "").alias("text")))


def render(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id and ``pieces``, the formatted text cut
    where the loss mask changes, as (text, loss). Joined, the pieces are the
    text to train on; those with ``loss`` are the texts of ``loss_role``.

    Messages follow ``seq``, then role and text. A conversation is one value,
    which Spark limits to 2 GB.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
    body = escape(F.col("text"))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT))
    pieces = F.when(F.col("role") == loss_role,
                    F.array(piece(head, False), piece(body, True), piece(F.lit(END), False))
                    ).otherwise(F.array(piece(F.concat(head, body, F.lit(END)), False)))
    turn = F.struct("seq", "role", "text", pieces.alias("pieces"))
    return (messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", lambda t: t["pieces"])).alias("pieces")))


def formatted_text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    quoted = lambda mark: mark.replace("|", r"\|")
    turns = F.filter(F.split(formatted, quoted(END)), lambda t: t != "")

    def read(turn: Column) -> Column:
        parts = F.split(turn, quoted(TEXT))
        return F.struct(unescape(F.substr(parts[0], F.lit(len(START) + 1))).alias("role"),
                        unescape(parts[1]).alias("text"))

    return F.transform(turns, read)


def loss_text(pieces: Column) -> Column:
    """All text under the loss mask, read back."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def format_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations (conv_id, turn, role, text) and return, read
    back from the formatted texts, per conversation: the number of turns, a
    SHA-256 of them, the length and SHA-256 of the text under the loss mask,
    and the formatted length."""
    events = conversations.select("conv_id", F.col("turn").alias("message"), F.col("turn").alias("seq"),
                                  F.lit("message").alias("kind"), "role", "text")
    out = render(fold_events(events)).withColumn("formatted", formatted_text(F.col("pieces")))
    read = out.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                      loss_text(F.col("pieces")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
