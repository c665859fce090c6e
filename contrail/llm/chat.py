"""Formatting conversations as training examples, one for every assistant turn.

An example is all turns up to and including one reply, and only that reply is trainable. Each turn stands as
``<turn>role``, a line break, its text and ``</turn>``. Where a text holds such a mark itself, a backslash goes
behind the mark's first character, and one more where backslashes stand there already, so it can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import given

OPEN, CLOSE, REPLY = "<turn>", "</turn>\n", "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def examples(conversations: DataFrame) -> DataFrame:
    """One formatted example for every assistant turn, with all turns before it as context.

    Returns ``conv_id``, ``example`` (the place of its last turn, from 1), ``whole`` (no turn follows), ``text``, and
    ``loss_start`` and ``loss_chars``, the code points that are trainable. A conversation that doesn't end with a reply has one more example with all its
    turns and nothing trainable. Turns go by ``turn``, null last, then by role and text; a repeated row is a turn of its
    own. A null text or role is empty. Other columns are not read.
    """
    turn = F.struct(F.col("turn").isNull().alias("unplaced"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # A role is an identifier; URL encoding keeps any other from breaking the first line.
    formatted = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n")).alias("head"), escaped(t["text"]).alias("body")))
    pieces = turns.select("conv_id", F.explode(F.array(formatted)).alias("turns"))
    pieces = pieces.select("conv_id", "turns", F.explode(F.array(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))))).alias("pieces"))
    each = pieces.select("conv_id", "pieces", F.size("turns").alias("of"), F.posexplode(F.transform("turns", lambda t: F.struct(t["role"].alias("role"), F.length(t["body"]).alias("chars")))).alias("at", "last"))
    ends = each.where((F.col("last.role") == REPLY) | (F.col("at") == F.col("of") - 1))
    text = F.array_join(F.slice("pieces", F.lit(1), F.col("at") + 1), "")
    chars = F.when(F.col("last.role") == REPLY, F.col("last.chars")).otherwise(0)
    whole = F.col("at") == F.col("of") - 1
    return ends.select("conv_id", (F.col("at") + 1).alias("example"), whole.alias("whole"), text.alias("text"), chars.alias("loss_chars")).select(
        "conv_id", "example", "whole", "text", (F.length("text") - len(CLOSE) - F.col("loss_chars")).alias("loss_start"), "loss_chars"
    )


def parsed(text: str) -> Column:
    """The turns, ``role`` and ``text``, that a formatted text holds."""

    def turn(piece: Column) -> Column:
        role = lambda head: F.url_decode(F.substring(head, F.lit(len(OPEN) + 1), F.length(head)))
        body = lambda head: unescaped(F.substring(piece, F.length(head) + 2, F.length(piece)))
        return given(F.substring_index(piece, "\n", 1), lambda head: F.struct(role(head).alias("role"), body(head).alias("text")))

    return given(F.split(F.col(text), CLOSE), lambda pieces: F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn))


def digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its examples say when read back: a check that formatting lost and trained nothing else.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of every turn's role and text, each followed by a line break),
    ``loss_chars`` and ``loss_sha256`` (of the trainable texts in order) and ``formatted_chars``, the length of all examples.
    """
    reply = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    read = formatted.select("conv_id", F.when(F.col("whole"), parsed("text")).alias("turns"), F.struct("example", reply.alias("reply")).alias("reply"), F.length("text").alias("chars"))
    gathered = read.groupBy("conv_id").agg(F.collect_list("turns")[0].alias("turns"), F.sort_array(F.collect_list("reply")).alias("replies"), F.sum("chars").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return gathered.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha(said).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        sha(trained).alias("loss_sha256"),
        "formatted_chars",
    )
