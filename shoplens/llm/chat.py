"""Chat transcripts as training examples: one per reply, with the turns before it as context.

A turn is written as ``<|im_start|>role``, a newline, its text and ``<|im_end|>``
with a newline. Inside texts and roles ``<|`` becomes ``<\\|`` (and ``<\\|`` becomes
``<\\\\|``, and so on), so no text can open or close a turn and each reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def reply_examples(turns: DataFrame) -> DataFrame:
    """One training example for every assistant turn.

    ``turns`` needs conv_id, turn, role and text; rows are ordered by turn (null
    first), ties by role and text. Null roles and texts count as empty. Returns
    conv_id, example (from 1), text (all turns up to and with the reply),
    loss_start and loss_length (characters of the reply's text, the only part to
    train on; loss_start counts from 0) and last. Turns after the last reply, or a
    conversation without any, form one more example with nothing to train on, so
    the last example always holds the whole conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    parts = F.transform(
        "turns", lambda t: F.concat(F.lit(START), _escape_role(t.role), F.lit("\n"), escape(t.text), F.lit(END))
    )
    places = F.sequence(F.lit(1), F.size("turns"))
    ends = F.filter(places, lambda i: (F.element_at("turns", i).role == "assistant") | (i == F.size("turns")))
    each = talks.withColumn("parts", parts).select("conv_id", "turns", "parts", F.posexplode(ends).alias("k", "end"))
    reply = F.element_at("turns", F.col("end"))
    text = F.array_join(F.slice("parts", F.lit(1), F.col("end")), "")
    trained = reply.role == "assistant"
    length = F.when(trained, F.length(escape(reply.text))).otherwise(0)
    return each.select(
        "conv_id",
        (F.col("k") + 1).alias("example"),
        text.alias("text"),
        (F.length(text) - len(END) - length).alias("loss_start"),
        length.alias("loss_length"),
        (F.col("end") == F.size("turns")).alias("last"),
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) that an example's text holds."""
    pieces = F.split(text, r"<\|im_end\|>\n")
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        line = F.locate("\n", piece)
        role = F.substring(piece, F.lit(len(START) + 1), line - len(START) - 1)
        return F.struct(
            _unescape_role(role).alias("role"), unescape(F.substring(piece, line + 1, F.length(piece))).alias("text")
        )

    return F.transform(pieces, turn)


def read_loss_text(example: DataFrame) -> Column:
    """The text under the example's loss mask, as it was said."""
    return unescape(F.substring(example.text, example.loss_start + 1, example.loss_length))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples hold per conversation, read back from their texts.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline per
    turn), loss_chars and loss_sha256 (of all replies in order) and formatted_chars
    (over all examples).
    """
    turns = F.when(F.col("last"), read_turns(F.col("text")))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = examples.select(
        "conv_id",
        F.when(F.col("last"), F.size(turns)).alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.struct("example", read_loss_text(examples).alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    replies = F.array_join(F.transform(F.sort_array(F.collect_list("reply")), lambda r: r.text), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max("n_turns").cast("bigint").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            replies.alias("replies"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("replies").cast("bigint").alias("loss_chars"),
            F.sha2("replies", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
