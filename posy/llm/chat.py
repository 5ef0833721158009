"""Chat transcripts for training: every assistant turn is an example of its own.

The example of an assistant turn is the formatted text from the conversation's start to the
end of that turn, of which only the reply is trainable.  Each example is written out with
all turns before it, so that it can be shuffled and read without the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN_START, TURN_END, TRAINED_ROLE = "<|im_start|>", "<|im_end|>", "assistant"


def escape(text: Column) -> Column:
    """Break every ``<|`` by a backslash, one more where backslashes stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    for plain, coded in (("%", "%25"), ("<", "%3C"), ("\n", "%0A")):
        role = F.replace(role, F.lit(plain), F.lit(coded))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, coded in (("\n", "%0A"), ("<", "%3C"), ("%", "%25")):
        role = F.replace(role, F.lit(coded), F.lit(plain))
    return role


def chat_examples(turns: DataFrame) -> DataFrame:
    """Training examples of ``conv_id, turn, role, text`` rows: one for each assistant turn.

    An example is ``context``, the formatted turns before it, followed by ``segment``, its own
    formatted turn.  ``loss_start`` to ``loss_end`` (exclusive) are the characters of
    ``segment`` that hold the reply, the only trainable part.  ``turns_before`` counts the turns
    in the context.  The example with ``is_last`` holds its whole conversation; one that ends
    with another speaker gets a row for that, with nothing to train on (``loss_start`` is null).

    Null roles and texts count as empty, null turns come first, turns with equal numbers
    are ordered by role and text, and repeated rows stay.  Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(TURN_START), _escape_role(role), F.lit("\n"))
    rows = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"), escape(text).alias("body"))
    said = F.struct("turn", F.concat("head", "body", F.lit(TURN_END + "\n")).alias("segment"),
                    (F.col("role") == TRAINED_ROLE).alias("trained"), F.length("head").alias("loss_start"),
                    (F.length("head") + F.length("body")).alias("loss_end"))
    conversations = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))
    each = conversations.select("conv_id", F.col("said.segment").alias("segments"),
                                F.posexplode("said").alias("turns_before", "own"))
    is_last = F.col("turns_before") == F.size("segments") - 1
    return (each.where(F.col("own.trained") | is_last)
            .select("conv_id", "own.turn", "turns_before", is_last.alias("is_last"),
                    F.array_join(F.slice("segments", F.lit(1), F.col("turns_before")), "").alias("context"), "own.segment",
                    *[F.when(F.col("own.trained"), F.col(f"own.{c}")).alias(c) for c in ("loss_start", "loss_end")]))


def _reply() -> Column:
    return F.expr("substring(segment, loss_start + 1, loss_end - loss_start)")


def example_texts(examples: DataFrame, chosen: DataFrame) -> DataFrame:
    """What to show and what to train on, for the examples whose ``conv_id, turn`` are in ``chosen``.

    ``context`` goes up to where the ``reply`` starts; both are as formatted.
    """
    keys = chosen.select(F.col("conv_id").alias("_conv"), F.col("turn").alias("_turn"))
    return (examples.where("loss_start IS NOT NULL")
            .join(keys, F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("turn").eqNullSafe(F.col("_turn")), "left_semi")
            .select("conv_id", "turn", F.concat("context", F.expr("substring(segment, 1, loss_start)")).alias("context"),
                    _reply().alias("reply")))


def read_turns(formatted: Column) -> Column:
    """Parse formatted turns back: an array of ``role, text``."""
    def parse(turn: Column) -> Column:
        coded = F.substring_index(turn, "\n", 1)
        body = F.substring(turn, F.length(coded) + 2, F.length(turn))
        return F.struct(_unescape_role(F.substring(coded, F.lit(len(TURN_START) + 1), F.length(coded))).alias("role"),
                        unescape(body).alias("text"))

    # Every turn closes with the mark, so nothing follows the last one.
    segments = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(segments, F.lit(1), F.size(segments) - 1), parse)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read from its examples: turn count, sizes and digests of all and of trained text."""
    whole = F.when(F.col("is_last"), F.concat("context", "segment"))
    parsed = examples.select("conv_id", "turns_before", whole.alias("whole"), unescape(_reply()).alias("reply"))
    parsed = parsed.withColumn("turns", read_turns(F.col("whole")))
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parts = parsed.select("conv_id", "turns_before", "reply", F.length("whole").cast("long").alias("formatted_chars"),
                          F.when(F.col("whole").isNotNull(), F.size("turns")).cast("long").alias("n_turns"),
                          F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"))
    replies = F.sort_array(F.collect_list(F.struct("turns_before", "reply")))
    trained = F.array_join(F.col("replies.reply"), "")
    return (parts.groupBy("conv_id")
            .agg(replies.alias("replies"), *[F.max(c).alias(c) for c in ("n_turns", "turns_sha256", "formatted_chars")])
            .select("conv_id", "n_turns", "turns_sha256", F.length(trained).cast("long").alias("loss_chars"),
                    F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars"))
