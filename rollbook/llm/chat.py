"""Chat formatting: one training example per assistant turn.

``prefix_examples`` explodes every assistant turn into its own example: the
turns before it are context, and only its reply is trainable.  Turns are marked
by ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``.  A text may
itself hold such marks, so ``<|`` in texts is written ``<\\|`` (and ``<\\|`` as
``<\\\\|``, and so on), which ``unescape`` undoes exactly.

Turns that follow the last reply, and conversations without any reply, end in
an example whose loss span is empty, so the last example of a conversation
always holds all of it.  Rows are ordered by turn, ties by role and text;
repeated rows are kept; NULL roles and texts count as empty; a NULL
conversation id is a conversation of its own.  Context repeats in every
example, so the output grows with the square of a conversation's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def prefix_examples(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """Columns: conv_id, example (int from 1), text, loss_start (code points before the reply), loss_chars."""
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "turn",
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    marked = ordered.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == reply_role).alias("is_reply"),
        F.transform(
            "turns",
            lambda t: F.concat(
                F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"),
                escape(t["text"]), F.lit(END),
            ),
        ).alias("blocks"),
    )
    ends = F.filter(
        F.sequence(F.lit(1), F.size("blocks")),
        lambda k: F.get("is_reply", k - 1) | (k == F.size("blocks")),
    )
    exploded = marked.select("conv_id", "blocks", "is_reply", F.posexplode(ends).alias("_at", "_end"))
    reply = F.get("blocks", F.col("_end") - 1)
    head = len(START) + len(reply_role) + 1
    trainable = F.get("is_reply", F.col("_end") - 1)
    text = F.array_join(F.slice("blocks", F.lit(1), F.col("_end")), "")
    return exploded.select(
        "conv_id",
        (F.col("_at") + 1).alias("example"),
        text.alias("text"),
        F.length(reply).alias("_reply"),
        trainable.alias("_trainable"),
    ).select(
        "conv_id",
        "example",
        "text",
        F.when(F.col("_trainable"), F.length("text") - F.col("_reply") + head)
        .otherwise(F.length("text")).cast("long").alias("loss_start"),
        F.when(F.col("_trainable"), F.col("_reply") - head - len(END)).otherwise(0).cast("long").alias("loss_chars"),
    )


def trainable_text(examples: DataFrame) -> Column:
    """The reply under an example's loss span, as it was before escaping."""
    return unescape(
        F.substring("text", (F.col("loss_start") + 1).cast("int"), F.col("loss_chars").cast("int"))
    )


def plain_turns(text: Column) -> Column:
    """Role, line feed, text and line feed of every turn in an example, without marks and escapes."""
    bare = F.replace(F.replace(text, F.lit(START), F.lit("")), F.lit(END), F.lit("\n"))
    return unescape(F.replace(bare, F.lit(LINE), F.lit("\n")))


def digests(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples.

    Returns conv_id, n_turns, turns_sha256 over all turns, loss_chars and
    loss_sha256 over the replies in order, and formatted_chars, the code points
    of all examples of the conversation.
    """
    read = examples.select(
        "conv_id", "example", "text",
        trainable_text(examples).alias("reply"),
        F.length("text").cast("long").alias("chars"),
    )
    grouped = read.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("replies"),
        F.sum("chars").alias("formatted_chars"),
    ).withColumn("loss", F.array_join(F.col("replies.reply"), ""))
    return grouped.select(
        "conv_id",
        F.regexp_count("whole", F.lit(r"<\|im_end\|>")).cast("long").alias("n_turns"),
        F.sha2(plain_turns(F.col("whole")), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
