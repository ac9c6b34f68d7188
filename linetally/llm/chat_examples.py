"""Chat training examples: one per assistant turn, with all earlier turns as context.

Every turn is written as ``<|role|>``, a line end, its text, ``<|end|>`` and a
line end. In an example only the last reply may be trained on; the turns before
it are its prefix. Control strings that occur inside a role or a text are
escaped: ``<``, any number of backslashes and ``|`` get one backslash more,
and unescaping takes one away, so every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.tables import table_path

END = "<|end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def escaped_role(role: Column) -> Column:
    """``role`` without any control string, the end of the role's own mark included."""
    return F.regexp_replace(escaped(role), r"\|(\\*)>", r"|$1\\>")


def unescaped_role(role: Column) -> Column:
    """The role that :func:`escaped_role` was given."""
    return unescaped(F.regexp_replace(role, r"\|(\\*)\\>", r"|$1>"))


def prefix_target_examples(conversations: DataFrame) -> DataFrame:
    """One training example for each assistant turn.

    ``conversations`` has the columns ``conv_id, turn, role, text``; others are
    ignored. Returns

    * ``conv_id`` and ``example``, counted from 1 in the order of turns,
    * ``text``: the formatted turns up to and including this reply,
    * ``loss_start``, ``loss_length``: the only characters of ``text`` to train
      on, which are the escaped reply.

    Turns after the last reply, or a conversation without any reply, give a
    last example whose ``loss_length`` is 0, so no turn is lost.

    Rows are taken in the order of ``turn`` (nulls first), equal turns in the
    order of role and text, repeated rows included. A null role or text counts
    as empty; rows with a null ``conv_id`` form one conversation. An
    empty table gives no examples.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"))
    size = F.size("turns")
    numbered = turns.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t, i: F.struct(
                (i + 1).alias("last"),
                ((t["role"] == "assistant") | (i == size - 1)).alias("ends"),
                F.when(t["role"] == "assistant", F.length(escaped(t["text"]))).otherwise(0).alias("loss_length"),
                F.concat(F.lit("<|"), escaped_role(t["role"]), F.lit("|>\n"), escaped(t["text"]), F.lit(END)).alias("text"),
            ),
        ).alias("turns"),
    )
    ends = F.filter("turns", lambda t: t["ends"])
    examples = numbered.select("conv_id", "turns", F.posexplode(ends).alias("at", "end"))
    parts = F.transform(F.slice("turns", F.lit(1), F.col("end.last")), lambda t: t["text"])
    formatted = examples.select("conv_id", (F.col("at") + 1).cast("long").alias("example"), F.array_join(parts, "").alias("text"), "end")
    length = F.col("end.loss_length")
    start = F.when(length > 0, F.length("text") - len(END) - length).otherwise(F.length("text"))
    return formatted.select(
        "conv_id", "example", "text", start.cast("long").alias("loss_start"), length.cast("long").alias("loss_length")
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Digests of conversations as they can be read back from their examples.

    Returns, for each ``conv_id``: ``n_turns``; ``turns_sha256`` of role, line
    end, text, line end of every turn; ``loss_chars`` and ``loss_sha256`` of all
    text to train on, unescaped and in order; and ``formatted_chars``, the
    length of all its examples.
    """
    loss = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))).alias("loss")
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.array_join(F.sort_array(F.collect_list(F.struct("example", loss)))["loss"], "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = F.slice(F.split("text", r"<\|end\|>\n"), F.lit(1), F.size(F.split("text", r"<\|end\|>\n")) - 1)
    return whole.select("conv_id", "loss", "formatted_chars", turns.alias("turns")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", _plain_turn), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _plain_turn(turn: Column) -> Column:
    """Role, line end, text and line end of one formatted turn without its end mark."""
    head = F.instr(turn, "|>\n")
    role, text = F.substring(turn, F.lit(3), head - 3), F.substring(turn, head + 3, F.length(turn))
    return F.concat(unescaped_role(role), F.lit("\n"), unescaped(text), F.lit("\n"))
