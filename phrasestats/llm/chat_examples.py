"""Chat transcripts as training examples, one for each assistant turn.

Every assistant turn becomes an example of its own: all turns before it are
its context, and only that reply is trainable.  A turn is written as

    ### role: text</turn>

and the strings that the template needs (``###`` and ``</turn>``, and in
roles the colon) are escaped inside texts with a backslash and a letter, so
that a text which imitates the template is still read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
#: What is escaped, and how; the backslash comes first, and last when reading.
ESCAPES = {"\\": "\\b", "###": "\\h", "</turn>": "\\e"}
ROLE_ESCAPES = ESCAPES | {":": "\\c", "\n": "\\n"}


def escape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    for plain, escaped in escapes.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    for plain, escaped in reversed(escapes.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_examples(turns: DataFrame) -> DataFrame:
    """One example for each assistant turn of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``example`` (0, 1, ...), ``text`` and the stretch of
    it that is trainable: ``loss_start`` (code points before it) and
    ``loss_chars``.  The reply's closing mark is not trainable.  Turns after
    the last reply, or a conversation without a reply, make one more example
    in which nothing is trainable (``loss_chars`` null), so that the output
    holds every turn.

    Turns are ordered by ``turn``, then role and text; nulls come first, and
    repeated rows stay.  Null roles and texts count as empty.  A conversation's
    last example holds all its turns, so one conversation must fit in a task's
    memory; many or equal conversations are no matter.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("_turn"),
    )
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))
    head = lambda t: F.concat(F.lit(OPEN), escape(t["role"], ROLE_ESCAPES), F.lit(": "))
    written = ordered.select(
        "conv_id",
        F.transform("_turns", lambda t: F.struct(
            (t["role"] == "assistant").alias("reply"),
            F.concat(head(t), escape(t["text"]), F.lit(CLOSE + "\n")).alias("all"),
            F.length(head(t)).alias("head"),
            F.length(escape(t["text"])).alias("chars"),
        )).alias("_turns"),
    )
    last = F.size("_turns") - 1
    chosen = F.filter(F.sequence(F.lit(0), last), lambda i: F.col("_turns")[i]["reply"] | (i == last))
    example = written.select("conv_id", "_turns", F.posexplode(chosen).alias("example", "_at"))
    own = F.col("_turns")[F.col("_at")]
    return example.select(
        "conv_id",
        "example",
        F.array_join(F.slice(F.col("_turns.all"), F.lit(1), F.col("_at") + 1), "").alias("text"),
        own.alias("_own"),
    ).select(
        "conv_id",
        "example",
        "text",
        F.when(F.col("_own.reply"), F.length("text") - F.length("_own.all") + F.col("_own.head")).alias("loss_start"),
        F.when(F.col("_own.reply"), F.col("_own.chars")).alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of (role, text), unescaped."""
    parts = F.split(text, CLOSE + "\n", -1)
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    body = lambda t: F.substring(t, F.lit(len(OPEN) + 1), F.length(t))
    colon = lambda t: F.instr(t, ": ") if isinstance(t, str) else F.locate(": ", t)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(body(t), ": ", 1), ROLE_ESCAPES).alias("role"),
        unescape(F.substring(body(t), colon(body(t)) + 2, F.length(t))).alias("text"),
    ))


def read_loss(example: DataFrame) -> Column:
    """An example's trainable text, unescaped; null where nothing is trainable."""
    return unescape(F.substring(example["text"], example["loss_start"] + 1, example["loss_chars"]))


def transcript_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back.

    Returns ``conv_id``, ``n_turns`` and ``turns_sha256`` (of role, newline,
    text, newline for each turn), ``loss_chars`` and ``loss_sha256`` (of all
    trainable text in order) and ``formatted_chars`` (of all examples).
    """
    read = examples.withColumn("_loss", read_loss(examples))
    whole = read.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("_text"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("example", "_loss"))), lambda x: F.coalesce(x["_loss"], F.lit(""))), ""
        ).alias("_loss"),
        F.sum(F.length("text").cast("bigint")).alias("formatted_chars"),
    )
    return whole.withColumn("_turns", read_turns(F.col("_text"))).select(
        "conv_id",
        F.size("_turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("bigint").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
