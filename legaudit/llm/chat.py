"""Chat examples: every reply of an assistant, after all the turns before it.

A conversation becomes one text in which each turn stands between control strings. An example
is a beginning of that text that ends with a reply, and only this reply is trainable. Examples
of one conversation therefore share their text: it is stored once, a row for each turn, and an
example is a row with the places where its context, its reply and itself end. This keeps the
result as large as the conversations, however many replies one of them has;
:func:`example_texts` writes the examples out.

Text that looks like a control string is escaped and read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legaudit.operators.sequence import prefix_aggregate

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

#: The role whose turns are learned.
REPLY = "assistant"


def _column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def escape(text: Column | str) -> Column:
    """Text in which no control string can begin: ``<|`` gets a backslash in the middle.

    Where backslashes stand there already, they get one more.
    """
    return F.regexp_replace(_column(text), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column | str) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(_column(text), r"<\\(\\*)\|", "<$1|")


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """Every turn as a ``piece`` of its conversation's text, and the characters before it, ``start``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns of a conversation ascend by
    ``turn`` (null first), equal ones by role and a digest of the text; repeated rows are turns
    of their own.
    A null role or text counts as empty. Rows without a ``conv_id`` form one conversation.
    ``reply_start`` and ``reply_end`` bound a reply's text in the piece; null for other turns.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(OPEN), escape(role), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    reply = F.col("role") == REPLY
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.concat(head, body, F.lit(CLOSE)).alias("piece"),
        F.when(reply, F.char_length(head)).alias("reply_start"),
        F.when(reply, F.char_length(head) + F.char_length(body)).alias("reply_end"))
    # Long conversations are split into ranges; a digest stands for the text in their bounds.
    turns = turns.withColumns({
        "conversation": F.coalesce(F.col("conv_id").cast("string"), F.lit("")),
        "chars": F.char_length("piece").cast("long"), "digest": F.xxhash64("piece")})
    return prefix_aggregate(turns, ["conversation"], ["turn", "role", "digest"], "chars", "start",
                            inclusive=False, bucket="range").select(
        "conv_id", "turn", "start", "piece", "reply_start", "reply_end")


def examples(turns: DataFrame) -> DataFrame:
    """An example for every reply among :func:`formatted_turns`, as places in its conversation's text.

    The context is all text up to ``reply_start``, the trainable reply goes from there to
    ``reply_end``, and the example ends at ``end``.
    """
    place = F.col("start")
    return turns.where(F.col("reply_start").isNotNull()).select(
        "conv_id", "turn", (place + F.col("reply_start")).alias("reply_start"),
        (place + F.col("reply_end")).alias("reply_end"), (place + F.char_length("piece")).alias("end"))


def example_texts(turns: DataFrame, rest: bool = False) -> DataFrame:
    """The :func:`examples` written out: ``context``, ``reply`` and the closing ``end`` of each.

    Only ``reply`` is trainable. ``known`` counts the characters at the beginning of an example that
    the conversation's example before it ends with. With ``rest``, a conversation that does not
    end with a reply has one more row: all its text as context, and a null reply.

    Grows with the square of a conversation's replies, and holds one conversation in a task:
    for conversations of ordinary length.
    """
    order = Window.partitionBy("conv_id").orderBy("start")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    replied = F.col("reply_start").isNotNull()
    length = F.char_length("piece")
    written = turns.withColumns({
        "context": F.array_join(F.collect_list("piece").over(before), ""),
        "known": F.coalesce(F.max(F.when(replied, F.col("start") + length)).over(before), F.lit(0)),
        "last": F.lead("start").over(order).isNull()})
    size = F.col("reply_end") - F.col("reply_start")
    return written.where(replied | (F.lit(rest) & F.col("last"))).select(
        "conv_id", "turn",
        F.concat("context", F.substring("piece", F.lit(1), F.coalesce("reply_start", length))).alias("context"),
        F.substring("piece", F.col("reply_start") + 1, size).alias("reply"),
        F.when(replied, CLOSE).otherwise("").alias("end"), "known")


def split_turns(text: Column | str) -> Column:
    """The pieces of a formatted text, one for each turn."""
    return F.filter(F.split(_column(text), r"(?<=<\|im_end\|>\n)"), lambda piece: piece != "")


def read_turns(turns: DataFrame) -> DataFrame:
    """``role`` and ``text`` of every formatted turn, read back from its piece, beside its columns."""
    inner = F.substring("piece", F.lit(len(OPEN) + 1), F.char_length("piece") - len(OPEN) - len(CLOSE))
    role = unescape(F.substring_index(inner, "\n", 1))
    text = F.substring(inner, F.char_length(F.substring_index(inner, "\n", 1)) + 2, F.char_length(inner))
    return turns.withColumns({
        "role": F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")),
        "text": unescape(text)})
