r"""Conversations as training text that can be read back exactly.

A turn is written as ``<turn role>text</turn>`` and a line feed.  Texts may hold
such marks themselves, so every turn is read back with the parser before it is
used.  If the parser does not return the same turn, the text is escaped: a mark
inside it gets a backslash after its ``<``, and one that has backslashes there
gets one more.  Texts without marks are written as they are.

The parser needs no look-ahead: an unescaped ``</turn>`` always ends a turn,
because the mark cannot overlap itself.  All work is in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
# An opening or closing mark, with the backslashes that escape it.
MARK = r"<(\\*)(/?turn\b)"
ESCAPED_MARK = r"<\\(\\*)(/?turn\b)"
OPEN_MARK = r"</?turn\b"
LEARNED_ROLE = "assistant"


def escape_marks(text: Column) -> Column:
    """``text`` with one more backslash in every mark; :func:`unescape_marks` takes it away."""
    return F.regexp_replace(text, MARK, r"<\\$1$2")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_MARK, "<$1$2")


def open_turn(role: Column) -> Column:
    """The opening mark; white space and punctuation of a role are percent-encoded."""
    return F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``.

    A turn that breaks the grammar has a NULL text: one without an opening mark, or with a stray mark inside.
    """

    def turn(piece: Column) -> Column:
        head_and_body = F.split(piece, ">", 2)
        head, body = head_and_body[0], F.get(head_and_body, F.lit(1))
        valid = head.startswith("<turn ") & ~body.rlike(OPEN_MARK)
        return F.struct(
            F.url_decode(F.substring(head, 7, 1 << 30)).alias("role"), F.when(valid, unescape_marks(body)).alias("text")
        )

    pieces = F.split(formatted, TURN_END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def _reads_back(role: Column, text: Column, written: Column) -> Column:
    turns = parse_turns(F.concat(open_turn(role), written, F.lit(TURN_END)))
    return turns.eqNullSafe(F.array(F.struct(role.alias("role"), text.alias("text"))))


def format_conversations(
    conversations: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = LEARNED_ROLE,
) -> DataFrame:
    """One row per conversation: ``conv_id``, the ``formatted`` text and its ``loss_spans``.

    ``loss_spans`` lists where the texts of ``learned_role`` lie, as ``start`` and
    ``size`` in UTF-8 bytes of ``formatted``; a model is trained on these alone.
    ``exact`` tells whether the parser returns every turn of the source from the
    finished text.

    Turns are ordered by number (NULL first), then by role and text, and repeated
    rows stay repeated turns.  NULL roles and texts are empty, rows with a NULL id
    form one conversation, and other columns are ignored.  An empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text")))
    turns = conversations.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), role, text)
    role, text = F.col("role"), F.col("text")
    written = F.when(_reads_back(role, text, text), text).otherwise(escape_marks(text))
    rendered = turns.select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("source"), (role == learned_role).alias("learned"),
        open_turn(role).alias("head"), written.alias("body"),
    )
    size = F.octet_length("head") + F.octet_length("body") + len(TURN_END)
    order = W.partitionBy("conv_id").orderBy("turn", "head", "body")
    ranked = rendered.withColumn("place", F.row_number().over(order)).withColumn(
        "end", F.sum(size.cast("long")).over(order.rowsBetween(W.unboundedPreceding, W.currentRow))
    )
    span = F.struct(
        (F.col("end") - len(TURN_END) - F.octet_length("body")).cast("int").alias("start"), F.octet_length("body").alias("size")
    )
    piece = F.struct("place", F.concat("head", "body", F.lit(TURN_END)).alias("written"), "source", "learned", span.alias("span"))
    pieces = F.col("pieces")
    whole = ranked.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces")).select(
        "conv_id",
        F.array_join(pieces["written"], "").alias("formatted"),
        F.transform(F.filter(pieces, lambda p: p["learned"]), lambda p: p["span"]).alias("loss_spans"),
        pieces["source"].alias("source"),
    )
    found = F.transform(parse_turns(F.col("formatted")), lambda t: F.xxhash64(t["role"], t["text"]))
    return whole.select("conv_id", "formatted", "loss_spans", (found == F.col("source")).alias("exact"))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts that a model is trained on, unescaped and joined with nothing between."""
    raw = formatted.cast("binary")
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape_marks(F.substring(raw, s["start"] + 1, s["size"]).cast("string"))), ""
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what a reader gets back from formatted conversations: all turns, and the texts trained on."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select(
        "conv_id", "formatted", "exact", parse_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "exact",
    )
