"""Conversations rendered as training text that parses back to the same turns.

A turn is rendered as ``<s>[role] text</s>``. A deterministic parser reads the
rendered text again; where the turn it recovers differs from the one given, or
the text holds a mark that begins a turn, the text is escaped, its marker becomes ``<s>[role\\] ``, and the parser undoes
the escapes. Everything is built from SQL functions, with one shuffle that
gathers each conversation's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, MARK_END, CLOSE = "<s>", "] ", "</s>"
OPEN = BEGIN + "["
ESCAPE, HIDDEN = "\\", {CLOSE: "<\\/s>", BEGIN: "<\\s>"}


def escape(text: Column) -> Column:
    """The text with backslashes doubled and the template's marks hidden."""
    text = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2))
    for mark, hidden in HIDDEN.items():
        text = F.replace(text, F.lit(mark), F.lit(hidden))
    return text


def unescape(text: Column) -> Column:
    """Undoes ``escape``: in its results a single backslash only stands in a hidden mark."""
    for mark, hidden in HIDDEN.items():
        text = F.replace(text, F.lit(hidden), F.lit(mark))
    return F.replace(text, F.lit(ESCAPE * 2), F.lit(ESCAPE))


def render(role: Column, text: Column, escaped: bool) -> Column:
    """One turn as training text; a role's unusual characters are percent-encoded."""
    mark = F.concat(F.lit(OPEN), F.url_encode(role), F.lit(ESCAPE * escaped + MARK_END))
    return F.concat(mark, escape(text) if escaped else text, F.lit(CLOSE))


def parse(rendered: Column) -> Column:
    """The turns (role, text) of rendered text."""

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, MARK_END, 1)
        body = F.substr(piece, F.length(head) + len(MARK_END) + 1)
        role = F.try_url_decode(F.rtrim(F.substr(head, F.lit(len(OPEN) + 1)), F.lit(ESCAPE)))
        text = F.when(F.endswith(head, F.lit(ESCAPE)), unescape(body)).otherwise(body)
        return F.struct(role.alias("role"), text.alias("text"))

    pieces = F.split(rendered, CLOSE, -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def format_conversations(
    turns: DataFrame, learned_role: str = "assistant", conv_id: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text",
) -> DataFrame:
    """Each conversation as one text, with the places a model is to learn from.

    Returns conv_id, ``formatted``, and ``loss``: begin, end (code points, end
    exclusive) and whether it is escaped, for every text of ``learned_role``.
    Turns go by ``turn``, NULL first, and by role and text where it ties;
    repeated rows are turns of their own. A NULL role or text is an empty one;
    turns without a conversation id form one conversation. A conversation is
    one value, so its turns have to fit one task.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    plain = render(F.col("role"), F.col("text"), escaped=False)
    same = (parse(plain) == F.array(F.struct("role", "text"))) & ~F.contains("text", F.lit(BEGIN))
    rendered = rows.withColumn("escaped", ~same).withColumn(
        "piece", F.when(F.col("escaped"), render(F.col("role"), F.col("text"), escaped=True)).otherwise(plain)
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rendered.select(
        "conv_id",
        F.row_number().over(order).alias("place"),
        "piece",
        "escaped",
        (F.col("role") == learned_role).alias("learned"),
        F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
    )
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "piece", "escaped", "learned", "after"))).alias("turns")
    )

    def learned_part(x: Column) -> Column:
        mark = F.length(F.substring_index(x["piece"], MARK_END, 1)) + len(MARK_END)
        begin = x["after"] - F.length(x["piece"]) + mark
        return F.struct(begin.alias("begin"), (x["after"] - len(CLOSE)).alias("end"), x["escaped"].alias("escaped"))

    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda x: x["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda x: x["learned"]), learned_part).alias("loss"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from its text and loss places."""
    found = format_conversations(turns).withColumn("turns", parse(F.col("formatted")))

    def learned_text(x: Column) -> Column:
        part = F.substr("formatted", (x["begin"] + 1).cast("int"), (x["end"] - x["begin"]).cast("int"))
        return F.when(x["escaped"], unescape(part)).otherwise(part)

    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    read = found.withColumn("learned", F.array_join(F.transform("loss", learned_text), ""))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
