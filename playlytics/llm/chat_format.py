"""Chat turns with typed content parts as one training text per conversation, with the places that bear loss.

A turn holds parts: text, or an image, a sound or a document. Each part is visited in order: a text is written
out, an attachment leaves a placeholder, and its reference is recorded with the number of tokens that the
placeholder stands for. Everything is a DataFrame expression.

A turn reads ``<|turn|>role<|text|>...<|image|><|end|>``. Strings that steer a model get a backslash after their
first character where a role or text holds them, so no text can end its turn or open another one, and removing
the backslash gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<type string, text string, ref string, width int, height int, seconds double, pages int>>"
ATTACHMENTS = ("image", "audio", "document")
LEARNED_ROLE = "assistant"
# Sides of an image patch in pixels, tokens of a second of sound and of a document page.
PATCH, PER_SECOND, PER_PAGE = 28, 25, 1024
# Control strings of this and other common chat templates, by what follows their first character.
_CONTROL = r"\||/?s>|/?SYS>>|(?:start|end)_of_turn>|/?INST\]"


def escape(text: Column) -> Column:
    """Break every control string by a backslash after its first character; one broken already gets one more."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*(?:{_CONTROL}))", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*(?:{_CONTROL}))", "$1")


def text_part(text: Column) -> Column:
    """A turn's content made of one text."""
    absent = [F.lit(None).cast(kind).alias(name) for name, kind in
              (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *absent)).cast(PARTS)


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*ATTACHMENTS), F.lit(False))


def _written(part: Column) -> Column:
    """A part as it stands in the formatted turn."""
    return F.when(_is_attachment(part), F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(
        F.concat(F.lit("<|text|>"), escape(F.coalesce(part["text"], F.lit("")))))


def _tokens(part: Column) -> Column:
    """Tokens that an attachment's placeholder stands for; unknown sizes count as one token."""
    patches = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    tokens = F.when(part["type"] == "image", patches).when(part["type"] == "audio", F.ceil(part["seconds"] * PER_SECOND)).otherwise(
        part["pages"].cast("long") * PER_PAGE)
    return F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         parts_col: str = "parts") -> DataFrame:
    """Format each conversation: the id, ``formatted``, ``n_turns``, ``loss``, ``attachments`` and ``n_chars``.

    ``parts_col`` holds the turn's content as ``PARTS``. ``loss`` lists the places (``start`` and ``end``, in
    characters, end exclusive) of the assistant's texts; ``attachments`` lists ``type``, ``ref`` and ``tokens``
    in the order of the placeholders. Turns follow their number; among equal numbers they go by role and
    content, repeated rows included. Missing numbers come first. A null role or text is empty, null content has
    no parts, and parts of an unknown type are texts. Rows without an id are one conversation. A conversation
    becomes one value, so its turns must fit a task's memory.
    """
    opening = F.concat(F.lit("<|turn|>"), escape(F.coalesce(F.col(role_col), F.lit(""))))
    content = F.coalesce(F.col(parts_col), F.array().cast(PARTS))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), opening.alias("opening"), content.alias("parts"),
                        F.coalesce(F.col(role_col) == LEARNED_ROLE, F.lit(False)).alias("learned"), F.transform(content, _written).alias("written"))
    rows = rows.withColumn("body", F.concat("opening", F.array_join("written", ""), F.lit("<|end|>")))
    # Where each part starts in its turn.
    before = lambda k: F.length("opening") + F.aggregate(F.slice("written", F.lit(1), k), F.lit(0), lambda total, text: total + F.length(text))
    places = F.transform("written", lambda text, k: F.struct(
        (before(k) + len("<|text|>")).cast("long").alias("start"), (before(k) + F.length(text)).cast("long").alias("end")))
    texts = F.filter(F.arrays_zip("parts", places.alias("place")), lambda pair: ~_is_attachment(pair["parts"]))
    media = F.transform(F.filter("parts", _is_attachment), lambda part: F.struct(part["type"], part["ref"], _tokens(part).alias("tokens")))
    rows = rows.select("id", "turn", "body", media.alias("media"),
                       F.when(F.col("learned"), F.transform(texts, lambda pair: pair["place"])).otherwise(F.array()).alias("loss"))

    order = Window.partitionBy("id").orderBy("turn", "body")
    rows = rows.withColumn("number", F.row_number().over(order)).withColumn(
        "at", F.sum(F.length("body")).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    moved = F.transform("loss", lambda place: F.struct(*[(place[side] + F.coalesce("at", F.lit(0))).alias(side) for side in ("start", "end")]))
    whole = F.sort_array(F.collect_list(F.struct("number", "body", moved.alias("loss"), "media")))
    found = rows.groupBy("id").agg(whole.alias("turns"))
    return found.select(
        F.col("id").alias(id_col), F.array_join("turns.body", "").alias("formatted"), F.size("turns").cast("long").alias("n_turns"),
        F.flatten("turns.loss").alias("loss"), F.flatten("turns.media").alias("attachments")).withColumn("n_chars", F.length("formatted").cast("long"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``role`` and ``parts`` (``type`` and ``text``, null for attachments)."""
    def turn(text: Column) -> Column:
        # The mark of a part never occurs within a role or text.
        pieces = F.split(text, r"<\|")
        parts = F.transform(F.slice(pieces, F.lit(2), F.size(pieces) - 2), lambda piece: F.struct(
            F.substring_index(piece, "|>", 1).alias("type"),
            F.when(piece.startswith("text|>"), unescape(F.substring(piece, len("text|>") + 1, 1 << 30))).alias("text")))
        return F.struct(unescape(F.get(pieces, F.lit(0))).alias("role"), parts.alias("parts"))

    whole = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(whole, F.lit(2), F.size(whole)), turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text at the given places of a formatted conversation, as it was written."""
    return F.array_join(F.transform(loss, lambda place: unescape(F.substring(
        formatted, (place["start"] + 1).cast("int"), (place["end"] - place["start"]).cast("int")))), "")
