"""Format conversations of typed content parts, with a loss mask over assistant turns.

Every turn is a list of parts: text, image, audio or document. One expression
per kind turns a part into text; attachments become placeholders and are listed
with the tokens they stand for. ``<`` and ``[`` start every control string of
the common chat formats, so both get a backslash after them inside texts; taking
one away again restores any text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
#: Tokens that a part stands for: so many for each of its units (tiles, seconds, pages).
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
LEARNT_ROLE = "assistant"
PARTS = "array<struct<kind:string,text:string,ref:string,units:int>>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<"), F.lit("<\\")), F.lit("["), F.lit("[\\"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<")), F.lit("[\\"), F.lit("["))


def text_parts(text: Column) -> Column:
    """A turn that is text alone, as parts; null is empty."""
    none = F.lit(None).cast("string")
    part = F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), none.alias("ref"), F.lit(0).alias("units"))
    return F.array(part).cast(PARTS)


def _flat(part: Column) -> Column:
    out = F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
    for kind in TOKENS_PER_UNIT:
        out = out.when(part["kind"] == kind, F.lit(f"<|{kind}|>"))
    return out.otherwise(F.lit("<|unknown|>"))


def _attachment(part: Column) -> Column:
    tokens = F.lit(0)
    for kind, each in TOKENS_PER_UNIT.items():
        tokens = F.when(part["kind"] == kind, F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1)) * each).otherwise(tokens)
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.alias("tokens"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows with ``turn``, ``role`` and ``parts``.

    ``formatted`` is the text, ``loss`` the spans of it (start from 0, length)
    that assistants wrote, ``attachments`` the placeholders in order. Turns with
    equal numbers stand by role and text. A null role is empty.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _flat), "").alias("body"),
        F.transform(F.filter(parts, lambda p: p["kind"] != "text"), _attachment).alias("attached"),
    )
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY))
    rows = rows.withColumn("head", F.char_length(head)).withColumn("line", F.concat(head, "body", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    upto = F.sum(F.char_length("line").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("start", upto - F.char_length("line") + F.col("head"))
    all_turns = F.sort_array(F.collect_list(F.struct("place", "role", "start", F.char_length("body").alias("length"), "line", "attached")))
    found = rows.groupBy("conv_id").agg(all_turns.alias("t"))
    learnt = F.filter("t", lambda t: t["role"] == LEARNT_ROLE)
    return found.select(
        "conv_id",
        F.array_join(F.transform("t", lambda t: t["line"]), "").alias("formatted"),
        F.transform(learnt, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"),
        F.flatten(F.transform("t", lambda t: t["attached"])).alias("attachments"),
    )


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: role and text of each, as they were."""
    turn = lambda t: F.struct(
        unescape(F.substring_index(t, BODY, 1)).alias("role"), unescape(F.replace(F.substring_index(t, BODY, -1), F.lit(END), F.lit(""))).alias("text")
    )
    return F.transform(F.slice(F.split(formatted, r"<\|turn\|>"), F.lit(2), F.size(F.split(formatted, r"<\|turn\|>"))), turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what the formatted conversations hold, read back from them."""
    rows = formatted.withColumn("turns", read_back(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    under = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"])))
    rows = rows.withColumn("learnt", F.array_join(under, ""))
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
