"""The raw layer: flatten landed JSON messages into one typed row each.

The message is parsed once into a struct of 45 text values, each value is
cast to its column type, and a document with any value that cannot be cast
is quarantined rather than failing the whole rebuild. A document that is not
a JSON object keeps its landing columns and gets NULL in all 45 fields.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.casts import cast_payload_text
from ledgerline.functions.json import json_kind, parse_payload, payload_texts, payload_value
from ledgerline.operators.partitioning import filter_barrier
from ledgerline.schema import JSON, PAYLOAD_FIELDS, RAW_COLUMNS, STRING


def parse_landing(landing: DataFrame) -> DataFrame:
    """Landing rows with every payload value typed, plus the list of values that failed.

    Columns: the 48 raw columns and ``rejected``, an array of
    ``struct<field, value_text>`` (empty when every value cast).
    """
    # The document is classified and parsed exactly once per row, in a
    # code-generated projection. Passing the result through a one-element
    # generator keeps later filters on the parsed values from being pushed
    # below it, where they would re-run the parse once per referenced field.
    classified = filter_barrier(landing).select(
        "id",
        "topic",
        "received_at",
        (json_kind("message") == "object").alias("is_object"),
        parse_payload("message").alias("parsed"),
    )
    parsed = classified.select(
        "id",
        "topic",
        "received_at",
        F.inline(F.array(F.struct("is_object", "parsed"))),
    )
    texts = payload_texts(F.col("parsed"), to_cast=True)
    is_object = F.coalesce(F.col("is_object"), F.lit(False))
    typed = {
        f.column: F.when(is_object, cast_payload_text(texts[f.key], f.kind))
        for f in PAYLOAD_FIELDS
    }
    cast = [f for f in PAYLOAD_FIELDS if f.kind not in (STRING, JSON)]
    failed = {f: is_object & texts[f.key].isNotNull() & typed[f.column].isNull() for f in cast}
    each = F.array(*[F.struct(F.lit(f.column).alias("field"), payload_value(F.col("parsed"), f.key).alias("value_text"), failed[f].alias("bad")) for f in cast])
    failures = F.transform(F.filter(each, lambda s: s["bad"]), lambda s: F.struct(s["field"].alias("field"), s["value_text"].alias("value_text")))
    # Few rows have any, so the list is only made for those.
    rejected = F.when(reduce(or_, failed.values()), failures).otherwise(F.array().cast("array<struct<field: string, value_text: string>>"))
    return parsed.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in RAW_COLUMNS], rejected.alias("rejected"))


def raw_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("rejected") == 0).select(*RAW_COLUMNS)


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("rejected") > 0).select(
        "id", F.explode("rejected").alias("r")
    ).select("id", "r.field", "r.value_text")


def raw_transactions(landing: DataFrame) -> DataFrame:
    """One typed row of 48 columns per landing row whose values all cast."""
    return raw_from_parsed(parse_landing(landing))


def raw_transactions_rejects(landing: DataFrame) -> DataFrame:
    """One row per (landing id, column) whose present value fails the column's cast."""
    return rejects_from_parsed(parse_landing(landing))


def duckdb_cast(text: str, kind: str) -> str:
    if kind == "decimal(18,2)":
        return f"TRY_CAST({text} AS DECIMAL(18,2))"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST({text} AS INTEGER) END"
    if kind == "boolean":
        return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if kind == "timestamp_ntz":
        return f"TRY_CAST(regexp_replace(trim({text}), '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP)"
    return text


def _duckdb_text(field) -> str:
    path = f"'$.{field.key}'"
    if field.kind == "json":
        member = f"json_extract(message, {path})"
        return f"CASE WHEN json_type({member}) <> 'NULL' THEN CAST({member} AS VARCHAR) END"
    return f"json_extract_string(message, {path})"


# Reference SQL (DuckDB) of the flatten: every landed object document read
# key by key as text and cast by the same rules, as CTEs ``parsed`` (with a
# ``bad`` flag per row), ``raw_transactions`` and ``raw_transactions_rejects``.
RAW_TRANSACTIONS_CTE = (
    "WITH docs AS (\n"
    "  SELECT id, topic, received_at, message,\n"
    "         CASE WHEN json_valid(message) THEN json_type(message) = 'OBJECT' ELSE false END AS is_object\n"
    "  FROM landing_messages\n"
    "),\n"
    "texts AS (\n"
    "  SELECT id, topic, received_at, is_object,\n"
    + ",\n".join(f"    CASE WHEN is_object THEN {_duckdb_text(f)} END AS t_{f.column}" for f in PAYLOAD_FIELDS)
    + "\n  FROM docs\n),\n"
    "parsed AS (\n"
    "  SELECT id, topic,\n"
    + ",\n".join(f"    {duckdb_cast('t_' + f.column, f.kind)} AS {f.column}" for f in PAYLOAD_FIELDS)
    + ",\n    received_at,\n    ("
    + " OR ".join(
        f"(t_{f.column} IS NOT NULL AND {duckdb_cast('t_' + f.column, f.kind)} IS NULL)"
        for f in PAYLOAD_FIELDS
        if f.kind not in ("string", "json")
    )
    + ") AS bad\n  FROM texts\n),\n"
    "raw_transactions AS (\n  SELECT " + ", ".join(RAW_COLUMNS) + " FROM parsed WHERE NOT bad\n),\n"
    "raw_transactions_rejects AS (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT id, '{f.column}' AS field, t_{f.column} AS value_text FROM texts\n"
        f"  WHERE t_{f.column} IS NOT NULL AND {duckdb_cast('t_' + f.column, f.kind)} IS NULL"
        for f in PAYLOAD_FIELDS
        if f.kind not in ("string", "json")
    )
    + "\n)\n"
)

RAW_TRANSACTIONS_REJECTS_SQL = RAW_TRANSACTIONS_CTE + "SELECT id, field, value_text FROM raw_transactions_rejects"
