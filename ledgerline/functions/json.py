"""JSON helpers that stay inside Spark's expression engine.

Everything here returns a Column built from built-in functions, so it runs in
whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import JSON, PAYLOAD_FIELDS, STRING, PayloadField

# JSON white space: space, tab, line feed and carriage return.
_WS = "[ \\t\\n\\r]"
# A member's value that is a bare number with a fraction or an exponent. The colon comes
# first, so the search skips what is no colon; in a string, the quote before it is escaped.
_FRACTIONAL = f':(?<=[^\\\\]"{_WS}{{0,9}}:){_WS}*+(-?[0-9]++[.eE][-+.0-9eE]*+)'
# What stands in front of a number that was put in quotes, as a character and in JSON text.
_MARK, _MARK_IN_JSON = "\x01", "\\u0001"
# A double-quoted JSON string, written with possessive loops so long values
# (user agents, 2 KB URLs) never recurse deeply in the regex engine.
_DOUBLE_QUOTED = '"[^"\\\\]*+(?:\\\\.[^"\\\\]*+)*+"'


def json_field(doc: Column | str, key: str) -> Column:
    """One top-level field of a JSON document as text (NULL when absent or JSON null).

    For many fields of the same document prefer :func:`payload_text`, which
    parses the document once.
    """
    doc = F.col(doc) if isinstance(doc, str) else doc
    return _as_written(F.get_json_object(_numbers_quoted(doc), f"$.{_json_path_key(key)}"))


def _numbers_quoted(doc: Column) -> Column:
    """The document with its fractional numbers as marked strings.

    Spark's JSON functions read such a number as a double and print that, so
    ``12.50`` would become ``12.5`` and long amounts would lose their cents.
    """
    return F.regexp_replace(doc, _FRACTIONAL, f':"\\{_MARK_IN_JSON}$1"')


def _as_written(value: Column) -> Column:
    """A value read from such a document, its numbers as they were: bare, also within objects and arrays."""
    nested = F.regexp_replace(value, f'"\\{_MARK_IN_JSON}([^"]*)"', "$1")
    bare = F.when(value.startswith(_MARK), F.substring(value, F.lit(2), F.char_length(value))).otherwise(value)
    return F.when(value.startswith("{") | value.startswith("["), nested).otherwise(bare)


# A number with an exponent or many digits behind a separator, outside or (harmlessly) inside a string.
_UNUSUAL_NUMBER = f"[:,\\[]{_WS}*+-?(?:[0-9.]{{31}}|[0-9.]++[eE])"
# Whatever stands before the next number, whole strings included, and that number.
_TO_NEXT_NUMBER = f'(?s)\\G((?:[^"0-9-]++|{_DOUBLE_QUOTED})*+)(-?[0-9][-+.0-9eE]*+)'


def _number_by_value(number: Column) -> Column:
    """One form for all ways to write a number: plain up to 30 digits, else a marked string of its digits and exponent."""
    part = lambda i: F.regexp_extract(number, r"^-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?$", i)
    digits = F.regexp_replace(F.concat(part(1), part(2)), "^0+", "")
    significant = F.regexp_replace(digits, "0+$", "")
    exponent = F.when(part(3) != "", part(3)).otherwise("0").try_cast("decimal(19,0)")
    shift = exponent - F.char_length(part(2)) + F.char_length(digits) - F.char_length(significant)
    size = F.char_length(significant)
    point = size + shift
    sign = F.when(number.startswith("-"), "-").otherwise("")
    short = (F.greatest(size, point) <= 30) & (shift >= -29) & (point <= 30)
    plain = (
        F.when(shift >= 0, F.concat(significant, F.repeat(F.lit("0"), shift.try_cast("int"))))
        .when(point > 0, F.concat(F.substring(significant, F.lit(1), point.try_cast("int")), F.lit("."), F.substring(significant, point.try_cast("int") + 1, size)))
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -point.try_cast("int")), significant))
    )
    marked = F.concat(F.lit(f'"{_MARK_IN_JSON}'), sign, significant, F.lit("e"), shift.cast("string"), F.lit('"'))
    as_written = F.concat(F.lit(f'"{_MARK_IN_JSON}'), number, F.lit('"'))  # an exponent of 20 digits or more
    return F.when(size == 0, "0").when(exponent.isNull(), as_written).when(short, F.concat(sign, plain)).otherwise(marked)


def canonical_json(text: Column) -> Column:
    """A text form that two JSON documents share exactly if their values are equal.

    Keys are sorted and escapes decoded, the last of repeated keys counts, and
    numbers compare by value at any length: ``1``, ``1.0`` and ``1e0`` are one
    number. NULL for text that isn't JSON.
    """
    # Numbers of usual length and without an exponent already get one form when they are parsed.
    pieces = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(_TO_NEXT_NUMBER), F.lit(1)).alias("before"), F.regexp_extract_all(text, F.lit(_TO_NEXT_NUMBER), F.lit(2)).alias("number")
    )
    rewritten = F.array_join(F.transform(pieces, lambda p: F.concat(p["before"], _number_by_value(p["number"]))), "")
    read = F.array_join(F.regexp_extract_all(text, F.lit(_TO_NEXT_NUMBER), F.lit(0)), "")
    rest = F.substring(text, F.char_length(read) + 1, F.char_length(text))
    by_value = F.when(F.concat(F.lit(","), text).rlike(_UNUSUAL_NUMBER), F.concat(rewritten, rest)).otherwise(text)
    return F.to_json(F.try_parse_json(by_value))


def _json_path_key(key: str) -> str:
    return key if key.replace("_", "").isalnum() else f"['{key}']"


def is_single_json_document(text: Column) -> Column:
    """True when the text is exactly one JSON document, white space around it allowed.

    Spark's JSON functions stop after the first value and ignore what
    follows, so the text is checked through two wrappers. Inside ``[text]``
    the first value must be followed by the closing bracket (an array of
    exactly one element); inside ``{"k":text}`` it must be followed by the
    closing brace. Trailing text starting with ``]`` passes the first test
    only, anything else after the value fails the first, and a malformed or
    missing value fails both. Duplicate object keys are accepted.
    """
    as_array = F.concat(F.lit("["), text, F.lit("]"))
    as_member = F.concat(F.lit('{"k":'), text, F.lit("}"))
    # Without a bracket of its own, the text can't close the array early.
    parses = (F.json_array_length(as_array) == 1) & (~text.contains("]") | F.json_object_keys(as_member).isNotNull())
    # Spark's parser also takes single-quoted strings, which JSON forbids; a
    # quote left over once the double-quoted strings are removed rejects it.
    single_quoted = F.regexp_replace(text, _DOUBLE_QUOTED, "").contains("'")
    return parses & (~text.contains("'") | ~single_quoted)


def json_kind(text: Column | str) -> Column:
    """Kind of JSON value a text holds: object, array, string, number, boolean or null.

    NULL when the text is not exactly one JSON document (white space around
    it is allowed, duplicate object keys are allowed), and for NULL or empty
    text. Escapes are not decoded.
    """
    text = F.col(text) if isinstance(text, str) else text
    first = F.regexp_extract(text, f"^{_WS}*(.)", 1)
    return F.when(
        is_single_json_document(text),
        F.when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .otherwise(F.lit("number")),
    )


def payload_text_schema(fields: list[PayloadField] = PAYLOAD_FIELDS) -> str:
    """DDL of the all-text struct a message is parsed into.

    Every key is read as a string so that numbers and booleans sent as text
    ("5", "true") survive; the nested geolocation is read as a variant so it
    can be written back as JSON text whatever its type.
    """
    parts = [f"`{f.key}` {'variant' if f.kind == JSON else 'string'}" for f in fields]
    return "struct<" + ", ".join(parts) + ">"


def parse_payload(message: Column | str, fields: list[PayloadField] = PAYLOAD_FIELDS) -> Column:
    """Parse a message once into the struct of :func:`payload_text_schema`; read its values with :func:`payload_value`."""
    message = F.col(message) if isinstance(message, str) else message
    return F.from_json(_numbers_quoted(message), payload_text_schema(fields), {"allowSingleQuotes": "false"})


def payload_value(parsed: Column, key: str) -> Column:
    """The text of one value, other than the nested geolocation, of a :func:`parse_payload` struct."""
    return _as_written(parsed[key])


def payload_texts(parsed: Column, fields: list[PayloadField] = PAYLOAD_FIELDS, to_cast: bool = False) -> dict[str, Column]:
    """The text value of each payload key, from a :func:`parse_payload` struct.

    With ``to_cast``, values of other types than text are left for a cast to
    read, which ignores the mark in front of a number; :func:`payload_value`
    removes it.
    """
    def text(f: PayloadField) -> Column:
        if f.kind != JSON:
            return parsed[f.key] if to_cast and f.kind != STRING else payload_value(parsed, f.key)
        value = parsed[f.key]
        return F.when(~F.is_variant_null(value), _as_written(F.to_json(value)))

    return {f.key: text(f) for f in fields}


def payload_text(message: Column | str, fields: list[PayloadField] = PAYLOAD_FIELDS) -> Column:
    """Parse a message once into a struct of text values, one per payload key.

    Strings come back unquoted, numbers and booleans as written, nested
    values as JSON text. A missing key or JSON null gives NULL, unknown keys
    are ignored and a repeated key keeps its last value.
    """
    return F.struct(*[text.alias(key) for key, text in payload_texts(parse_payload(message, fields), fields).items()])


def payload_variants(message: Column | str, fields: list[PayloadField] = PAYLOAD_FIELDS) -> Column:
    """Parse a message into a struct of variants, one per payload key.

    Unlike :func:`payload_text`, this keeps a missing key (SQL NULL) apart
    from a JSON null (a variant null), and keeps each value's JSON type.
    """
    message = F.col(message) if isinstance(message, str) else message
    ddl = "struct<" + ", ".join(f"`{f.key}` variant" for f in fields) + ">"
    return F.from_json(message, ddl, {"allowSingleQuotes": "false"})


def variant_json_type(value: Column) -> Column:
    """JSON type of a variant value: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def register_sql_functions(spark) -> None:
    """Make the JSON helpers callable from Spark SQL in this session.

    ``json_field(doc, key)`` returns one top-level field as text, like
    :func:`json_field`; it is a SQL function, so it runs inside the engine.
    """
    marked = f"get_json_object(regexp_replace(doc, r'{_FRACTIONAL}', r':\"\\{_MARK_IN_JSON}$1\"'), concat('$.', key))"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION json_field(doc STRING, key STRING) RETURNS STRING "
        f"""RETURN trim(LEADING '{_MARK}' FROM regexp_replace({marked}, r'"\\{_MARK_IN_JSON}([^"]*)"', '$1'))"""
    )
