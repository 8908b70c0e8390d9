"""JSON column functions: decoding payloads and encoding records.

All of these are Spark built-ins applied to whole columns; nothing here
parses JSON in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_json(text: Column | str, schema: T.StructType | str) -> Column:
    """Text -> typed struct, permissively.

    Unknown fields are ignored, a repeated field keeps its last value, a
    wrongly typed field is null on its own, and unparsable text gives a
    struct of nulls (null for null or empty text). Single-quoted objects,
    NaN and trailing text after the object are accepted.
    """
    return F.from_json(_col(text), schema, {"mode": "PERMISSIVE"})


def encode_json(record: Column, pretty: bool = False) -> Column:
    """Struct -> JSON object text in field order, keeping null fields."""
    options = {"ignoreNullFields": "false"}
    if pretty:
        options["pretty"] = "true"
    return F.to_json(record, options)


def utf8(text: Column | str) -> Column:
    """Text -> UTF-8 bytes, as a message value."""
    return F.encode(_col(text), "UTF-8")


def object_keys(text: Column | str) -> Column:
    """Top-level names of a JSON object, in order with repeats; null if not an object.

    Bare NaN / Infinity number tokens are read as numbers: they are swapped for
    ``null`` first, which leaves every name and the object's shape unchanged.
    """
    numbers_as_null = F.regexp_replace(
        _col(text), r"(?<=[:\[,])(\s*)(NaN|[-+]?Infinity)(?=\s*[,}\]])", "$1null")
    return F.json_object_keys(numbers_as_null)


# Everything up to the next number outside a string; possessive, so long texts need no stack.
_BEFORE_NUMBER = r'\G((?:[^"0-9-]|-(?![0-9])|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'


def decode_json_text(text: Column | str, names: list[str]) -> Column:
    """Text -> struct of string fields, with numbers exactly as written.

    A parser writes 12.50 as 12.5 and 1e3 as 1000.0. The text is therefore
    parsed a second time with its numbers quoted, and fields that hold a number
    are taken from there.
    """
    schema = ", ".join(f"`{name}` string" for name in names)
    quoted = F.regexp_replace(_col(text), _BEFORE_NUMBER + "(-?[0-9][0-9.eE+-]*+)", '$1"$2"')
    both = F.array(F.struct(decode_json(text, schema).alias("plain"),
                            decode_json(quoted, schema).alias("written")))
    return F.transform(both, lambda parsed: F.struct(*[
        F.when(parsed["plain"][name].rlike("^-?[0-9][0-9.eE+-]*$"), parsed["written"][name])
        .otherwise(parsed["plain"][name]).alias(name) for name in names]))[0]
