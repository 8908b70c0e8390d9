"""Reading fetched user documents: parse once, then navigate by path.

A response body is parsed into a VARIANT, which keeps what ``from_json``
cannot: whether a key is missing or holds JSON null, and the JSON type of
every value. A repeated key keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

# A body is one JSON value with nothing but white space around it.
_ONE_OBJECT = r"^\s*\{[\s\S]*\}\s*$"


def read_repeated_keys_as_last(spark: SparkSession) -> None:
    """Make JSON parsing keep the last value of a repeated key, for the session.

    Fetched documents may repeat a key and the profile rules read the last
    value. The setting is looked up whenever Spark (re)builds a parse
    expression, for example when it rewrites one side of a self-join, so it
    has to stay on while any DataFrame built here may still be analysed.
    """
    if spark.conf.get(_DUPLICATE_KEYS) != "true":
        spark.conf.set(_DUPLICATE_KEYS, "true")


def with_document(responses: DataFrame, body: str = "body", name: str = "doc") -> DataFrame:
    """Add ``name``: the body parsed as a JSON object, or null if it is not one.

    A repeated key keeps its last value (see :func:`read_repeated_keys_as_last`).
    """
    text = F.col(body)
    read_repeated_keys_as_last(responses.sparkSession)
    # In brackets, anything after the object breaks the list or makes it longer.
    listed = F.when(text.rlike(_ONE_OBJECT), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    alone = F.try_variant_get("_listed", "$[1]", "variant").isNull()
    return responses.withColumn("_listed", listed).withColumn(
        name, F.when(alone, F.try_variant_get("_listed", "$[0]", "variant"))).drop("_listed")


def at(v: Column, path: str) -> Column:
    """Value at ``path`` ('a.b'); SQL null when missing, VARIANT null when JSON null.

    A parent that is not an object makes the path missing.
    """
    if not path:
        json_path = "$"
    elif path.startswith("["):
        json_path = "$" + path
    else:
        json_path = "$." + path
    return F.try_variant_get(v, json_path, "variant")


# Kinds of JSON values, as the leading word of the VARIANT's type name.
OBJECT, ARRAY, STRING, BOOLEAN, NULL = "OBJECT", "ARRAY", "STRING", "BOOLEAN", "VOID"


def kind(v: Column) -> Column:
    """Kind of a value: OBJECT, ARRAY, STRING, BOOLEAN, VOID (JSON null) or a
    number type name; SQL null when the value is missing."""
    return F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)


def truthy(v: Column, k: Column | None = None) -> Column:
    """Truth of a JSON value as a dynamic language sees it: missing, null, false,
    0, "", [] and {} are false; everything else is true. ``k`` is ``kind(v)``
    when already computed."""
    k = kind(v) if k is None else k
    return (F.when(k.isNull() | (k == NULL), False)
            .when(k == BOOLEAN, F.try_variant_get(v, "$", "boolean"))
            .when(k == STRING, F.length(F.try_variant_get(v, "$", "string")) > 0)
            .when(k == ARRAY, F.try_variant_get(v, "$[0]", "variant").isNotNull())
            .when(k == OBJECT, F.schema_of_variant(v) != "OBJECT<>")
            .otherwise(F.try_variant_get(v, "$", "double") != 0))


def text(v: Column, k: Column | None = None) -> Column:
    """A value as table text: strings as they are, other values as JSON text,
    null for missing or JSON null."""
    k = kind(v) if k is None else k
    return (F.when(k.isNull() | (k == NULL), F.lit(None).cast("string"))
            .when(k == STRING, F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def display(v: Column, k: Column | None = None) -> Column:
    """A value as a dynamic language prints it in a template: null as None,
    booleans as True / False, strings as they are, numbers as JSON text."""
    k = kind(v) if k is None else k
    b = F.try_variant_get(v, "$", "boolean")
    return (F.when(k.isNull() | (k == NULL), F.lit("None"))
            .when(k == BOOLEAN, F.when(b, "True").otherwise("False"))
            .when(k == STRING, F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))
