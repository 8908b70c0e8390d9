"""Decoding event messages and sorting them into accepted and rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonfn import decode_json, decode_json_text, object_keys
from ..schemas import EVENT, EVENT_TABLE, EVENT_TABLE_COLUMNS, STRICT_PROFILE_FIELDS
from ..sources.topic import payload_text

DECODED_COLUMNS = ["partition", "offset", "msg_ts", "payload",
                   "user_id", "username", "action", "value", "timestamp", "valid"]


def is_valid() -> Column:
    """A decoded event can be stored only with its key and its value."""
    return (F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
            & F.col("value").isNotNull())


def reject_reason() -> Column:
    """First failing required field, in the order user_id, timestamp, value."""
    return (F.when(F.col("user_id").isNull(), F.lit("user_id"))
            .when(F.col("timestamp").isNull(), F.lit("timestamp"))
            .when(F.col("value").isNull(), F.lit("value")))


def decode_events(messages: DataFrame) -> DataFrame:
    """Envelope rows -> one typed event row per message, invalid ones included.

    The payload is parsed once: ``inline(array(struct))`` expands the parsed
    struct without duplicating ``from_json`` when filters follow, and keeps a
    row of nulls for a null or unparsable payload.
    """
    text = payload_text("value")
    return (messages
            .select("partition", "offset", F.col("timestamp").alias("msg_ts"),
                    text.alias("payload"),
                    F.inline(F.array(decode_json(text, EVENT))))
            .withColumn("valid", is_valid()))


def decode_profiles(messages: DataFrame) -> DataFrame:
    """Envelope rows of profile messages -> one flat profile row per message.

    ``is_object`` tells whether the payload is a JSON object; if not, all fields are null.
    """
    text = payload_text("value")
    return messages.select(
        "partition", "offset", F.col("timestamp").alias("msg_ts"), text.alias("payload"),
        object_keys(text).isNotNull().alias("is_object"),
        F.inline(F.array(decode_json_text(text, STRICT_PROFILE_FIELDS))))


def accepted(decoded: DataFrame) -> DataFrame:
    """Valid writes with their write order (message time, partition, offset)."""
    return decoded.filter("valid").select(*EVENT_TABLE_COLUMNS, "msg_ts", "partition", "offset")


def rejected(decoded: DataFrame) -> DataFrame:
    """Invalid messages with their position, time, payload text and first failing field."""
    return (decoded.filter(~F.col("valid"))
            .select("partition", "offset", "payload", reject_reason().alias("reason"), "msg_ts"))


# A number as JSON writes it.
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _whole(text: str, exact: str, kind: str) -> Column:
    """A JSON number of whole value as ``kind``; null if it has a fraction or does not fit."""
    written, number = F.col(text).try_cast("double"), F.col(exact)
    return F.when(F.col(text).rlike(_JSON_NUMBER) & (written == F.floor(written))
                  & (number == F.floor(number)), number.try_cast(kind))


def repair_events(rejects: DataFrame) -> DataFrame:
    """Read rejected payloads again, taking numbers written as text and whole numbers with a fraction.

    Adds the event's columns and ``repaired``: whether user_id, timestamp and value are
    now all there. If not, the three are null.
    """
    names = ["user_id", "timestamp", "value"]
    payload = F.col("payload")
    texts = ", ".join(f"`{n}` string" for n in names)
    # Digits enough for any long; what lies beyond them shows in the text's double.
    numbers = ", ".join(f"`{n}` decimal(38, 10)" for n in names[:2])
    read = rejects.select("partition", "offset", "msg_ts", "payload",
                          F.inline(F.array(decode_json(payload, EVENT))))
    for prefix, schema in (("_text_", texts), ("_exact_", numbers)):
        parsed = decode_json(payload, schema)
        names_here = names if prefix == "_text_" else names[:2]
        read = read.select("*", F.inline(F.array(parsed)).alias(*[prefix + n for n in names_here]))
    double = F.col("_text_value").try_cast("double")
    value = F.when(F.col("_text_value").rlike(_JSON_NUMBER) & (F.abs(double) < float("inf")), double)
    read = (read.withColumn("user_id", F.coalesce("user_id", _whole("_text_user_id", "_exact_user_id", "int")))
            .withColumn("timestamp", F.coalesce("timestamp", _whole(
                "_text_timestamp", "_exact_timestamp", "long")))
            .withColumn("value", F.coalesce("value", value)).withColumn("repaired", is_valid()))
    return read.select("partition", "offset", "msg_ts", "action", "username", "repaired", *[
        F.when(F.col("repaired"), F.col(n)).alias(n) for n in names])


def coerce_event_types(rows: DataFrame) -> DataFrame:
    """Cast any event-shaped rows to the table's types; a value that does not
    convert becomes null (and is then rejected by the validity rule)."""
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in EVENT_TABLE.fields])
