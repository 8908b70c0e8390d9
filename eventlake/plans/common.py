"""Shared building blocks of the event queries: decoded log and final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.decode import accepted, decode_events
from ..operators.latest import apply_event_writes
from ..sources.tables import read_stored_events, table_path
from ..sources.topic import read_topic

EVENTS_TOPIC = "events"
USERS_TOPIC = "users_created"


def log_path(base_dir: str) -> str:
    return table_path(base_dir, "event_messages")


def decoded_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every events-topic log row decoded, repeated export rows included.

    Decoding is a map-side step, so nothing is shuffled here.
    """
    return decode_events(read_topic(spark, log_path(base_dir), EVENTS_TOPIC))


def decoded_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct events-topic message, decoded, with a validity flag.

    Copies of a position are identical, so they are removed after decoding,
    on the decoded columns: the raw payload is never shuffled.
    """
    return decoded_log(spark, base_dir).drop("payload").dropDuplicates(["partition", "offset"])


def valid_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid event writes with their write order, each message once."""
    return accepted(decoded_events(spark, base_dir))


def final_event_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed table after the whole log is applied to the stored rows.

    Batch form of the ingest job: the same decode, validation and
    last-write-wins rules, so it equals the streamed table for any batch split.
    Copies of a message are identical writes with the same write order, so
    they need no removal before the last-write-wins aggregation.
    """
    writes = accepted(decoded_log(spark, base_dir))
    return apply_event_writes(read_stored_events(spark, base_dir), writes)
