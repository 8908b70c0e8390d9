"""The building blocks of the ingest and profile jobs, each run on its own
over the whole input tables, so every step can be inspected and tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.documents import text, with_document
from ..functions.time import epoch_millis
from ..operators.decode import accepted, coerce_event_types
from ..operators.profiles import first_result, navigate
from ..schemas import EVENT_TABLE_COLUMNS, USER_PATHS
from ..session import work_dir
from ..sources.tables import read_stored_events
from ..sources.topic import read_topic, stream_topic
from ..streaming.ingest import EVENT_ORDER
from .common import EVENTS_TOPIC, decoded_events, log_path
from .events import run_event_ingest
from .profiles import (attempts, contacts_of, lenient_profiles_of, ok_response,
                       strict_profiles_of)


def topic_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribe to topic events from its earliest message and land every
    message, as the stream delivers it, in a Parquet folder."""
    work = work_dir(spark, "topic_source")
    stream = stream_topic(spark, log_path(base_dir), EVENTS_TOPIC)
    (stream.writeStream.format("parquet").option("path", f"{work}/messages")
     .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
     .start().awaitTermination())
    return spark.read.schema(stream.schema).parquet(f"{work}/messages")


def valid_event_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that carry user_id, timestamp and value, with their write order."""
    return accepted(decoded_events(spark, base_dir)).select(
        *EVENT_TABLE_COLUMNS, *[name for name, _ in EVENT_ORDER])


def coerced_stored_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored table conformed to the keyed table's column types."""
    return coerce_event_types(read_stored_events(spark, base_dir))


def arrival_millis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival time of every events-topic message in epoch milliseconds."""
    return (read_topic(spark, log_path(base_dir), EVENTS_TOPIC)
            .select("partition", "offset", epoch_millis("timestamp").alias("arrival_ms"))
            .dropDuplicates(["partition", "offset"]))


def ingest_batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status rows of the streamed ingest: messages and valid writes per
    micro-batch; empty batches write no row."""
    job = run_event_ingest(spark, base_dir, "ingest_batch_counts", max_files_per_trigger=1)
    return job.statuses(spark).select("batch_id", "row_count", "inserted", "status")


def ok_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response attempts without a transport error or an HTTP 4xx / 5xx status."""
    return attempts(spark, base_dir).filter(ok_response())


def object_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """OK responses whose first result is a JSON object (an empty one included)."""
    docs = navigate(with_document(ok_responses(spark, base_dir)))
    return (docs.filter(F.col("_results_ok") & (F.col("_uk") == "OBJECT"))
            .select("request_id", "attempt", F.to_json("_u").alias("record")))


def first_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first element of ``results`` of every parsed body, as JSON text."""
    docs = with_document(attempts(spark, base_dir).filter(F.col("body").isNotNull()))
    return docs.select("request_id", "attempt",
                       F.to_json(first_result(F.col("doc"))).alias("first_result"))


def document_leaves(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen document paths of every first result, read null-safely."""
    docs = navigate(with_document(attempts(spark, base_dir).filter(F.col("body").isNotNull())))
    leaves = [text(F.col("_l_" + p.replace(".", "__")), F.col("_lk_" + p.replace(".", "__")))
              .alias(p.replace(".", "_")) for p in USER_PATHS]
    return docs.filter(F.col("_uk") == "OBJECT").select("request_id", "attempt", *leaves)


def strict_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict profiles of every response with a body, whatever its flow."""
    return strict_profiles_of(attempts(spark, base_dir))


def lenient_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient profiles of every OK response, whatever its flow."""
    return lenient_profiles_of(attempts(spark, base_dir))


def contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact records of every OK response, whatever its flow."""
    return contacts_of(attempts(spark, base_dir))


def strict_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strict address line of every strict profile."""
    return strict_profiles(spark, base_dir).select("request_id", "attempt", "address")


def lenient_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lenient address line of every lenient profile."""
    return lenient_profiles(spark, base_dir).select("request_id", "attempt", "address")
