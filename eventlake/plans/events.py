"""Event ingestion jobs: decode, reject, ingest (streamed), merge, preview.

Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsonfn import encode_json
from ..functions.time import MS_PER_HOUR, day_of_ts, floor_ts
from ..operators.decode import rejected
from ..operators.latest import latest_by_key
from ..operators.metrics import batch_counts
from ..operators.sequence import row_sequence
from ..schemas import EVENT_KEYS, EVENT_TABLE, EVENT_TABLE_COLUMNS, MESSAGE_ORDER
from ..session import work_dir
from ..sinks.catalog import create_event_table as ensure_event_table
from ..sinks.catalog import point_event_table
from ..sinks.external import Session
from ..sinks.keyed import batch_folder
from ..sinks.topic import read_forwarded, write_topic
from ..sources.tables import read_stored_events, table_path
from ..sources.topic import read_topic, stream_topic
from ..streaming.daily import DailyIngest
from ..streaming.external import StoreWriter, send_events
from ..streaming.ingest import EventIngest, event_table
from ..streaming.routing import Routes, TopicRouter
from .common import (EVENTS_TOPIC, decoded_events, decoded_log, final_event_table,
                     log_path, valid_writes)

EVENT_TABLE_NAME = "eventlake.events"


def decode_event_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every events-topic message as a typed row, invalid ones included, with ``valid``."""
    return decoded_events(spark, base_dir).select(
        "partition", "offset", "user_id", "username", "action", "value", "timestamp", "valid")


def event_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reject table of the streamed ingest job: position, payload and first failing field."""
    job = run_event_ingest(spark, base_dir, "event_rejects")
    return job.rejects(spark).select("partition", "offset", "payload", "reason")


def event_rejects_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same reject table computed in one batch pass over the log.

    Invalid rows are picked before copies are removed, so only rejected
    payloads take part in the shuffle.
    """
    return rejected(decoded_log(spark, base_dir)).drop("msg_ts").dropDuplicates(["partition", "offset"])


def replay_rejected_events(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Repair rejected messages whose fields only have the wrong type, and write them to the table.

    The log is ingested first (see :func:`run_event_ingest`). A repaired message takes its
    old place in the write order, so it never undoes a newer write.
    """
    job = run_event_ingest(spark, base_dir, "replay_rejected_events", state=state)
    return job.replay_rejects(spark).select(
        "partition", "offset", "outcome", "user_id", "timestamp", "value")


def event_batch_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest counts with one batch per UTC hour of arrival; empty hours give no row."""
    decoded = decoded_events(spark, base_dir).withColumn(
        "batch_start", floor_ts("msg_ts", MS_PER_HOUR))
    return (batch_counts(decoded, "batch_start")
            .select("batch_start", "row_count", "inserted", F.lit("ok").alias("status")))


def run_event_ingest(spark: SparkSession, base_dir: str, name: str,
                     max_files_per_trigger: int | None = None,
                     state: str | None = None) -> EventIngest:
    """Run the streaming ingest over the events topic until everything available is applied.

    The table starts from ``stored_events``, which is never rewritten. Table
    and checkpoint lie in folder ``state``: a later run with the same folder
    goes on where the last one stopped. Without it the run starts afresh.
    """
    work = (state or work_dir(spark, name)).rstrip("/")
    stored = table_path(base_dir, "stored_events")
    job = EventIngest(event_table(spark, f"{work}/table", base=stored),
                      output=work, checkpoint=f"{work}/checkpoint")
    source = stream_topic(spark, log_path(base_dir), EVENTS_TOPIC,
                          max_files_per_trigger=max_files_per_trigger)
    job.start(source).awaitTermination()
    return job


def event_ingest(spark: SparkSession, base_dir: str, state: str | None = None,
                 table: str = EVENT_TABLE_NAME) -> DataFrame:
    """Flagship: stream the events topic into the keyed table, last valid write wins.

    The table's rows after the run are published as a snapshot that catalog
    table ``table`` shows.
    """
    job = run_event_ingest(spark, base_dir, "event_ingest", state=state)
    return point_event_table(spark, table, job.table.compact(EVENT_TABLE, "ingest")).select(
        *EVENT_TABLE_COLUMNS)


def ingest_daily_runs(spark: SparkSession, base_dir: str, state: str | None = None,
                      table: str = "eventlake.daily_events") -> DataFrame:
    """Ingest the events topic in one run for each day of arrival, and report what each run did.

    Only days without a finished run in folder ``state`` are run. Catalog table ``table``
    shows the rows as of the last run.
    """
    log = read_topic(spark, log_path(base_dir), EVENTS_TOPIC)
    job = DailyIngest(spark, state or work_dir(spark, "ingest_daily_runs"),
                      table_path(base_dir, "stored_events"), table)
    days = log.select(day_of_ts("timestamp").alias("run_day")).distinct().join(
        job.runs(), "run_day", "left_anti")
    for (day,) in days.orderBy("run_day").collect():  # one row for each day not run yet
        start = F.lit(f"{day} 00:00:00+00:00").cast("timestamp")
        end = F.lit(f"{day + dt.timedelta(days=1)} 00:00:00+00:00").cast("timestamp")
        job.run(log.filter((F.col("timestamp") >= start) & (F.col("timestamp") < end)), day)
    job.record()
    return job.runs().drop("number")


def route_events_topic(spark: SparkSession, base_dir: str, log: str | None = None,
                       state: str | None = None, routes: Routes = Routes()) -> DataFrame:
    """Split the events topic into topics for valid events, contact records and rejects.

    The topics are part of the log folder ``log``; progress is kept in ``state``. Returns the
    messages as they lie in the new topics, with the position each came from.
    """
    state = (state or work_dir(spark, "route_events_topic")).rstrip("/")
    log = log or f"{state}/topics"
    router = TopicRouter(log, f"{state}/checkpoint", routes)
    router.start(stream_topic(spark, log_path(base_dir), EVENTS_TOPIC)).awaitTermination()
    return read_forwarded(spark, log).filter("source_offset IS NOT NULL").select(
        "source_partition", "source_offset", "topic", "partition", "offset", "value")


def event_ingest_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest, then replay the whole topic with a fresh checkpoint into the same table.

    Every write replaces a whole row and is applied in the same order again,
    so the table after the replay equals the table before it.
    """
    job = run_event_ingest(spark, base_dir, "event_ingest_replay")
    replay = EventIngest(job.table, output=job.output,
                         checkpoint=f"{job.output}/checkpoint-replay")
    replay.start(stream_topic(spark, log_path(base_dir), EVENTS_TOPIC)).awaitTermination()
    return replay.table_rows()


# DuckDB statement stating the rows of the existing keyed table.
CREATE_EVENT_TABLE_SQL = """
SELECT user_id, "timestamp", action, username, value FROM stored_events
"""


def create_event_table(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Create namespace and keyed table if missing; an existing table keeps its rows.

    Here the table already exists as ``stored_events``; running the job again
    changes nothing. Unless ``table`` names it, each data folder has a table of
    its own.
    """
    location = table_path(base_dir, "stored_events")
    name = table or f"{EVENT_TABLE_NAME}_{hashlib.sha1(location.encode()).hexdigest()[:12]}"
    return ensure_event_table(spark, name, location).select(*EVENT_TABLE_COLUMNS)


def merge_outcomes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Per key touched by ``writes``: number of writes and inserted/updated/unchanged.

    The last write and the write count come from one aggregation on the key;
    the stored row is then looked up with one join on the same key.
    """
    values = ["action", "username", "value"]
    per_key = writes.groupBy(*EVENT_KEYS).agg(
        F.count(F.lit(1)).alias("writes"),
        F.max_by(F.struct(*values), F.struct(*MESSAGE_ORDER)).alias("_last"))
    old = stored.select(*EVENT_KEYS, F.lit(True).alias("_in"),
                        *[F.col(c).alias(f"_old_{c}") for c in values])
    joined = per_key.join(old, EVENT_KEYS, "left")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"_last.{c}").eqNullSafe(F.col(f"_old_{c}"))
    outcome = (F.when(F.col("_in").isNull(), "inserted")
               .when(same, "unchanged").otherwise("updated"))
    return joined.select(*EVENT_KEYS, "writes", outcome.alias("outcome"))


def event_table_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch merge of the whole log into the keyed table, with an outcome per touched key.

    The log's distinct valid writes are stored once as the merge's delta; the
    merged table is written as a new snapshot and published with a marker
    file only after the snapshot is complete, so readers see either the old
    rows or all of the merge. The outcomes are computed from the stored delta.
    """
    stored_path = table_path(base_dir, "stored_events")
    table = event_table(spark, f"{work_dir(spark, 'event_table_merge')}/table", base=stored_path)
    table.write_batch(valid_writes(spark, base_dir), "merge", 0)
    writes = spark.read.parquet(batch_folder(table.delta_root, "merge", 0))
    table.compact(EVENT_TABLE, "1")
    return merge_outcomes(read_stored_events(spark, base_dir), writes)


def event_table_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten rows of the ingested table in key order."""
    return final_event_table(spark, base_dir).orderBy(*EVENT_KEYS).limit(10)


def user_timeline(spark: SparkSession, base_dir: str, user_id: int = 7,
                  start_ms: int = 1773100800000, end_ms: int = 1773187200000) -> DataFrame:
    """One user's rows with ``start_ms <= timestamp < end_ms``, numbered in time order.

    The filter sits above the last-write-wins step, on its key columns, so it
    reaches the scans of both the stored table and the decoded log.
    """
    rows = final_event_table(spark, base_dir).filter(
        (F.col("user_id") == user_id) & (F.col("timestamp") >= start_ms)
        & (F.col("timestamp") < end_ms))
    return row_sequence(rows, "timestamp", 60_000).select(
        "seq", *EVENT_TABLE_COLUMNS)


def publish_event_table(spark: SparkSession, base_dir: str, topic: str = EVENTS_TOPIC) -> DataFrame:
    """Publish every stored row as an unkeyed JSON message to ``topic``.

    Nulls are kept, and a non-finite value is written as the bare JSON token
    (NaN, Infinity, -Infinity) that the event decoder reads back as a number.
    The messages are appended to a file-backed topic as UTF-8 bytes; the
    published rows are returned.
    """
    work = work_dir(spark, "publish_event_table")
    rows = read_stored_events(spark, base_dir).select(
        "user_id", "timestamp", F.lit(topic).alias("topic"), event_payload().alias("payload"))
    rows.write.mode("overwrite").parquet(f"{work}/records")
    stored = spark.read.parquet(f"{work}/records")
    order = F.xxhash64("user_id", "timestamp")
    write_topic(stored, f"{work}/topic", topic, "payload", order)
    return stored


def event_payload():
    """Event row -> JSON payload in producer field order."""
    text = encode_json(F.struct("user_id", "username", "action", "value", "timestamp"))
    # to_json quotes non-finite doubles; unquote them for the value field only.
    # A `,"` pair cannot occur inside a JSON string, whose quotes are escaped.
    return F.regexp_replace(text, r',"value":"(NaN|Infinity|-Infinity)",',
                            r',"value":$1,')


def external_row_sink(spark: SparkSession, base_dir: str,
                      factory: Callable[[], Session] | None = None) -> DataFrame:
    """Write the last valid write of every key to an outside keyed store.

    One client per task, one prepared insert, one outcome per row; a failing row is
    reported and the rest go on. ``factory`` makes a store client (for example a CQL
    session). Without one nothing is written, and the outcomes say which rows the
    store's column types would refuse.
    """
    writes = latest_by_key(valid_writes(spark, base_dir), EVENT_KEYS, MESSAGE_ORDER,
                           EVENT_TABLE_COLUMNS)
    return send_events(writes, factory)


def stream_external_store(spark: SparkSession, base_dir: str, factory: Callable[[], Session] | None = None,
                          state: str | None = None) -> DataFrame:
    """Write valid events from the stream into an outside keyed store, as they arrive.

    One outcome per row and micro-batch; see :class:`StoreWriter` for restarts and
    :func:`external_row_sink` for ``factory``.
    """
    state = (state or work_dir(spark, "stream_external_store")).rstrip("/")
    job = StoreWriter(f"{state}/outcomes", f"{state}/checkpoint", factory)
    job.start(stream_topic(spark, log_path(base_dir), EVENTS_TOPIC)).awaitTermination()
    return job.outcomes(spark)
