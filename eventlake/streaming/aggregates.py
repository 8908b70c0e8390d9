"""Streaming aggregations of the events topic into upsertable tables.

Each job reads the topic as a stream, decodes and validates the payload, drops
repeated log rows by message position (the seen positions are streaming state,
kept across restarts in the checkpoint), and keeps a stateful
aggregation in update mode. No watermark is set, so late events still update
their old windows. Every micro-batch's updated rows are written to a keyed
table (:mod:`eventlake.sinks.keyed`) ordered by batch id; the table's current
rows are the aggregation's result, whatever the batch split.

State lives in RocksDB when the session has not chosen a provider, so state
larger than executor memory spills to local disk and is checkpointed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.decode import decode_events
from ..sinks.keyed import KeyedTable
from ..sources.topic import POSITION, stream_topic

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_PROVIDERS = {"", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"}


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already picked one."""
    current = spark.conf.get(_PROVIDER, "") or ""
    if current in _DEFAULT_PROVIDERS:
        spark.conf.set(_PROVIDER, _ROCKSDB)


def deduplicated(messages: DataFrame) -> DataFrame:
    """Each message position once; later copies of a position are dropped."""
    return messages.dropDuplicates(POSITION)


def valid_event_stream(spark: SparkSession, log_path: str, topic: str = "events",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming decoded events of ``topic``, each message once, valid only."""
    return decoded_event_stream(spark, log_path, topic, max_files_per_trigger).filter("valid")


def decoded_event_stream(spark: SparkSession, log_path: str, topic: str = "events",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming decoded events of ``topic``, each message once, invalid ones included.

    Messages are decoded where they are read, so that no payload is shuffled to
    find copies.
    """
    prefer_rocksdb_state(spark)
    decoded = decode_events(stream_topic(spark, log_path, topic,
                                         max_files_per_trigger=max_files_per_trigger))
    return decoded.drop("payload").dropDuplicates(["partition", "offset"])


class AggregateStream:
    """A streaming ``groupBy(keys).agg(aggs)`` kept current in a keyed table.

    With ``compact_every`` set, the table's deltas are folded into a new
    snapshot every that many batches.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 compact_every: int | None = None):
        self.spark = spark
        self.compact_every = compact_every
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.table: KeyedTable | None = None
        self.schema: T.StructType | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/checkpoint"

    def run(self, rows: DataFrame, aggs: Sequence[Column], available_now: bool = True) -> None:
        """Run the aggregation over ``rows`` (a stream) until all input is applied."""
        agg = rows.groupBy(*self.keys).agg(*aggs)
        columns = agg.columns
        self.schema = agg.schema
        self.table = KeyedTable(self.spark, f"{self.path}/table", self.keys, columns,
                                [("_batch", T.LongType())])
        table = self.table
        schema = self.schema
        every = self.compact_every

        def write(batch: DataFrame, batch_id: int) -> None:
            table.write_batch(batch.withColumn("_batch", F.lit(batch_id)), "updates", batch_id)
            if every and (batch_id + 1) % every == 0:
                table.compact(schema, f"{batch_id:012d}")

        writer = (agg.writeStream.outputMode("update").foreachBatch(write)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        writer.start().awaitTermination()

    def rows(self) -> DataFrame:
        """Current aggregate per key."""
        if self.table is None or self.schema is None:
            raise RuntimeError("run() the stream first")
        return self.table.rows(self.schema)
