"""Writing valid events from the stream into an outside keyed store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.decode import accepted, decode_events
from ..operators.latest import latest_by_key
from ..schemas import EVENT_KEYS, EVENT_TABLE, EVENT_TABLE_COLUMNS, MESSAGE_ORDER
from ..sinks.external import Session, check_rows, write_rows
from ..sinks.keyed import keep_batch, read_batches
from .ingest import run_id

EVENT_INSERT = ("INSERT INTO events (user_id, timestamp, action, username, value) "
                "VALUES (?, ?, ?, ?, ?)")
OUTCOMES = T.StructType([*EVENT_TABLE.fields, T.StructField("ok", T.BooleanType()),
                         T.StructField("error", T.StringType())])


def send_events(writes: DataFrame, factory: Callable[[], Session] | None) -> DataFrame:
    """Insert event rows through clients of ``factory``; without one, only check their types."""
    rows = writes.select(*EVENT_TABLE_COLUMNS)
    if factory is None:
        return check_rows(rows, {f.name: f.dataType.simpleString() for f in EVENT_TABLE.fields}, EVENT_KEYS)
    return write_rows(rows, factory, EVENT_INSERT, EVENT_TABLE_COLUMNS, EVENT_KEYS)


class StoreWriter:
    """Sends each micro-batch's last valid write of every key, and stores the rows' outcomes.

    A failed row is an outcome like any other; the stream goes on. A batch whose outcomes
    are stored is not sent again. One that stopped halfway is: inserts replace the row of
    their key, so the store ends up the same.
    """

    def __init__(self, output: str, checkpoint: str, factory: Callable[[], Session] | None):
        self.output, self.checkpoint, self.factory = output, checkpoint, factory

    def process(self, batch: DataFrame, batch_id: int) -> None:
        writes = latest_by_key(accepted(decode_events(batch)), EVENT_KEYS, MESSAGE_ORDER, EVENT_TABLE_COLUMNS)
        keep_batch(send_events(writes, self.factory), self.output, run_id(self.checkpoint), batch_id)

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Send everything available since the last run."""
        return (messages.writeStream.foreachBatch(self.process).trigger(availableNow=True)
                .option("checkpointLocation", self.checkpoint).start())

    def outcomes(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.output, OUTCOMES)
