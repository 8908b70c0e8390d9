"""Streaming jobs over the events topic, each run until the log is consumed.

Every function starts a Structured Streaming query over the topic with a new
checkpoint, runs it with an available-now trigger, and returns the job's
output table as it stands once all input is applied. ``files_per_batch``
bounds the number of log files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import (MS_PER_MINUTE, day_of_millis, floor_ts, ts_of_millis,
                              ts_of_millis_floor)
from ..operators.sequence import gap_sessions
from ..session import work_dir
from ..sources.topic import stream_topic
from ..streaming.aggregates import (AggregateStream, decoded_event_stream, deduplicated,
                                    prefer_rocksdb_state, valid_event_stream)
from .analytics import finite_sum_or_zero
from .common import log_path

TEN_MINUTES_MS = 600_000


def _stream(spark: SparkSession, name: str, keys: list[str]) -> AggregateStream:
    return AggregateStream(spark, work_dir(spark, name), keys)


def stream_minute_counts(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Valid writes per event-time minute and action; late events still count."""
    rows = valid_event_stream(spark, log_path(base_dir), max_files_per_trigger=files_per_batch).select(
        ts_of_millis_floor("timestamp", MS_PER_MINUTE).alias("window_start"), "action")
    job = _stream(spark, "stream_minute_counts", ["window_start", "action"])
    job.run(rows, [F.count(F.lit(1)).alias("writes")])
    return job.rows()


def stream_user_daily_rollup(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per user and UTC event day: valid writes, purchases and value total."""
    rows = valid_event_stream(spark, log_path(base_dir), max_files_per_trigger=files_per_batch).select(
        "user_id", day_of_millis("timestamp").alias("day"), "action", "value")
    job = _stream(spark, "stream_user_daily_rollup", ["user_id", "day"])
    job.run(rows, [F.count(F.lit(1)).alias("writes"),
                   F.count_if(F.col("action") == "purchase").alias("purchases"),
                   finite_sum_or_zero().alias("value_sum")])
    return job.rows()


def stream_burst_users(spark: SparkSession, base_dir: str, files_per_batch: int | None = None, threshold: int = 20) -> DataFrame:
    """Users with more than ``threshold`` valid writes in one event-time minute."""
    rows = valid_event_stream(spark, log_path(base_dir), max_files_per_trigger=files_per_batch).select(
        "user_id", ts_of_millis_floor("timestamp", MS_PER_MINUTE).alias("window_start"))
    job = _stream(spark, "stream_burst_users", ["user_id", "window_start"])
    job.run(rows, [F.count(F.lit(1)).alias("writes")])
    return job.rows().filter(F.col("writes") > threshold)


def stream_sliding_action_value(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Ten-minute event-time windows sliding every five minutes, per action."""
    rows = (valid_event_stream(spark, log_path(base_dir), max_files_per_trigger=files_per_batch)
            .withColumn("event_time", ts_of_millis("timestamp"))
            .select(F.window("event_time", "10 minutes", "5 minutes").alias("w"),
                    "action", "value")
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "action", "value"))
    job = _stream(spark, "stream_sliding_action_value", ["window_start", "window_end", "action"])
    job.run(rows, [F.count(F.lit(1)).alias("writes"), finite_sum_or_zero().alias("value_sum")])
    return job.rows()


def stream_session_windows(spark: SparkSession, base_dir: str, files_per_batch: int | None = None,
                           gap_ms: int = 1_800_000) -> DataFrame:
    """Event-time sessions of valid writes per user, split by 30 quiet minutes.

    The stream keeps, per user and event-time minute, the first and last time
    and the count of writes; a minute never spans a session break, since its
    gaps are below the session gap. Sessions are then read off this compact
    table in order, so late events that bridge two sessions merge them.
    """
    rows = valid_event_stream(spark, log_path(base_dir), max_files_per_trigger=files_per_batch).select(
        "user_id", F.floor(F.col("timestamp") / MS_PER_MINUTE).alias("minute"), "timestamp")
    job = _stream(spark, "stream_session_windows", ["user_id", "minute"])
    job.run(rows, [F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                   F.count(F.lit(1)).alias("writes")])
    minutes = job.rows()
    tagged = gap_sessions(minutes, "user_id", "first_ts", gap_ms, 86_400_000, end="last_ts")
    return (tagged.groupBy("user_id", "session_start")
            .agg(F.max("last_ts").alias("session_end"), F.sum("writes").alias("writes")))


def stream_reject_rate(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Ten-minute windows of arrival time: messages, rejects and reject rate."""
    rows = decoded_event_stream(spark, log_path(base_dir), max_files_per_trigger=files_per_batch).select(
        floor_ts("msg_ts", TEN_MINUTES_MS).alias("window_start"), "valid")
    job = _stream(spark, "stream_reject_rate", ["window_start"])
    job.run(rows, [F.count(F.lit(1)).alias("messages"),
                   F.count_if(~F.col("valid")).alias("rejected")])
    return job.rows().withColumn("reject_rate", F.col("rejected") / F.col("messages"))


def stream_watermarked_counts(spark: SparkSession, base_dir: str, files_per_batch: int | None = None,
                              watermark: str = "10 minutes") -> DataFrame:
    """Per-minute action counts finalised behind an event-time watermark.

    Unlike the other jobs, this one bounds its state: a window is emitted
    once the watermark passes its end and then forgotten, and events older
    than the watermark are dropped. Windows still open when the input ends are
    not emitted.
    """
    work = work_dir(spark, "stream_watermarked_counts")
    counts = (valid_event_stream(spark, log_path(base_dir), max_files_per_trigger=files_per_batch)
              .withColumn("event_time", ts_of_millis("timestamp"))
              .withWatermark("event_time", watermark)
              .groupBy(F.window("event_time", "1 minute").alias("w"), "action")
              .agg(F.count(F.lit(1)).alias("writes"))
              .select(F.col("w.start").alias("window_start"), "action", "writes"))
    (counts.writeStream.outputMode("append").format("parquet")
     .option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(counts.schema).parquet(f"{work}/out")


def stream_dedup_messages(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Pass every log message through once, whatever copies the log holds.

    The seen positions are the query's state, checkpointed with it; the file
    sink commits each batch once, so a restart neither loses nor repeats one.
    """
    prefer_rocksdb_state(spark)
    work = work_dir(spark, "stream_dedup_messages")
    out = deduplicated(stream_topic(spark, log_path(base_dir), max_files_per_trigger=files_per_batch)).select(
        "topic", "partition", "offset", "value", "timestamp")
    (out.writeStream.outputMode("append").format("parquet")
     .option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(out.schema).parquet(f"{work}/out")
