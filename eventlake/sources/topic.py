"""Topic logs: message envelopes read in batch or as a stream.

A file-backed topic is a folder (or file) of Parquet envelopes, one row per
message, as a topic consumer or an export of the topic sees it. A Kafka
topic gives the same envelope through Spark's Kafka source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import ENVELOPE

POSITION = ["topic", "partition", "offset"]
BATCH_BYTES = 16_000_000_000


def read_topic(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Batch read of a file-backed topic log, optionally one topic only.

    The topic filter reaches the Parquet scan, and a log written with
    ``partitionBy("topic")`` is pruned to that folder.
    """
    log = spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE.names)
    return log.filter(F.col("topic") == topic) if topic else log


def stream_topic(spark: SparkSession, path: str, topic: str | None = None,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Streaming read of a file-backed topic from its earliest file.

    ``max_bytes_per_trigger`` bounds a micro-batch, so that a long backlog is
    worked off in parts; ``max_files_per_trigger`` bounds it by files instead. A few
    files are read by as few tasks, so their messages are then spread over all cores.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if is_file(spark, path):
        # The file source watches folders: watch the file's folder, this file only.
        folder, name = path.rstrip("/").rsplit("/", 1)
        path = folder
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    log = reader.parquet(path).select(*ENVELOPE.names)
    log = log.filter(F.col("topic") == topic) if topic else log
    if max_files_per_trigger:
        log = log.repartition(spark.sparkContext.defaultParallelism, *POSITION)
    return log


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_kafka(spark: SparkSession, servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Streaming read of a Kafka topic from the earliest offset.

    Needs the Spark Kafka connector on the classpath; it yields the same
    envelope columns as :func:`stream_topic`.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(*[f.name for f in ENVELOPE.fields])


def payload_text(value: Column | str = "value") -> Column:
    """Message bytes read as UTF-8 text; null stays null."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")
