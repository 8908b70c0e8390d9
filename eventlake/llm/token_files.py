"""Token-id files in byte planes, with an index of their chunks.

Ids are cut into blocks of fixed size. A block is transposed, so that all low
bytes come first, then all next bytes, and each of these planes is compressed
by itself with Zstandard: high bytes vary little and shrink well. A chunk holds
the blocks of some consecutive whole documents, and is one row of a Parquet
table, so Spark's own writer commits the files and any store it reaches can
hold them. The index names each chunk's first id, sizes and documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import ARROW
from .tokens import text_encoder

END_ID = 2
BLOCK = 65_536
CHUNK = 4 * BLOCK

CHUNKS = {"segment": "int", "chunk": "int", "first": "bigint", "n_ids": "bigint",
          "width": "int", "doc_ids": "array<bigint>", "lengths": "array<bigint>",
          "planes": "array<binary>"}


def to_planes(ids: np.ndarray, width: int, block: int = BLOCK) -> list[bytes]:
    """Compressed byte planes of unsigned 32-bit ids, ``width`` planes a block."""
    press = zstandard.ZstdCompressor(level=3).compress
    return [press(plane.tobytes()) for at in range(0, len(ids), block)
            for plane in ids[at:at + block].astype("<u4").view(np.uint8).reshape(-1, 4).T[:width]]


def from_planes(planes: list[bytes], width: int) -> np.ndarray:
    """The unsigned 32-bit ids that ``to_planes`` stored."""
    open_plane = zstandard.ZstdDecompressor().decompress
    blocks = []
    for at in range(0, len(planes), width):
        columns = [np.frombuffer(open_plane(plane), np.uint8) for plane in planes[at:at + width]]
        block = np.zeros((len(columns[0]), 4), np.uint8)
        for n, column in enumerate(columns):
            block[:, n] = column
        blocks.append(block.view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending ``doc_id`` order.

    A null text counts as empty. Null ids come first; rows that repeat an id
    are all written, side by side. ``path`` must not exist yet.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        segment = TaskContext.get().partitionId()
        chunk = first = 0
        doc_ids: list = []
        parts: list[bytes] = []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            width = max(1, -(-int(ids.max()).bit_length() // 8))
            row = (segment, chunk, first, len(ids), width, doc_ids,
                   [len(part) // 4 for part in parts], to_planes(ids, width))
            return pa.RecordBatch.from_arrays(
                [pa.array([v], ARROW[kind]) for v, kind in zip(row, CHUNKS.values())],
                names=list(CHUNKS))

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts.append(encoder.encode(text.as_py() or "") + end)
                doc_ids.append(doc_id)
                held += len(parts[-1]) // 4
                if held >= CHUNK:
                    yield close()
                    chunk, first, held, doc_ids, parts = chunk + 1, first + held, 0, [], []
        if parts:
            yield close()

    chunks = (docs.select("doc_id", "text").repartitionByRange("doc_id")
              .sortWithinPartitions("doc_id")
              .mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in CHUNKS.items())))
    chunks.write.parquet(f"{path}/chunks")
    written = docs.sparkSession.read.parquet(f"{path}/chunks")
    # A row for each written segment (one a task), then a running total over those.
    segments = written.groupBy("segment").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    bases = segments.select("segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    (written.select("segment", "chunk", "first", "n_ids", F.size("doc_ids").alias("n_docs"),
                    F.element_at("doc_ids", 1).alias("first_doc_id"),
                    F.element_at("doc_ids", -1).alias("last_doc_id"))
     .join(F.broadcast(bases), "segment")
     .withColumn("start", F.col("base") + F.col("first")).drop("base", "first")
     .write.parquet(f"{path}/index"))


def chunks_with_start(spark: SparkSession, path: str) -> DataFrame:
    """Every stored chunk with the position of its first id among all ids."""
    bases = spark.read.parquet(f"{path}/index").groupBy("segment").agg(
        F.min("start").alias("base"))
    return (spark.read.parquet(f"{path}/chunks").join(F.broadcast(bases), "segment")
            .select((F.col("base") + F.col("first")).alias("start"), "width", "doc_ids", "lengths",
                    "planes"))


def each_document(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list]]:
    """For each chunk: its documents' ids, first positions and token ids as bytes."""
    for batch in batches:
        for start, width, doc_ids, lengths, planes in zip(*(c.to_pylist() for c in batch.columns)):
            data = from_planes(planes, width).tobytes()
            ends = np.cumsum(lengths)
            yield (doc_ids, (start + ends - lengths).tolist(),
                   [data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths)])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: each document's ids as little-endian unsigned 32-bit integers."""
    def run(batches):
        for doc_ids, starts, ids in each_document(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                 pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])

    return chunks_with_start(spark, path).mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, computed where it is read."""
    def run(batches):
        for doc_ids, starts, ids in each_document(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in (
                    doc_ids, starts, [len(x) // 4 for x in ids], [zlib.crc32(x) for x in ids])],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return chunks_with_start(spark, path).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
