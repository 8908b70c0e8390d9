"""Keyed tables on plain Parquet folders, written batch by batch.

A keyed table is a base snapshot plus one delta folder per micro-batch:

    <path>/delta/run=<run>/batch=<n>/part-*.parquet

Every delta row carries the columns that order writes. Reading applies
last-write-wins per key across the base and all deltas, so:

* re-running a batch after a crash overwrites its own folder (idempotent);
* replaying a topic with a new checkpoint adds a new ``run`` whose writes are
  equal to the old ones, so the table does not change;
* writers never rewrite the base, so existing rows are never lost.

Reads grow with the number of deltas; :meth:`KeyedTable.compact` writes the
current rows as a new versioned snapshot, published atomically by a marker
file that readers follow.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.latest import latest_by_key
from . import files

COMPRESSION = "zstd"  # times and offsets take about half the space that they take with snappy


def batch_folder(root: str, run: str, batch_id: int) -> str:
    return f"{root}/run={run}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, run: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier try."""
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(batch_folder(root, run, batch_id))


def write_row(spark: SparkSession, values: Sequence, schema: T.StructType, root: str, run: str,
              batch_id: int) -> None:
    """Write one row as a batch; it is made in the JVM, so no Python worker starts for it."""
    row = spark.range(0, 1, 1, 1).select(*[
        F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(values, schema.fields)])
    write_batch(row, root, run, batch_id)


def keep_batch(df: DataFrame, root: str, run: str, batch_id: int) -> DataFrame:
    """Write a batch unless it is already complete; return the stored rows.

    For steps that a restarted job must not redo with a newer input.
    """
    spark, folder = df.sparkSession, batch_folder(root, run, batch_id)
    if not files.exists(spark, f"{folder}/_SUCCESS"):
        df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch` under ``root`` (empty if none)."""
    if not files.glob(spark, f"{root}/run=*/batch=*/_SUCCESS"):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("recursiveFileLookup", "true")
            .parquet(root))


class KeyedTable:
    """A table unique on ``keys``, where the write with the greatest ``order`` wins.

    ``base`` is the path of the rows the table starts from (for example an
    existing table's files); it is read, never written. ``order`` columns are
    supplied by writers; base rows precede every write.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 columns: Sequence[str], order: Sequence[tuple[str, T.DataType]],
                 base: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.columns = list(columns)
        self.order = list(order)
        self.base = base
        self.delta_root = f"{self.path}/delta"

    # -- layout -------------------------------------------------------------
    def _marker(self) -> dict:
        """The published snapshot and the delta folders it already holds."""
        text = files.read_text(self.spark, f"{self.path}/_current")
        return json.loads(text) if text else {"snapshot": self.base, "folded": []}

    def _delta_schema(self, schema: T.StructType) -> T.StructType:
        fields = [schema[c] for c in self.columns]
        fields += [T.StructField(name, dtype) for name, dtype in self.order]
        return T.StructType(fields)

    def delta_folders(self) -> list[str]:
        """Committed batch folders, oldest run and batch first."""
        done = files.glob(self.spark, f"{self.delta_root}/run=*/batch=*/_SUCCESS")
        return [d.rsplit("/", 1)[0] for d in done]

    def open_deltas(self) -> list[str]:
        """Committed batch folders that the snapshot does not hold yet."""
        folded = set(self._marker()["folded"])
        return [d for d in self.delta_folders() if d not in folded]

    # -- writes -------------------------------------------------------------
    def write_batch(self, rows: DataFrame, run: str, batch_id: int) -> None:
        """Store one batch of writes (columns + order columns)."""
        names = self.columns + [name for name, _ in self.order]
        write_batch(rows.select(*names), self.delta_root, run, batch_id)

    # -- reads --------------------------------------------------------------
    def _writes(self, schema: T.StructType, marker: dict, deltas: list[str]) -> DataFrame:
        """Snapshot and deltas one after another, with ``_src`` and order columns.

        The starting rows have ``_src`` 0 and no order; writes have ``_src`` 1
        and their order. A compacted snapshot keeps each row's ``_src`` and
        order, so a write replayed after compaction is still compared by its
        own order and cannot override a newer one held in the snapshot.
        """
        spark = self.spark
        order_names = [name for name, _ in self.order]
        kept = [*self.columns, "_src", *order_names]
        parts = []
        snapshot = marker["snapshot"]
        if snapshot:  # a snapshot that is named but missing is an error, never an empty table
            b = spark.read.parquet(snapshot)
            if marker.get("compacted"):
                parts.append(b.select(*kept))
            else:
                parts.append(b.select(*self.columns, F.lit(0).alias("_src"),
                                      *[F.lit(None).cast(t).alias(n) for n, t in self.order]))
        if deltas:
            d = spark.read.schema(self._delta_schema(schema)).parquet(*deltas)
            parts.append(d.select(*self.columns, F.lit(1).alias("_src"), *order_names))
        if not parts:
            empty = self._delta_schema(schema).add("_src", T.IntegerType())
            return spark.createDataFrame([], empty).select(*kept)
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return union

    def _last(self, writes: DataFrame) -> DataFrame:
        """Last write per key, with its ``_src`` and order columns kept."""
        order = ["_src", *[name for name, _ in self.order]]
        return latest_by_key(writes, self.keys, order, [*self.columns, *order])

    def _laid_out(self, writes: DataFrame) -> DataFrame:
        """Last write per key, in the order of the keys.

        A range of keys holds all writes of a key, so merging them needs no shuffle of its own.
        """
        return self._last(writes.repartitionByRange(*self.keys)).sortWithinPartitions(*self.keys)

    def rows(self, schema: T.StructType) -> DataFrame:
        """Current rows: last write per key over the snapshot and the deltas
        it does not hold yet."""
        marker = self._marker()
        folded = set(marker["folded"])
        return self._last(self._writes(schema, marker, [
            d for d in self.delta_folders() if d not in folded])).select(*self.columns)

    def writes_before(self, schema: T.StructType, run: str, batches: Sequence[int]) -> DataFrame:
        """Snapshot and deltas, not merged and with their order, without ``batches`` of ``run``."""
        left_out = tuple(batch_folder("", run, n) for n in batches)
        return self._writes(schema, self._marker(), [d for d in self.open_deltas() if not d.endswith(left_out)])

    def writes_of(self, schema: T.StructType, run: str, batches: Sequence[int]) -> DataFrame:
        """The writes of ``batches`` with their order and their ``batch``."""
        return (self.spark.read.schema(self._delta_schema(schema).add("batch", T.LongType()))
                .option("basePath", f"{self.delta_root}/run={run}")
                .parquet(*[batch_folder(self.delta_root, run, n) for n in batches])
                .withColumn("_src", F.lit(1)))

    def statement(self) -> str:
        """SQL that selects the current rows; writes since the snapshot are merged when it is read."""
        def source(path: str) -> str:
            return "parquet.`" + path.replace("`", "``") + "`"

        marker, deltas = self._marker(), self.open_deltas()
        columns, keys = ", ".join(self.columns), ", ".join(self.keys)
        if marker.get("compacted") and not deltas:
            return f"SELECT {columns} FROM {source(marker['snapshot'])}"
        names = ", ".join(name for name, _ in self.order)
        parts = []
        if marker["snapshot"]:
            order = f"_src, {names}" if marker.get("compacted") else "0 AS _src, " + ", ".join(
                f"CAST(NULL AS {kind.simpleString()}) AS {name}" for name, kind in self.order)
            parts.append(f"SELECT {columns}, {order} FROM {source(marker['snapshot'])}")
        if deltas:
            folders = ",".join("/".join(d.rsplit("/", 2)[1:]) for d in deltas)
            parts.append(f"SELECT {columns}, 1 AS _src, {names} FROM {source(f'{self.delta_root}/{{{folders}}}')}")
        values = [c for c in self.columns if c not in self.keys]
        picked = ", ".join(f"_last.{c}" if c in values else c for c in self.columns)
        return (f"SELECT {picked} FROM (SELECT {keys}, max_by(struct({', '.join(values)}), struct(_src, {names})) "
                f"AS _last FROM ({' UNION ALL '.join(parts)}) GROUP BY {keys})")

    def last_writes(self, schema: T.StructType) -> DataFrame:
        """Current rows with the order columns of the write they come from (null for starting rows)."""
        return self._last(self._writes(schema, self._marker(), self.delta_folders())).drop("_src")

    def compact(self, schema: T.StructType, version: str) -> str:
        """Write the current rows as a new snapshot of ``version`` and publish it.

        Every call writes a folder of its own, so compacting again after a crash
        never touches the snapshot that readers use. Rows are laid out by key, so
        looking up a few keys skips most of the files.

        Readers switch to the snapshot only once it is complete: the marker
        file, naming the snapshot and the delta folders folded into it, is
        replaced after the snapshot's own commit. Later reads skip those
        folders, so they get cheaper again. A batch re-run after the snapshot
        rewrites its folder with the same writes, so skipping it is safe.
        """
        marker = self._marker()
        folded = set(marker["folded"])
        deltas = self.delta_folders()
        target = f"{self.path}/snapshot/v={version}-{uuid.uuid4().hex[:12]}"
        rows = self._laid_out(self._writes(schema, marker, [d for d in deltas if d not in folded]))
        rows.write.option("compression", COMPRESSION).parquet(target)
        files.write_text(self.spark, f"{self.path}/_current",
                         json.dumps({"snapshot": target, "folded": deltas, "compacted": True}))
        return target
