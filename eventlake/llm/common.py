"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_BYTES = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())


HELD: dict = {}


def held_by_worker(make: Callable) -> Callable:
    """Keep what ``make`` returned for the later tasks of this worker process, one object at a time.

    Such objects remember what they have read and grow large; those of an earlier step would
    fill the executor's memory, so the old one goes before a new one is made.
    """
    @wraps(make)
    def get(*key):
        name = (make.__module__, make.__name__, *key)
        if name not in HELD:
            HELD.clear()
            value = make(*key)
            HELD.clear()  # what ``make`` itself may have asked for
            HELD[name] = value
        return HELD[name]
    return get


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Several later steps read the result, and an executor that is lost costs
    only a re-read, never the work behind it.
    """
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def map_rows(df: DataFrame, schema: str,
             make: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """Apply a batch function to ``df`` in Arrow batches.

    ``make`` runs once per task and returns a function that turns one input
    batch into the list of output columns of ``schema``.
    """
    empty = df.sparkSession.createDataFrame([], schema)
    fields = [(f.name, f.dataType.simpleString()) for f in empty.schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [ARROW[kind] for _, kind in fields]
        work = make()
        for batch in batches:
            columns = work(batch)
            yield pa.RecordBatch.from_arrays(
                [column if isinstance(column, pa.Array) else pa.array(column, kind)
                 for column, kind in zip(columns, types)], names=[name for name, _ in fields])

    return df.mapInArrow(run, schema)


ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(),
    "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(),
    "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()), "array<binary>": pa.list_(pa.binary()),
    "array<struct<start:bigint,end:bigint>>":
        pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
}
