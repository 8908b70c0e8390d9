"""Last-write-wins per key, as an aggregation (never a window).

``max_by`` over the write order is a partial-then-final aggregation, so a key
written many times is combined on the map side before the shuffle and no
single task has to hold all writes of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import EVENT_KEYS, EVENT_TABLE_COLUMNS, MESSAGE_ORDER


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Keep, per key, the whole row of the greatest ``order``; output keys + columns."""
    values = [c for c in columns if c not in keys]
    picked = F.max_by(F.struct(*values), F.struct(*order)).alias("_latest")
    return (df.groupBy(*keys).agg(picked)
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values]))


def with_write_order(rows: DataFrame, source_rank: int) -> DataFrame:
    """Tag rows with their origin: 0 for stored rows, 1 for log writes.

    Stored rows precede every log write; log writes are ordered by message
    time, then partition, then offset.
    """
    if source_rank == 0:
        return rows.select(*EVENT_TABLE_COLUMNS, F.lit(0).alias("src"),
                           F.lit(None).cast("timestamp").alias("msg_ts"),
                           F.lit(None).cast("int").alias("partition"),
                           F.lit(None).cast("long").alias("offset"))
    return rows.select(*EVENT_TABLE_COLUMNS, F.lit(source_rank).alias("src"), *MESSAGE_ORDER)


def apply_event_writes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """The keyed table after ``writes`` (valid events with write order) are upserted.

    Each write replaces the whole row of its (user_id, timestamp); keys that
    no write touches keep their stored row.
    """
    both = with_write_order(stored, 0).unionByName(with_write_order(writes, 1))
    table = latest_by_key(both, EVENT_KEYS, ["src", *MESSAGE_ORDER], EVENT_TABLE_COLUMNS)
    return table.select(*EVENT_TABLE_COLUMNS)
