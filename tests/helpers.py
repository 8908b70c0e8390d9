"""Building small inputs for tests and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

from pyspark.sql import DataFrame, SparkSession

from eventlake.schemas import ENVELOPE

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def envelope_rows(payloads, topic="events", partition=0, start_offset=0, start=T0,
                  step_s=1):
    """Messages of one partition, in offset order, one second apart."""
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8"))
        rows.append((None, value, topic, partition, start_offset + i,
                     start + dt.timedelta(seconds=i * step_s), 0))
    return rows


def log_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, ENVELOPE)


def write_log(spark: SparkSession, rows, folder: str, files: int = 1) -> str:
    """Write envelope rows as ``files`` Parquet files (one per slice, in order)."""
    size = max(1, math.ceil(len(rows) / files))
    for i in range(files):
        part = rows[i * size:(i + 1) * size]
        if part:
            log_df(spark, part).coalesce(1).write.mode("append").parquet(folder)
    return folder


def event(user_id=1, username="a", action="click", value=1.5, timestamp=1000, **extra):
    d = {"user_id": user_id, "username": username, "action": action, "value": value,
         "timestamp": timestamp}
    d.update(extra)
    return json.dumps(d)


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df: DataFrame, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
                  key=repr)


def stored_table(spark: SparkSession, rows, folder: str) -> str:
    """Write a keyed event table (user_id, timestamp, action, username, value)."""
    from eventlake.schemas import EVENT_TABLE
    path = os.path.join(folder, "stored_events.parquet")
    spark.createDataFrame(rows, EVENT_TABLE).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def _key(row):
    return repr(tuple(x for x in row if not isinstance(x, float)))


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_rows_close(got, want):
    """Rows equal up to float rounding; rows are matched by their non-float values."""
    got = sorted((tuple(norm(x) for x in r) for r in got), key=_key)
    want = sorted((tuple(norm(x) for x in r) for r in want), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), (g, w)
