"""Embeddings as whole numbers: clean rows in Spark, matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 256  # a component c becomes floor(256 * c)


def usable(vector: str) -> Column:
    """Whether a vector is not null and all its components are finite numbers."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def whole_steps(vector: str) -> Column:
    """Each component as a whole number of steps of 1/256, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of a float matrix; shorter ones are filled up with 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(lengths), width).astype(np.float64)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def widest(rows: DataFrame, vector: str) -> int:
    """Number of components of the longest vector, 0 for an empty table."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0
