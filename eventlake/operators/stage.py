"""Materialising an intermediate result that a plan reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back.

    Operators that scan their input in several branches (a window and an
    aggregate joined back together) would otherwise recompute the whole
    upstream plan once per branch. The checkpoint also cuts the lineage, so a
    lost executor re-reads stored files instead of recomputing from sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
