"""Counts reported by the ingest job and by producers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_counts(decoded: DataFrame, *group: str) -> DataFrame:
    """Messages seen and valid writes, in one pass (optionally per group).

    ``row_count`` counts every message, unparsable ones included; ``inserted``
    counts valid messages, so two writes to one key count twice.
    """
    aggs = [F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("valid")).alias("inserted")]
    return decoded.groupBy(*group).agg(*aggs) if group else decoded.agg(*aggs)


def delivery_counts(reports: DataFrame, *group: str) -> DataFrame:
    """Delivered (null error) and failed (non-null error) acknowledgements."""
    return reports.groupBy(*group).agg(
        F.count_if(F.col("error").isNull()).alias("delivered"),
        F.count_if(F.col("error").isNotNull()).alias("failed"))
