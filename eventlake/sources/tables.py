"""Reading the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import EVENT_TABLE_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_stored_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed event table as it stood before the log is applied."""
    return read_table(spark, base_dir, "stored_events").select(*EVENT_TABLE_COLUMNS)
