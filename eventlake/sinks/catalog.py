"""Catalog tables: create the keyed event table only if it is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import EVENT_TABLE_DDL
from ..session import checkpoint_root


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    if "." in name:
        location = location or f"{checkpoint_root(spark)}/eventlake/namespaces"
        db = name.rsplit(".", 1)[0]
        where = f"{location}/{db}.db".replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)} LOCATION '{where}'")


def create_event_table(spark: SparkSession, name: str, location: str,
                       namespace_location: str | None = None) -> DataFrame:
    """Ensure namespace and table ``name`` exist at ``location``; return its rows.

    ``CREATE ... IF NOT EXISTS`` never drops or rewrites anything, so the job
    can run any number of times. An existing table keeps its rows; a new
    location holds no rows until writers add them. A new namespace is placed
    at ``namespace_location`` (by default under the session's checkpoint
    folder) rather than in a warehouse folder relative to the process.
    """
    _ensure_namespace(spark, name, namespace_location)
    escaped = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({EVENT_TABLE_DDL}) "
              f"USING parquet LOCATION '{escaped}'")
    return spark.table(name)


def point_event_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Let table ``name`` show the rows at ``location``; the rows it showed stay where they are."""
    create_event_table(spark, name, location)
    escaped = location.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{escaped}'")
    spark.catalog.refreshTable(_quote(name))
    return spark.table(name)


def show_rows(spark: SparkSession, name: str, statement: str) -> None:
    """Let ``name`` show what ``statement`` selects.

    A table that only pointed to files elsewhere gives way to the view; its files stay.
    """
    _ensure_namespace(spark, name)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {_quote(name)}")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {statement}")
