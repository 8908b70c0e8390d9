"""Producer acknowledgements: delivery counts and reconciliation with the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.metrics import delivery_counts
from ..sources.tables import read_table
from ..sources.topic import POSITION, read_topic
from .common import log_path

# DuckDB statement over the same tables that states the delivery summary.
DELIVERY_SUMMARY_SQL = """
SELECT topic, "partition",
       count(*) FILTER (WHERE error IS NULL) AS delivered,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed
FROM (SELECT DISTINCT * FROM delivery_reports)
GROUP BY topic, "partition"
"""

# DuckDB statement that states the reconciliation of reports with the log.
DELIVERY_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM delivery_reports),
     pos AS (SELECT DISTINCT topic, "partition", "offset" FROM event_messages)
SELECT r.topic, r.client_id,
       count(*) AS reports,
       count(*) FILTER (WHERE r.error IS NOT NULL) AS failed,
       count(*) FILTER (WHERE r.error IS NULL AND pos.topic IS NOT NULL) AS found,
       count(*) FILTER (WHERE r.error IS NULL AND pos.topic IS NULL) AS missing
FROM r LEFT JOIN pos
  ON r.topic = pos.topic AND r."partition" = pos."partition" AND r."offset" = pos."offset"
GROUP BY r.topic, r.client_id
"""


def distinct_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acknowledgements, with identical repeated rows counted once."""
    return read_table(spark, base_dir, "delivery_reports").distinct()


def delivery_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered and failed acknowledgements per topic and partition (-1 included)."""
    return delivery_counts(distinct_reports(spark, base_dir), "topic", "partition")


def delivery_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and producer: reports, failures, and delivered reports found or
    missing in the log.

    Only delivered reports are looked up. The lookup is a left join on the
    full message position against the distinct positions of the log; both
    sides are shuffled on the position, which has no hot value.
    """
    reports = distinct_reports(spark, base_dir)
    positions = (read_topic(spark, log_path(base_dir)).select(*POSITION).distinct()
                 .withColumn("_found", F.lit(True)))
    delivered = F.col("error").isNull()
    # Failed reports have no position; looked up, they would all meet on one key.
    joined = reports.filter(delivered).join(positions, POSITION, "left").unionByName(
        reports.filter(~delivered), allowMissingColumns=True)
    return (joined.groupBy("topic", "client_id")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_if(~delivered).alias("failed"),
                 F.count_if(delivered & F.col("_found").isNotNull()).alias("found"),
                 F.count_if(delivered & F.col("_found").isNull()).alias("missing")))
