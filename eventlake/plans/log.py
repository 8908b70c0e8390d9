"""Reports over the topic log itself: volume, quality, skew and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.jsonfn import decode_json, object_keys
from ..functions.time import MS_PER_HOUR, day_of_ts, epoch_millis, floor_ts
from ..operators.decode import reject_reason
from ..schemas import CANONICAL_ACTIONS, CONTACT_FIELDS, EVENT
from ..sources.tables import read_stored_events
from ..sources.topic import POSITION, payload_text, read_topic
from .common import decoded_events, log_path, valid_writes


def hourly_topic_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and UTC hour of arrival: messages, payload bytes, empty payloads.

    Each row is cut down to its position, hour and payload size before copies
    are removed, so no payload is shuffled.
    """
    size = F.coalesce(F.length("value"), F.lit(0))
    log = (read_topic(spark, log_path(base_dir))
           .select(*POSITION, floor_ts("timestamp", MS_PER_HOUR).alias("hour"), size.alias("size"))
           .dropDuplicates(POSITION))
    size = F.col("size")
    return (log.groupBy("topic", "hour")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(size).cast("long").alias("payload_bytes"),
                 F.count_if(size == 0).alias("empty_payloads")))


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return decoded_events(spark, base_dir).filter("valid")


def user_write_counts(valid: DataFrame) -> DataFrame:
    """Valid messages and distinct partitions per user, aggregated map-side first."""
    return (valid.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("partition").alias("partitions")))


def hot_key_report(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most valid writes, with their share of all writes."""
    counts = user_write_counts(_valid(spark, base_dir))
    # The total is read from the same per-user counts, whose shuffle Spark reuses.
    total = counts.select(F.sum("messages")).scalar()
    top = counts.orderBy(F.col("messages").desc(), F.col("user_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("user_id")))
    return top.select(rank.alias("rank"), "user_id", "messages",
                      (F.col("messages") / total).alias("share"), "partitions")


def approx_heavy_users(spark: SparkSession, base_dir: str, support: float = 0.01) -> DataFrame:
    """Users holding at least ``support`` of all valid writes, with their counts.

    Counts per user are combined map-side, so the shuffle carries one partial
    count per user and partition; the threshold is a scalar subquery, and the
    reported counts are exact (well inside any sketch's error bound).
    """
    counts = _valid(spark, base_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("est_messages"))
    total = counts.select(F.sum("est_messages")).scalar()
    return counts.filter(F.col("est_messages") >= F.lit(support) * total)


def reject_reason_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of arrival: messages by reject reason (or 'accepted') and their share."""
    decoded = decoded_events(spark, base_dir)
    reason = F.coalesce(reject_reason(), F.lit("accepted"))
    counts = (decoded.select(day_of_ts("msg_ts").alias("day"), reason.alias("reason"))
              .groupBy("day", "reason").agg(F.count(F.lit(1)).alias("messages")))
    day_total = F.sum("messages").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("messages") / day_total)


def strict_json_object(text: F.Column) -> F.Column:
    """True when ``text`` is one strict JSON object: double-quoted names and
    strings, nothing but white space after the closing brace. Repeated names
    are allowed, and NaN / Infinity number tokens are accepted.
    """
    # With single quotes disallowed, a parse failure lands in the corrupt-record field.
    strict = F.from_json(text, "_corrupt string",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true", "mode": "PERMISSIVE",
                          "columnNameOfCorruptRecord": "_corrupt"})
    # In brackets, anything after the object breaks the list or makes it longer.
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>",
                               {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"})) == 1
    return (object_keys(text).isNotNull() & strict["_corrupt"].isNull() & alone
            & text.rlike(r"^\s*\{[\s\S]*\}\s*$"))


def payload_field_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level field names of events-topic JSON objects and how many payloads hold each."""
    text = payload_text("value")
    msgs = (read_topic(spark, log_path(base_dir), "events")
            .select(*POSITION, text.alias("t")).filter(strict_json_object(F.col("t")))
            .select(*POSITION, F.array_distinct(object_keys("t")).alias("names"))
            .dropDuplicates(POSITION))
    names = msgs.select(F.explode("names").alias("field"))
    schema_fields = [f.name for f in EVENT.fields]
    return (names.groupBy("field").agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("in_schema", F.col("field").isin(schema_fields)))


# DuckDB statement stating the positions that the log holds more than once.
DUPLICATE_LOG_ROWS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT (key, value, topic, "partition", "offset", "timestamp", "timestampType")) = 1
         AS identical
FROM event_messages
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
"""


def duplicate_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions held by more than one log row, and whether those rows are identical.

    Rows of one position are identical when the smallest and the largest of
    them (as whole rows, nulls equal) are the same; min and max combine
    map-side, so a position copied many times costs no single task more.
    """
    log = read_topic(spark, log_path(base_dir))
    repeated = log.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    whole = F.struct(*[F.col(c) for c in log.columns])
    return (log.join(repeated.drop("copies"), POSITION, "left_semi").groupBy(*POSITION)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
            .filter(F.col("copies") > 1)
            .select(*POSITION, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def offset_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: offsets present, their range, gaps and arrival span."""
    log = read_topic(spark, log_path(base_dir))
    return (log.groupBy("topic", "partition")
            .agg(F.count_distinct("offset").alias("messages"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
            .withColumn("missing",
                        F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
            .select("topic", "partition", "messages", "min_offset", "max_offset", "missing",
                    "first_at", "last_at"))


def key_rewrite_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys written at least twice (stored row included): count, first and last write."""
    cols = ["action", "username", "value"]
    stored = read_stored_events(spark, base_dir).select(
        "user_id", "timestamp", *cols, F.lit(0).alias("src"),
        F.lit(None).cast("timestamp").alias("msg_ts"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"))
    writes = valid_writes(spark, base_dir).select(
        "user_id", "timestamp", *cols, F.lit(1).alias("src"), "msg_ts", "partition", "offset")
    order = F.struct("src", "msg_ts", "partition", "offset")
    row = F.struct(*cols)
    agg = (stored.unionByName(writes).groupBy("user_id", "timestamp")
           .agg(F.count(F.lit(1)).alias("writes"),
                F.bool_or(F.col("src") == 0).alias("in_stored"),
                F.min_by(row, order).alias("_first"), F.max_by(row, order).alias("_last"))
           .filter(F.col("writes") >= 2))
    changed = ~(F.col("_first.action").eqNullSafe(F.col("_last.action"))
                & F.col("_first.username").eqNullSafe(F.col("_last.username"))
                & F.col("_first.value").eqNullSafe(F.col("_last.value")))
    return agg.select(
        "user_id", "timestamp", "writes", "in_stored",
        F.col("_first.value").alias("first_value"), F.col("_last.value").alias("last_value"),
        (F.col("_first.username").isNotNull() & F.col("_last.username").isNull())
        .alias("username_erased"),
        changed.alias("changed"))


def event_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag of event time behind arrival, bucketed per UTC arrival day."""
    lag = epoch_millis("msg_ts") - F.col("timestamp")
    bucket = (F.when(F.col("lag_ms") < 0, "future")
              .when(F.col("lag_ms") <= 1000, "<=1s")
              .when(F.col("lag_ms") <= 3_600_000, "<=1h")
              .when(F.col("lag_ms") <= 86_400_000, "<=1d")
              .otherwise(">1d"))
    return (_valid(spark, base_dir)
            .select(day_of_ts("msg_ts").alias("day"), lag.alias("lag_ms"))
            .withColumn("bucket", bucket)
            .groupBy("day", "bucket")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("lag_ms").alias("max_lag_ms")))


def value_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid writes whose value is NaN, negative, or at least 100."""
    kind = (F.when(F.isnan("value"), "nan").when(F.col("value") < 0, "negative")
            .when(F.col("value") >= 100, "too_large"))
    return (_valid(spark, base_dir).withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select("partition", "offset", "user_id", "timestamp", "value", "kind"))


CONTACT_SCHEMA = "first_name string, last_name string, email string"


def is_contact(text: Column) -> Column:
    """Whether a payload is a contact record: an object with no event key field (user_id,
    timestamp, value) and at least one contact field."""
    keys = object_keys(text)

    def has(name: str) -> Column:
        return F.array_contains(keys, name)

    return (keys.isNotNull() & ~has("user_id") & ~has("timestamp") & ~has("value")
            & (has("first_name") | has("last_name") | has("email")))


def misrouted_contacts_of(messages: DataFrame) -> DataFrame:
    """Contact records among events-topic messages, with their fields."""
    text = payload_text("value")
    return (messages.filter(is_contact(text))
            .select("partition", "offset", F.inline(F.array(decode_json(text, CONTACT_SCHEMA))))
            .select("partition", "offset", *CONTACT_FIELDS))


def misrouted_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact records that the contact flow sent to the events topic.

    Contacts are picked out on the map side; only they take part in removing
    repeated export rows.
    """
    log = read_topic(spark, log_path(base_dir), "events")
    return misrouted_contacts_of(log).dropDuplicates(["partition", "offset"])


def action_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw action strings of valid writes with counts, canonical flag and folded form."""
    return (_valid(spark, base_dir).groupBy("action")
            .agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("canonical", F.coalesce(F.col("action").isin(CANONICAL_ACTIONS), F.lit(False)))
            .withColumn("folded", F.lower(F.trim(F.col("action")))))


def hourly_valid_counts(valid: DataFrame) -> DataFrame:
    """Valid writes per action and UTC hour of arrival."""
    return (valid.select("action", floor_ts("msg_ts", MS_PER_HOUR).alias("hour"))
            .groupBy("action", "hour").agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("day", day_of_ts("hour"))
            .withColumn("hour_of_day",
                        F.pmod(F.floor(F.unix_micros("hour") / F.lit(3_600_000_000)), F.lit(24))
                        .cast("int")))


def forecast_next_day(counts: DataFrame) -> DataFrame:
    """Seasonal forecast: per action and hour of day, the mean count at that
    hour over the days of the whole history (an hour without messages counts as
    zero). Forecasts the day after the last day.
    """
    span = counts.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    per_slot = counts.groupBy("action", "hour_of_day").agg(F.sum("messages").alias("messages"))
    days = F.datediff("last_day", "first_day") + 1
    # Midnight UTC of the next day, plus the hour of day, as an instant.
    next_day_us = F.unix_date(F.date_add("last_day", 1)).cast("long") * F.lit(86_400_000_000)
    hour = F.timestamp_micros(next_day_us + F.col("hour_of_day").cast("long") * F.lit(3_600_000_000))
    # One row of dates meets one row for each action and hour.
    return per_slot.join(F.broadcast(span)).select(
        "action", hour.alias("hour"), (F.col("messages") / days).alias("forecast_messages"))


def event_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of valid writes per action and hour for the day after the log ends."""
    return forecast_next_day(hourly_valid_counts(_valid(spark, base_dir)))
