"""Reports over the ingested keyed event table.

Every report starts from :func:`final_event_table` (stored rows with the
whole events log applied) and is one Spark plan over it. Aggregations are
partial-then-final, so a hot user costs no single task more than its share;
order-dependent steps (gaps, sessions, transitions) use the bucketed lag of
:mod:`eventlake.operators.sequence` instead of a window over all of a
user's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import MS_PER_DAY, MS_PER_MINUTE, day_of_millis, monday_of, month_of_millis
from ..operators.quantiles import kth_smallest
from ..operators.sequence import gap_sessions, next_marked, with_previous
from ..operators.stage import materialize
from ..session import work_dir
from ..sources.tables import read_stored_events
from .common import final_event_table

SESSION_GAP_MS = 1_800_000


def _not_nan(c: str = "value") -> Column:
    return ~F.isnan(F.col(c))


def finite_sum(c: str = "value") -> Column:
    """Sum over non-NaN values; null when there are none."""
    return F.sum(F.when(_not_nan(c), F.col(c)))


def finite_sum_or_zero(c: str = "value") -> Column:
    return F.coalesce(finite_sum(c), F.lit(0.0))


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", day_of_millis("timestamp"))


def user_action_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (user, action): stored rows, sum of non-NaN values, NaN count."""
    return (final_event_table(spark, base_dir).groupBy("user_id", "action")
            .agg(F.count(F.lit(1)).alias("events"),
                 finite_sum_or_zero().alias("value_sum"),
                 F.count_if(F.isnan("value")).alias("nan_values")))


def daily_action_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (UTC day, action): rows, distinct users and value statistics without NaN."""
    rows = _with_day(final_event_table(spark, base_dir))
    finite = F.when(_not_nan(), F.col("value"))
    return (rows.groupBy("day", "action")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("user_id").alias("users"),
                 F.sum(finite).alias("value_sum"),
                 F.avg(finite).alias("value_avg"),
                 F.max(finite).alias("value_max")))


def distinct_users_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: distinct users, rows, and distinct users with a purchase."""
    per_user = (_with_day(final_event_table(spark, base_dir)).groupBy("day", "user_id")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.coalesce(F.bool_or(F.col("action") == "purchase"), F.lit(False)).alias("p")))
    return (per_user.groupBy("day")
            .agg(F.count("user_id").alias("users"), F.sum("n").alias("events"),
                 F.count_if("p").alias("purchasers")))


def approx_distinct_users_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct users (1% relative error).

    The sketch is merged map-side, so the shuffle carries one sketch per day
    and partition instead of every (day, user) pair.
    """
    rows = _with_day(final_event_table(spark, base_dir))
    return (rows.groupBy("day")
            .agg(F.approx_count_distinct("user_id", rsd=0.01).cast("double")
                 .alias("users_estimate")))


def approx_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per action: count of non-NaN values and approximate p50, p90, p99.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error below 1/10000 of the group size.
    """
    rows = final_event_table(spark, base_dir)
    finite = F.when(_not_nan(), F.col("value"))
    q = F.percentile_approx(finite, [0.5, 0.9, 0.99], 10000)
    return (rows.groupBy("action")
            .agg(F.count(finite).alias("events"), q.alias("_q"))
            .select("action", "events",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def top_users_by_value(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per UTC day, the ``k`` users with the largest value totals.

    The rank filter over a row_number lets Spark cut each day to ``k`` rows per
    partition before the shuffle (a group limit), so a day's users never
    meet in one task.
    """
    per_user = (_with_day(final_event_table(spark, base_dir))
                .groupBy("day", "user_id")
                .agg(finite_sum_or_zero().alias("value_sum"),
                     F.count(F.lit(1)).alias("events")))
    order = Window.partitionBy("day").orderBy(F.col("value_sum").desc(), F.col("user_id"))
    return (per_user.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("day", "rank", "user_id", "value_sum", "events"))


def user_first_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: first and last event time, rows, active days, distinct usernames."""
    rows = _with_day(final_event_table(spark, base_dir))
    return (rows.groupBy("user_id")
            .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_distinct("day").alias("active_days"),
                 F.count_distinct("username").alias("usernames")))


# Width of the time buckets that split a user's rows for ordered steps. A
# user with a third of 100 TB of rows over two months still puts only a few
# hundred MB into one one-minute bucket; the per-bucket tables stay narrow.
ORDER_BUCKET_MS = MS_PER_MINUTE


def _previous(rows: DataFrame, carry: list[str]) -> DataFrame:
    return with_previous(rows, "user_id", "timestamp", carry, ORDER_BUCKET_MS)


def inter_event_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user with two or more rows: number, mean, min and max of gaps."""
    rows = _previous(final_event_table(spark, base_dir).select("user_id", "timestamp"), [])
    gaps = rows.filter(F.col("prev_timestamp").isNotNull()).withColumn(
        "gap", F.col("timestamp") - F.col("prev_timestamp"))
    return (gaps.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("gaps"),
                 F.avg("gap").alias("mean_gap_ms"),
                 F.min("gap").alias("min_gap_ms"),
                 F.max("gap").alias("max_gap_ms")))


def session_starts(rows: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Tag each row with the start time of its session.

    A row starts a session when it is the user's first or follows the previous
    row by more than ``gap_ms``; a row's session start is the latest start at
    or before it (time buckets keep a busy user spread over many tasks).
    """
    return gap_sessions(rows, "user_id", "timestamp", gap_ms, ORDER_BUCKET_MS)


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per user: rows split where the gap exceeds 30 minutes."""
    rows = session_starts(final_event_table(spark, base_dir).select(
        "user_id", "timestamp", "action", "value"))
    return (rows.groupBy("user_id", "session_start")
            .agg(F.max("timestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("action") == "purchase").alias("purchases"),
                 finite_sum_or_zero().alias("value_sum")))


def purchase_conversion_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: users who viewed, purchased, did both, and the share converted."""
    per_user = (_with_day(final_event_table(spark, base_dir))
                .groupBy("day", "user_id")
                .agg(F.bool_or(F.col("action") == "view").alias("v"),
                     F.bool_or(F.col("action") == "purchase").alias("p")))
    per_user = per_user.fillna(False, ["v", "p"])
    return (per_user.groupBy("day")
            .agg(F.count_if("v").alias("viewers"), F.count_if("p").alias("purchasers"),
                 F.count_if(F.col("v") & F.col("p")).alias("converted"))
            .withColumn("conversion",
                        F.when(F.col("viewers") > 0, F.col("converted") / F.col("viewers"))))


def daily_rollup(rows: DataFrame) -> DataFrame:
    """Per (user, UTC day): counts by canonical action, other rows, value total."""
    action = F.col("action")
    return (_with_day(rows).groupBy("user_id", "day")
            .agg(F.count_if(action == "click").alias("clicks"),
                 F.count_if(action == "view").alias("views"),
                 F.count_if(action == "purchase").alias("purchases"),
                 F.count(F.lit(1)).alias("_all"),
                 finite_sum_or_zero().alias("value_sum"))
            .withColumn("other_actions",
                        F.col("_all") - F.col("clicks") - F.col("views") - F.col("purchases"))
            .select("user_id", "day", "clicks", "views", "purchases", "other_actions",
                    "value_sum"))


def user_daily_activity(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Per (user, UTC day) rollup, written as a table partitioned by day.

    Rows are range-partitioned on (day, user_id) before the write: each task
    writes files for a few neighbouring days, and a day with many users is
    split over several tasks instead of landing in one. An ``output`` folder
    that already exists is never replaced: the write fails instead.
    """
    target = output or f"{work_dir(spark, 'user_daily_activity')}/rollup"
    rollup = daily_rollup(final_event_table(spark, base_dir))
    (rollup.repartitionByRange("day", "user_id")
     .write.mode("errorifexists").partitionBy("day").parquet(target))
    return spark.read.parquet(target).select(
        "user_id", "day", "clicks", "views", "purchases", "other_actions", "value_sum")


def user_retention_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly cohorts (Monday of a user's first row) and their activity in later weeks."""
    weeks = (final_event_table(spark, base_dir)
             .select("user_id", monday_of(day_of_millis("timestamp")).alias("week"))
             .distinct())
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohorts, "user_id")
              .withColumn("week_offset",
                          (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset")
              .agg(F.count(F.lit(1)).alias("active_users")))
    return (active.join(sizes, "cohort_week")
            .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
            .select("cohort_week", "week_offset", "cohort_size", "active_users", "retention"))


def action_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of consecutive (from, to) action pairs per user order, with the lower median gap."""
    rows = _previous(final_event_table(spark, base_dir).select("user_id", "timestamp", "action"),
                     ["action"])
    pairs = materialize(rows.filter(F.col("prev_timestamp").isNotNull())
                        .select("user_id", F.col("prev_action").alias("from_action"),
                                F.col("action").alias("to_action"),
                                (F.col("timestamp") - F.col("prev_timestamp")).alias("gap")))
    counts = (pairs.groupBy("from_action", "to_action")
              .agg(F.count(F.lit(1)).alias("transitions"),
                   F.count_distinct("user_id").alias("users")))
    median = kth_smallest(pairs, ["from_action", "to_action"], "gap",
                          {"median_gap_ms": F.ceil(F.col("n") / 2)}).drop("n")
    key = [counts[c].eqNullSafe(median[c]) for c in ("from_action", "to_action")]
    return (counts.join(median, key, "left")
            .select(counts["from_action"], counts["to_action"], "transitions", "users",
                    "median_gap_ms"))


def user_rolling_value_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (user, active day): rows and non-NaN value total over that day and the six before.

    The window runs over the per-(user, day) rollup, at most one row per user
    and day, not over raw rows.
    """
    daily = (_with_day(final_event_table(spark, base_dir))
             .groupBy("user_id", "day")
             .agg(F.count(F.lit(1)).alias("n"), finite_sum_or_zero().alias("v"))
             .withColumn("_d", F.unix_date("day")))
    last7 = Window.partitionBy("user_id").orderBy("_d").rangeBetween(-6, 0)
    return daily.select("user_id", "day",
                        F.sum("n").over(last7).alias("events_7d"),
                        F.sum("v").over(last7).alias("value_7d"))


def _footprint(rows: DataFrame, stage: str) -> DataFrame:
    return (rows.withColumn("month", month_of_millis("timestamp"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_if(F.col("username").isNull()).alias("null_usernames"),
                 F.count_if(F.col("action").isNull()).alias("null_actions"),
                 F.count_if(F.isnan("value")).alias("nan_values"))
            .select(F.lit(stage).alias("stage"), "*"))


def stored_events_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rows, users and null fields of the keyed table before and after ingestion."""
    return _footprint(read_stored_events(spark, base_dir), "before").unionByName(
        _footprint(final_event_table(spark, base_dir), "after"))


def user_features(rows: DataFrame) -> DataFrame:
    """Per-user behaviour features: volume, activity span, action mix and value."""
    action = F.lower(F.trim(F.col("action")))
    return (_with_day(rows).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("day").alias("active_days"),
                 (F.count_if(action == "click") / F.count(F.lit(1))).alias("click_share"),
                 (F.count_if(action == "view") / F.count(F.lit(1))).alias("view_share"),
                 (F.count_if(action == "purchase") / F.count(F.lit(1))).alias("purchase_share"),
                 F.coalesce(F.avg(F.when(_not_nan(), F.col("value"))), F.lit(0.0))
                 .alias("mean_value")))


def user_activity_segments(spark: SparkSession, base_dir: str, k: int = 4,
                           seed: int = 7) -> DataFrame:
    """Cluster users into ``k`` behaviour segments with k-means on scaled features.

    Features are computed by one aggregation per user; Spark ML's k-means
    then runs distributed over the per-user table (one row per user).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # One row per user, stored once: the scaler, the k-means passes and the
    # final assignment all read it.
    feats = materialize(user_features(final_event_table(spark, base_dir)).withColumn(
        "log_events", F.log1p("events")).withColumn("log_days", F.log1p("active_days"))
        # On a log scale a stray huge value can't outweigh all other users.
        .withColumn("log_value", F.signum("mean_value") * F.log1p(F.least(
            F.abs("mean_value"), F.lit(1e300)))))
    inputs = ["log_events", "log_days", "click_share", "view_share", "purchase_share",
              "log_value"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
    ]).fit(feats)
    return model.transform(feats).select(
        "user_id", F.col("segment").cast("int").alias("segment"), "events", "active_days",
        "click_share", "view_share", "purchase_share", "mean_value")


def purchase_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase with the clicks and views that led to it since the user's previous one.

    Every click or view belongs to its user's next purchase; those after the last one
    belong to none.
    """
    bought = F.col("action") == "purchase"
    rows = final_event_table(spark, base_dir).filter(
        F.col("action").isin("click", "view", "purchase")).select(
        "user_id", "timestamp", "action", "value")
    steps = next_marked(rows, "user_id", "timestamp", bought, MS_PER_DAY, name="purchase")
    started = F.min(F.when(~bought, F.col("timestamp")))
    return (steps.filter("purchase IS NOT NULL").groupBy("user_id", "purchase")
            .agg(F.max(F.when(bought, F.col("value"))).alias("value"),
                 F.count_if(F.col("action") == "click").alias("clicks"),
                 F.count_if(F.col("action") == "view").alias("views"), started.alias("started_at"))
            .select("user_id", F.col("purchase").alias("timestamp"), "value", "clicks", "views", "started_at",
                    (F.col("purchase") - F.col("started_at")).alias("duration_ms")))
