"""Profile flows over fetched responses, and reports on the fetcher.

Each flow is one Spark job over all responses of its flow: select the
eligible attempts, parse the body once, flatten, and publish. The reports
reuse the same flatteners, so they count exactly what the flows emit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.documents import NULL, OBJECT, with_document
from ..functions.time import day_of_ts
from ..operators.components import connected_components
from ..operators.decode import decode_profiles
from ..operators.latest import latest_by_key
from ..operators.profiles import (contact_profile, lenient_profile, navigate,
                                  strict_outcome, strict_profile)
from ..operators.quantiles import kth_smallest
from ..operators.sequence import with_previous
from ..operators.stage import materialize
from ..schemas import (LENIENT_PROFILE_FIELDS, STRICT_PROFILE_FIELDS, USER_PATHS)
from ..session import work_dir
from ..sinks.keyed import KeyedTable
from ..sinks.topic import write_topic
from ..sources.http import fetch_documents
from ..sources.tables import read_table
from ..sources.topic import read_topic
from .common import EVENTS_TOPIC, USERS_TOPIC, log_path
from .log import misrouted_contacts_of

ATTEMPT = ["request_id", "attempt"]
KEEP = ["request_id", "attempt"]


# -- inputs ---------------------------------------------------------------

def requests_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_requests")


def attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct response attempts; repeated rows of one attempt are copies."""
    return read_table(spark, base_dir, "api_responses").dropDuplicates(ATTEMPT)


def attempts_with_flow(spark: SparkSession, base_dir: str, how: str = "left") -> DataFrame:
    flows = requests_table(spark, base_dir).select("request_id", "flow")
    return attempts(spark, base_dir).join(flows, "request_id", how)


def ok_response(status: str = "status", error: str = "error") -> Column:
    """No transport error and no HTTP 4xx / 5xx status."""
    return F.col(error).isNull() & ~F.coalesce(F.col(status).between(400, 599), F.lit(False))


def flow_records(spark: SparkSession, base_dir: str, flow: str,
                 flatten: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``flatten`` makes of one flow's responses, each attempt once.

    Only the flow's own bodies are parsed; copies are removed from the short records.
    """
    return flatten(flow_responses(spark, base_dir, flow)).dropDuplicates(KEEP)


def flow_responses(spark: SparkSession, base_dir: str, flow: str) -> DataFrame:
    """Response rows of one flow's requests, copies included."""
    wanted = requests_table(spark, base_dir).filter(F.col("flow") == flow).select("request_id")
    return read_table(spark, base_dir, "api_responses").join(wanted, "request_id", "left_semi")


# -- the three flows --------------------------------------------------------

def strict_profiles_of(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Strict profiles of responses with a body (the status is not looked at)."""
    docs = with_document(responses.filter(F.col("body").isNotNull()))
    return strict_profile(docs, keep or KEEP)


def contacts_of(responses: DataFrame) -> DataFrame:
    return contact_profile(with_document(responses.filter(ok_response())), KEEP)


def lenient_profiles_of(responses: DataFrame, extra: dict[str, str] | None = None,
                        keep: list[str] | None = None) -> DataFrame:
    return lenient_profile(with_document(responses.filter(ok_response())), keep or KEEP,
                           extra=extra)


def _published(stored: DataFrame, log: str, topic: str) -> DataFrame:
    """Append the stored rows' payloads to ``topic`` of the file-backed log, return the rows."""
    order = F.col("request_id") * F.lit(100) + F.col("attempt")
    write_topic(stored, log, topic, "payload", order)
    return stored


def publish_profiles(spark: SparkSession, base_dir: str, log: str | None = None,
                     topic: str = USERS_TOPIC) -> DataFrame:
    """Strict profiles of the publish_profiles flow, published to users_created.

    ``log`` is the folder of a topic log to append to, by default a new one. Every body is
    parsed once: profiles and the records that fail the strict shape, which lie beside them
    with their reason, come from one stored result.
    """
    work = work_dir(spark, "publish_profiles")
    flow_records(spark, base_dir, "publish_profiles", lambda responses: strict_outcome(
        with_document(responses.filter(F.col("body").isNotNull())), KEEP)
    ).write.parquet(f"{work}/outcomes")
    outcomes = spark.read.parquet(f"{work}/outcomes")
    rows = outcomes.filter("reason IS NULL").select(*KEEP, "profile.*")
    return _published(rows, log or f"{work}/topic", topic)


def publish_contacts(spark: SparkSession, base_dir: str, log: str | None = None,
                     topic: str = EVENTS_TOPIC) -> DataFrame:
    """Contact records of the publish_contacts flow, published to topic events.

    ``log`` is the folder of a topic log to append to, by default a new one.
    """
    work = work_dir(spark, "publish_contacts")
    flow_records(spark, base_dir, "publish_contacts", contacts_of).write.parquet(f"{work}/records")
    return _published(spark.read.parquet(f"{work}/records"), log or f"{work}/topic", topic)


def export_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient profiles of the export_profiles flow, written out as indented JSON text."""
    rows = flow_records(spark, base_dir, "export_profiles", lenient_profiles_of).select(
        *KEEP, *LENIENT_PROFILE_FIELDS, "text")
    work = work_dir(spark, "export_profiles")
    rows.write.mode("overwrite").parquet(f"{work}/records")
    stored = spark.read.parquet(f"{work}/records")
    stored.select("text").write.mode("overwrite").text(f"{work}/text")
    return stored


# -- reports on the flows -------------------------------------------------

def profile_flow_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per flow and scheduled day: requests, attempts, requests without a
    response, and records each flow emits."""
    reqs = requests_table(spark, base_dir).select("request_id", "flow", "scheduled_for")
    att = read_table(spark, base_dir, "api_responses").select(*ATTEMPT).distinct()
    per_request = att.groupBy("request_id").agg(F.count(F.lit(1)).alias("_attempts"))
    emitted = (flow_records(spark, base_dir, "publish_profiles", strict_profiles_of)
               .select("request_id")
               .unionByName(flow_records(spark, base_dir, "publish_contacts", contacts_of)
                            .select("request_id"))
               .unionByName(flow_records(spark, base_dir, "export_profiles", lenient_profiles_of)
                            .select("request_id"))
               .groupBy("request_id").agg(F.count(F.lit(1)).alias("_emitted")))
    return (reqs.join(per_request, "request_id", "left").join(emitted, "request_id", "left")
            .groupBy("flow", "scheduled_for")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("_attempts"), F.lit(0)).cast("long").alias("attempts"),
                 F.count_if(F.col("_attempts").isNull()).alias("no_response"),
                 F.coalesce(F.sum("_emitted"), F.lit(0)).cast("long").alias("emitted")))


def document_path_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each of the fifteen paths: present, JSON null, or missing, over
    status-200 documents whose first result is an object."""
    docs = navigate(with_document(attempts(spark, base_dir).filter(F.col("status") == 200)))
    considered = docs.filter(F.col("_results_ok") & (F.col("_uk") == OBJECT))
    states = considered.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("path"),
                 F.when(F.col("_l_" + p.replace(".", "__")).isNull(), "missing")
                 .when(F.col("_lk_" + p.replace(".", "__")) == NULL, "null_leaf")
                 .otherwise("present").alias("state"))
        for p in USER_PATHS])).alias("s")).select("s.*")
    return (states.groupBy("path")
            .agg(F.count_if(F.col("state") == "present").alias("present"),
                 F.count_if(F.col("state") == "null_leaf").alias("null_leaf"),
                 F.count_if(F.col("state") == "missing").alias("missing")))


def all_lenient_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient profiles from the responses of every flow, with arrival time and country."""
    return lenient_profiles_of(
        read_table(spark, base_dir, "api_responses"), extra={"country": "location.country"},
        keep=[*KEEP, "received_at"]).dropDuplicates(KEEP)


def latest_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per login username: the profile received last (ties: greater
    request id, then attempt)."""
    profiles = all_lenient_profiles(spark, base_dir).filter(F.col("username").isNotNull())
    cols = [c for c in LENIENT_PROFILE_FIELDS if c != "username"] + ["country", "received_at"]
    return latest_by_key(profiles, ["username"], ["received_at", "request_id", "attempt"],
                         ["username", *cols])


def profile_latest_by_username(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Latest lenient profile per username, merged into the profile table in folder ``table``.

    Each run writes a batch of its own. The profile received last wins, whatever the
    order of the runs, so a rerun changes nothing. Without ``table`` a new one is made.
    """
    profiles = all_lenient_profiles(spark, base_dir).filter(F.col("username").isNotNull())
    cols = [c for c in LENIENT_PROFILE_FIELDS if c != "username"] + ["received_at"]
    merged = KeyedTable(spark, table or f"{work_dir(spark, 'profile_latest_by_username')}/table",
                        ["username"], ["username", *cols],
                        [("_received", T.TimestampType()), ("_request", T.LongType()),
                         ("_attempt", T.IntegerType())])
    batch = profiles.select("username", *cols, F.col("received_at").alias("_received"),
                            F.col("request_id").alias("_request"),
                            F.col("attempt").alias("_attempt"))
    merged.write_batch(batch, "profiles", len(merged.delta_folders()))
    return merged.rows(batch.schema).select("username", *cols)


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions of (address, email, phone) per username with validity intervals.

    Consecutive profiles with equal values form one version; a value that
    comes back after a change starts a new one.
    """
    profiles = (all_lenient_profiles(spark, base_dir).filter(F.col("username").isNotNull())
                .select("username", "received_at", "request_id", "attempt",
                        "address", "email", "phone"))
    # with_previous stores its input once, so the profiles are parsed once.
    # The order of profiles: arrival time, then request id, then attempt.
    ordered = profiles.withColumn(
        "_ord", F.struct(F.unix_micros("received_at").alias("t"), "request_id", "attempt"))
    prev = with_previous(ordered, "username", "_ord", ["address", "email", "phone"],
                         bucket_width=None, bucket=F.floor(F.unix_micros("received_at") / 86_400_000_000))
    starts = prev.filter(
        F.col("prev__ord").isNull()
        | ~(F.col("address").eqNullSafe(F.col("prev_address"))
            & F.col("email").eqNullSafe(F.col("prev_email"))
            & F.col("phone").eqNullSafe(F.col("prev_phone"))))
    versions = starts.select("username", "_ord", F.col("received_at").alias("valid_from"),
                             "address", "email", "phone")
    # The next version is the previous one in reversed order.
    rev = versions.withColumn(
        "_rev", F.struct((-F.col("_ord.t")).alias("t"), (-F.col("_ord.request_id")).alias("r"),
                         (-F.col("_ord.attempt")).alias("a")))
    nxt = with_previous(rev, "username", "_rev", ["valid_from"], bucket_width=None,
                        bucket=-F.floor(F.col("_ord.t") / 86_400_000_000))
    return nxt.select("username", "valid_from", F.col("prev_valid_from").alias("valid_to"),
                      "address", "email", "phone",
                      F.col("prev_valid_from").isNull().alias("is_current"))


def profile_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usernames linked by a shared email (trimmed, lower-case) or phone, grouped
    into connected components; a group is named by its smallest username."""
    profiles = materialize(all_lenient_profiles(spark, base_dir)
                           .filter(F.col("username").isNotNull())
                           .select("username", "email", "phone"))
    links = (profiles.select("username", F.concat(F.lit("e:"), F.lower(F.trim("email"))).alias("key"))
             .unionByName(profiles.select("username", F.concat(F.lit("p:"), F.col("phone")).alias("key")))
             .filter(F.col("key").isNotNull()).distinct())
    nodes = profiles.select("username").distinct()
    groups = connected_components(nodes, links, "username", "key")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("username", "group_id", "group_size")


def profiles_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct people per (country, gender) from each username's latest profile."""
    return (latest_profiles(spark, base_dir).groupBy("country", "gender")
            .agg(F.count(F.lit(1)).alias("persons")))


def contact_profile_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts found on the events topic, linked to fetched profiles by email.

    Profiles are summarised per email before the join, so an email shared by
    many profiles and many contacts never produces their pairs.
    """
    contacts = (misrouted_contacts_of(read_topic(spark, log_path(base_dir), "events"))
                .dropDuplicates(["partition", "offset"])
                .filter(F.col("email").isNotNull())
                .withColumn("_ekey", F.lower(F.trim("email"))))
    profiles = materialize(
        all_lenient_profiles(spark, base_dir).filter(F.col("email").isNotNull())
        .select("request_id", "attempt", "username", "first_name", "last_name",
                F.lower(F.trim("email")).alias("_ekey")))
    stats = profiles.groupBy("_ekey").agg(
        F.count_distinct("request_id", "attempt").alias("profiles"),
        F.count_distinct("username").alias("usernames"))
    names = (profiles.select("_ekey", F.col("first_name").alias("_pf"),
                             F.col("last_name").alias("_pl")).distinct()
             .withColumn("_agree", F.lit(True)))
    cond = ((contacts["_ekey"] == names["_ekey"])
            & contacts["first_name"].eqNullSafe(names["_pf"])
            & contacts["last_name"].eqNullSafe(names["_pl"]))
    return (contacts.join(stats, "_ekey", "left")
            .join(names, cond, "left")
            .select("partition", "offset", "email",
                    F.coalesce("profiles", F.lit(0)).alias("profiles"),
                    F.coalesce("usernames", F.lit(0)).alias("usernames"),
                    F.coalesce("_agree", F.lit(False)).alias("name_agrees")))


# -- reports on the fetcher -------------------------------------------------

def _outcome(status: Column, error_missing: Column) -> Column:
    return (F.when(error_missing, "no_response").when(status.isNull(), "transport_error")
            .when(status >= 400, "http_error").otherwise("ok"))


def api_retry_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request: attempts, final status and error, outcome, and whether the
    retry rescued a first attempt that failed in transport or with a 5xx."""
    att = attempts(spark, base_dir)
    per = att.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("status", "error"), "attempt").alias("_last"),
        F.max(F.when(F.col("attempt") == 1,
                     F.col("status").isNull() | (F.col("status") >= 500))).alias("_first_bad"))
    reqs = requests_table(spark, base_dir).select("request_id", "flow")
    j = reqs.join(per, "request_id", "left")
    outcome = _outcome(F.col("_last.status"), F.col("attempts").isNull())
    return j.select(
        "request_id", "flow", F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.col("_last.status").alias("final_status"), F.col("_last.error").alias("final_error"),
        outcome.alias("outcome"),
        (F.coalesce(F.col("_first_bad"), F.lit(False)) & (outcome == "ok")).alias("recovered"))


def response_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response attempts per flow, UTC day and status class ('2xx', 'transport', ...)."""
    cls = F.when(F.col("status").isNull(), "transport").otherwise(
        F.concat((F.floor(F.col("status") / 100)).cast("string"), F.lit("xx")))
    return (attempts_with_flow(spark, base_dir)
            .select("flow", day_of_ts("received_at").alias("day"), cls.alias("status_class"))
            .groupBy("flow", "day", "status_class").agg(F.count(F.lit(1)).alias("attempts")))


def response_latency_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p95, p99 and max of latency per flow."""
    calls = attempts_with_flow(spark, base_dir).filter(F.col("status").isNotNull())
    n = F.col("n")
    ranks = {"p50": F.expr("(50 * n + 99) div 100"), "p95": F.expr("(95 * n + 99) div 100"),
             "p99": F.expr("(99 * n + 99) div 100")}
    q = kth_smallest(calls, ["flow"], "elapsed_ms", ranks)
    mx = calls.groupBy("flow").agg(F.max("elapsed_ms").alias("max_ms"))
    key = q["flow"].eqNullSafe(mx["flow"])
    return q.join(mx, key).select(q["flow"], n.alias("calls"), F.col("p50").cast("int"),
                                  F.col("p95").cast("int"), F.col("p99").cast("int"), "max_ms")


# DuckDB statement stating the nearest-rank latency percentiles per flow.
RESPONSE_LATENCY_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT ON (request_id, attempt) * FROM api_responses),
c AS (SELECT q.flow, a.elapsed_ms FROM a LEFT JOIN api_requests q USING (request_id)
      WHERE a.status IS NOT NULL),
r AS (SELECT flow, elapsed_ms,
             row_number() OVER (PARTITION BY flow ORDER BY elapsed_ms) AS k,
             count(*) OVER (PARTITION BY flow) AS n FROM c)
SELECT flow, max(n) AS calls,
       min(elapsed_ms) FILTER (WHERE k >= (50 * n + 99) // 100) AS p50,
       min(elapsed_ms) FILTER (WHERE k >= (95 * n + 99) // 100) AS p95,
       min(elapsed_ms) FILTER (WHERE k >= (99 * n + 99) // 100) AS p99,
       max(elapsed_ms) AS max_ms
FROM r GROUP BY flow
"""

# DuckDB statement stating the daily attempts per flow and status class.
RESPONSE_STATUS_DAILY_SQL = """
WITH a AS (SELECT DISTINCT ON (request_id, attempt) * FROM api_responses)
SELECT q.flow, CAST(timezone('UTC', a.received_at) AS DATE) AS day,
       CASE WHEN a.status IS NULL THEN 'transport'
            ELSE CAST(a.status // 100 AS VARCHAR) || 'xx' END AS status_class,
       count(*) AS attempts
FROM a LEFT JOIN api_requests q USING (request_id)
GROUP BY ALL
"""

# DuckDB statement stating each request's final outcome after retries.
API_RETRY_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT ON (request_id, attempt) * FROM api_responses),
per AS (SELECT request_id, count(*) AS attempts,
               arg_max(status, attempt) AS final_status,
               max(attempt) AS last_attempt,
               bool_or(attempt = 1 AND (status IS NULL OR status >= 500)) AS first_bad
        FROM a GROUP BY request_id),
fin AS (SELECT per.*, a.status AS s, a.error AS e FROM per
        JOIN a ON a.request_id = per.request_id AND a.attempt = per.last_attempt)
SELECT q.request_id, q.flow, coalesce(fin.attempts, 0) AS attempts,
       fin.s AS final_status, fin.e AS final_error,
       CASE WHEN fin.request_id IS NULL THEN 'no_response'
            WHEN fin.s IS NULL THEN 'transport_error'
            WHEN fin.s >= 400 THEN 'http_error' ELSE 'ok' END AS outcome,
       coalesce(fin.first_bad, false)
         AND fin.request_id IS NOT NULL AND fin.s IS NOT NULL AND fin.s < 400 AS recovered
FROM api_requests q LEFT JOIN fin ON fin.request_id = q.request_id
"""


def fetch_user_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch every scheduled request's URL with a 5 s timeout (one attempt each).

    Responses are stored once, so reading the result sends no request again.
    """
    path = f"{work_dir(spark, 'fetch_user_documents')}/responses"
    fetch_documents(requests_table(spark, base_dir), timeout=5.0).write.parquet(path)
    return spark.read.parquet(path)


def users_created_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages of topic users_created back as flat strict-profile rows.

    Numbers keep the digits they were written with.
    """
    return (decode_profiles(read_topic(spark, log_path(base_dir), USERS_TOPIC))
            .drop("msg_ts", "payload").dropDuplicates(["partition", "offset"]))

