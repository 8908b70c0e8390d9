"""Fixed schemas of the topic envelope, the event payload and the profiles."""

from __future__ import annotations

from pyspark.sql import types as T

# Message envelope as a topic consumer sees it (Kafka source layout).
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Event payload, in the order producers write the fields.
EVENT = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("username", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

# The keyed event table: unique on (user_id, timestamp); those and value are required.
EVENT_KEYS = ["user_id", "timestamp"]
EVENT_REQUIRED = ["user_id", "timestamp", "value"]
EVENT_TABLE_COLUMNS = ["user_id", "timestamp", "action", "username", "value"]
EVENT_TABLE = T.StructType([EVENT[c] for c in EVENT_TABLE_COLUMNS])
EVENT_TABLE_DDL = ("user_id INT, timestamp BIGINT, action STRING, "
                   "username STRING, value DOUBLE")

# Write order of a message: arrival time, then position in the topic.
MESSAGE_ORDER = ["msg_ts", "partition", "offset"]

# Request and response tables of the profile fetcher.
API_RESPONSE = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

# The fifteen user-document paths the profile flows read, in reading order.
USER_PATHS = [
    "gender", "email", "phone", "name.first", "name.last",
    "location.street.number", "location.street.name", "location.city",
    "location.state", "location.country", "location.postcode",
    "login.username", "dob.date", "registered.date", "picture.medium",
]

# Flat profile fields in output order. The strict flow names the postcode
# post_code, the lenient flow postcode.
STRICT_PROFILE_FIELDS = [
    "first_name", "last_name", "gender", "address", "post_code", "email",
    "username", "dob", "registered_date", "phone", "picture",
]
LENIENT_PROFILE_FIELDS = [
    "first_name", "last_name", "gender", "address", "postcode", "email",
    "username", "dob", "registered_date", "phone", "picture",
]
CONTACT_FIELDS = ["first_name", "last_name", "email"]

# Canonical actions the event producer draws from.
CANONICAL_ACTIONS = ["click", "view", "purchase"]
