"""Record and table schemas.

One definition per record; every table schema is derived from it. Ids stay
strings even when they look numeric, so partition values such as '0047113'
survive a round trip through a partitioned table.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

BADGE = T.StructType([
    T.StructField("set_id", S),
    T.StructField("id", S),
    T.StructField("info", S),
])
BADGES = T.ArrayType(BADGE)

RESUB = T.StructType([
    T.StructField("cumulative_months", T.IntegerType()),
    T.StructField("duration_months", T.IntegerType()),
    T.StructField("sub_tier", S),
    T.StructField("is_prime", T.BooleanType()),
    T.StructField("is_gift", T.BooleanType()),
])

LABELS = T.ArrayType(S)

# The 13 chat columns that every chat table starts with, in wire order.
CHAT_FIELDS = [
    "stream_id", "subscription_id", "subscription_type", "message_id",
    "broadcaster_user_id", "broadcaster_user_name", "broadcaster_user_login",
    "chatter_user_id", "chatter_user_name", "chatter_user_login",
    "message_text", "message_type", "badges",
]

# Chat record as published; `color` exists only in the newer chat schema.
CHAT_RECORD = T.StructType(
    [T.StructField(c, BADGES if c == "badges" else S) for c in CHAT_FIELDS]
    + [T.StructField("timestamp", S), T.StructField("color", S)]
)

NOTIFICATION_FIELDS = [
    "stream_id", "subscription_id", "subscription_type",
    "broadcaster_user_id", "broadcaster_user_name", "broadcaster_user_login",
    "chatter_user_id", "chatter_user_name", "message_id", "message_text",
    "notice_type", "badges", "resub", "timestamp",
]
NOTIFICATION_RECORD = T.StructType([
    T.StructField(c, BADGES if c == "badges" else RESUB if c == "resub" else S)
    for c in NOTIFICATION_FIELDS
])

UPDATE_FIELDS = [
    "stream_id", "subscription_id", "broadcaster_user_id", "broadcaster_user_name",
    "title", "language", "category_id", "category_name",
    "content_classification_labels", "timestamp",
]
UPDATE_RECORD = T.StructType([
    T.StructField(c, LABELS if c == "content_classification_labels" else S)
    for c in UPDATE_FIELDS
])

# Topic names and the record each carries.
CHAT_TOPIC = "chat-messages"
NOTIFICATION_TOPIC = "chat-notifications"
UPDATE_TOPIC = "channel-updates"
TOPIC_RECORDS = {
    CHAT_TOPIC: CHAT_RECORD,
    NOTIFICATION_TOPIC: NOTIFICATION_RECORD,
    UPDATE_TOPIC: UPDATE_RECORD,
}
# Which topic each raw event kind is published to.
KIND_TOPICS = {"chat": CHAT_TOPIC, "notification": NOTIFICATION_TOPIC, "update": UPDATE_TOPIC}


def subject_of(topic: str) -> str:
    """Registry subject holding the value schema of a topic."""
    return f"{topic}-value"


def _fields(struct: T.StructType, names: list[str]) -> list[T.StructField]:
    by_name = {f.name: f for f in struct.fields}
    return [by_name[n] for n in names]


# Topic archive: the columns a Kafka source produces.
TOPIC_ARCHIVE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", S),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

EVENT_FEED = T.StructType([
    T.StructField("delivery_id", S),
    T.StructField("kind", S),
    T.StructField("channel_id", S),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("envelope", S),
])

# Landed chat tables: the 13 chat columns, the publisher's timestamp text,
# then a per-table suffix.
_LANDING = _fields(CHAT_RECORD, CHAT_FIELDS) + [T.StructField("source_timestamp", S)]
CHAT_TABLE = T.StructType(_LANDING + [T.StructField("event_date", S)])
CHAT_STREAM_TABLE = T.StructType(_LANDING + [T.StructField("processing_time", T.TimestampNTZType())])
CHAT_DEDUP_TABLE = T.StructType(
    CHAT_STREAM_TABLE.fields + [T.StructField("window_start", T.TimestampNTZType())]
)

NOTIFICATION_TABLE = T.StructType(
    _fields(NOTIFICATION_RECORD, NOTIFICATION_FIELDS[:12])
    + list(RESUB.fields)
    + [T.StructField("source_timestamp", S), T.StructField("event_date", S)]
)
UPDATE_TABLE = T.StructType(
    _fields(UPDATE_RECORD, UPDATE_FIELDS[:9])
    + [T.StructField("source_timestamp", S), T.StructField("event_date", S)]
)

# Partitioning and declared (unenforced) keys of the landed tables.
CHAT_TABLE_PARTITIONS = ["broadcaster_user_id", "event_date"]
CHAT_TABLE_KEY = ["broadcaster_user_id", "message_id"]
CHAT_STREAM_PARTITIONS = ["broadcaster_user_id", "stream_id"]
CHAT_STREAM_KEY = ["broadcaster_user_id", "stream_id", "message_id"]
UPDATE_TABLE_PARTITIONS = ["broadcaster_user_id"]

# The landed tables and their partition columns.
PARTITIONED_TABLES = [
    (CHAT_TABLE, CHAT_TABLE_PARTITIONS),
    (CHAT_STREAM_TABLE, CHAT_STREAM_PARTITIONS),
    (CHAT_DEDUP_TABLE, CHAT_STREAM_PARTITIONS),
    (NOTIFICATION_TABLE, CHAT_TABLE_PARTITIONS),
    (UPDATE_TABLE, UPDATE_TABLE_PARTITIONS),
]
