"""Reports on the raw event feed: envelope checks, redeliveries, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from chatlake.functions.json_fields import field_state, is_json_null, is_object, member, field_or_default
from chatlake.functions.times import receipt_timestamp
from chatlake.operators.lookup import broadcast_if_small
from chatlake.operators.normalize import CHAT, with_envelope


def scan_event_feed(feed: DataFrame) -> DataFrame:
    """Each feed row with whether its envelope is a usable JSON object and
    has object members `event` and `subscription`."""
    v = F.col("_v")
    is_json = is_object(v)
    return with_envelope(feed).select(
        "delivery_id", "kind", "channel_id", "received_at",
        is_json.alias("is_json"),
        (is_json & is_object(member(v, "$.event"))).alias("has_event"),
        (is_json & is_object(member(v, "$.subscription"))).alias("has_subscription"),
    )


def with_event_object(feed: DataFrame) -> DataFrame:
    """Feed rows whose envelope is a JSON object with an object `event`."""
    v = F.col("_v")
    return with_envelope(feed).filter(is_object(v) & is_object(member(v, "$.event")))


def broadcaster_name_states(feed: DataFrame) -> DataFrame:
    """`event.broadcaster_user_name` read with absent-versus-null rules:
    '' when absent, NULL when JSON null, else its text; with the state."""
    v = F.col("_v")
    path = "$.event.broadcaster_user_name"
    return with_event_object(feed).select(
        "delivery_id", "received_at", "kind",
        field_or_default(v, path, "").alias("broadcaster_user_name"),
        field_state(v, path).alias("name_state"),
    )


def first_fragment_types(feed: DataFrame) -> DataFrame:
    """Chat message type as the type of the first message fragment.

    '' when message, its fragments or the first fragment's type is absent;
    NULL when that type is JSON null. Rejected when message or fragments is
    null or fragments is empty; the type is then NULL.
    """
    v = F.col("_v")
    frags = member(v, "$.event.message.fragments")
    rejected = (is_json_null(member(v, "$.event.message")) | is_json_null(frags)
                | F.coalesce(F.size(F.try_variant_get(frags, "$", "array<variant>")) == 0, F.lit(False)))
    kind_rows = with_event_object(feed.filter(F.col("kind") == CHAT))
    return kind_rows.select(
        "delivery_id", "received_at",
        F.when(~rejected, field_or_default(v, "$.event.message.fragments[0].type", "")).alias("message_type"),
        rejected.alias("rejected"),
    )


def stamp_receipt(feed: DataFrame) -> DataFrame:
    """Each event with its receipt time as the publisher's ISO text."""
    return feed.select("delivery_id", "received_at",
                       receipt_timestamp(F.col("received_at")).alias("timestamp"))


def dedup_deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery id: the earliest received copy, with the number
    of copies. Provider redeliveries and double landings collapse here.

    A single aggregation keyed by delivery id; partial aggregation keeps the
    shuffle to one row per id and task.
    """
    first = F.min_by(F.struct("kind", "channel_id", "received_at", "envelope"), F.col("received_at"))
    return (feed.groupBy("delivery_id")
            .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("delivery_id", "first.kind", "first.channel_id", "first.received_at",
                    "first.envelope", "copies"))


# Rows per ordered slice of a file when finding late rows; slices let one
# large file be scanned by many tasks.
LATE_SLICE_ROWS = 1 << 20


def late_arrivals(feed: DataFrame, lateness_s: float = 300.0, slice_rows: int = LATE_SLICE_ROWS) -> DataFrame:
    """Per (channel, UTC day): rows, late rows and the largest delay.

    A row is late when its received_at is more than `lateness_s` earlier than
    the greatest received_at of the rows before it in the same file (stored
    row order, from `_metadata.row_index`). The running maximum is computed
    per slice of `slice_rows` rows, seeded with the maximum of all earlier
    slices of the file, so no task ever sorts a whole file.
    """
    rows = feed.select(
        "channel_id", "received_at",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ).withColumn("_slice", F.floor(F.col("_row") / F.lit(slice_rows)))
    slice_max = rows.groupBy("_file", "_slice").agg(F.max("received_at").alias("_slice_max"))
    earlier = Window.partitionBy("_file").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    seeds = slice_max.select("_file", "_slice", F.max("_slice_max").over(earlier).alias("_seed"))
    before = Window.partitionBy("_file", "_slice").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.greatest(F.max("received_at").over(before), F.col("_seed"))
    shortfall = (F.unix_micros(F.col("_prev_max")) - F.unix_micros(F.col("received_at"))) / F.lit(1e6)
    late = F.col("_prev_max").isNotNull() & (shortfall > F.lit(lateness_s))
    marked = (rows.join(broadcast_if_small(seeds), ["_file", "_slice"], "left")
              .withColumn("_prev_max", prev_max)
              .withColumn("_late", late)
              .withColumn("_delay", F.when(late, shortfall)))
    return (marked.groupBy("channel_id", F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_late")).alias("late_rows"),
                 F.coalesce(F.max("_delay"), F.lit(0.0)).cast("double").alias("max_delay_s")))


SCAN_EVENT_FEED_SQL = """
WITH t AS (
  SELECT delivery_id, kind, channel_id, received_at,
         CASE WHEN json_valid(envelope) THEN envelope END AS j
  FROM event_feed
)
SELECT delivery_id, kind, channel_id, received_at,
       coalesce(json_type(j::JSON) = 'OBJECT', false) AS is_json,
       coalesce(json_type(j::JSON) = 'OBJECT' AND json_type(j::JSON, '$.event') = 'OBJECT', false) AS has_event,
       coalesce(json_type(j::JSON) = 'OBJECT' AND json_type(j::JSON, '$.subscription') = 'OBJECT', false)
         AS has_subscription
FROM t
"""

RECEIPT_TIMESTAMP_SQL = """
SELECT delivery_id, received_at,
       CASE WHEN date_part('microsecond', received_at AT TIME ZONE 'UTC') % 1000000 = 0
            THEN strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END AS timestamp
FROM event_feed
"""

DEDUP_FEED_DELIVERIES_SQL = """
SELECT delivery_id, arg_min(kind, received_at) AS kind, arg_min(channel_id, received_at) AS channel_id,
       min(received_at) AS received_at, arg_min(envelope, received_at) AS envelope, count(*) AS copies
FROM event_feed GROUP BY delivery_id
"""

FIELD_OR_DEFAULT_SQL = """
WITH f AS (
  SELECT delivery_id, received_at, kind, CASE WHEN json_valid(envelope) THEN envelope::JSON END AS j
  FROM event_feed
)
SELECT delivery_id, received_at, kind,
       CASE WHEN json_type(j, '$.event.broadcaster_user_name') IS NULL THEN ''
            ELSE json_extract_string(j, '$.event.broadcaster_user_name') END AS broadcaster_user_name,
       CASE WHEN json_type(j, '$.event.broadcaster_user_name') IS NULL THEN 'absent'
            WHEN json_type(j, '$.event.broadcaster_user_name') = 'NULL' THEN 'null'
            ELSE 'value' END AS name_state
FROM f WHERE coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'OBJECT', false)
"""

FIRST_FRAGMENT_TYPE_SQL = """
WITH f AS (
  SELECT delivery_id, received_at, CASE WHEN json_valid(envelope) THEN envelope::JSON END AS j
  FROM event_feed WHERE kind = 'chat'
), r AS (
  SELECT *, coalesce(json_type(j, '$.event.message') = 'NULL', false)
            OR coalesce(json_type(j, '$.event.message.fragments') = 'NULL', false)
            OR coalesce(json_type(j, '$.event.message.fragments') = 'ARRAY'
                        AND json_array_length(j, '$.event.message.fragments') = 0, false) AS rejected
  FROM f WHERE coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.event') = 'OBJECT', false)
)
SELECT delivery_id, received_at,
       CASE WHEN rejected THEN NULL
            WHEN json_type(j, '$.event.message.fragments[0].type') IS NULL THEN ''
            ELSE json_extract_string(j, '$.event.message.fragments[0].type') END AS message_type,
       rejected
FROM r
"""
