"""What chatters did before and after a turning point: subscribing, or the end of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chatlake.functions.times import parse_event_time


def _named(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def chat_before_subscribing(chat: DataFrame, notices: DataFrame) -> DataFrame:
    """How long and how much each new subscriber had chatted in the channel before.

    `notices` are decoded notifications; the earliest `sub` notice of a chatter in
    a channel counts. Those who never chatted have no `first_chat_at` and zeros.
    Messages and streams count once however often they were loaded.
    """
    pair = ["broadcaster_user_id", "chatter_user_id"]
    ts = parse_event_time(F.col("timestamp"))
    subscribers = (notices.where((F.col("notice_type") == "sub") & _named(pair[0]) & _named(pair[1]))
                   .select(*pair, ts.alias("ts")).where("ts IS NOT NULL").groupBy(*pair).agg(F.min("ts").alias("subscribed_at")))
    said = chat.select(*pair, "message_id", F.nullif(F.col("stream_id"), F.lit("")).alias("stream_id"),
                       parse_event_time(F.col("source_timestamp")).alias("ts"))
    before = said.join(subscribers, pair).where("ts < subscribed_at").groupBy(*pair).agg(
        F.min("ts").alias("first_chat_at"), F.count_distinct("message_id").alias("messages"), F.count_distinct("stream_id").alias("streams"))
    none = F.lit(0).cast("bigint")
    return subscribers.join(before, pair, "left").select(
        *pair, "subscribed_at", "first_chat_at", F.coalesce("messages", none).alias("messages"), F.coalesce("streams", none).alias("streams"))


def audience_flow(chat: DataFrame, live_streams: DataFrame, minutes: int = 30) -> DataFrame:
    """To which channels a channel's chatters move on when its streams end.

    Each chatter of an ended stream moves to the channel of their first message
    elsewhere within `minutes` of its end, or nowhere (`to_channel` is NULL).
    `moves` counts (stream, chatter) pairs.

    Messages and ends meet by chatter and time slot, so somebody who is in every
    channel all day is not one large group.
    """
    slot = minutes * 60
    ended = live_streams.where("ended_at IS NOT NULL").select("stream_id", F.col("channel_id").alias("from_channel"), "ended_at").distinct()
    audience = (chat.where("chatter_user_id IS NOT NULL").select("stream_id", "chatter_user_id").distinct()
                .join(ended, "stream_id"))
    said = (chat.select("chatter_user_id", F.col("broadcaster_user_id").alias("to_channel"), parse_event_time(F.col("source_timestamp")).alias("ts"))
            .where("chatter_user_id IS NOT NULL AND to_channel IS NOT NULL AND ts IS NOT NULL").distinct()
            .withColumn("slot", F.floor(F.unix_seconds("ts") / slot)))
    first_slot = F.floor(F.unix_seconds("ended_at") / slot)
    leaving = audience.withColumn("slot", F.explode(F.array(first_slot, first_slot + 1)))
    until = F.col("ended_at") + F.make_dt_interval(mins=F.lit(minutes))
    pair = ["stream_id", "from_channel", "ended_at", "chatter_user_id"]
    moved = (leaving.join(said, ["chatter_user_id", "slot"])
             .where((F.col("ts") >= F.col("ended_at")) & (F.col("ts") < until) & ~F.col("to_channel").eqNullSafe(F.col("from_channel")))
             .groupBy(*pair).agg(F.min(F.struct("ts", "to_channel")).alias("next")))
    stayed = audience.select(*pair, F.lit(None).cast(moved.schema["next"].dataType).alias("next"))
    # One row for each pair: its move if it has one (the maximum ignores NULL).
    return (moved.select(*pair, "next").unionByName(stayed).groupBy(*pair).agg(F.max("next").alias("next"))
            .groupBy("from_channel", F.col("next.to_channel").alias("to_channel")).agg(F.count(F.lit(1)).alias("moves")))


CHAT_BEFORE_SUBSCRIBING_SQL = """
WITH subs AS (
  SELECT broadcaster_user_id AS b, chatter_user_id AS c, min(ts) AS subscribed_at
  FROM notices WHERE notice_type = 'sub' AND ts IS NOT NULL AND broadcaster_user_id <> '' AND chatter_user_id <> ''
  GROUP BY ALL)
SELECT b AS broadcaster_user_id, c AS chatter_user_id, subscribed_at, min(ts) AS first_chat_at,
       count(DISTINCT message_id) AS messages, count(DISTINCT nullif(stream_id, '')) AS streams
FROM subs LEFT JOIN chat ON broadcaster_user_id = b AND chatter_user_id = c AND ts < subscribed_at
GROUP BY ALL
"""

AUDIENCE_FLOW_SQL = """
WITH pairs AS (
  SELECT DISTINCT s.stream_id, s.channel_id, s.ended_at, c.chatter_user_id AS who
  FROM live_streams s JOIN chat c ON c.stream_id = s.stream_id
  WHERE s.ended_at IS NOT NULL AND c.chatter_user_id IS NOT NULL),
moves AS (
  SELECT p.stream_id, p.channel_id, p.ended_at, p.who, arg_min(c.broadcaster_user_id, (c.ts, c.broadcaster_user_id)) AS to_channel
  FROM pairs p LEFT JOIN chat c ON c.chatter_user_id = p.who AND c.ts >= p.ended_at
   AND c.ts < p.ended_at + INTERVAL 30 MINUTE AND c.broadcaster_user_id IS DISTINCT FROM p.channel_id
  GROUP BY ALL)
SELECT channel_id AS from_channel, to_channel, count(*) AS moves FROM moves GROUP BY ALL
"""
