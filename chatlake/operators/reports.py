"""Reports over the landed chat table and the stream dimension.

Distinct counts use Spark's exact distinct aggregation, which first groups by
(key, value) and then by key, so a hot broadcaster or stream is counted with
map-side partial aggregation rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Relative standard deviation of the HyperLogLog++ estimate; five standard
# deviations stay inside a 5% error bound.
APPROX_RSD = 0.01


def chatters_per_stream(chat: DataFrame) -> DataFrame:
    """Per stream id ('' is its own stream): rows, distinct messages,
    chatters (NULL not counted) and broadcasters."""
    return chat.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("message_id").alias("messages"),
        F.countDistinct("chatter_user_id").alias("chatters"),
        F.countDistinct("broadcaster_user_id").alias("broadcasters"),
    )


def approx_chatters_per_broadcaster_day(chat: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per (broadcaster, day): exact rows and an estimate of distinct chatters
    from a mergeable HyperLogLog++ sketch (fixed memory per group)."""
    return chat.groupBy("broadcaster_user_id", "event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("chatter_user_id", rsd).alias("approx_chatters"),
    )


def message_type_mix(chat: DataFrame) -> DataFrame:
    """Per (broadcaster, day, message type): distinct messages and rows."""
    return chat.groupBy("broadcaster_user_id", "event_date", "message_type").agg(
        F.countDistinct("message_id").alias("messages"),
        F.count(F.lit(1)).alias("rows"),
    )


def badge_mix(chat: DataFrame) -> DataFrame:
    """Per (broadcaster, badge set): distinct messages carrying a badge of
    the set and distinct chatters among them. A row carrying one set twice
    counts once; rows without badges add nothing."""
    sets = F.array_distinct(F.transform("badges", lambda b: b["set_id"]))
    return (chat.select("broadcaster_user_id", "message_id", "chatter_user_id",
                        F.explode(sets).alias("set_id"))
            .groupBy("broadcaster_user_id", "set_id")
            .agg(F.countDistinct("message_id").alias("messages"),
                 F.countDistinct("chatter_user_id").alias("chatters")))


# Salt buckets for the per-broadcaster ranking: each broadcaster's chatters
# are ranked in this many independent slices first, so a broadcaster with
# millions of chatters is not sorted by one task.
TOP_K_SALT = 64


def top_chatters(chat: DataFrame, k: int = 10, salt: int = TOP_K_SALT) -> DataFrame:
    """The `k` chatters of each broadcaster with the most distinct messages;
    ties go to the smaller chatter id, so ranks are unique.

    Two-stage top-k: every chatter falls in exactly one hash slice, the top
    `k` of each slice are kept, and the final rank runs over at most
    `k * salt` candidates per broadcaster. The result is exact.
    """
    counts = (chat.filter(F.col("chatter_user_id").isNotNull())
              .groupBy("broadcaster_user_id", "chatter_user_id")
              .agg(F.countDistinct("message_id").alias("messages"))
              .withColumn("_slice", F.pmod(F.xxhash64("chatter_user_id"), F.lit(salt))))
    order = [F.col("messages").desc(), F.col("chatter_user_id").asc()]
    in_slice = Window.partitionBy("broadcaster_user_id", "_slice").orderBy(*order)
    overall = Window.partitionBy("broadcaster_user_id").orderBy(*order)
    candidates = counts.withColumn("_r", F.row_number().over(in_slice)).filter(F.col("_r") <= k)
    return (candidates.withColumn("rank", F.row_number().over(overall))
            .filter(F.col("rank") <= k)
            .select("broadcaster_user_id", "rank", "chatter_user_id", "messages"))


def stream_session_stats(live_streams: DataFrame, chat: DataFrame) -> DataFrame:
    """Each stream session with its length and the chat it drew.

    Chat is aggregated to one row per stream before the join, so the join
    never sees the chat rows themselves.
    """
    per_stream = chat.groupBy("stream_id").agg(
        F.countDistinct("message_id").alias("messages"),
        F.countDistinct("chatter_user_id").alias("chatters"),
    )
    duration = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return (live_streams.join(per_stream, "stream_id", "left")
            .select("stream_id", "channel_id", "started_at",
                    duration.cast("double").alias("duration_s"),
                    F.col("ended_at").isNull().alias("is_live"),
                    F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                    F.coalesce("chatters", F.lit(0)).cast("bigint").alias("chatters")))


CHATTERS_PER_STREAM_SQL = """
SELECT stream_id, count(*) AS rows, count(DISTINCT message_id) AS messages,
       count(DISTINCT chatter_user_id) AS chatters, count(DISTINCT broadcaster_user_id) AS broadcasters
FROM landed_chat GROUP BY stream_id
"""

MESSAGE_TYPE_MIX_SQL = """
SELECT broadcaster_user_id, event_date, message_type,
       count(DISTINCT message_id) AS messages, count(*) AS rows
FROM landed_chat GROUP BY broadcaster_user_id, event_date, message_type
"""

BADGE_MIX_SQL = """
WITH sets AS (
  SELECT broadcaster_user_id, message_id, chatter_user_id, b.set_id AS set_id
  FROM (SELECT broadcaster_user_id, message_id, chatter_user_id, unnest(badges) AS b FROM landed_chat)
)
SELECT broadcaster_user_id, set_id, count(DISTINCT message_id) AS messages,
       count(DISTINCT chatter_user_id) AS chatters
FROM sets GROUP BY broadcaster_user_id, set_id
"""

TOP_CHATTERS_SQL = """
WITH c AS (
  SELECT broadcaster_user_id, chatter_user_id, count(DISTINCT message_id) AS messages
  FROM landed_chat WHERE chatter_user_id IS NOT NULL
  GROUP BY broadcaster_user_id, chatter_user_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY broadcaster_user_id
                               ORDER BY messages DESC, chatter_user_id ASC) AS rank
  FROM c
)
SELECT broadcaster_user_id, CAST(rank AS INTEGER) AS rank, chatter_user_id, messages FROM r WHERE rank <= 10
"""

STREAM_SESSION_STATS_SQL = """
WITH c AS (
  SELECT stream_id, count(DISTINCT message_id) AS messages, count(DISTINCT chatter_user_id) AS chatters
  FROM landed_chat GROUP BY stream_id
)
SELECT s.stream_id, s.channel_id, s.started_at,
       (epoch_us(s.ended_at) - epoch_us(s.started_at)) / 1e6 AS duration_s,
       s.ended_at IS NULL AS is_live,
       coalesce(c.messages, 0) AS messages, coalesce(c.chatters, 0) AS chatters
FROM live_streams s LEFT JOIN c ON s.stream_id = c.stream_id
"""


def returning_chatters(live_streams: DataFrame, chat: DataFrame) -> DataFrame:
    """Per stream that has a next stream on its channel: its distinct
    chatters, how many of them chat again in the channel's next stream
    (next by start time, then stream id), and that share.

    The next stream comes from a window over each channel's sessions (a
    channel has few); returning chatters come from a join of per-stream
    audiences on (next stream, chatter), so no chatter pairs are formed.
    """
    order = Window.partitionBy("channel_id").orderBy("started_at", "stream_id")
    sessions = (live_streams.select("channel_id", "stream_id", F.lead("stream_id").over(order).alias("next_stream_id"))
                .filter(F.col("next_stream_id").isNotNull()))
    audience = (chat.filter(F.col("chatter_user_id").isNotNull())
                .select("stream_id", "chatter_user_id").distinct())
    here = sessions.join(audience, "stream_id", "left")
    later = audience.select(F.col("stream_id").alias("next_stream_id"),
                            F.col("chatter_user_id").alias("_back"))
    joined = here.join(later, (here.next_stream_id == later.next_stream_id)
                       & (here.chatter_user_id == later._back), "left").drop(later.next_stream_id)
    return (joined.groupBy("channel_id", "stream_id", "next_stream_id")
            .agg(F.countDistinct("chatter_user_id").alias("chatters"),
                 F.countDistinct("_back").alias("returning"))
            .withColumn("return_rate", F.when(F.col("chatters") > 0,
                                              (F.col("returning") / F.col("chatters")).cast("double"))))


RETURNING_CHATTERS_SQL = """
WITH s AS (
  SELECT channel_id, stream_id,
         lead(stream_id) OVER (PARTITION BY channel_id ORDER BY started_at, stream_id) AS next_stream_id
  FROM live_streams
), a AS (
  SELECT DISTINCT stream_id, chatter_user_id FROM landed_chat WHERE chatter_user_id IS NOT NULL
)
SELECT s.channel_id, s.stream_id, s.next_stream_id,
       count(DISTINCT a.chatter_user_id) AS chatters,
       count(DISTINCT b.chatter_user_id) AS returning,
       CASE WHEN count(DISTINCT a.chatter_user_id) > 0
            THEN count(DISTINCT b.chatter_user_id) / count(DISTINCT a.chatter_user_id) END AS return_rate
FROM s LEFT JOIN a ON a.stream_id = s.stream_id
       LEFT JOIN a b ON b.stream_id = s.next_stream_id AND b.chatter_user_id = a.chatter_user_id
WHERE s.next_stream_id IS NOT NULL
GROUP BY s.channel_id, s.stream_id, s.next_stream_id
"""


def new_chatters_per_day(chat: DataFrame) -> DataFrame:
    """Per (broadcaster, day): distinct chatters seen that day, how many of
    them chat in the channel for the first time (no earlier day), and the
    running total of distinct chatters up to that day.

    First days come from one aggregation per (broadcaster, chatter); the
    running total is a window over each broadcaster's days, a few hundred
    rows at most. Rows without a day or a chatter are left out.
    """
    rows = chat.filter(F.col("broadcaster_user_id").isNotNull() & F.col("chatter_user_id").isNotNull()
                       & F.col("event_date").isNotNull())
    first = (rows.groupBy("broadcaster_user_id", "chatter_user_id")
             .agg(F.min("event_date").alias("event_date"))
             .groupBy("broadcaster_user_id", "event_date").agg(F.count(F.lit(1)).alias("new_chatters")))
    daily = rows.groupBy("broadcaster_user_id", "event_date").agg(
        F.countDistinct("chatter_user_id").alias("chatters"))
    running = Window.partitionBy("broadcaster_user_id").orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (daily.join(first, ["broadcaster_user_id", "event_date"], "left")
            .withColumn("new_chatters", F.coalesce("new_chatters", F.lit(0)).cast("bigint"))
            .withColumn("total_chatters", F.sum("new_chatters").over(running).cast("bigint")))


NEW_CHATTERS_PER_DAY_SQL = """
WITH r AS (
  SELECT * FROM landed_chat
  WHERE broadcaster_user_id IS NOT NULL AND chatter_user_id IS NOT NULL AND event_date IS NOT NULL
), f AS (
  SELECT broadcaster_user_id, event_date, count(*) AS new_chatters
  FROM (SELECT broadcaster_user_id, chatter_user_id, min(event_date) AS event_date FROM r GROUP BY 1, 2)
  GROUP BY 1, 2
), d AS (
  SELECT broadcaster_user_id, event_date, count(DISTINCT chatter_user_id) AS chatters FROM r GROUP BY 1, 2
)
SELECT d.broadcaster_user_id, d.event_date, d.chatters, coalesce(f.new_chatters, 0) AS new_chatters,
       sum(coalesce(f.new_chatters, 0)) OVER (PARTITION BY d.broadcaster_user_id ORDER BY d.event_date)::BIGINT
         AS total_chatters
FROM d LEFT JOIN f USING (broadcaster_user_id, event_date)
"""
