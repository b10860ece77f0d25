"""Stamping raw events with their channel's stream.

The stream dimension is small next to the feed (a few sessions per channel),
so it is broadcast once its size has been checked; above the bound the same
plan runs as a shuffle join, where adaptive execution splits the partition
of a hot channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest dimension (rows) shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`dim` marked for broadcast when it has at most `max_rows` rows.

    Counting stops after `max_rows + 1` rows, so the check is cheap even on
    a large table; beyond the bound the join stays a shuffle join.
    """
    rows = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if rows <= max_rows else dim


def current_live_streams(live_streams: DataFrame) -> DataFrame:
    """One row per channel that is live now: among its sessions with no end,
    the one with the latest start, then the greatest stream id."""
    best = F.max(F.struct("started_at", "stream_id")).alias("best")
    return (live_streams.filter(F.col("ended_at").isNull())
            .groupBy("channel_id").agg(best)
            .select("channel_id", F.col("best.stream_id").alias("stream_id")))


def attach_live_stream(feed: DataFrame, live_streams: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Each event with its channel's current live stream id.

    Events with a NULL channel or a channel that is not live are dropped;
    the event time plays no part (the lookup is the snapshot's state).
    """
    live = broadcast_if_small(current_live_streams(live_streams), max_rows)
    return feed.join(live, "channel_id", "inner")


def channel_sessions(live_streams: DataFrame) -> DataFrame:
    """Per channel, its sessions ordered by start (latest first), then stream
    id (greatest first). A channel's sessions are few, so one array each."""
    session = F.struct(
        F.col("started_at"), F.col("stream_id"), F.col("ended_at"))
    return (live_streams.groupBy("channel_id")
            .agg(F.sort_array(F.collect_list(session), asc=False).alias("sessions")))


def attach_stream_at_time(feed: DataFrame, live_streams: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Each event with the stream live on its channel when it was received.

    A session covers [started_at, ended_at), open-ended when ended_at is
    NULL. When several cover the time (a lost end), the latest start wins,
    then the greatest stream id. Rows are never dropped: no match gives NULL.
    This is an as-of lookup done without a range join: each channel's few
    sessions travel with the broadcast row, and the first covering one is
    picked by a higher-order filter.
    """
    if live_streams.limit(max_rows + 1).count() <= max_rows:
        sessions = F.broadcast(channel_sessions(live_streams))
    else:
        sessions = channel_sessions(live_streams)
    t = F.col("received_at")
    covering = F.filter(
        F.col("sessions"),
        lambda s: (s["started_at"] <= t) & (s["ended_at"].isNull() | (t < s["ended_at"])),
    )
    return (feed.join(sessions, "channel_id", "left")
            .withColumn("stream_id", F.get(covering, 0)["stream_id"])
            .drop("sessions"))


ATTACH_LIVE_STREAM_SQL = """
WITH live AS (
  SELECT channel_id, arg_max(stream_id, (started_at, stream_id)) AS stream_id
  FROM live_streams WHERE ended_at IS NULL GROUP BY channel_id
)
SELECT f.delivery_id, f.received_at, f.kind, f.channel_id, l.stream_id
FROM event_feed f JOIN live l ON f.channel_id = l.channel_id
"""

ATTACH_STREAM_AT_TIME_SQL = """
WITH f AS (SELECT *, row_number() OVER () AS rid FROM event_feed),
m AS (
  SELECT f.rid, arg_max(s.stream_id, (s.started_at, s.stream_id)) AS stream_id
  FROM f JOIN live_streams s ON f.channel_id = s.channel_id
   AND s.started_at <= f.received_at AND (s.ended_at IS NULL OR f.received_at < s.ended_at)
  GROUP BY f.rid
)
SELECT f.delivery_id, f.received_at, f.kind, f.channel_id, m.stream_id
FROM f LEFT JOIN m ON f.rid = m.rid
"""
