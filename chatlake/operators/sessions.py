"""Chat and notifications of single stream sessions: intensity, surges, transcripts, totals by category.

A session's live interval is [started_at, end), where a session without an end
is taken to last until `open_end`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from chatlake.functions.times import minute_start, parse_event_time
from chatlake.operators.ordering import number_within, rank_descending


def live_intervals(live_streams: DataFrame, open_end: str) -> DataFrame:
    """`stream_id`, `channel_id`, `category_id`, `started_at` and `end` of each session."""
    end = F.coalesce(F.col("ended_at"), F.lit(open_end).cast("timestamp"))
    return live_streams.select("stream_id", "channel_id", "category_id", "started_at", end.alias("end"))


def stream_minutes(chat: DataFrame, intervals: DataFrame) -> DataFrame:
    """Messages in each whole UTC minute of a session that has any: `stream_id`, `minute`, `messages`.

    A message counts once, at its earliest time within the live interval,
    however often it was loaded. Messages are counted by (stream, message) first,
    so a busy stream is spread over all tasks.
    """
    timed = chat.select("stream_id", "message_id", parse_event_time(F.col("source_timestamp")).alias("ts")).where(
        "ts IS NOT NULL AND message_id IS NOT NULL")
    inside = timed.join(intervals.select("stream_id", "started_at", "end"), "stream_id").where("started_at <= ts AND ts < end")
    once = inside.groupBy("stream_id", "message_id").agg(F.min("ts").alias("ts"))
    return once.groupBy("stream_id", minute_start(F.col("ts")).alias("minute")).agg(F.count(F.lit(1)).alias("messages"))


def session_rates(minutes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each session's length in minutes, its messages, their rate and its busiest minute, from `stream_minutes`.

    The earliest of equally busy minutes counts. Sessions without a positive
    length have no rate, those without messages no busiest minute.
    """
    length = (F.unix_micros("end") - F.unix_micros("started_at")) / F.lit(60e6)
    busiest = F.max(F.struct("messages", (-F.unix_micros("minute")).alias("back"), "minute"))
    totals = minutes.groupBy("stream_id").agg(F.sum("messages").alias("messages"), busiest.alias("peak"))
    rows = intervals.withColumn("minutes", length.cast("double")).join(totals, "stream_id", "left")
    messages = F.coalesce("messages", F.lit(0))
    return rows.select(
        "stream_id", "channel_id", "minutes", messages.alias("messages"), F.when(F.col("minutes") > 0, messages / F.col("minutes")).alias("per_minute"),
        F.col("peak.minute").alias("peak_minute"), F.coalesce("peak.messages", F.lit(0)).alias("peak_messages"))


def session_chat_rate(chat: DataFrame, live_streams: DataFrame, open_end: str) -> DataFrame:
    """`session_rates` with `intensity_rank`: 1 for the highest rate; equal rates share a rank."""
    intervals = live_intervals(live_streams, open_end)
    return rank_descending(session_rates(stream_minutes(chat, intervals), intervals), "per_minute", "intensity_rank")


def chat_highlights(chat: DataFrame, live_streams: DataFrame, open_end: str, factor: float = 3, min_messages: int = 5) -> DataFrame:
    """Moments in which a session's chat surged: runs of minutes, without a gap,
    that have at least `min_messages` messages and `factor` times the session's
    usual rate. `starts_at` to `ends_at`, their messages, and the most in one minute."""
    intervals = live_intervals(live_streams, open_end)
    minutes = stream_minutes(chat, intervals)
    usual = session_rates(minutes, intervals).select("stream_id", "per_minute")
    surging = minutes.join(usual, "stream_id").where((F.col("messages") >= min_messages) & (F.col("messages") >= factor * F.col("per_minute")))
    # In a run, the minute's number and its place among the surging ones rise together.
    number = F.unix_seconds("minute") / 60 - F.row_number().over(Window.partitionBy("stream_id").orderBy("minute"))
    return surging.withColumn("_run", number).groupBy("stream_id", "_run").agg(
        F.min("minute").alias("starts_at"), (F.max("minute") + F.expr("INTERVAL 1 MINUTE")).alias("ends_at"),
        F.sum("messages").alias("messages"), F.max("messages").alias("peak_messages")).drop("_run")


def stream_transcripts(chat: DataFrame, live_streams: DataFrame) -> DataFrame:
    """Each known session's chat log: `line` numbers by time, then message id,
    and seconds from the session's start.

    Of several copies of a message, the one with the earliest time counts, then
    the smallest name and text. Messages without a readable time end the log.
    """
    last = lambda c: [c.isNull(), c]
    ts = parse_event_time(F.col("source_timestamp"))
    fields = {"ts": ts, "chatter_user_name": F.col("chatter_user_name"), "message_text": F.col("message_text")}
    ordered = F.struct(*(x.alias(f"{n}{i}") for n, c in fields.items() for i, x in enumerate(last(c))))
    sessions = live_streams.select("stream_id", "started_at")
    copies = chat.where("message_id IS NOT NULL").join(sessions.select("stream_id"), "stream_id", "left_semi")
    messages = copies.groupBy("stream_id", "message_id").agg(F.min(ordered).alias("m")).select("stream_id", "message_id", *(F.col(f"m.{n}1").alias(n) for n in fields))
    lines = number_within(messages, "stream_id", ["ts", "message_id"], "line")
    at_s = (F.unix_micros("ts") - F.unix_micros("started_at")) / F.lit(1e6)
    return lines.join(sessions, "stream_id").select("stream_id", "line", at_s.alias("at_s"), "message_id", "chatter_user_name", "message_text")


def _hours(start: Column, end: Column) -> Column:
    """The whole hours that [start, end) touches."""
    return F.explode(F.sequence(F.date_trunc("hour", start), F.date_trunc("hour", end - F.expr("INTERVAL 1 MICROSECOND")), F.expr("INTERVAL 1 HOUR")))


def notice_stream_totals(notices: DataFrame, history: DataFrame, live_streams: DataFrame, open_end: str) -> DataFrame:
    """Notifications per session and the category that it was in at that time.

    `notices` are decoded notifications, of which each (broadcaster, message) counts
    once, and `history` the channels' versioned state. The category is that of the
    last version that began during the session and not after the notice, or else
    the one at the session's start; unknown sessions have none.

    A version is looked up by the hours in which it is valid, so a notice meets
    only the versions of its own hour, however many its channel has.
    """
    first = F.min_by(F.struct("stream_id", "notice_type", "timestamp"), F.struct("partition", "offset"))
    once = notices.groupBy("broadcaster_user_id", "message_id").agg(first.alias("n")).select("n.stream_id", "n.notice_type", parse_event_time(F.col("n.timestamp")).alias("ts"))
    sessions = live_intervals(live_streams, open_end)

    # A session keeps its last version to the end; later notices are looked up at its last moment.
    spans = sessions.where("started_at < end").join(history.select(F.col("broadcaster_user_id").alias("channel_id"), "valid_from", "valid_to", F.col("category_id").alias("category")), "channel_id")
    spans = spans.where("started_at <= valid_from AND valid_from < end").withColumn("until", F.least(F.coalesce("valid_to", "end"), F.col("end"))).where("valid_from < until")
    versions = spans.select("stream_id", "valid_from", "until", F.struct("category").alias("version"), _hours(F.col("valid_from"), F.col("until")).alias("hour"))

    known = once.join(sessions.withColumnRenamed("category_id", "first_category"), "stream_id", "left")
    at = F.least(F.col("ts"), F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    known = known.withColumn("at", F.when(F.col("ts").isNotNull(), at)).withColumn("hour", F.date_trunc("hour", "at"))
    found = known.alias("n").join(versions.alias("v"), (F.col("n.stream_id") == F.col("v.stream_id")) & (F.col("n.hour") == F.col("v.hour"))
                                  & (F.col("valid_from") <= F.col("at")) & (F.col("at") < F.col("until")), "left")
    category = F.when(F.col("version").isNotNull(), F.col("version.category")).otherwise(F.col("first_category"))
    kind = lambda name: F.count_if(F.coalesce(F.col("notice_type") == name, F.lit(False)))
    return found.groupBy("n.stream_id", category.alias("category_id")).agg(
        F.count(F.lit(1)).alias("notices"), kind("sub").alias("subs"), kind("resub").alias("resubs"), kind("sub_gift").alias("gifts"))


def landing_completeness(published: DataFrame, landed: DataFrame) -> DataFrame:
    """How many of the published messages the chat table has, per broadcaster and day.

    A message has landed if its (broadcaster, message id) is in the table on any
    day; repeats on either side change nothing. Only these keys are shuffled.
    """
    keys = ["broadcaster_user_id", "message_id"]
    wanted = published.select(*keys, "event_date").distinct()
    there = landed.select(*keys).distinct().withColumn("landed", F.lit(1))
    joined = wanted.join(there, keys, "left")
    return joined.groupBy("broadcaster_user_id", "event_date").agg(F.count(F.lit(1)).alias("published"), F.count("landed").alias("landed")).withColumn(
        "missing", F.col("published") - F.col("landed"))


# Reference SQL. `chat` is the whole chat table, `notices` and `history` are the inputs of `notice_stream_totals`; all with their
# parsed time as `ts`. Sessions without an end last until 2026-05-04.
_MINUTES_SQL = """
WITH sessions AS (
  SELECT *, coalesce(ended_at, TIMESTAMPTZ '2026-05-04 00:00:00+00') AS stop FROM live_streams
), once AS (
  SELECT stream_id, message_id, min(ts) AS ts FROM chat JOIN sessions USING (stream_id)
  WHERE ts >= started_at AND ts < stop GROUP BY ALL
), minutes AS (
  SELECT stream_id, date_trunc('minute', ts) AS minute, count(*) AS n FROM once GROUP BY ALL
), rates AS (
  SELECT stream_id, channel_id, (epoch_us(stop) - epoch_us(started_at)) / 6e7 AS minutes, coalesce(sum(n), 0) AS messages,
         CASE WHEN stop > started_at THEN coalesce(sum(n), 0) / ((epoch_us(stop) - epoch_us(started_at)) / 6e7) END AS per_minute,
         coalesce(max(n), 0) AS peak_messages, arg_max(minute, (n, -epoch_us(minute))) AS peak_minute
  FROM sessions LEFT JOIN minutes USING (stream_id) GROUP BY stream_id, channel_id, stop, started_at
)"""
SESSION_CHAT_RATE_SQL = _MINUTES_SQL + """
SELECT *, CASE WHEN per_minute IS NOT NULL THEN rank() OVER (ORDER BY per_minute DESC NULLS LAST) END AS intensity_rank FROM rates
"""
CHAT_HIGHLIGHTS_SQL = _MINUTES_SQL + """, surging AS (
  SELECT stream_id, minute, n, coalesce(minute - lag(minute) OVER (PARTITION BY stream_id ORDER BY minute) > INTERVAL 1 MINUTE, true) AS opens
  FROM minutes JOIN rates USING (stream_id) WHERE n >= 5 AND n >= 3 * per_minute
), runs AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY stream_id ORDER BY minute) AS run FROM surging)
SELECT stream_id, min(minute) AS starts_at, max(minute) + INTERVAL 1 MINUTE AS ends_at, sum(n) AS messages, max(n) AS peak_messages
FROM runs GROUP BY stream_id, run
"""
STREAM_TRANSCRIPTS_SQL = """
WITH ranked AS (
  SELECT stream_id, started_at, ts, message_id, chatter_user_name, message_text, row_number() OVER (
    PARTITION BY stream_id, message_id ORDER BY ts NULLS LAST, chatter_user_name NULLS LAST, message_text NULLS LAST) AS copy
  FROM chat JOIN live_streams USING (stream_id)
)
SELECT stream_id, row_number() OVER (PARTITION BY stream_id ORDER BY ts NULLS LAST, message_id) AS line,
       (epoch_us(ts) - epoch_us(started_at)) / 1e6 AS at_s, message_id, chatter_user_name, message_text
FROM ranked WHERE copy = 1
"""
NOTICE_STREAM_TOTALS_SQL = """
WITH once AS (
  SELECT *, row_number() OVER (PARTITION BY broadcaster_user_id, message_id ORDER BY "partition", "offset") AS copy FROM notices
), during AS (
  SELECT stream_id, version, valid_from, h.category_id FROM live_streams s JOIN history h ON h.broadcaster_user_id = s.channel_id
  WHERE valid_from >= started_at AND valid_from < coalesce(ended_at, TIMESTAMPTZ '2026-05-04 00:00:00+00')
), placed AS (
  SELECT n.stream_id, n.notice_type, s.category_id AS first_category, count(version) AS versions, arg_max_null(d.category_id, version) AS category
  FROM once n LEFT JOIN live_streams s USING (stream_id) LEFT JOIN during d ON d.stream_id = n.stream_id AND d.valid_from <= n.ts
  WHERE copy = 1 GROUP BY n.stream_id, n.notice_type, s.category_id, n.broadcaster_user_id, n.message_id
)
SELECT stream_id, CASE WHEN versions > 0 THEN category ELSE first_category END AS category_id, count(*) AS notices,
       count(*) FILTER (notice_type = 'sub') AS subs, count(*) FILTER (notice_type = 'resub') AS resubs, count(*) FILTER (notice_type = 'sub_gift') AS gifts
FROM placed GROUP BY ALL
"""
LANDING_COMPLETENESS_SQL = """
SELECT broadcaster_user_id, event_date, count(DISTINCT message_id) AS published,
       count(DISTINCT message_id) FILTER (there) AS landed, count(DISTINCT message_id) FILTER (NOT there) AS missing
FROM (SELECT *, EXISTS (FROM landed_chat l WHERE l.broadcaster_user_id = p.broadcaster_user_id AND l.message_id = p.message_id) AS there FROM published p)
GROUP BY ALL
"""
