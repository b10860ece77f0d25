"""Channel state over time, from published channel updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from chatlake.functions.times import parse_event_time

_STATE = ["title", "language", "category_id", "category_name", "content_classification_labels"]


def channel_state_history(updates: DataFrame) -> DataFrame:
    """Versioned history of each channel's title, language, category and
    labels.

    `updates` are decoded channel-update records with `offset`. Records whose
    time text does not parse are left out; exact repeats (all fields equal)
    count once, placed at the smallest offset among their copies. Versions are
    numbered per broadcaster by time, then by that offset; each is valid
    until the next one starts. A version equal to the previous one in all
    five state fields is still its own version.
    """
    fields = [c for c in updates.columns if c not in ("partition", "offset", "topic_time", "schema_id")]
    once = (updates.withColumn("ts", parse_event_time(F.col("timestamp")))
            .filter(F.col("ts").isNotNull())
            .groupBy(*fields, "ts").agg(F.min("offset").alias("_first")))
    order = Window.partitionBy("broadcaster_user_id").orderBy("ts", "_first")
    return once.select(
        "broadcaster_user_id",
        F.row_number().over(order).cast("int").alias("version"),
        F.col("ts").alias("valid_from"),
        F.lead("ts").over(order).alias("valid_to"),
        "title", "language", "category_id", "category_name",
        F.col("content_classification_labels").alias("labels"),
    )


def category_time_per_stream(live_streams: DataFrame, history: DataFrame, open_end) -> DataFrame:
    """Seconds each stream spent in each category.

    A stream covers [started_at, end), end = ended_at or `open_end` while it
    is still live. It starts in its category at start, then switches at each
    channel version with started_at <= valid_from < end. Versions meet their
    streams through an equi-join on (channel, UTC day) instead of a range
    join, so each join key holds one channel-day.
    """
    end = F.coalesce(F.col("ended_at"), F.lit(open_end).cast("timestamp"))
    streams = (live_streams.select("stream_id", "channel_id", "started_at", end.alias("end"), "category_id")
               .filter(F.col("end") > F.col("started_at")))
    days = F.explode(F.sequence(F.to_date("started_at"),
                                F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))))
    stream_days = streams.select("stream_id", "channel_id", "started_at", "end", days.alias("day"))
    changes = history.select(F.col("broadcaster_user_id").alias("channel_id"), F.col("valid_from").alias("t"),
                             "version", "category_id", F.to_date("valid_from").alias("day"))
    switched = (stream_days.join(changes, ["channel_id", "day"])
                .filter((F.col("started_at") <= F.col("t")) & (F.col("t") < F.col("end")))
                .select("stream_id", "end", "t", F.lit(1).alias("_seq"), "version", "category_id"))
    starts = streams.select("stream_id", "end", F.col("started_at").alias("t"), F.lit(0).alias("_seq"),
                            F.lit(0).alias("version"), "category_id")
    points = starts.unionByName(switched)
    order = Window.partitionBy("stream_id").orderBy("t", "_seq", "version")
    until = F.coalesce(F.lead("t").over(order), F.col("end"))
    seconds = (F.unix_micros(until) - F.unix_micros(F.col("t"))) / F.lit(1e6)
    return (points.withColumn("_s", seconds)
            .groupBy("stream_id", "category_id").agg(F.sum("_s").cast("double").alias("seconds"))
            .filter(F.col("seconds") > 0))
