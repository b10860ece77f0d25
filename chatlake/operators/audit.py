"""Reports on topics and decoded records.

They replace polling message counters and per-message delivery logs
with distributed aggregations over the topic archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from chatlake.functions.keys import TOPIC_PARTITIONS, key_partition, partition_key
from chatlake.functions.times import minute_start, parse_event_time
from chatlake.operators.quantiles import exact_percentiles


def topic_census(topic_log: DataFrame, start=None, end=None) -> DataFrame:
    """Per (topic, partition): records, tombstones, offset range, time range
    and value bytes, optionally for start <= timestamp < end."""
    rows = topic_log
    if start is not None:
        rows = rows.filter(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.filter(F.col("timestamp") < F.lit(end).cast("timestamp"))
    return rows.groupBy("topic", "partition").agg(*census_measures())


def census_measures() -> list[Column]:
    """Aggregates of a census; each merges across batches (count, min, max,
    sum), so a stream can keep them as running state."""
    return [
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("bytes"),
    ]


def sample_raw_records(topic_log: DataFrame) -> DataFrame:
    """The first record (smallest offset) of each topic partition, undecoded."""
    first = F.min_by(F.struct("offset", "key", "value"), F.col("offset"))
    return (topic_log.groupBy("topic", "partition").agg(first.alias("f"))
            .select("topic", "partition", "f.offset", "f.key", "f.value"))


def duplicate_record_report(topic_log: DataFrame) -> DataFrame:
    """Per (topic, partition): records with a value, exact (key, value)
    repeats among them (a NULL key equals a NULL key), and distinct values.

    Grouping by (key, value) first turns the repeat count into plain sums,
    with partial aggregation on both levels.
    """
    pairs = (topic_log.filter(F.col("value").isNotNull())
             .groupBy("topic", "partition", "key", "value").agg(F.count(F.lit(1)).alias("n")))
    per_value = (pairs.groupBy("topic", "partition", "value")
                 .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("keys")))
    return per_value.groupBy("topic", "partition").agg(
        F.sum("n").cast("bigint").alias("records"),
        (F.sum("n") - F.sum("keys")).cast("bigint").alias("exact_repeats"),
        F.count(F.lit(1)).alias("distinct_values"),
    )


def latest_schema_per_subject(schema_subjects: DataFrame) -> DataFrame:
    """The highest version of each subject: what a publisher fetches as latest."""
    latest = F.max_by(F.struct("schema_id", "version", "schema_text"), F.col("version"))
    return (schema_subjects.groupBy("subject").agg(latest.alias("l"))
            .select("subject", "l.schema_id", "l.version", "l.schema_text"))


def partition_keys(frames: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """For decoded records of every topic: the record key
    '<broadcaster id>_<stream id>' and the partition it hashes to."""
    broadcaster = F.coalesce(F.col("chat.broadcaster_user_id"), F.col("notification.broadcaster_user_id"),
                             F.col("update.broadcaster_user_id"))
    stream = F.coalesce(F.col("chat.stream_id"), F.col("notification.stream_id"), F.col("update.stream_id"))
    key = partition_key(broadcaster, stream)
    return (frames.filter(F.col("decode_error").isNull())
            .select("topic", "partition", "offset", key.alias("partition_key"))
            .withColumn("target_partition", key_partition(F.encode("partition_key", "UTF-8"), partitions)))


def record_timestamp(frames: DataFrame) -> Column:
    """The publisher's timestamp text of whichever record a row holds."""
    return F.coalesce(F.col("chat.timestamp"), F.col("notification.timestamp"), F.col("update.timestamp"))


def publish_lags(frames: DataFrame) -> DataFrame:
    """Decoded records of all topics whose time text parses, with the lag in
    milliseconds from the publisher's stamp to the broker's append."""
    ts = parse_event_time(record_timestamp(frames))
    lag_us = F.unix_micros("timestamp") - F.unix_micros("_ts")
    return (frames.filter(F.col("decode_error").isNull())
            .withColumn("_ts", ts).filter(F.col("_ts").isNotNull())
            .select("topic", "partition", "timestamp", lag_us.alias("lag_us"),
                    (lag_us / F.lit(1000.0)).cast("double").alias("lag_ms")))


def publish_lag_by_topic(lags: DataFrame, late_ms: float = 60_000.0) -> DataFrame:
    """Per (topic, UTC day of the append): records, exact median and 99th
    percentile (linear interpolation), maximum and records later than
    `late_ms`.

    The percentiles come from a distributed exact selection over the
    microsecond lags, so a busy topic-day is never gathered in one task.
    """
    by_day = lags.withColumn("day", F.to_date("timestamp"))
    simple = by_day.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("lag_ms").alias("max_ms"),
        F.count_if(F.col("lag_ms") > F.lit(late_ms)).alias("late_records"),
    )
    exact = exact_percentiles(by_day, ["topic", "day"], "lag_us", {"p50_us": 0.5, "p99_us": 0.99})
    return (simple.join(exact, ["topic", "day"])
            .select("topic", "day", "records",
                    (F.col("p50_us") / F.lit(1000.0)).alias("p50_ms"),
                    (F.col("p99_us") / F.lit(1000.0)).alias("p99_ms"),
                    "max_ms", "late_records"))


# Accuracy of the approximate percentiles: rank error at most 1/ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_publish_lag_quantiles(lags: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (topic, partition): records and the 50th, 90th and 99th lag
    percentiles from mergeable quantile sketches (rank error <= 1/accuracy)."""
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return (lags.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("topic", "partition", "records",
                    F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def offline_chat_share(chat: DataFrame) -> DataFrame:
    """Per broadcaster (NULL its own group): decoded chat records, those
    without a stream id, those with '' and the share without one."""
    return chat.groupBy("broadcaster_user_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("stream_id").isNull()).alias("no_stream"),
        F.count_if(F.col("stream_id") == "").alias("empty_stream"),
    ).withColumn("share", (F.col("no_stream") / F.col("records")).cast("double"))


def notice_summary(notifications: DataFrame) -> DataFrame:
    """Per (broadcaster, notice type): notices, chatters, resub details.

    Repeats of one (broadcaster, message) are reduced to the copy with the
    smallest (partition, offset) first.
    """
    first = F.min_by(F.struct("notice_type", "chatter_user_id", "resub"), F.struct("partition", "offset"))
    one = (notifications.groupBy("broadcaster_user_id", "message_id").agg(first.alias("n"))
           .select("broadcaster_user_id", "n.*"))
    return one.groupBy("broadcaster_user_id", "notice_type").agg(
        F.count(F.lit(1)).alias("notices"),
        F.countDistinct("chatter_user_id").alias("chatters"),
        F.count_if(F.col("resub").isNotNull()).alias("with_resub"),
        F.avg(F.col("resub.cumulative_months").cast("double")).alias("avg_cumulative_months"),
        F.count_if(F.col("resub.is_prime")).alias("prime"),
        F.count_if(F.col("resub.is_gift")).alias("gifted"),
    )


# Unicode White_Space, for normalising pasted lines.
WHITE_SPACE = r"\p{IsWhite_Space}"


def normalize_line(text: Column) -> Column:
    """Trim Unicode white space at both ends, collapse inner runs to one
    space, lower-case. U+200B is not white space and is kept."""
    trimmed = F.regexp_replace(text, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.lower(F.regexp_replace(trimmed, rf"{WHITE_SPACE}+", " "))


def repeated_line_bursts(chat: DataFrame, min_chatters: int = 5) -> DataFrame:
    """Copy-pasted lines: per (broadcaster, UTC minute of the publisher's
    time, normalised text), at least `min_chatters` distinct chatters.

    The group key includes the minute, so even a hot channel's groups are
    bounded by one minute of chat.
    """
    ts = parse_event_time(F.col("timestamp"))
    rows = (chat.filter(F.col("broadcaster_user_id").isNotNull() & F.col("message_text").isNotNull())
            .withColumn("_ts", ts).filter(F.col("_ts").isNotNull())
            .select("broadcaster_user_id", minute_start(F.col("_ts")).alias("minute"),
                    normalize_line(F.col("message_text")).alias("line"),
                    "chatter_user_id", "message_id")
            .filter(F.col("line") != ""))
    return (rows.groupBy("broadcaster_user_id", "minute", "line")
            .agg(F.countDistinct("chatter_user_id").alias("chatters"),
                 F.countDistinct("message_id").alias("messages"))
            .filter(F.col("chatters") >= min_chatters))


def loadable(chat: DataFrame) -> DataFrame:
    """Decoded chat records a batch load takes: stream id not NULL ('' passes)."""
    return chat.filter(F.col("stream_id").isNotNull())


def count_loadable(chat: DataFrame) -> DataFrame:
    """One row: loadable records and whether a load should proceed."""
    return (loadable(chat).agg(F.count(F.lit(1)).alias("loadable"))
            .withColumn("proceed", F.col("loadable") > 0))


def preview_messages(chat: DataFrame, n: int = 2) -> DataFrame:
    """`n` loadable messages, the ones with the smallest (partition, offset)."""
    return (loadable(chat).orderBy("partition", "offset").limit(n)
            .select("broadcaster_user_name", "message_text", "timestamp"))


def declared_key_report(chat: DataFrame) -> DataFrame:
    """Per decoded chat record: whether the stream table's declared key
    (broadcaster, stream, message) accepts it, and how many records share
    its key (NULLs equal).

    Key counts are aggregated first and joined back on the key (null-safe);
    adaptive execution splits a hot key's partition in that join.
    """
    key = ["broadcaster_user_id", "stream_id", "message_id"]
    copies = chat.groupBy(*key).agg(F.count(F.lit(1)).alias("key_copies"))
    c = chat.alias("c")
    k = copies.alias("k")
    cond = [F.col(f"c.{x}").eqNullSafe(F.col(f"k.{x}")) for x in key]
    accepted = (F.col("c.broadcaster_user_id").isNotNull() & F.col("c.stream_id").isNotNull()
                & F.col("c.message_id").isNotNull() & (F.col("c.broadcaster_user_id") != "")
                & (F.col("c.stream_id") != ""))
    return c.join(k, cond, "inner").select("c.partition", "c.offset", accepted.alias("accepted"),
                                           "k.key_copies")


TOPIC_CENSUS_SQL = """
SELECT topic, partition, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       coalesce(sum(octet_length(value)), 0) AS bytes
FROM topic_log GROUP BY topic, partition
"""

SAMPLE_RAW_RECORDS_SQL = """
SELECT topic, partition, min("offset") AS "offset", arg_min(key, "offset") AS key,
       arg_min(value, "offset") AS value
FROM topic_log GROUP BY topic, partition
"""

DUPLICATE_RECORD_REPORT_SQL = """
WITH v AS (SELECT * FROM topic_log WHERE value IS NOT NULL),
pairs AS (SELECT topic, partition, count(*) AS n FROM v GROUP BY topic, partition, key, value)
SELECT p.topic, p.partition, sum(p.n)::BIGINT AS records, (sum(p.n) - count(*))::BIGINT AS exact_repeats,
       (SELECT count(DISTINCT value) FROM v WHERE v.topic = p.topic AND v.partition = p.partition) AS distinct_values
FROM pairs p GROUP BY p.topic, p.partition
"""

LATEST_SCHEMA_PER_SUBJECT_SQL = """
SELECT subject, arg_max(schema_id, version) AS schema_id, max(version) AS version,
       arg_max(schema_text, version) AS schema_text
FROM schema_subjects GROUP BY subject
"""
