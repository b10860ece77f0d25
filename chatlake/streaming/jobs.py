"""Streaming jobs over topics and tables.

Decoding runs per micro-batch in the same Arrow pass as in batch jobs; the
registry is a static input. Jobs with a rejects sink run two queries over
the same source, each with its own checkpoint, because a file sink commits
exactly one output per query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlake import schemas
from chatlake.functions.times import parse_event_time, processing_time
from chatlake.operators import wire
from chatlake.operators.audit import census_measures
from chatlake.sinks.tables import PARQUET_OPTIONS, STREAM_TARGET_FILE_BYTES
from chatlake.streaming.runner import changelog_sink, file_sink, partitioned_sink, table_sink

# 14 fields of a chat record that decide whether two records are copies.
RECORD_FIELDS = schemas.CHAT_FIELDS + ["timestamp"]
# Rows per file in the stream tables, standing in for a byte target.
STREAM_ROWS_PER_FILE = STREAM_TARGET_FILE_BYTES // 512
# Neighbouring rows of the input that one task writes for a stream at most.
ROWS_PER_BLOCK = 1_000_000


def decoded_chat_stream(topic_stream: DataFrame, registry: wire.SchemaRegistry) -> DataFrame:
    """Chat topic rows with the decode outcome: frames plus `chat` struct."""
    chat = topic_stream.filter(F.col("topic") == schemas.CHAT_TOPIC)
    return wire.decode_values(chat, registry, {schemas.CHAT_TOPIC: ("chat", schemas.CHAT_RECORD)},
                              keep=("topic", "partition", "offset", "timestamp", "key", "value"))


def stream_key_reason() -> Column:
    """Key check of the stream table: broadcaster, stream and message id
    present; broadcaster and stream (its partition columns) not ''."""
    c = F.col
    return (F.when(c("broadcaster_user_id").isNull(), F.lit("broadcaster_user_id is null"))
            .when(c("stream_id").isNull(), F.lit("stream_id is null"))
            .when(c("message_id").isNull(), F.lit("message_id is null"))
            .when(c("broadcaster_user_id") == "", F.lit("broadcaster_user_id is empty"))
            .when(c("stream_id") == "", F.lit("stream_id is empty")))


def _with_landing(frames: DataFrame) -> DataFrame:
    decoded = frames.filter(F.col("decode_error").isNull()).select(
        "topic", "partition", "offset", F.col("timestamp").alias("topic_time"), "key", "value", "chat.*")
    return decoded.withColumn("_key_reason", stream_key_reason())


def _rejects(frames: DataFrame) -> DataFrame:
    """Undecodable rows and rows failing the key check, with raw bytes."""
    bad_frames = frames.filter(F.col("decode_error").isNotNull()).select(
        F.col("decode_error").alias("reason"), "topic", "partition", "offset", "key", "value")
    bad_keys = (_with_landing(frames).filter(F.col("_key_reason").isNotNull())
                .select(F.col("_key_reason").alias("reason"), "topic", "partition", "offset", "key", "value"))
    return bad_frames.unionByName(bad_keys)


def write_block(position: Column, *source: Column) -> Column:
    """The block of the input that a row lies in, by its place there (a topic
    offset, or a row number in the file `source`), for `clustered`."""
    return F.struct(F.floor(position / ROWS_PER_BLOCK).alias("nth"), *source).alias("_block")


def clustered(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of a micro-batch grouped by partition value before a partitioned
    file sink, so each value is written by few tasks (files).

    Rows are also grouped by their `_block`, which is dropped. A value with few
    rows in the micro-batch lies in one or two blocks; one with a large share of
    it lies in many, and as many tasks write it.

    The partition count is given explicitly: adaptive execution would
    otherwise coalesce a small micro-batch into a single task that writes
    every partition folder alone.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *columns, "_block").drop("_block")


def landing_sink(rows: DataFrame, table: str, checkpoint: str, trigger: dict, table_name: str | None = None) -> StreamingQuery:
    """Append rows by (broadcaster, stream) to the folder `table`, or to the catalog table `table_name`."""
    rows = clustered(rows, schemas.CHAT_STREAM_PARTITIONS)
    if table_name:
        options = {**PARQUET_OPTIONS, "maxRecordsPerFile": str(STREAM_ROWS_PER_FILE)}
        return table_sink(rows, table_name, checkpoint, trigger, schemas.CHAT_STREAM_PARTITIONS, options)
    return partitioned_sink(rows, table, checkpoint, trigger, schemas.CHAT_STREAM_PARTITIONS, STREAM_ROWS_PER_FILE)


def landing_stream_rows(decoded: DataFrame) -> DataFrame:
    return decoded.select(*schemas.CHAT_FIELDS, F.col("timestamp").alias("source_timestamp"),
                          processing_time().alias("processing_time"), write_block(F.col("offset")))


def ingest_chat_stream(topic_stream: DataFrame, registry: wire.SchemaRegistry, table: str, rejects: str,
                       checkpoint: str, trigger: dict, table_name: str | None = None) -> list[StreamingQuery]:
    """Continuously append decoded chat records into the stream table,
    partitioned by (broadcaster, stream); bad values and key failures go to
    the rejects sink. Restarting from the checkpoint neither loses nor
    repeats rows. The table is the folder `table`, or the catalog table
    `table_name`."""
    frames = decoded_chat_stream(topic_stream, registry)
    good = _with_landing(frames).filter(F.col("_key_reason").isNull())
    main = landing_sink(landing_stream_rows(good), table, f"{checkpoint}/table", trigger, table_name)
    side = file_sink(_rejects(frames), rejects, f"{checkpoint}/rejects", trigger)
    return [main, side]


def with_processing_clock(df: DataFrame, replay_column: str | None = None) -> DataFrame:
    """Add `proctime`: the micro-batch's processing time, or for a replay the
    caller's arrival column (which must not go backwards between batches)."""
    clock = F.col(replay_column) if replay_column else F.current_timestamp()
    return df.withColumn("proctime", clock.cast("timestamp"))


def dedup_in_window(decoded: DataFrame, window: str = "1 minute", delay: str = "5 seconds",
                    also: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct chat record per tumbling processing-time window,
    emitted when first seen.

    NULLs compare equal, badge order matters, and copies in different
    windows both survive. The watermark on the clock lets the state of a
    window be dropped once the window has closed; the clock column itself is
    dropped before deduplicating so the window is the only event-time key.
    Rows further back than `delay` behind an earlier micro-batch are dropped.
    Rows that differ in a column of `also` are no copies either.
    """
    return (decoded.withWatermark("proctime", delay)
            .withColumn("w", F.window("proctime", window))
            .drop("proctime")
            .dropDuplicates(["w", *RECORD_FIELDS, *also]))


def ingest_chat_dedup(topic_stream: DataFrame, registry: wire.SchemaRegistry, table: str, rejects: str,
                      checkpoint: str, trigger: dict, replay_clock: str | None = "topic_time",
                      window: str = "1 minute", delay: str = "5 seconds",
                      table_name: str | None = None) -> list[StreamingQuery]:
    """Continuously append chat records, one copy of each identical record
    per one-minute window, into the stream table with `window_start`.

    In live use the stream starts at the topic's end and the clock is the
    processing time; a replay (`replay_clock`, default the topic timestamp)
    reads the whole topic with the append time standing in for it. Then
    `delay` must cover how far the replay steps back in time between
    micro-batches (`replay_disorder`).

    Copies of a record that fails the key check are rejected once per window;
    undecodable values are rejected one by one. The key check only looks at
    fields that copies share, so each query keeps state for its own rows only.
    """
    frames = decoded_chat_stream(topic_stream, registry)
    decoded = with_processing_clock(_with_landing(frames), replay_clock)
    unique = dedup_in_window(decoded.filter(F.col("_key_reason").isNull()), window, delay)
    good = unique.select(
        *schemas.CHAT_FIELDS, F.col("timestamp").alias("source_timestamp"),
        processing_time().alias("processing_time"),
        F.col("w.start").cast("timestamp_ntz").alias("window_start"), write_block(F.col("offset")))
    main = landing_sink(good, table, f"{checkpoint}/table", trigger, table_name)
    failed = frames.select("decode_error", "topic", "partition", "offset", F.col("timestamp").alias("topic_time"),
                           "key", "value", "chat.*")
    failed = (failed.withColumn("reason", F.coalesce("decode_error", stream_key_reason()))
              .filter(F.col("reason").isNotNull())
              .withColumn("undecodable", F.when(F.col("decode_error").isNotNull(), F.struct("partition", "offset"))))
    once = dedup_in_window(with_processing_clock(failed, replay_clock), window, delay, also=("undecodable",))
    side = file_sink(once.select("reason", "topic", "partition", "offset", "key", "value"), rejects,
                     f"{checkpoint}/rejects", trigger)
    return [main, side]


WINDOW_COPIES_KEYS = ["window_start", *RECORD_FIELDS]


def window_copies(decoded: DataFrame, window: str = "1 minute", delay: str = "5 seconds") -> DataFrame:
    """Distinct chat records per tumbling window with the number of copies
    collapsed into each; an update-mode aggregation whose state for a window
    is evicted once the watermark passes the window's end."""
    return (decoded.withWatermark("proctime", delay)
            .groupBy(F.window("proctime", window).alias("w"), *RECORD_FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .select(F.col("w.start").alias("window_start"), *RECORD_FIELDS, "copies"))


def start_window_copies(topic_stream: DataFrame, registry: wire.SchemaRegistry, out: str, checkpoint: str,
                        trigger: dict, replay_clock: bool = True, delay: str = "5 seconds") -> StreamingQuery:
    """Keep `window_copies` of the decoded chat stream in a changelog."""
    frames = decoded_chat_stream(topic_stream, registry)
    decoded = with_processing_clock(
        frames.filter(F.col("decode_error").isNull()).select(F.col("timestamp").alias("topic_time"), "chat.*"),
        "topic_time" if replay_clock else None)
    return changelog_sink(window_copies(decoded, delay=delay), out, checkpoint, trigger)


def stream_minute_counts(decoded: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Per (stream, UTC minute of the publisher's time): distinct messages
    and records, as an update-mode aggregation with a watermark of `delay`.

    Each group is one stream's minute, so its set of message ids is bounded
    by a minute of chat; state is dropped once the watermark passes.
    """
    ts = parse_event_time(F.col("timestamp"))
    rows = (decoded.withColumn("ts", ts)
            .filter(F.col("ts").isNotNull() & F.col("stream_id").isNotNull() & (F.col("stream_id") != "")))
    return (rows.withWatermark("ts", delay)
            .groupBy("stream_id", F.window("ts", "1 minute").alias("w"))
            .agg(F.collect_set("message_id").alias("_ids"), F.count(F.lit(1)).alias("records"))
            .select("stream_id", F.col("w.start").alias("window_start"),
                    F.size("_ids").cast("bigint").alias("messages"), "records"))


def census_stream(topic_stream: DataFrame) -> DataFrame:
    """Running census per (topic, partition); every measure merges across
    micro-batches, so the final state equals the batch census. Each
    micro-batch's own record and tombstone counts are also reported as
    observed metrics (`census_batch` in the query progress), replacing a
    polling message counter without another scan."""
    observed = topic_stream.observe(
        "census_batch", F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("tombstones"))
    return observed.groupBy("topic", "partition").agg(*census_measures())


def watermarked_event_times(decoded: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Decoded records with `ts` parsed and a watermark of `delay` declared.

    In a stateless query the watermark drops nothing: records with a NULL
    or far older time pass through unchanged.
    """
    return (decoded.withColumn("ts", parse_event_time(F.col("timestamp")))
            .withWatermark("ts", delay))
