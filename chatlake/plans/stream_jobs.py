"""Streaming jobs. Each reads its source as a stream, runs to the end of
what is present (`availableNow`, unless a trigger is given) and returns its
sink read back.

Output and checkpoint lie in `location`. A job called again with the same
location goes on from its saved position and adds only what is new; without
one, each call starts afresh in a new folder of the shared root. A micro-batch
of a topic takes about `MICRO_BATCH_BYTES` of files, so a failure late in a long
replay repeats little."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chatlake import schemas
from chatlake.functions.times import processing_time
from chatlake.operators import wire
from chatlake.session import new_location, pin_utc
from chatlake.sinks import tables
from chatlake.sources.tables import DataFolder, read_landed
from chatlake.sources.topics import ARCHIVE, replay_disorder, stream_path, stream_topic, stream_topic_tail
from chatlake.streaming import jobs
from chatlake.streaming.replay import ROWS_PER_RANGE, copy_in_time_order
from chatlake.streaming.runner import AVAILABLE_NOW, changelog_sink, file_sink, read_latest, run_to_end

# Commit intervals for continuous use: pass as `trigger` to run the ingest
# jobs live instead of to the end of the present input.
INGEST_TRIGGER = {"processingTime": "5 minutes"}
DEDUP_TRIGGER = {"processingTime": "1 minute"}
MICRO_BATCH_BYTES = 64 * 1024**3
# How much later than its publisher's time a record may be appended to the topic.
APPEND_LAG_SECONDS = 2 * 3600


def _setup(spark: SparkSession, data_dir: str, label: str, location: str | None):
    pin_utc(spark)
    d = DataFolder(spark, data_dir)
    return d, location.rstrip("/") if location else new_location(spark, label)


def _topic_stream(spark: SparkSession, d: DataFolder, topic: str | None = None,
                  batch_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
    return stream_topic(spark, d.path("topic_log"), topic, max_bytes_per_trigger=batch_bytes)


def _chat_replay(spark: SparkSession, d: DataFolder, root: str, trigger: dict | None, batch_bytes: int = MICRO_BATCH_BYTES,
                 rows_per_range: int = ROWS_PER_RANGE, least: int = 5) -> tuple[DataFrame, str]:
    """The chat topic as a stream in time order, and the watermark delay with which it drops no row.

    With a `trigger`, the job may go on for as long as files arrive, so it reads the
    topic itself, in the files' order. Keep to one of the two ways at a location."""
    ordered = d.path("topic_log")
    if not trigger:
        ordered = copy_in_time_order(spark, ordered, schemas.CHAT_TOPIC, f"{root}/in-time-order", rows_per_range)
    stream = stream_topic(spark, ordered, max_bytes_per_trigger=batch_bytes)
    return stream, f"{least + replay_disorder(spark, ordered)} seconds"


def scan_topic_resume(spark: SparkSession, data_dir: str, topic: str = schemas.CHAT_TOPIC,
                      trigger: dict | None = None, location: str | None = None) -> DataFrame:
    """A topic streamed from the saved position (or the beginning) into a
    file sink; the rows read back."""
    d, root = _setup(spark, data_dir, "topic-resume", location)
    q = file_sink(_topic_stream(spark, d, topic), f"{root}/rows", f"{root}/checkpoint", trigger or AVAILABLE_NOW)
    run_to_end(q)
    return spark.read.schema(schemas.TOPIC_ARCHIVE).parquet(f"{root}/rows")


def restartable_ingest(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                       location: str | None = None) -> DataFrame:
    """The whole topic archive copied unchanged into a file sink, resumable."""
    d, root = _setup(spark, data_dir, "topic-copy", location)
    q = file_sink(_topic_stream(spark, d), f"{root}/rows", f"{root}/checkpoint", trigger or AVAILABLE_NOW)
    run_to_end(q)
    return spark.read.schema(schemas.TOPIC_ARCHIVE).parquet(f"{root}/rows")


def ingest_chat_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                       location: str | None = None) -> DataFrame:
    """Chat topic appended continuously into the stream table; read back."""
    d, root = _setup(spark, data_dir, "chat-stream", location)
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    qs = jobs.ingest_chat_stream(_topic_stream(spark, d), reg, f"{root}/table", f"{root}/rejects",
                                 f"{root}/checkpoint", trigger or AVAILABLE_NOW)
    run_to_end(*qs)
    return read_landed(spark, f"{root}/table", schemas.CHAT_STREAM_TABLE)


def ingest_chat_dedup(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                      location: str | None = None, batch_bytes: int = MICRO_BATCH_BYTES,
                      delay: str | None = None, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Replay of the chat topic with one copy per record per minute window
    (the topic timestamp standing in for processing time); read back.

    The topic is replayed in time order, range by range, and the watermark waits
    for about one range: windows close during the replay, and the way files are
    dealt into micro-batches changes nothing. Give `delay` where
    files with still older records will arrive after this run; such a file
    otherwise makes the next run fail instead of losing its rows unseen."""
    d, root = _setup(spark, data_dir, "chat-dedup", location)
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    stream, wait = _chat_replay(spark, d, root, trigger, batch_bytes, rows_per_range)
    qs = jobs.ingest_chat_dedup(stream, reg, f"{root}/table", f"{root}/rejects", f"{root}/checkpoint",
                                trigger or AVAILABLE_NOW, delay=delay or wait)
    run_to_end(*qs, refuse_late=True)
    return read_landed(spark, f"{root}/table", schemas.CHAT_DEDUP_TABLE)


def ingest_chat_live(spark: SparkSession, topic_log: str, subjects: DataFrame, table_name: str, location: str,
                     fmt: str = ARCHIVE, trigger: dict | None = None, replay_clock: str | None = None,
                     delay: str | None = None) -> DataFrame:
    """Chat that arrives from now on, appended to a catalog table with one copy
    per record per minute window; the table read by name.

    The first start creates the database and the table if absent, and skips
    what the topic (a folder, or the brokers with `fmt` "kafka") already holds.
    A later start with the same table and `location` goes on from the saved
    position: a stop neither loses nor repeats rows, and without new ones a start
    adds nothing. `location` holds the table's files, the position and the
    rejected records.

    `trigger` says how often to commit; without one, the job stops at the end of
    what is present. Windows are on the processing time, or on the topic time
    with `replay_clock` "topic_time". Then the watermark waits as long as the
    archive's files step back in time, unless `delay` is given, and a row that
    comes later still makes the job fail.
    """
    pin_utc(spark)
    root = location.rstrip("/")
    tables.ensure_table(spark, table_name, schemas.CHAT_DEDUP_TABLE, schemas.CHAT_STREAM_PARTITIONS, f"{root}/table",
                        {"declared_key": ",".join(schemas.CHAT_STREAM_KEY), "key_enforced": "false"})
    disorder = replay_disorder(spark, topic_log) if replay_clock and not delay else 0
    tail = stream_topic_tail(spark, topic_log, schemas.CHAT_TOPIC, f"{root}/start-offsets", fmt)
    qs = jobs.ingest_chat_dedup(tail, wire.SchemaRegistry.from_table(subjects), f"{root}/table", f"{root}/rejects",
                                f"{root}/checkpoint", trigger or AVAILABLE_NOW, replay_clock=replay_clock,
                                delay=delay or f"{5 + disorder} seconds", table_name=table_name)
    run_to_end(*qs, refuse_late=True)
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name).select(*schemas.CHAT_DEDUP_TABLE.fieldNames())


def dedup_in_window(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                    location: str | None = None, batch_bytes: int = MICRO_BATCH_BYTES,
                    delay: str | None = None, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Distinct chat records per minute window with their copy counts; order
    and `delay` as in `ingest_chat_dedup`."""
    d, root = _setup(spark, data_dir, "window-copies", location)
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    stream, wait = _chat_replay(spark, d, root, trigger, batch_bytes, rows_per_range)
    q = jobs.start_window_copies(stream, reg, f"{root}/changes", f"{root}/checkpoint", trigger or AVAILABLE_NOW,
                                 delay=delay or wait)
    run_to_end(q, refuse_late=True)
    schema = schemas.T.StructType(
        [schemas.T.StructField("window_start", schemas.T.TimestampType())]
        + [schemas.CHAT_RECORD[c] for c in jobs.RECORD_FIELDS]
        + [schemas.T.StructField("copies", schemas.T.LongType())])
    return read_latest(spark, f"{root}/changes", schema, jobs.WINDOW_COPIES_KEYS)


def append_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                  location: str | None = None) -> DataFrame:
    """landed_chat read as a stream and appended by (broadcaster, stream);
    rows with an empty partition value go to rejects. The table read back."""
    d, root = _setup(spark, data_dir, "chat-append-stream", location)
    stream = spark.readStream.schema(schemas.CHAT_TABLE).parquet(stream_path(d.path("landed_chat")))
    split = tables.split_declared_key(stream, not_null=schemas.CHAT_STREAM_PARTITIONS,
                                      not_empty=schemas.CHAT_STREAM_PARTITIONS, source="append_stream")
    rows = split.rows.select(*schemas.CHAT_FIELDS, "source_timestamp", processing_time().alias("processing_time"),
                             jobs.write_block(F.col("_metadata.row_index"), F.col("_metadata.file_path")))
    trig = trigger or AVAILABLE_NOW
    qs = [
        jobs.landing_sink(rows, f"{root}/table", f"{root}/checkpoint/table", trig),
        file_sink(split.rejects, f"{root}/rejects", f"{root}/checkpoint/rejects", trig),
    ]
    run_to_end(*qs)
    return read_landed(spark, f"{root}/table", schemas.CHAT_STREAM_TABLE)


def _decoded_stream(spark: SparkSession, d: DataFolder, topic_stream: DataFrame | None = None) -> DataFrame:
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    frames = jobs.decoded_chat_stream(_topic_stream(spark, d) if topic_stream is None else topic_stream, reg)
    return frames.filter(F.col("decode_error").isNull()).select(
        "partition", "offset", F.col("timestamp").alias("topic_time"), "chat.*")


def event_time_watermark(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                         location: str | None = None) -> DataFrame:
    """Decoded chat stream with a 5-second watermark on the publisher's
    time; a stateless query, so every record comes through."""
    d, root = _setup(spark, data_dir, "event-time", location)
    rows = jobs.watermarked_event_times(_decoded_stream(spark, d)).select("partition", "offset", "ts")
    run_to_end(file_sink(rows, f"{root}/rows", f"{root}/checkpoint", trigger or AVAILABLE_NOW))
    return spark.read.schema("partition int, offset bigint, ts timestamp").parquet(f"{root}/rows")


def processing_clock(spark: SparkSession, data_dir: str, replay: bool = True,
                     trigger: dict | None = None,
                     location: str | None = None) -> DataFrame:
    """Decoded chat stream with its processing-time attribute: the topic
    timestamp in a replay, the micro-batch time otherwise."""
    d, root = _setup(spark, data_dir, "processing-clock", location)
    rows = jobs.with_processing_clock(_decoded_stream(spark, d), "topic_time" if replay else None)
    rows = rows.select("partition", "offset", "proctime")
    run_to_end(file_sink(rows, f"{root}/rows", f"{root}/checkpoint", trigger or AVAILABLE_NOW))
    return spark.read.schema("partition int, offset bigint, proctime timestamp").parquet(f"{root}/rows")


def messages_per_stream_minute(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                               location: str | None = None, delay: str | None = None) -> DataFrame:
    """Per-stream chat counts in one-minute windows of the publisher's time,
    kept as a changelog of window rows; the latest row per window. Rows that come
    after their window closed make the run fail; order and `delay` as in `ingest_chat_dedup`."""
    d, root = _setup(spark, data_dir, "stream-minutes", location)
    stream, wait = _chat_replay(spark, d, root, trigger, least=APPEND_LAG_SECONDS)
    counts = jobs.stream_minute_counts(_decoded_stream(spark, d, stream), delay or wait)
    q = changelog_sink(counts, f"{root}/changes", f"{root}/checkpoint", trigger or AVAILABLE_NOW)
    run_to_end(q, refuse_late=True)
    schema = schemas.T.StructType.fromDDL(
        "stream_id string, window_start timestamp, messages bigint, records bigint")
    return read_latest(spark, f"{root}/changes", schema, ["stream_id", "window_start"])


def topic_census_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                        location: str | None = None) -> DataFrame:
    """Running census per topic partition over the topic stream."""
    d, root = _setup(spark, data_dir, "census-stream", location)
    q = changelog_sink(jobs.census_stream(_topic_stream(spark, d)), f"{root}/changes",
                            f"{root}/checkpoint", trigger or AVAILABLE_NOW)
    run_to_end(q)
    schema = schemas.T.StructType.fromDDL(
        "topic string, partition int, records bigint, tombstones bigint, min_offset bigint, max_offset bigint,"
        " first_time timestamp, last_time timestamp, bytes bigint")
    return read_latest(spark, f"{root}/changes", schema, ["topic", "partition"])
