"""Jobs over the topic archive: decoding, encoding, checks and reports.
Each takes a session and the folder holding the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chatlake import schemas
from chatlake.functions.keys import TOPIC_PARTITIONS
from chatlake.functions.times import event_date as event_date_of
from chatlake.functions.times import parse_event_time as parse_time
from chatlake.functions.times import processing_time as now_ntz
from chatlake.operators import audit, history, wire
from chatlake.session import new_location, pin_utc
from chatlake.sources.tables import DataFolder
from chatlake.sources.topics import read_topic_bounded

# End of the observed span: streams still live then are measured up to it.
OPEN_STREAM_END = "2026-05-04 00:00:00"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFolder, wire.SchemaRegistry]:
    pin_utc(spark)
    d = DataFolder(spark, data_dir)
    return d, wire.SchemaRegistry.from_table(d.schema_subjects)


def _chat(spark: SparkSession, data_dir: str) -> DataFrame:
    d, reg = _inputs(spark, data_dir)
    return wire.decoded_chat(d.topic_log, reg)


def decode_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat topic values decoded into typed columns."""
    return _chat(spark, data_dir)


def quarantine_undecodable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic values of all topics that do not decode, with bytes and reason,
    written to their own quarantine table (read back here); the decodable
    rows are what the decode jobs carry on with."""
    d, reg = _inputs(spark, data_dir)
    table = new_location(spark, "quarantine")
    wire.quarantine(wire.all_frames(d.topic_log, reg)).write.mode("append").parquet(table)
    return spark.read.schema(
        "topic string, partition int, offset bigint, key binary, value binary, reason string").parquet(table)


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable record re-encoded under its writer schema id; equal
    byte for byte to the original value."""
    d, reg = _inputs(spark, data_dir)
    frames = wire.all_frames(d.topic_log, reg).filter(F.col("decode_error").isNull())
    encoded = wire.encode_values(
        frames, reg,
        {schemas.CHAT_TOPIC: "chat", schemas.NOTIFICATION_TOPIC: "notification", schemas.UPDATE_TOPIC: "update"},
        keep=("topic", "partition", "offset"))
    return encoded.select("topic", "partition", "offset", "value")


def decode_mixed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat records of every schema version read into the latest version; a
    field that a record's own version lacks takes its declared default."""
    d, reg = _inputs(spark, data_dir)
    latest = reg.latest(schemas.subject_of(schemas.CHAT_TOPIC))
    reader = reg.spark_type(latest)
    chat = d.topic_log.filter(F.col("topic") == schemas.CHAT_TOPIC)
    frames = wire.decode_values(chat, reg, {schemas.CHAT_TOPIC: ("record", reader)},
                                reader_schemas={schemas.CHAT_TOPIC: latest})
    return (frames.filter(F.col("decode_error").isNull())
            .select("partition", "offset", "schema_id", "record.*"))


def decode_writer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every topic decoded without a reader schema: each keeps
    exactly its writer schema's fields (as a VARIANT), with the field names."""
    d, reg = _inputs(spark, data_dir)
    frames = wire.decode_values(d.topic_log, reg, {}, keep=("topic", "partition", "offset"), writer_json=True)
    record = F.parse_json("writer_record")
    return (frames.filter(F.col("decode_error").isNull())
            .select("topic", "partition", "offset", "schema_id", record.alias("record"))
            .withColumn("fields", F.sort_array(F.map_keys(
                F.try_variant_get("record", "$", "map<string,variant>")))))


def latest_schema_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema a publisher fetches as latest for each subject."""
    d, _ = _inputs(spark, data_dir)
    return audit.latest_schema_per_subject(d.schema_subjects)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publisher's time text of each chat record as a timestamp."""
    return _chat(spark, data_dir).select("partition", "offset", "timestamp",
                                         parse_time(F.col("timestamp")).alias("ts"))


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC day partition value of each chat record."""
    return _chat(spark, data_dir).select("partition", "offset", "timestamp",
                                         event_date_of(F.col("timestamp")).alias("event_date"))


def processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chat record stamped with the job's wall-clock time."""
    return _chat(spark, data_dir).select("partition", "offset", now_ntz().alias("processing_time"))


def partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record key and its target partition for records of every topic."""
    d, reg = _inputs(spark, data_dir)
    frames = wire.all_frames(d.topic_log, reg, keep=("topic", "partition", "offset"),
                             fields=("broadcaster_user_id", "stream_id"))
    return audit.partition_keys(frames, TOPIC_PARTITIONS)


def project_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat records on the landing columns, time text as source_timestamp."""
    return _chat(spark, data_dir).select("partition", "offset", *schemas.CHAT_FIELDS,
                                         F.col("timestamp").alias("source_timestamp"))


def filter_has_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat records with a stream id ('' counts as present)."""
    return audit.loadable(_chat(spark, data_dir)).select("partition", "offset", "stream_id", "message_id")


def count_loadable(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many chat records a batch load would take, and whether to proceed."""
    return audit.count_loadable(_chat(spark, data_dir))


def preview_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two loadable chat messages shown before a load."""
    return audit.preview_messages(_chat(spark, data_dir))


def declared_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chat record: accepted by the stream table's key, and key copies."""
    return audit.declared_key_report(_chat(spark, data_dir))


def offline_chat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broadcaster, the share of chat published without a stream id."""
    return audit.offline_chat_share(_chat(spark, data_dir))


def repeated_line_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines pasted by at least five chatters of a channel within a minute."""
    return audit.repeated_line_bursts(_chat(spark, data_dir))


def notice_summary_per_broadcaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications per broadcaster and notice type, with resub details."""
    d, reg = _inputs(spark, data_dir)
    topic = schemas.NOTIFICATION_TOPIC
    frames = wire.decode_values(d.topic_log.filter(F.col("topic") == topic), reg,
                                {topic: ("n", schemas.NOTIFICATION_RECORD)})
    rows = frames.filter(F.col("decode_error").isNull()).select("partition", "offset", "n.*")
    return audit.notice_summary(rows)


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    d, reg = _inputs(spark, data_dir)
    topic = schemas.UPDATE_TOPIC
    frames = wire.decode_values(d.topic_log.filter(F.col("topic") == topic), reg,
                                {topic: ("u", schemas.UPDATE_RECORD)})
    return frames.filter(F.col("decode_error").isNull()).select("partition", "offset", "u.*")


def channel_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned title, language, category and labels of each channel."""
    return history.channel_state_history(_updates(spark, data_dir))


def category_time_per_stream(spark: SparkSession, data_dir: str, open_end: str = OPEN_STREAM_END) -> DataFrame:
    """Seconds each stream spent in each category."""
    d, _ = _inputs(spark, data_dir)
    hist = history.channel_state_history(_updates(spark, data_dir))
    return history.category_time_per_stream(d.live_streams, hist, open_end)


def topic_census(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Records, tombstones, offsets, times and bytes per topic partition."""
    d, _ = _inputs(spark, data_dir)
    return audit.topic_census(d.topic_log, start, end)


def sample_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first undecoded record of each topic partition."""
    d, _ = _inputs(spark, data_dir)
    return audit.sample_raw_records(d.topic_log)


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries and repeated values per topic partition."""
    d, _ = _inputs(spark, data_dir)
    return audit.duplicate_record_report(d.topic_log)


def _lags(spark: SparkSession, data_dir: str) -> DataFrame:
    d, reg = _inputs(spark, data_dir)
    return audit.publish_lags(wire.all_frames(d.topic_log, reg, keep=("topic", "partition", "offset", "timestamp"),
                                              fields=("timestamp",)))


def publish_lag_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish-to-append lag per topic and day: exact percentiles and max."""
    return audit.publish_lag_by_topic(_lags(spark, data_dir))


def approx_publish_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish-to-append lag percentiles per topic partition, from sketches."""
    return audit.approx_publish_lag_quantiles(_lags(spark, data_dir))


def scan_topic_bounded(spark: SparkSession, data_dir: str, topic: str = schemas.CHAT_TOPIC) -> DataFrame:
    """One whole topic up to its end offsets at start, undecoded."""
    pin_utc(spark)
    return read_topic_bounded(spark, DataFolder(spark, data_dir).path("topic_log"), topic)


def tumble_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chat record's one-minute window on its replay clock (the topic
    timestamp), as [start, end)."""
    windowed = _chat(spark, data_dir).select("partition", "offset", F.window("topic_time", "1 minute").alias("w"))
    return windowed.select("partition", "offset", F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"))
