"""Jobs over stream sessions and over what of the topic the chat table holds.
Each takes a session and the folder holding the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake import schemas
from chatlake.operators import chatter_paths, history, keywords, sessions, wire
from chatlake.plans import batch_load
from chatlake.plans.topic_jobs import OPEN_STREAM_END
from chatlake.session import new_location, pin_utc
from chatlake.sources.tables import DataFolder


def _loadable(d: DataFolder) -> DataFrame:
    """The rows that a batch load would append from the topic."""
    _, loadable = batch_load.staged_chat_load(d.topic_log, wire.SchemaRegistry.from_table(d.schema_subjects))
    return batch_load.chat_key_split(batch_load.chat_landing_rows(loadable)).rows.drop("_offset")


def _all_chat(d: DataFolder) -> DataFrame:
    """The rows of earlier loads and those that the topic adds."""
    return d.landed_chat.unionByName(_loadable(d))


def _folder(spark: SparkSession, data_dir: str) -> DataFolder:
    pin_utc(spark)
    return DataFolder(spark, data_dir)


def _decoded(d: DataFolder, topic: str) -> DataFrame:
    """The readable notifications or channel updates of the topic log."""
    record = {schemas.NOTIFICATION_TOPIC: schemas.NOTIFICATION_RECORD, schemas.UPDATE_TOPIC: schemas.UPDATE_RECORD}[topic]
    registry = wire.SchemaRegistry.from_table(d.schema_subjects)
    frames = wire.decode_values(d.topic_log.where(f"topic = '{topic}'"), registry, {topic: ("record", record)})
    return frames.where("decode_error IS NULL").select("partition", "offset", "record.*")


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broadcaster and day, how much of the topic's chat the chat table
    lacks, to decide what to reload."""
    d = _folder(spark, data_dir)
    return sessions.landing_completeness(_loadable(d), d.landed_chat)


def stream_session_chat_rate(spark: SparkSession, data_dir: str, open_end: str = OPEN_STREAM_END) -> DataFrame:
    """Stream sessions ranked by messages per minute, with their busiest minute."""
    d = _folder(spark, data_dir)
    return sessions.session_chat_rate(_all_chat(d), d.live_streams, open_end)


def chat_highlights(spark: SparkSession, data_dir: str, open_end: str = OPEN_STREAM_END) -> DataFrame:
    """The moments in which a stream's chat surged far above its usual rate,
    as candidates for clips."""
    d = _folder(spark, data_dir)
    return sessions.chat_highlights(_all_chat(d), d.live_streams, open_end)


def stream_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat log of each stream session, to replay beside its recording.
    It is written sorted by stream and line, and read back."""
    d = _folder(spark, data_dir)
    lines, table = sessions.stream_transcripts(_all_chat(d), d.live_streams), new_location(spark, "transcripts")
    lines.repartitionByRange("stream_id", "line").sortWithinPartitions("stream_id", "line").write.parquet(table)
    return spark.read.schema(lines.schema).parquet(table)


def notice_stream_totals(spark: SparkSession, data_dir: str, open_end: str = OPEN_STREAM_END) -> DataFrame:
    """Subscriptions, resubscriptions and gifts of each stream session, by the
    category being streamed at that time."""
    d = _folder(spark, data_dir)
    versions = history.channel_state_history(_decoded(d, schemas.UPDATE_TOPIC))
    return sessions.notice_stream_totals(_decoded(d, schemas.NOTIFICATION_TOPIC), versions, d.live_streams, open_end)


def chat_before_subscribing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long and how much each new subscriber had chatted in the channel
    before, to see what leads viewers to subscribe."""
    d = _folder(spark, data_dir)
    return chatter_paths.chat_before_subscribing(_all_chat(d), _decoded(d, schemas.NOTIFICATION_TOPIC))


def audience_flow(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """To which channels a channel's chatters move on when its streams end, to
    choose partners for raids and joint streams."""
    d = _folder(spark, data_dir)
    return chatter_paths.audience_flow(_all_chat(d), d.live_streams, minutes)


def stream_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stream's chat was about: the ten words or emotes that set it apart."""
    d = _folder(spark, data_dir)
    return keywords.stream_keywords(_all_chat(d), d.live_streams)
