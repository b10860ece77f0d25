"""Jobs that load, rewrite or report on landed tables. Each takes a session
and the folder holding the input tables; tables they write live in new
folders under the shared location (`spark.checkpoint.dir`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chatlake import schemas
from chatlake.operators import audience, reports, wire
from chatlake.plans import batch_load
from chatlake.session import new_location, pin_utc
from chatlake.sinks import erasure, tables
from chatlake.sources.tables import DataFolder, read_landed


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFolder, wire.SchemaRegistry]:
    pin_utc(spark)
    d = DataFolder(spark, data_dir)
    return d, wire.SchemaRegistry.from_table(d.schema_subjects)


def _existing_chat_table(spark: SparkSession, d: DataFolder, label: str) -> str:
    """A batch chat table holding the rows of earlier loads (landed_chat)."""
    table = new_location(spark, label)
    batch_load.seed_table(d.landed_chat, table)
    return table


def load_chat_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load the chat topic into a new chat table; the rows it appended."""
    d, reg = _inputs(spark, data_dir)
    table = new_location(spark, "chat-messages")
    result = batch_load.load_chat_batch(spark, d.topic_log, reg, table, new_location(spark, "load-rejects"))
    if not result.proceeded:
        return spark.createDataFrame([], schemas.CHAT_TABLE)
    return read_landed(spark, table)


def _load_onto_landed(spark: SparkSession, data_dir: str) -> tuple[str, batch_load.LoadResult, DataFolder]:
    d, reg = _inputs(spark, data_dir)
    table = _existing_chat_table(spark, d, "chat-messages")
    result = batch_load.load_chat_batch(spark, d.topic_log, reg, table, new_location(spark, "load-rejects"))
    return table, result, d


def count_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the chat table before a load, appended by it, and after."""
    table, result, d = _load_onto_landed(spark, data_dir)
    before = d.landed_chat.count()
    return spark.createDataFrame(
        [(before, result.appended, result.landed if result.proceeded else before)],
        "before bigint, appended bigint, landed bigint")


def chat_volume_by_broadcaster_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages landed per broadcaster and day after a batch load on top of
    the earlier loads, read back with the table's declared schema."""
    table, _, _ = _load_onto_landed(spark, data_dir)
    return (read_landed(spark, table).groupBy("broadcaster_user_id", "event_date")
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("message_id").alias("distinct_messages")))


def reconcile_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of a chat load from topic rows to appended rows, reconciled."""
    d, reg = _inputs(spark, data_dir)
    result = batch_load.load_chat_batch(spark, d.topic_log, reg, new_location(spark, "chat-messages"),
                                        new_location(spark, "load-rejects"))
    return batch_load.reconcile(d.topic_log, reg, result)


def reload_chat_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat table after reloading the topic's (broadcaster, day)
    partitions over the earlier loads."""
    d, reg = _inputs(spark, data_dir)
    table = _existing_chat_table(spark, d, "chat-messages")
    batch_load.reload_chat_days(d.topic_log, reg, table)
    return read_landed(spark, table)


def upsert_chat_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat table after merging the topic's records on the declared key."""
    d, reg = _inputs(spark, data_dir)
    # A merge leaves the version that it reads as it is, so the earlier loads are read where they are.
    merged = batch_load.upsert_chat_by_key(spark, d.topic_log, reg, d.path("landed_chat"), new_location(spark, "chat-merge"))
    cols = schemas.CHAT_TABLE_KEY + [c for c in schemas.CHAT_TABLE.fieldNames() if c not in schemas.CHAT_TABLE_KEY]
    return read_landed(spark, merged).select(*cols)


def load_notifications_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load the notification topic by broadcaster and day; read back."""
    d, reg = _inputs(spark, data_dir)
    table = new_location(spark, "chat-notifications")
    batch_load.load_topic_table(d.topic_log, reg, schemas.NOTIFICATION_TOPIC, table,
                                new_location(spark, "notification-rejects"), schemas.CHAT_TABLE_PARTITIONS)
    return read_landed(spark, table, schemas.NOTIFICATION_TABLE)


def load_channel_updates_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load the channel-update topic by broadcaster; read back."""
    d, reg = _inputs(spark, data_dir)
    table = new_location(spark, "channel-updates")
    batch_load.load_topic_table(d.topic_log, reg, schemas.UPDATE_TOPIC, table,
                                new_location(spark, "update-rejects"), schemas.UPDATE_TABLE_PARTITIONS)
    return read_landed(spark, table, schemas.UPDATE_TABLE)


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """landed_chat appended twice to an empty chat table (a rerun appends
    again); the table read back."""
    d, _ = _inputs(spark, data_dir)
    table = new_location(spark, "chat-append")
    for _ in range(2):
        tables.clustered_append(d.landed_chat, table, schemas.CHAT_TABLE_PARTITIONS)
    return read_landed(spark, table)


def ensure_table(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """The chat table in the catalog, created with its database if absent and
    filled with the rows of earlier loads; read back by name.

    A table that holds rows already is used as it is, and one with other
    columns is refused. Rows with an empty partition value go to rejects.
    Without a `name`, the table gets a new database of its own.
    """
    d, _ = _inputs(spark, data_dir)
    location = new_location(spark, "chat-catalog")
    name = name or f"raw_{location.rsplit('-', 1)[1]}.chat_messages"
    tables.ensure_table(spark, name, schemas.CHAT_TABLE, schemas.CHAT_TABLE_PARTITIONS, location,
                        {"declared_key": ",".join(schemas.CHAT_TABLE_KEY), "key_enforced": "false"})
    if spark.table(name).isEmpty():
        split = tables.split_declared_key(d.landed_chat, not_null=[], not_empty=schemas.CHAT_TABLE_PARTITIONS,
                                          source=name)
        split.rejects.write.mode("append").parquet(new_location(spark, "catalog-rejects"))
        tables.append_by_name(split.rows, name, schemas.CHAT_TABLE_PARTITIONS)
    return spark.table(name).select(*schemas.CHAT_TABLE.fieldNames())


#: Chatters to erase unless others are given.
ERASED_CHATTERS = ("30418826", "12990321")


def erase_chatters(spark: SparkSession, data_dir: str, chatter_ids: tuple[str, ...] = ERASED_CHATTERS) -> DataFrame:
    """The chat table after erasing some chatters from the rows of earlier
    loads and loading the topic again, which doesn't bring them back."""
    d, reg = _inputs(spark, data_dir)
    table, log = _existing_chat_table(spark, d, "chat-messages"), new_location(spark, "erased-chatters")
    erasure.erase_chatters(spark, table, spark.createDataFrame([(i,) for i in chatter_ids], "chatter_user_id string"), log)
    batch_load.load_chat_batch(spark, d.topic_log, reg, table, new_location(spark, "load-rejects"),
                               erased=erasure.erased_chatters(spark, log))
    return read_landed(spark, table)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A landed chat table read back with its declared schema."""
    d, _ = _inputs(spark, data_dir)
    return read_landed(spark, _existing_chat_table(spark, d, "chat-scan"))


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """landed_chat written clustered by partition value; rows and files per
    partition."""
    d, _ = _inputs(spark, data_dir)
    table = new_location(spark, "chat-clustered")
    tables.clustered_append(d.landed_chat, table, schemas.CHAT_TABLE_PARTITIONS)
    return tables.file_stats(spark, table, schemas.CHAT_TABLE, schemas.CHAT_TABLE_PARTITIONS)


def chatters_per_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, messages, chatters and broadcasters per stream."""
    return reports.chatters_per_stream(_inputs(spark, data_dir)[0].landed_chat)


def approx_chatters_per_broadcaster_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct chatters per broadcaster and day."""
    return reports.approx_chatters_per_broadcaster_day(_inputs(spark, data_dir)[0].landed_chat)


def top_chatters_per_broadcaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active chatters of each broadcaster."""
    return reports.top_chatters(_inputs(spark, data_dir)[0].landed_chat)


def badge_mix_per_broadcaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and chatters per broadcaster and badge set."""
    return reports.badge_mix(_inputs(spark, data_dir)[0].landed_chat)


def message_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and rows per broadcaster, day and message type."""
    return reports.message_type_mix(_inputs(spark, data_dir)[0].landed_chat)


def stream_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stream session's length and the chat it drew."""
    d, _ = _inputs(spark, data_dir)
    return reports.stream_session_stats(d.live_streams, d.landed_chat)


def audience_overlap(spark: SparkSession, data_dir: str, min_shared: int = 2) -> DataFrame:
    """Broadcaster pairs sharing chatters, with Jaccard similarity."""
    return audience.audience_overlap(_inputs(spark, data_dir)[0].landed_chat, min_shared)


def audience_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broadcasters grouped into communities linked by shared audiences."""
    return audience.audience_communities(_inputs(spark, data_dir)[0].landed_chat)


def returning_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stream, the share of its chatters who return in the channel's next stream."""
    d, _ = _inputs(spark, data_dir)
    return reports.returning_chatters(d.live_streams, d.landed_chat)


def new_chatters_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broadcaster and day: chatters, first-time chatters and running total."""
    return reports.new_chatters_per_day(_inputs(spark, data_dir)[0].landed_chat)
