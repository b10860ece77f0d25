"""Batch loads of topics into partitioned tables.

The chat load reads the whole chat topic up to its current end, sets aside
what does not decode, keeps records with a stream id, applies the table's
declared key, and appends by broadcaster and day, with a count before (an
empty source cancels the load), a two-row preview, and a count of the whole
table after. The topic is decoded once and persisted for the guard, preview
and write. All counts of the load come from one pass over it, and the rows
appended are counted as they are written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from chatlake import schemas
from chatlake.functions.times import event_date
from chatlake.operators import audit, wire
from chatlake.sinks import tables
from chatlake.sinks.erasure import without_chatters


@dataclass
class LoadResult:
    """What a batch load did. `table` and `rejects` are locations."""

    table: str
    rejects: str
    loadable: int = 0
    appended: int = 0
    key_rejects: int = 0
    quarantined: int = 0
    landed: int = 0
    proceeded: bool = False
    preview: list = field(default_factory=list)


def chat_landing_rows(decoded_chat: DataFrame) -> DataFrame:
    """Decoded chat records projected onto the batch table: the 13 chat
    columns, the timestamp text as `source_timestamp` and its UTC day, plus
    `_offset` for tie-breaking in merges. `color` is not carried."""
    return decoded_chat.select(
        *schemas.CHAT_FIELDS,
        F.col("timestamp").alias("source_timestamp"),
        event_date(F.col("timestamp")).alias("event_date"),
        F.col("offset").alias("_offset"),
    )


# The batch table's declared key: columns that must be present, and the
# partition column that must not be ''.
CHAT_KEY_CHECK = {"not_null": ["broadcaster_user_id", "message_id"], "not_empty": ["broadcaster_user_id"]}


def chat_key_split(rows: DataFrame) -> tables.KeySplit:
    """The batch table's key check: broadcaster and message id present,
    broadcaster not '' (it is a partition column)."""
    return tables.split_declared_key(rows, **CHAT_KEY_CHECK, source="load_chat_batch")


def staged_chat_load(topic_log: DataFrame, registry: wire.SchemaRegistry) -> tuple[DataFrame, DataFrame]:
    """(frames, loadable rows) of a chat load, without writing anything."""
    frames = wire.chat_frames(topic_log, registry, keep=("topic", "partition", "offset", "timestamp", "key", "value"))
    decoded = (frames.filter(F.col("decode_error").isNull())
               .select("partition", "offset", F.col("timestamp").alias("topic_time"), "chat.*"))
    return frames, audit.loadable(decoded)


def load_chat_batch(
    spark: SparkSession,
    topic_log: DataFrame,
    registry: wire.SchemaRegistry,
    table: str,
    rejects: str,
    table_name: str | None = None,
    erased: DataFrame | None = None,
) -> LoadResult:
    """Load the chat topic into the batch table at `table` (appending).

    Rows of chatters in `erased` (`erasure.erased_chatters`) are left out.
    Undecodable values go to `<rejects>/undecodable`, rows failing the key
    check to `<rejects>/key`. Nothing is created or written when no record
    has a stream id.
    """
    result = LoadResult(table=table, rejects=rejects)
    frames, loadable = staged_chat_load(topic_log, registry)
    frames = frames.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        has_stream = F.col("chat.stream_id").isNotNull()
        counts = frames.agg(
            F.count_if(has_stream).alias("loadable"),
            F.count_if(has_stream & tables.key_reason(**CHAT_KEY_CHECK, record="chat").isNotNull()).alias("key_rejects"),
            F.count_if(F.col("decode_error").isNotNull()).alias("quarantined")).first()
        result.loadable = counts["loadable"]
        if result.loadable == 0:
            return result
        result.key_rejects, result.quarantined = counts["key_rejects"], counts["quarantined"]
        result.proceeded = True
        result.preview = audit.preview_messages(loadable).collect()
        if table_name:
            tables.ensure_table(spark, table_name, schemas.CHAT_TABLE, schemas.CHAT_TABLE_PARTITIONS, table,
                                {"declared_key": ",".join(schemas.CHAT_TABLE_KEY), "key_enforced": "false"})
        split = chat_key_split(chat_landing_rows(loadable))
        rows = split.rows.drop("_offset")
        rows = rows if erased is None else without_chatters(rows, erased)
        result.appended = tables.clustered_append(rows, table, schemas.CHAT_TABLE_PARTITIONS)
        result.landed = tables.row_count(spark, table, schemas.CHAT_TABLE)
        if table_name:
            spark.catalog.recoverPartitions(table_name)
        wire.quarantine(frames).write.mode("append").parquet(f"{rejects}/undecodable")
        split.rejects.write.mode("append").parquet(f"{rejects}/key")
        return result
    finally:
        frames.unpersist()


def seed_table(rows: DataFrame, table: str) -> None:
    """Write rows of an existing chat table export as the batch table."""
    tables.clustered_append(rows.select(*schemas.CHAT_TABLE.fieldNames()), table, schemas.CHAT_TABLE_PARTITIONS)


def reload_chat_days(topic_log: DataFrame, registry: wire.SchemaRegistry, table: str) -> None:
    """Reload the chat topic so that every (broadcaster, day) partition it
    has rows for is replaced by exactly those rows; other partitions are
    untouched. Reruns give the same table."""
    _, loadable = staged_chat_load(topic_log, registry)
    rows = chat_key_split(chat_landing_rows(loadable)).rows.drop("_offset")
    tables.load_partitions(rows, table, schemas.CHAT_TABLE_PARTITIONS)


def upsert_chat_by_key(spark: SparkSession, topic_log: DataFrame, registry: wire.SchemaRegistry,
                       table: str, table_root: str, table_name: str | None = None) -> str:
    """Merge newly loaded chat records into the table at `table` on its
    declared key (broadcaster, message id), so each key appears once.

    Parquet has no in-place MERGE, so the merged table is written to a new
    version under `table_root` and readers are swapped to it when complete.
    Returns the new location.
    """
    _, loadable = staged_chat_load(topic_log, registry)
    source = chat_key_split(chat_landing_rows(loadable)).rows
    target = spark.read.schema(schemas.CHAT_TABLE).parquet(table)
    merged = tables.merge_by_key(target, source, schemas.CHAT_TABLE_KEY)
    location = tables.new_version(table_root)
    tables.clustered_append(merged, location, schemas.CHAT_TABLE_PARTITIONS)
    tables.swap_table(spark, table_name, location)
    return location


def notification_landing_rows(frames: DataFrame) -> DataFrame:
    """Decoded notifications with `resub` flattened into its five fields,
    the timestamp text and its UTC day."""
    n = F.col("notification")
    return frames.filter(F.col("decode_error").isNull()).select(
        *[n[c].alias(c) for c in schemas.NOTIFICATION_FIELDS[:12]],
        *[n["resub"][f.name].alias(f.name) for f in schemas.RESUB.fields],
        n["timestamp"].alias("source_timestamp"),
        event_date(n["timestamp"]).alias("event_date"),
    )


def update_landing_rows(frames: DataFrame) -> DataFrame:
    """Decoded channel updates with the timestamp text and its UTC day."""
    u = F.col("update")
    return frames.filter(F.col("decode_error").isNull()).select(
        *[u[c].alias(c) for c in schemas.UPDATE_FIELDS[:9]],
        u["timestamp"].alias("source_timestamp"),
        event_date(u["timestamp"]).alias("event_date"),
    )


def load_topic_table(
    topic_log: DataFrame,
    registry: wire.SchemaRegistry,
    topic: str,
    table: str,
    rejects: str,
    partition_by: list[str],
) -> None:
    """Load the notification or channel-update topic into its table,
    appending by `partition_by`. Undecodable values and rows with an empty
    broadcaster id go to rejects."""
    column, struct, landing = {
        schemas.NOTIFICATION_TOPIC: ("notification", schemas.NOTIFICATION_RECORD, notification_landing_rows),
        schemas.UPDATE_TOPIC: ("update", schemas.UPDATE_RECORD, update_landing_rows),
    }[topic]
    frames = wire.decode_values(topic_log.filter(F.col("topic") == topic), registry, {topic: (column, struct)},
                                keep=("topic", "partition", "offset", "timestamp", "key", "value"))
    frames = frames.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        split = tables.split_declared_key(landing(frames), not_null=["broadcaster_user_id"],
                                          not_empty=["broadcaster_user_id"], source=f"load {topic}")
        tables.clustered_append(split.rows, table, partition_by)
        wire.quarantine(frames).write.mode("append").parquet(f"{rejects}/undecodable")
        split.rejects.write.mode("append").parquet(f"{rejects}/key")
    finally:
        frames.unpersist()


def reconcile(topic_log: DataFrame, registry: wire.SchemaRegistry, result: LoadResult) -> DataFrame:
    """One row reconciling a chat load: topic rows, decoded, quarantined,
    loadable, key rejects and appended. decoded + quarantined = topic rows;
    appended + key rejects = loadable."""
    chat = topic_log.filter(F.col("topic") == schemas.CHAT_TOPIC)
    frames = wire.chat_frames(chat, registry)
    counts = frames.agg(
        F.count(F.lit(1)).alias("topic_rows"),
        F.count_if(F.col("decode_error").isNull()).alias("decoded"),
        F.count_if(F.col("decode_error").isNotNull()).alias("quarantined"),
    )
    return counts.select(
        "topic_rows", "decoded", "quarantined",
        F.lit(result.loadable).cast("bigint").alias("loadable"),
        F.lit(result.key_rejects).cast("bigint").alias("key_rejects"),
        F.lit(result.appended).cast("bigint").alias("appended"),
    )
