"""Publishing raw events as keyed, schema-framed Avro topic records.

One pass over the feed: keep the three routed kinds, stamp the channel's
live stream (broadcast join), flatten each kind by its rules in a single
projection, drop notifications without a broadcaster, then encode every
record in one Arrow batch pass under the latest schema of its topic's
subject. The key '<broadcaster>_<stream>' decides the topic partition, so a
stream's records stay on one partition.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from chatlake import schemas
from chatlake.functions.json_fields import member, text
from chatlake.functions.keys import TOPIC_PARTITIONS, key_partition, partition_key
from chatlake.functions.times import receipt_timestamp
from chatlake.operators import normalize as N
from chatlake.operators.lookup import attach_live_stream
from chatlake.operators.wire import SchemaRegistry, encode_values


class Published(NamedTuple):
    """Topic records (topic, key, value, partition) and rejected events."""

    records: DataFrame
    rejects: DataFrame


def _record(struct: "schemas.T.StructType", cols: dict[str, Column]) -> Column:
    return F.struct(*[cols[f.name].cast(f.dataType).alias(f.name) for f in struct.fields])


def publish_frame(feed: DataFrame, live_streams: DataFrame, registry: SchemaRegistry,
                  partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Routed, joined events with their record struct, topic, schema id,
    key, partition, reject reason (NULL when the record is published) and
    `_dropped` (notifications without a broadcaster, which leave no trace).

    No filter is applied here: a filter on the reject reason would be pushed
    down to the scan with every field rule inlined into one condition, too
    large for code generation. Callers filter after encoding."""
    v = F.col("_v")
    kind = F.col("kind")
    stamp = receipt_timestamp(F.col("received_at"))
    common = {"stream_id": F.col("stream_id"), "timestamp": stamp}
    chat = _record(schemas.CHAT_RECORD, {**N.chat_columns(v), **common})
    note = _record(schemas.NOTIFICATION_RECORD, {**N.notification_columns(v), **common})
    upd = _record(schemas.UPDATE_RECORD, {**N.update_columns(v), **common})
    broadcaster = text(member(v, "$.event.broadcaster_user_id"))
    topic = (F.when(kind == N.CHAT, F.lit(schemas.CHAT_TOPIC))
             .when(kind == N.NOTIFICATION, F.lit(schemas.NOTIFICATION_TOPIC))
             .otherwise(F.lit(schemas.UPDATE_TOPIC)))
    latest = {t: registry.latest(schemas.subject_of(t)) for t in schemas.TOPIC_RECORDS}
    schema_id = (F.when(kind == N.CHAT, F.lit(latest[schemas.CHAT_TOPIC]))
                 .when(kind == N.NOTIFICATION, F.lit(latest[schemas.NOTIFICATION_TOPIC]))
                 .otherwise(F.lit(latest[schemas.UPDATE_TOPIC])))
    no_broadcaster = (kind == N.NOTIFICATION) & (broadcaster.isNull() | (broadcaster == ""))
    key = partition_key(broadcaster, F.col("stream_id"))
    routed = feed.filter(kind.isin(*N.KINDS))
    joined = N.with_envelope(attach_live_stream(routed, live_streams))
    staged = joined.select(
        "delivery_id", "received_at", "kind", "channel_id", "envelope", "_v", "stream_id",
        N.reject_reason_by_kind(v).alias("reason"),
        no_broadcaster.alias("_dropped"),
    ).select(
        "delivery_id", "received_at", "kind", "channel_id", "envelope", "reason", "_dropped",
        topic.alias("topic"), schema_id.alias("schema_id"),
        F.encode(key, "UTF-8").alias("key"),
        # Only accepted, published events carry a record to encode.
        F.when(F.col("reason").isNull() & ~F.col("_dropped") & (kind == N.CHAT), chat).alias("chat"),
        F.when(F.col("reason").isNull() & ~F.col("_dropped") & (kind == N.NOTIFICATION), note).alias("notification"),
        F.when(F.col("reason").isNull() & ~F.col("_dropped") & (kind == N.UPDATE), upd).alias("update"),
    )
    return staged.withColumn("partition", key_partition(F.col("key"), partitions))


def publish_events(feed: DataFrame, live_streams: DataFrame, registry: SchemaRegistry,
                   partitions: int = TOPIC_PARTITIONS) -> Published:
    """Raw events of live channels to topic records, one per accepted event,
    plus the rejected events with a reason. Not routed, not live, and
    notifications without a broadcaster are dropped without a trace. No
    deduplication: an event landed twice is published twice."""
    outcome = publish_outcome(feed, live_streams, registry, partitions)
    records = outcome.filter(F.col("reason").isNull()).select("topic", "key", "value", "partition")
    rejects = (outcome.filter(F.col("reason").isNotNull())
               .select("delivery_id", "received_at", "kind", "channel_id", "reason", "envelope"))
    return Published(records, rejects)


def publish_outcome(feed: DataFrame, live_streams: DataFrame, registry: SchemaRegistry,
                    partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Every routed, joined event with its encoded record or its reject
    reason, from one encoding pass."""
    staged = publish_frame(feed, live_streams, registry, partitions)
    encoded = encode_values(
        staged, registry,
        {schemas.CHAT_TOPIC: "chat", schemas.NOTIFICATION_TOPIC: "notification", schemas.UPDATE_TOPIC: "update"},
        keep=("delivery_id", "received_at", "kind", "channel_id", "envelope", "topic", "key", "partition",
              "reason", "_dropped"))
    # Filtering after the Arrow step keeps the field rules in one projection.
    return (encoded.filter(F.col("reason").isNotNull() | ~F.col("_dropped"))
            .withColumn("reason", F.coalesce(F.col("reason"), F.col("encode_error")))
            .drop("encode_error", "_dropped"))


def write_topic_records(records: DataFrame, sink: str, fmt: str = "archive",
                        kafka_options: dict[str, str] | None = None) -> None:
    """Write (topic, key, value, partition) rows to their topics.

    Kafka honours the explicit `partition` column, so one key always lands
    on one partition whatever the client's own hash. The archive keeps the
    same columns in one folder per topic; each task writes the rows it has, so
    neither a busy partition nor their number limits the write. Offsets are
    the sink's business and are not invented here.
    """
    if fmt == "kafka":
        writer = records.write.format("kafka").option("kafka.bootstrap.servers", sink)
        for k, val in (kafka_options or {}).items():
            writer = writer.option(k, val)
        writer.save()
        return
    records.write.mode("append").partitionBy("topic").parquet(sink)


def read_topic_records(spark, sink: str) -> DataFrame:
    """Records written to an archive by `write_topic_records`."""
    return (spark.read.schema("key binary, value binary, partition int, topic string").parquet(sink)
            .select("topic", "key", "value", "partition"))
