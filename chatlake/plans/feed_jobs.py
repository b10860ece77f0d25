"""Jobs over the raw event feed: checks, flattening, routing, lookups and
publishing. Each job takes a session and the folder holding the input
tables and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chatlake import schemas
from chatlake.operators import feed as feed_ops
from chatlake.operators import lookup, normalize
from chatlake.operators.wire import SchemaRegistry
from chatlake.plans import publish
from chatlake.session import new_location, pin_utc
from chatlake.sources.tables import DataFolder
from chatlake.sources.topics import stream_path
from chatlake.streaming.runner import AVAILABLE_NOW, file_sink, run_to_end


def _data(spark: SparkSession, data_dir: str) -> DataFolder:
    pin_utc(spark)
    return DataFolder(spark, data_dir)


def scan_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed envelopes are usable JSON objects with event and subscription."""
    return feed_ops.scan_event_feed(_data(spark, data_dir).event_feed)


def field_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broadcaster name read with the absent-means-default, null-stays-null rule."""
    return feed_ops.broadcaster_name_states(_data(spark, data_dir).event_feed)


def first_fragment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat message type as the type of the first message fragment."""
    return feed_ops.first_fragment_types(_data(spark, data_dir).event_feed)


def receipt_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt time of every event as the publisher's ISO text."""
    return feed_ops.stamp_receipt(_data(spark, data_dir).event_feed)


def dedup_feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per provider delivery, with its number of copies."""
    return feed_ops.dedup_deliveries(_data(spark, data_dir).event_feed)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that landed more than five minutes behind the feed order."""
    return feed_ops.late_arrivals(_data(spark, data_dir).event_feed)


def _landed_apart(spark: SparkSession, events: DataFrame, reason: str, label: str, only_rejected: list[str],
                  only_accepted: list[str] | None = None, partition_by: list[str] | None = None) -> str:
    """Write events in one pass to a table under the shared folder, in which
    rejected ones (those with a `reason`) have a folder of their own.

    Accepted events go without the columns `only_rejected`, such as the raw
    envelope, and rejected ones without `only_accepted`. Returns the location."""
    table, rejected = new_location(spark, label), F.col(reason).isNotNull()
    apart = {c: F.when(rejected, F.col(c)) for c in only_rejected} | {c: F.when(~rejected, F.col(c)) for c in only_accepted or []}
    (events.withColumn("rejected", rejected).withColumns(apart)
     .write.mode("append").partitionBy("rejected", *(partition_by or [])).parquet(table))
    return table


def _accepted(spark: SparkSession, table: str, columns: DataFrame) -> DataFrame:
    """The accepted events of a table written by `_landed_apart`."""
    schema = schemas.T.StructType([*columns.schema.fields, schemas.T.StructField("rejected", schemas.T.BooleanType())])
    return spark.read.schema(schema).parquet(table).where("NOT rejected").drop("rejected")


def _keep_rejects(spark: SparkSession, out: normalize.Flattened, label: str) -> DataFrame:
    """Land flattened events, the rejected ones with reason and raw envelope; the accepted records read back."""
    return _accepted(spark, _landed_apart(spark, out.staged, "reject_reason", label, ["envelope"]), out.rows)


def flatten_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw chat events as chat records; rejected events kept with a reason."""
    return _keep_rejects(spark, normalize.flatten_chat(_data(spark, data_dir).event_feed), "chat-records")


def flatten_chat_null_as_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw chat events as chat records, explicit nulls read as absent."""
    out = normalize.flatten_chat(_data(spark, data_dir).event_feed, null_as_absent=True)
    return _keep_rejects(spark, out, "chat-records")


def flatten_notification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw notifications as notification records; rejects kept with a reason."""
    out = normalize.flatten_notification(_data(spark, data_dir).event_feed)
    return _keep_rejects(spark, out, "notification-records")


def flatten_channel_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw channel updates as update records; rejects kept with a reason."""
    out = normalize.flatten_channel_update(_data(spark, data_dir).event_feed)
    return _keep_rejects(spark, out, "update-records")


def nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Badges, resub details and labels of accepted events, as typed values,
    landed in a table under the shared folder and read back."""
    feed = _data(spark, data_dir).event_feed
    table = _landed_apart(spark, normalize.nested_values(feed), "reason", "nested-fields", [])
    return _accepted(spark, table, normalize.nested_fields(feed))


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per routed event: accepted, or the first failed check. The rejected
    events are kept with their reason and raw envelope."""
    checked = normalize.conformance(_data(spark, data_dir).event_feed)
    table = _landed_apart(spark, checked, "reason", "conformance", ["channel_id", "envelope"])
    return normalize.conform_records(spark.read.schema(checked.schema).parquet(table))


def require_broadcaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted notifications that carry a non-empty broadcaster id."""
    rows = normalize.flatten_notification(_data(spark, data_dir).event_feed).rows
    return normalize.require_broadcaster(rows).select(
        "delivery_id", "received_at", "broadcaster_user_id", "message_id")


def route_events(spark: SparkSession, data_dir: str, targets: list[str] | None = None) -> DataFrame:
    """Events of the target channels (default: every known login) with their topic."""
    d = _data(spark, data_dir)
    channels = d.channels
    if targets is not None:
        channels = channels.filter(F.col("login").isin(*targets))
    target = lookup.broadcast_if_small(channels.select("channel_id").distinct())
    return normalize.route_events(d.event_feed, target)


def attach_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of live channels stamped with the channel's current stream."""
    d = _data(spark, data_dir)
    return (lookup.attach_live_stream(d.event_feed, d.live_streams)
            .select("delivery_id", "received_at", "kind", "channel_id", "stream_id"))


def attach_stream_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event stamped with the stream live on its channel when received."""
    d = _data(spark, data_dir)
    return (lookup.attach_stream_at_time(d.event_feed, d.live_streams)
            .select("delivery_id", "received_at", "kind", "channel_id", "stream_id"))


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events of live channels as keyed, framed Avro topic records.

    One write under the shared folder holds both the topic archive and the
    rejected events; the result is the archive read back."""
    d = _data(spark, data_dir)
    outcome = publish.publish_outcome(d.event_feed, d.live_streams, SchemaRegistry.from_table(d.schema_subjects))
    records, events = ["key", "value", "partition"], ["delivery_id", "received_at", "kind", "channel_id", "envelope"]
    table = _landed_apart(spark, outcome, "reason", "topics", events, records, ["topic"])
    return _accepted(spark, table, outcome.select("topic", *records))


def publish_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published records written to their topic archive with the partition
    of their key; the archive read back."""
    return publish_events(spark, data_dir)


def publish_events_stream(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                          location: str | None = None) -> DataFrame:
    """`publish_events` run continuously over the feed read as a stream.

    The live-stream and schema tables are static inputs. Records and rejects
    each go through a checkpointed file sink, so a restart neither repeats
    nor loses records. Runs to the end of the present feed and returns the
    published records. Called again with the same `location`, which holds the
    position and the output, it goes on from there; without one, it starts afresh."""
    d = _data(spark, data_dir)
    registry = SchemaRegistry.from_table(d.schema_subjects)
    stream = spark.readStream.schema(schemas.EVENT_FEED).parquet(stream_path(d.path("event_feed")))
    out = publish.publish_events(stream, d.live_streams, registry)
    root = location.rstrip("/") if location else new_location(spark, "publish-stream")
    trig = trigger or AVAILABLE_NOW
    queries = [
        file_sink(out.records, f"{root}/records", f"{root}/checkpoint/records", trig),
        file_sink(out.rejects, f"{root}/rejects", f"{root}/checkpoint/rejects", trig),
    ]
    run_to_end(*queries)
    return (spark.read.schema("topic string, key binary, value binary, partition int")
            .parquet(f"{root}/records"))
