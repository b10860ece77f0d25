"""Published topic records decode back to the flattened events they came from."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from chatlake import schemas
from chatlake.functions.keys import key_partition
from chatlake.functions.times import receipt_timestamp
from chatlake.operators import lookup, normalize, wire
from chatlake.plans import feed_jobs, publish
from chatlake.session import new_location
from chatlake.sources.tables import DataFolder
from compare import plain


def test_published_records_round_trip(spark, sf001):
    d = DataFolder(spark, sf001)
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    out = publish.publish_events(d.event_feed, d.live_streams, reg)
    records = out.records
    # Keys decide partitions; values carry the latest schema id of the topic's subject.
    assert records.filter(F.col("partition") != key_partition(F.col("key"))).count() == 0
    ids = {r.topic: r.sid for r in records.select(
        "topic", F.conv(F.hex(F.substring("value", 2, 4)), 16, 10).cast("int").alias("sid")).distinct().collect()}
    for topic, sid in ids.items():
        assert sid == reg.latest(schemas.subject_of(topic))
    decoded = wire.all_frames(records.withColumn("offset", F.lit(0).cast("long"))
                              .withColumn("timestamp", F.current_timestamp()), reg,
                              keep=("topic", "key"))
    assert decoded.filter(F.col("decode_error").isNotNull()).count() == 0

    feed = d.event_feed
    live = lookup.attach_live_stream(feed, d.live_streams)
    chat = normalize.flatten_chat(live).rows.join(
        live.select("delivery_id", "received_at", "stream_id").distinct(), ["delivery_id", "received_at"])
    want = Counter(
        tuple(plain(r[c]) for c in ["stream_id", "message_id", "broadcaster_user_id", "message_text",
                                     "badges", "color", "ts"])
        for r in chat.withColumn("ts", receipt_timestamp(F.col("received_at"))).collect())
    got = Counter(
        tuple(plain(r[c]) for c in ["stream_id", "message_id", "broadcaster_user_id", "message_text",
                                     "badges", "color", "timestamp"])
        for r in decoded.filter(F.col("topic") == schemas.CHAT_TOPIC).select("chat.*").collect())
    assert got == want

    notes = normalize.require_broadcaster(normalize.flatten_notification(live).rows)
    updates = normalize.flatten_channel_update(live).rows
    per_topic = Counter(r.topic for r in records.select("topic").collect())
    assert per_topic[schemas.NOTIFICATION_TOPIC] == notes.count()
    assert per_topic[schemas.UPDATE_TOPIC] == updates.count()
    routed_live = live.filter(F.col("kind").isin("chat", "notification", "update")).count()
    dropped = normalize.flatten_notification(live).rows.count() - notes.count()
    assert records.count() + out.rejects.count() + dropped == routed_live


def test_restarted_stream_adds_nothing(spark, odd):
    root = new_location(spark, "t-publish")
    first = feed_jobs.publish_events_stream(spark, odd, location=root)
    files = sorted(first.inputFiles())
    assert first.count() == feed_jobs.publish_events(spark, odd).count()
    assert sorted(feed_jobs.publish_events_stream(spark, odd, location=root).inputFiles()) == files
