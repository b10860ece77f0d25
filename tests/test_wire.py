"""Bulk decode, quarantine and encode on the topic archive."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatlake import schemas
from chatlake.operators import wire
from chatlake.plans import topic_jobs
from chatlake.sources.tables import DataFolder


def test_decoded_plus_quarantined_is_every_row(spark, sf001):
    d = DataFolder(spark, sf001)
    total = d.topic_log.count()
    decoded = wire.all_frames(d.topic_log, wire.SchemaRegistry.from_table(d.schema_subjects)) \
        .filter(F.col("decode_error").isNull()).count()
    quarantined = topic_jobs.quarantine_undecodable(spark, sf001)
    assert decoded + quarantined.count() == total
    reasons = {r[0] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {wire.NULL_VALUE, wire.SHORT_FRAME, wire.BAD_MAGIC, wire.UNKNOWN_SCHEMA, wire.BAD_BODY}


def test_reencoding_gives_the_original_bytes(spark, sf001):
    d = DataFolder(spark, sf001)
    again = topic_jobs.encode_records(spark, sf001).alias("e")
    orig = d.topic_log.alias("o")
    joined = again.join(orig, ["topic", "partition", "offset"])
    assert joined.count() == again.count() > 0
    assert joined.filter(F.col("e.value") != F.col("o.value")).count() == 0


def test_partition_key_matches_stored_key_and_partition(spark, sf001):
    d = DataFolder(spark, sf001)
    keys = topic_jobs.partition_key(spark, sf001).alias("k")
    stored = d.topic_log.filter(F.col("key").isNotNull()).alias("t")
    j = keys.join(stored, ["topic", "partition", "offset"])
    assert j.count() > 0
    assert j.filter(F.col("k.partition_key") != F.decode(F.col("t.key"), "UTF-8")).count() == 0
    assert j.filter(F.col("k.target_partition") != F.col("partition")).count() == 0


def test_mixed_versions_fill_color_with_null(spark, sf001):
    rows = topic_jobs.decode_mixed_versions(spark, sf001)
    assert rows.columns[-1] == "color"
    assert rows.filter((F.col("schema_id") == 1) & F.col("color").isNotNull()).count() == 0
    assert rows.count() == topic_jobs.decode_topic(spark, sf001).count()


def test_writer_fields_follow_the_writer_schema(spark, sf001):
    rows = topic_jobs.decode_writer_fields(spark, sf001)
    by_id = {r["schema_id"]: r["fields"] for r in rows.select("schema_id", "fields").distinct().collect()}
    assert "color" in by_id[4] and "color" not in by_id[1]


def test_time_text_rules(spark):
    texts = ["2026-04-14T12:21:40.155726", "2026-04-14 12:21:40", "2026-04-14T12:21:40Z",
             "2026-04-14T12:21:40.1Z", "N/A", "", "1776489894", "0000-00-00T00:00:00",
             "2026-02-30T00:00:00", " 2026-04-14T12:21:40", "2026-04-14T12:21:60", "2026"]
    from chatlake.functions.times import event_date, parse_event_time
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r[0]: (r[1], r[2]) for r in df.select("t", parse_event_time(F.col("t")).cast("string"),
                                                 event_date(F.col("t"))).collect()}
    assert got["2026-04-14T12:21:40.155726"] == ("2026-04-14 12:21:40.155726", "2026-04-14")
    assert got["2026-04-14 12:21:40"][1] == "2026-04-14"
    assert got["2026-04-14T12:21:40.1Z"][0] == "2026-04-14 12:21:40.1"
    for bad in ["N/A", "", "1776489894", "0000-00-00T00:00:00", "2026-02-30T00:00:00",
                " 2026-04-14T12:21:40", "2026-04-14T12:21:60", "2026"]:
        assert got[bad] == (None, None), bad


def test_schema_registry_latest():
    reg = wire.SchemaRegistry(((1, "chat-messages-value", 1, "{}"), (4, "chat-messages-value", 2, "{}")))
    assert reg.latest(schemas.subject_of(schemas.CHAT_TOPIC)) == 4


def test_exact_percentiles_match_spark_percentile(spark):
    from chatlake.operators.quantiles import exact_percentiles
    import random
    rnd = random.Random(7)
    rows = [("a", rnd.randint(-5_000_000, 90_000_000_000)) for _ in range(3000)]
    rows += [("b", v) for v in [5, 5, 5, -3, 10**12, 7]] + [("c", 42)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: (r.n, r.p50, r.p99) for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99},
                                                               buckets=16).collect()}
    want = {r.g: (r.n, r.p50, r.p99) for r in df.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("v", 0.5).alias("p50"),
        F.percentile("v", 0.99).alias("p99")).collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][0] == want[g][0]
        assert abs(got[g][1] - want[g][1]) <= 1e-6 * max(1, abs(want[g][1]))
        assert abs(got[g][2] - want[g][2]) <= 1e-6 * max(1, abs(want[g][2]))


def test_publish_lag_percentiles_are_exact(spark, sf001):
    from chatlake.plans import topic_jobs
    from chatlake.operators import audit
    got = {(r.topic, r.day): (r.records, r.p50_ms, r.p99_ms) for r in topic_jobs.publish_lag_by_topic(spark, sf001).collect()}
    lags = topic_jobs._lags(spark, sf001)
    want = {(r.topic, r.day): (r.records, r.p50, r.p99) for r in lags.groupBy(
        "topic", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.percentile("lag_ms", 0.5).alias("p50"),
        F.percentile("lag_ms", 0.99).alias("p99")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert abs(got[k][1] - want[k][1]) < 1e-6 and abs(got[k][2] - want[k][2]) < 1e-6
    del audit
