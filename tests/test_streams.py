"""Streams: restarts neither lose nor repeat rows, and equal the batch result."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from chatlake import schemas
from chatlake.operators import wire
from chatlake.session import new_location
from chatlake.sources.tables import DataFolder, read_landed
from chatlake.sources.topics import stream_topic
from chatlake.streaming import jobs
from chatlake.streaming.runner import AVAILABLE_NOW, changelog_sink, read_latest, run_to_end
from compare import plain


def _split_archive(spark, d, parts):
    """The topic archive written as one file per time slice, in time order."""
    root = new_location(spark, "t-archive")
    log = d.topic_log.withColumn("_slice", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("timestamp", "topic", "partition", "offset")))
    for i in range(1, parts + 1):
        log.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(root + "/all")
    return log, root


def _counter(df, cols):
    return Counter(tuple(plain(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_ingest_restart_is_exactly_once(spark, sf001):
    d = DataFolder(spark, sf001)
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    log, root = _split_archive(spark, d, 3)
    staged = new_location(spark, "t-staged")
    table, rejects, ck = f"{root}/table", f"{root}/rejects", f"{root}/ck"
    files = sorted(p for p in __import__("os").listdir((root + "/all").replace("file:", "")) if p.endswith(".parquet"))
    import shutil
    import os
    os.makedirs(staged, exist_ok=True)
    for step, name in enumerate(files):
        shutil.copy(os.path.join(root, "all", name), os.path.join(staged, name))
        src = stream_topic(spark, staged, max_files_per_trigger=1)
        run_to_end(*jobs.ingest_chat_stream(src, reg, table, rejects, ck, AVAILABLE_NOW))
    src = stream_topic(spark, staged)
    run_to_end(*jobs.ingest_chat_stream(src, reg, table, rejects, ck, AVAILABLE_NOW))
    got = read_landed(spark, table, schemas.CHAT_STREAM_TABLE)
    decoded = wire.decoded_chat(d.topic_log, reg)
    want = decoded.filter(F.col("broadcaster_user_id").isNotNull() & (F.col("broadcaster_user_id") != "")
                          & F.col("stream_id").isNotNull() & (F.col("stream_id") != "")
                          & F.col("message_id").isNotNull()) \
        .withColumnRenamed("timestamp", "source_timestamp")
    cols = schemas.CHAT_FIELDS + ["source_timestamp"]
    assert _counter(got, cols) == _counter(want, cols)
    chat_rows = d.topic_log.filter(F.col("topic") == schemas.CHAT_TOPIC).count()
    assert got.count() + spark.read.parquet(rejects).count() == chat_rows


def test_window_dedup_and_copies(spark, sf001):
    d = DataFolder(spark, sf001)
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    root = new_location(spark, "t-window")
    run_to_end(jobs.start_window_copies(stream_topic(spark, d.path("topic_log")), reg, f"{root}/changes",
                                       f"{root}/ck", AVAILABLE_NOW))
    schema = schemas.T.StructType([schemas.T.StructField("window_start", schemas.T.TimestampType())]
                                  + [schemas.CHAT_RECORD[c] for c in jobs.RECORD_FIELDS]
                                  + [schemas.T.StructField("copies", schemas.T.LongType())])
    got = read_latest(spark, f"{root}/changes", schema, jobs.WINDOW_COPIES_KEYS)
    decoded = wire.decoded_chat(d.topic_log, reg).withColumn("window_start", F.date_trunc("minute", "topic_time"))
    want = decoded.groupBy("window_start", *jobs.RECORD_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    cols = ["window_start", *jobs.RECORD_FIELDS, "copies"]
    assert _counter(got, cols) == _counter(want, cols)


def test_census_stream_equals_batch(spark, sf001):
    from chatlake.operators.audit import topic_census
    d = DataFolder(spark, sf001)
    log, root = _split_archive(spark, d, 3)
    q = changelog_sink(jobs.census_stream(stream_topic(spark, root + "/all", max_files_per_trigger=1)),
                       f"{root}/changes", f"{root}/ck", AVAILABLE_NOW)
    run_to_end(q)
    schema = schemas.T.StructType.fromDDL(
        "topic string, partition int, records bigint, tombstones bigint, min_offset bigint, max_offset bigint,"
        " first_time timestamp, last_time timestamp, bytes bigint")
    got = read_latest(spark, f"{root}/changes", schema, ["topic", "partition"])
    cols = schema.fieldNames()
    assert _counter(got, cols) == _counter(topic_census(d.topic_log), cols)
    per_batch = [p["observedMetrics"]["census_batch"]["records"] for p in q.recentProgress
                 if p.get("observedMetrics")]
    assert sum(per_batch) == d.topic_log.count()


def test_window_dedup_boundaries_and_state_eviction(spark, tmp_path):
    """Five micro-batches of record@second on the window clock."""
    import datetime as dt
    from chatlake.streaming.runner import file_sink
    base = dt.datetime(2026, 4, 20, 12, 0, 0)
    batches = [[("a", 1), ("a", 20), ("b", 59)], [("a", 40), ("b", 61)], [("c", 130)], [("d", 131)],
               [("late", 2)]]
    src = tmp_path / "src"
    for i, batch in enumerate(batches):
        rows = [tuple([None, None, None, m] + [None] * 8 + ["", [], base + dt.timedelta(seconds=s)])
                for m, s in batch]
        ordered = ["stream_id", "subscription_id", "subscription_type", "message_id", "broadcaster_user_id",
                   "broadcaster_user_name", "broadcaster_user_login", "chatter_user_id", "chatter_user_name",
                   "chatter_user_login", "message_text", "message_type", "timestamp", "badges", "proctime"]
        spark.createDataFrame(rows, ", ".join(
            f"{c} {'array<struct<set_id:string,id:string,info:string>>' if c == 'badges' else 'timestamp' if c == 'proctime' else 'string'}"
            for c in ordered)).coalesce(1).write.parquet(str(src / f"b{i}"))
    stream = (spark.readStream.schema(spark.read.parquet(str(src / "b0")).schema)
              .option("maxFilesPerTrigger", 1).parquet(str(src / "*")))
    out = jobs.dedup_in_window(stream).select("message_id", F.col("w.start").alias("ws"))
    q = file_sink(out, str(tmp_path / "out"), str(tmp_path / "ck"), AVAILABLE_NOW)
    run_to_end(q)
    got = sorted((r.message_id, int((r.ws - base).total_seconds() // 60))
                 for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == [("a", 0), ("b", 0), ("b", 1), ("c", 2), ("d", 2)]
    state = [p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p["numInputRows"] > 0]
    assert state[:3] == [2, 3, 4] and state[-1] <= 2


def test_stream_publish_equals_batch_publish(spark, sf001):
    from pyspark.sql import Window
    from chatlake.plans import publish
    from chatlake.sources.topics import stream_path
    from chatlake.streaming.runner import file_sink
    d = DataFolder(spark, sf001)
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    root = new_location(spark, "t-publish-stream")
    feed_dir = f"{root}/feed"
    sliced = d.event_feed.withColumn("_s", F.ntile(3).over(Window.orderBy("received_at", "delivery_id")))
    for i in (1, 2):
        sliced.filter(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(feed_dir)

    def run():
        stream = (spark.readStream.schema(schemas.EVENT_FEED).option("maxFilesPerTrigger", 1)
                  .parquet(stream_path(feed_dir)))
        out = publish.publish_events(stream, d.live_streams, reg)
        run_to_end(file_sink(out.records, f"{root}/records", f"{root}/ck/records", AVAILABLE_NOW),
                   file_sink(out.rejects, f"{root}/rejects", f"{root}/ck/rejects", AVAILABLE_NOW))
    run()
    sliced.filter(F.col("_s") == 3).drop("_s").coalesce(1).write.mode("append").parquet(feed_dir)
    run()
    run()
    cols = ["topic", "key", "value", "partition"]
    got = spark.read.schema("topic string, key binary, value binary, partition int").parquet(f"{root}/records")
    want = publish.publish_events(d.event_feed, d.live_streams, reg).records
    assert _counter(got, cols) == _counter(want, cols)


def test_minute_counts_equal_batch_counts(spark, sf001):
    from chatlake.functions.times import parse_event_time
    from chatlake.plans import stream_jobs
    got = stream_jobs.messages_per_stream_minute(spark, sf001)
    d = DataFolder(spark, sf001)
    chat = wire.decoded_chat(d.topic_log, wire.SchemaRegistry.from_table(d.schema_subjects))
    want = (chat.withColumn("ts", parse_event_time(F.col("timestamp")))
            .filter(F.col("ts").isNotNull() & F.col("stream_id").isNotNull() & (F.col("stream_id") != ""))
            .groupBy("stream_id", F.date_trunc("minute", "ts").alias("window_start"))
            .agg(F.countDistinct("message_id").alias("messages"), F.count(F.lit(1)).alias("records")))
    cols = ["stream_id", "window_start", "messages", "records"]
    assert _counter(got, cols) == _counter(want, cols)


def test_stream_laws_against_batch(spark, sf001):
    from chatlake.plans import stream_jobs, topic_jobs
    d = DataFolder(spark, sf001)
    chat = wire.decoded_chat(d.topic_log, wire.SchemaRegistry.from_table(d.schema_subjects))
    n = chat.count()
    # A stateless watermark drops nothing.
    assert stream_jobs.event_time_watermark(spark, sf001).count() == n
    # The replay clock is the topic time; windows start at whole minutes.
    clock = stream_jobs.processing_clock(spark, sf001).join(chat, ["partition", "offset"])
    assert clock.count() == n and clock.filter(F.col("proctime") != F.col("topic_time")).count() == 0
    win = topic_jobs.tumble_window(spark, sf001).join(chat, ["partition", "offset"])
    assert win.filter((F.col("window_start") != F.date_trunc("minute", "topic_time"))
                      | ((F.unix_seconds("window_end") - F.unix_seconds("window_start")) != 60)).count() == 0
    # The dedup stream keeps one row per distinct record per minute, keys checked afterwards.
    got = stream_jobs.ingest_chat_dedup(spark, sf001)
    fields = schemas.CHAT_FIELDS + ["timestamp"]
    want = (chat.withColumn("window_start", F.date_trunc("minute", "topic_time").cast("timestamp_ntz"))
            .select("window_start", *fields).distinct()
            .filter(F.col("broadcaster_user_id").isNotNull() & (F.col("broadcaster_user_id") != "")
                    & F.col("stream_id").isNotNull() & (F.col("stream_id") != "") & F.col("message_id").isNotNull())
            .withColumnRenamed("timestamp", "source_timestamp"))
    cols = ["window_start", *schemas.CHAT_FIELDS, "source_timestamp"]
    assert _counter(got, cols) == _counter(want, cols)


def test_channel_history_versions_chain(spark, sf001):
    from pyspark.sql import Window
    from chatlake.plans import topic_jobs
    hist = topic_jobs.channel_state_history(spark, sf001)
    w = Window.partitionBy("broadcaster_user_id").orderBy("version")
    checked = hist.withColumn("_next", F.lead("valid_from").over(w)).withColumn("_n", F.row_number().over(w))
    assert checked.filter(F.col("_n") != F.col("version")).count() == 0
    assert checked.filter(~F.col("valid_to").eqNullSafe(F.col("_next"))).count() == 0
    assert checked.filter(F.col("valid_to") < F.col("valid_from")).count() == 0


def test_a_micro_batch_enters_a_partitioned_table_once_and_whole(spark):
    import os
    from chatlake.sinks.partition_files import add_folder
    from chatlake.streaming.runner import partitioned_sink
    root, schema = new_location(spark, "t-batches"), schemas.T.StructType.fromDDL("id bigint, part string")
    table = f"{root}/table"
    for start in (0, 30):
        spark.range(start, start + 30).selectExpr("id", "CAST(id % 7 AS string) AS part").write.mode("append").parquet(f"{root}/in")
        run_to_end(partitioned_sink(spark.readStream.schema(schema).parquet(f"{root}/in"), table, f"{root}/ck", AVAILABLE_NOW, ["part"], 4))
    # The second micro-batch again, as after a stop between its write and its commit.
    path = table.removeprefix("file:")
    add_folder(spark.range(30, 60).selectExpr("id", "CAST(id % 7 AS string) AS part"), path, "_batch=1", ["part"], {})
    assert sorted(os.listdir(path)) == ["_batch=0", "_batch=1"]
    assert sorted(r.id for r in read_landed(spark, table, schema, ["part"]).collect()) == list(range(60))
    files = [f for _, _, names in os.walk(path) for f in names]
    assert all(f.endswith(".parquet") for f in files)


def test_a_table_with_a_commit_log_keeps_it(spark):
    from chatlake.streaming.runner import file_sink, partitioned_sink
    root, schema = new_location(spark, "t-log"), schemas.T.StructType.fromDDL("id bigint, part string")
    for sink, more in ((file_sink, (["part"],)), (partitioned_sink, (["part"], 100))):
        spark.range(10).selectExpr("id", "CAST(id % 3 AS string) AS part").write.mode("append").parquet(f"{root}/in")
        run_to_end(sink(spark.readStream.schema(schema).parquet(f"{root}/in"), f"{root}/table", f"{root}/ck", AVAILABLE_NOW, *more))
    assert read_landed(spark, f"{root}/table", schema, ["part"]).count() == 20
