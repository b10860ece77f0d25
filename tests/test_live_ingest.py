"""The live ingest into a catalog table: starts, stops and replays."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Window, functions as F

from chatlake import schemas
from chatlake.operators import wire
from chatlake.plans import stream_jobs
from chatlake.session import new_location
from chatlake.sources.tables import DataFolder
from chatlake.streaming import jobs
from compare import plain

COLUMNS = [*schemas.CHAT_FIELDS, "source_timestamp", "window_start"]


def rows_of(df):
    return Counter(tuple(plain(r[c]) for c in COLUMNS) for r in df.collect())


def expected(spark, topic, subjects):
    """One copy of each record and minute, without those that the stream table's key refuses."""
    chat = wire.decoded_chat(topic, wire.SchemaRegistry.from_table(subjects)).where(jobs.stream_key_reason().isNull())
    window = F.date_trunc("minute", "topic_time").cast("timestamp_ntz").alias("window_start")
    return rows_of(chat.select(*schemas.CHAT_FIELDS, F.col("timestamp").alias("source_timestamp"), window).distinct())


@pytest.mark.parametrize("pieces", [1, 3])
def test_stops_and_starts(spark, sf001, pieces):
    """Whatever the number of files that arriving rows come in, each row is taken in once."""
    d = DataFolder(spark, sf001)
    root = new_location(spark, "t-live")
    archive, name = f"{root}/archive", f"live_{root.rsplit('-', 1)[1]}.chat"
    log = d.topic_log.where("topic = 'chat-messages'")
    hours = log.withColumn("part", F.ntile(4).over(Window.orderBy("timestamp"))).persist()

    def arrive(part):
        hours.where(F.col("part") == part).drop("part").repartition(pieces).write.mode("append").parquet(archive)

    def start():
        return stream_jobs.ingest_chat_live(spark, archive, d.schema_subjects, name, f"{root}/job", replay_clock="topic_time")

    arrive(1)
    assert start().count() == 0  # what was there before the first start is left out
    arrive(2)
    first = rows_of(start())
    assert first == expected(spark, hours.where("part = 2"), d.schema_subjects)
    arrive(3)
    arrive(4)
    found = start()
    assert rows_of(found) == expected(spark, hours.where("part > 1"), d.schema_subjects)
    files = sorted(found.inputFiles())
    again = start()
    assert sorted(again.inputFiles()) == files
    assert spark.table(name).where("broadcaster_user_id = '0047113'").count() == found.where("broadcaster_user_id = '0047113'").count()
    refused = spark.read.parquet(f"{root}/job/rejects")
    assert refused.where("reason = 'stream_id is null'").count() > 0
    hours.unpersist()


def test_failed_attempt_leaves_no_rows(spark, sf001):
    """Files that a micro-batch wrote before it failed are not part of the table."""
    d = DataFolder(spark, sf001)
    root = new_location(spark, "t-live")
    archive, name = f"{root}/archive", f"live_{root.rsplit('-', 1)[1]}.chat"
    early = F.col("timestamp") < "2026-04-24"
    d.topic_log.where(early).write.parquet(archive)
    start = lambda: stream_jobs.ingest_chat_live(spark, archive, d.schema_subjects, name, f"{root}/job", replay_clock="topic_time")
    start()
    d.topic_log.where(~early).write.mode("append").parquet(archive)
    found = rows_of(start())
    some = spark.table(name).limit(5).select(*schemas.CHAT_DEDUP_TABLE.fieldNames())
    some.write.mode("append").partitionBy(*schemas.CHAT_STREAM_PARTITIONS).parquet(f"{root}/leftover")
    # As a lost task would leave it: a data file in the table's folder that no commit names.
    fs = spark._jvm.org.apache.hadoop.fs
    source, target = fs.Path(f"{root}/leftover"), fs.Path(f"{root}/job/table")
    conf = spark._jsc.hadoopConfiguration()
    for part in source.getFileSystem(conf).listStatus(source):
        if part.isDirectory():
            fs.FileUtil.copy(source.getFileSystem(conf), part.getPath(), target.getFileSystem(conf), fs.Path(target, "leftover=1"), False, conf)
    assert rows_of(start()) == found
