"""Replays of archives whose files are not in time order: no row is lost, or the run fails."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatlake import schemas
from chatlake.operators import wire
from chatlake.plans import stream_jobs
from chatlake.session import new_location
from chatlake.sources.tables import DataFolder
from chatlake.sources.topics import replay_disorder, stream_topic
from chatlake.streaming import jobs
from chatlake.streaming.jobs import RECORD_FIELDS, stream_key_reason
from chatlake.streaming.replay import copy_in_time_order
from chatlake.streaming.runner import AVAILABLE_NOW, LateRowsDropped, run_to_end
from compare import plain


def _add_partitions(d: DataFolder, folder: str, partitions: range) -> None:
    """Add one file per chat topic partition, each over the archive's whole time."""
    for p in partitions:
        (d.topic_log.filter((F.col("topic") == schemas.CHAT_TOPIC) & (F.col("partition") == p))
         .coalesce(1).write.mode("append").parquet(f"{folder}/topic_log.parquet"))


@pytest.fixture(scope="module")
def archive(spark, sf001):
    """A data folder with one topic file per partition."""
    d = DataFolder(spark, sf001)
    folder = new_location(spark, "t-by-partition")
    d.schema_subjects.write.parquet(f"{folder}/schema_subjects.parquet")
    _add_partitions(d, folder, range(6))
    return folder


def _rows(df, columns):
    return Counter(tuple(plain(r[c]) for c in columns) for r in df.select(*columns).collect())


def _windows(spark, folder):
    """One row per distinct record and minute, by a batch query."""
    d = DataFolder(spark, folder)
    chat = wire.decoded_chat(d.topic_log, wire.SchemaRegistry.from_table(d.schema_subjects))
    window = F.date_trunc("minute", "topic_time").cast("timestamp_ntz").alias("window_start")
    return chat.groupBy(window, *RECORD_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def test_one_file_per_micro_batch_loses_nothing(spark, archive):
    want = _windows(spark, archive)
    copies = stream_jobs.dedup_in_window(spark, archive, batch_bytes=1, rows_per_range=1000)
    assert _rows(copies, ["window_start", *RECORD_FIELDS, "copies"]) == _rows(want, ["window_start", *RECORD_FIELDS, "copies"])
    location = new_location(spark, "t-dedup")
    landed = stream_jobs.ingest_chat_dedup(spark, archive, location=location, batch_bytes=1)
    good = want.filter(stream_key_reason().isNull()).withColumnRenamed("timestamp", "source_timestamp")
    columns = ["window_start", *schemas.CHAT_FIELDS, "source_timestamp"]
    assert _rows(landed, columns) == _rows(good, columns)
    # A record that fails the key check is rejected once per window, a broken value each time.
    d = DataFolder(spark, archive)
    broken = wire.chat_frames(d.topic_log, wire.SchemaRegistry.from_table(d.schema_subjects)).filter("decode_error IS NOT NULL")
    rejects = spark.read.parquet(f"{location}/rejects")
    assert rejects.count() == broken.count() + want.filter(stream_key_reason().isNotNull()).count()


def test_restart_takes_in_older_files_or_fails(spark, sf001, archive):
    d = DataFolder(spark, sf001)
    folder, patient, hasty = (new_location(spark, f"t-{n}") for n in ("growing", "patient", "hasty"))
    d.schema_subjects.write.parquet(f"{folder}/schema_subjects.parquet")
    _add_partitions(d, folder, range(2))
    stream_jobs.ingest_chat_dedup(spark, folder, location=patient, batch_bytes=1, delay="60 days")
    stream_jobs.ingest_chat_dedup(spark, folder, location=hasty, delay="5 seconds")
    _add_partitions(d, folder, range(2, 6))
    landed = stream_jobs.ingest_chat_dedup(spark, folder, location=patient, batch_bytes=1)
    columns = ["window_start", *schemas.CHAT_FIELDS, "source_timestamp"]
    good = _windows(spark, archive).filter(stream_key_reason().isNull()).withColumnRenamed("timestamp", "source_timestamp")
    want = _rows(good, columns)
    assert _rows(landed, columns) == want
    # Nothing new: nothing is added.
    assert _rows(stream_jobs.ingest_chat_dedup(spark, folder, location=patient), columns) == want
    with pytest.raises(LateRowsDropped):
        stream_jobs.ingest_chat_dedup(spark, folder, location=hasty, delay="5 seconds")


def test_windows_close_during_a_replay(spark, archive):
    root, source = new_location(spark, "t-in-order"), f"{archive}/topic_log.parquet"
    ordered = copy_in_time_order(spark, source, schemas.CHAT_TOPIC, root, rows_per_range=500)
    log = spark.read.parquet(source)
    columns = ["partition", "offset", "key", "value", "timestamp"]
    assert _rows(spark.read.parquet(ordered), columns) == _rows(log, columns)
    wait = replay_disorder(spark, ordered)
    assert wait < replay_disorder(spark, source) / 2
    d = DataFolder(spark, archive)
    query = jobs.start_window_copies(stream_topic(spark, ordered, max_bytes_per_trigger=1), wire.SchemaRegistry.from_table(d.schema_subjects),
                                     f"{root}/changes", f"{root}/position", AVAILABLE_NOW, delay=f"{wait + 5} seconds")
    run_to_end(query, refuse_late=True)
    kept = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert max(kept) < _windows(spark, archive).count() * 0.8
    # Nothing new: nothing is copied again.
    copy_in_time_order(spark, source, schemas.CHAT_TOPIC, root, rows_per_range=500)
    assert spark.read.parquet(ordered).count() == log.count()


def test_several_tasks_write_one_hot_stream(spark, sf001, monkeypatch):
    def files_and_rows(location):
        rows = spark.read.parquet(f"{location}/table").groupBy("broadcaster_user_id", "stream_id")
        return rows.agg(F.count_distinct("_metadata.file_path").alias("files"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("n")).collect()

    for job in (stream_jobs.ingest_chat_stream, stream_jobs.ingest_chat_dedup, stream_jobs.append_stream):
        whole, spread = (new_location(spark, "t-hot") for _ in range(2))
        monkeypatch.setattr(jobs, "ROWS_PER_BLOCK", 1_000_000)
        job(spark, sf001, location=whole)
        monkeypatch.setattr(jobs, "ROWS_PER_BLOCK", 20)
        job(spark, sf001, location=spread)
        one, many = files_and_rows(whole), files_and_rows(spread)
        assert sum(r.n for r in one) == sum(r.n for r in many) and one[0].n == many[0].n
        assert one[0].files == 1 < many[0].files


def test_disorder_of_an_archive(spark, tmp_path, archive):
    log = DataFolder(spark, archive).topic_log
    first, last = log.agg(F.min("timestamp"), F.max("timestamp")).first()
    assert abs(replay_disorder(spark, f"{archive}/topic_log.parquet") - (last - first).total_seconds()) <= 1
    # Files in time order: no further back than the longest of them.
    ordered = str(tmp_path / "ordered")
    for day in range(14, 18):
        log.filter(F.to_date("timestamp") == f"2026-04-{day}").coalesce(1).write.mode("append").parquet(ordered)
    assert 0 < replay_disorder(spark, ordered) <= 24 * 3600
    log.limit(0).write.parquet(str(tmp_path / "empty"))
    assert replay_disorder(spark, str(tmp_path / "empty")) == 0


@pytest.mark.parametrize("job", [stream_jobs.scan_topic_resume, stream_jobs.restartable_ingest, stream_jobs.ingest_chat_stream,
                                 stream_jobs.append_stream, stream_jobs.topic_census_stream], ids=lambda j: j.__name__)
def test_second_run_at_a_location_adds_nothing(spark, sf001, job):
    location = new_location(spark, "t-again")
    first = job(spark, sf001, location=location).count()
    assert first > 0 and job(spark, sf001, location=location).count() == first


def test_a_trigger_reads_the_topic_itself(spark, archive):
    location = new_location(spark, "t-trigger")
    rows = stream_jobs.dedup_in_window(spark, archive, trigger=AVAILABLE_NOW, location=location)
    assert rows.count() == _windows(spark, archive).count()
    assert not [f for f in os.listdir(location.removeprefix("file:")) if "order" in f]
