"""Loads, reloads, merges, appends and compaction on partitioned tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatlake import schemas
from chatlake.functions.times import parse_event_time
from chatlake.operators import wire
from chatlake.plans import batch_load, table_jobs
from chatlake.session import new_location
from chatlake.sinks import tables
from chatlake.sources.tables import DataFolder, read_landed
from compare import plain


def rows_of(df):
    return Counter(tuple(plain(r[c]) for c in schemas.CHAT_TABLE.fieldNames()) for r in df.collect())


def test_load_guard_and_counts_reconcile(spark, sf001):
    d = DataFolder(spark, sf001)
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    table = new_location(spark, "t-load")
    result = batch_load.load_chat_batch(spark, d.topic_log, reg, table, new_location(spark, "t-rej"))
    landed = read_landed(spark, table)
    assert result.proceeded and len(result.preview) == 2
    assert landed.count() == result.appended == result.landed
    assert result.appended + result.key_rejects == result.loadable
    assert landed.filter(F.col("stream_id").isNull() | F.col("broadcaster_user_id").isNull()
                         | (F.col("broadcaster_user_id") == "") | F.col("message_id").isNull()).count() == 0
    rec = batch_load.reconcile(d.topic_log, reg, result).first()
    assert rec.decoded + rec.quarantined == rec.topic_rows


def test_empty_source_writes_nothing(spark, sf001):
    d = DataFolder(spark, sf001)
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    nothing = d.topic_log.filter(F.col("topic") == "no-such-topic")
    table = new_location(spark, "t-empty")
    result = batch_load.load_chat_batch(spark, nothing, reg, table, new_location(spark, "t-rej"))
    assert not result.proceeded and result.loadable == 0
    import os
    assert not os.path.exists(table.replace("file:", ""))


def test_leading_zero_and_null_day_survive(spark, odd):
    d = DataFolder(spark, odd)
    table = new_location(spark, "t-seed")
    batch_load.seed_table(d.landed_chat, table)
    back = read_landed(spark, table)
    assert rows_of(back) == rows_of(d.landed_chat)
    ids = {r[0] for r in back.select("broadcaster_user_id").distinct().collect()}
    assert all(isinstance(i, str) for i in ids)


def test_append_twice_doubles(spark, sf001):
    d = DataFolder(spark, sf001)
    table = new_location(spark, "t-append")
    tables.append(d.landed_chat, table, schemas.CHAT_TABLE_PARTITIONS)
    tables.append(d.landed_chat, table, schemas.CHAT_TABLE_PARTITIONS)
    want = rows_of(d.landed_chat)
    assert rows_of(read_landed(spark, table)) == Counter({k: 2 * v for k, v in want.items()})


def test_reload_replaces_touched_partitions_and_is_idempotent(spark, sf001):
    d = DataFolder(spark, sf001)
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    table = new_location(spark, "t-reload")
    batch_load.seed_table(d.landed_chat, table)
    batch_load.reload_chat_days(d.topic_log, reg, table)
    once = rows_of(read_landed(spark, table))
    batch_load.reload_chat_days(d.topic_log, reg, table)
    assert rows_of(read_landed(spark, table)) == once
    _, loadable = batch_load.staged_chat_load(d.topic_log, reg)
    new = batch_load.chat_key_split(batch_load.chat_landing_rows(loadable)).rows.drop("_offset")
    touched = {(r[0], r[1]) for r in new.select(*schemas.CHAT_TABLE_PARTITIONS).distinct().collect()}
    expect = Counter(rows_of(new))
    for row, n in rows_of(d.landed_chat).items():
        part = (row[4], row[14])
        if part not in touched:
            expect[row] += n
    assert once == expect


def test_upsert_leaves_one_row_per_key(spark, sf001):
    d = DataFolder(spark, sf001)
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    root = new_location(spark, "t-merge")
    batch_load.seed_table(d.landed_chat, f"{root}/v0")
    merged = read_landed(spark, batch_load.upsert_chat_by_key(spark, d.topic_log, reg, f"{root}/v0", root))
    keys = merged.groupBy(*schemas.CHAT_TABLE_KEY).count()
    assert keys.filter("count > 1").count() == 0
    _, loadable = batch_load.staged_chat_load(d.topic_log, reg)
    source = batch_load.chat_key_split(batch_load.chat_landing_rows(loadable)).rows
    all_keys = d.landed_chat.select(*schemas.CHAT_TABLE_KEY).union(source.select(*schemas.CHAT_TABLE_KEY))
    assert keys.count() == all_keys.distinct().count()
    # The survivor never has an earlier parsed time than another candidate.
    both = d.landed_chat.select(*schemas.CHAT_TABLE_KEY, "source_timestamp").union(
        source.select(*schemas.CHAT_TABLE_KEY, "source_timestamp"))
    latest = both.groupBy(*schemas.CHAT_TABLE_KEY).agg(F.max(parse_event_time(F.col("source_timestamp"))).alias("m"))
    j = merged.join(latest, schemas.CHAT_TABLE_KEY)
    assert j.filter(F.coalesce(parse_event_time(F.col("source_timestamp")) != F.col("m"),
                               F.col("m").isNotNull())).count() == 0


def test_compaction_keeps_rows_in_fewer_files(spark, sf001):
    d = DataFolder(spark, sf001)
    src = new_location(spark, "t-frag")
    (d.landed_chat.repartition(8).write.option("maxRecordsPerFile", 5)
     .partitionBy(*schemas.CHAT_TABLE_PARTITIONS).parquet(src))
    dst = new_location(spark, "t-compact")
    tables.compact(spark, src, dst, schemas.CHAT_TABLE, schemas.CHAT_TABLE_PARTITIONS)
    report = tables.compaction_report(spark, src, dst, schemas.CHAT_TABLE, schemas.CHAT_TABLE_PARTITIONS)
    assert report.filter("rows_before != rows_after or files_after != 1").count() == 0
    assert report.filter("files_before > 1").count() > 0
    assert rows_of(read_landed(spark, dst)) == rows_of(d.landed_chat)
    assert rows_of(read_landed(spark, src)) == rows_of(d.landed_chat)


def test_catalog_table_created_once_and_sees_loads(spark, sf001):
    d = DataFolder(spark, sf001)
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    table = new_location(spark, "t-catalog")
    name = "chat_raw.chat_messages_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    result = batch_load.load_chat_batch(spark, d.topic_log, reg, table, new_location(spark, "t-rej"), table_name=name)
    tables.ensure_table(spark, name, schemas.CHAT_TABLE, schemas.CHAT_TABLE_PARTITIONS, table)
    assert spark.table(name).count() == result.appended
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert props.get("declared_key") == "broadcaster_user_id,message_id"
    import pytest
    with pytest.raises(ValueError):
        tables.ensure_table(spark, name, schemas.CHAT_STREAM_TABLE, schemas.CHAT_STREAM_PARTITIONS, table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_processing_time_clustered_write_and_side_loads(spark, sf001):
    import datetime as dt
    from chatlake.plans import table_jobs, topic_jobs
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    stamps = {r[0] for r in topic_jobs.processing_time(spark, sf001).select("processing_time").collect()}
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert len(stamps) == 1 and start <= next(iter(stamps)) <= end

    d = DataFolder(spark, sf001)
    stats = table_jobs.clustered_write(spark, sf001)
    assert stats.filter("files != 1").count() == 0
    per = d.landed_chat.groupBy(*schemas.CHAT_TABLE_PARTITIONS).count()
    j = stats.alias("s").join(per.alias("p"), [F.col("s.broadcaster_user_id").eqNullSafe(F.col("p.broadcaster_user_id")),
                                               F.col("s.event_date").eqNullSafe(F.col("p.event_date"))], "full")
    assert j.filter(~F.col("s.rows").eqNullSafe(F.col("p.count"))).count() == 0

    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    frames = wire.all_frames(d.topic_log, reg).filter(F.col("decode_error").isNull())
    notes = frames.filter(F.col("topic") == schemas.NOTIFICATION_TOPIC)
    updates = frames.filter(F.col("topic") == schemas.UPDATE_TOPIC)
    assert table_jobs.load_notifications_batch(spark, sf001).count() == \
        notes.filter(F.col("notification.broadcaster_user_id") != "").count()
    assert table_jobs.load_channel_updates_batch(spark, sf001).count() == \
        updates.filter(F.col("update.broadcaster_user_id") != "").count()


def test_merge_reads_earlier_loads_where_they_are(spark, odd, monkeypatch):
    written = []
    monkeypatch.setattr(tables, "append", lambda df, location, *a, f=tables.append: written.append(location) or f(df, location, *a))
    merged = table_jobs.upsert_chat_by_key(spark, odd)
    assert len(written) == 1
    assert merged.count() == merged.select("broadcaster_user_id", "message_id").distinct().count() > 0


def test_appends_tell_how_many_rows_they_wrote(spark, odd):
    chat, table = DataFolder(spark, odd).landed_chat, new_location(spark, "t-counted")
    assert tables.clustered_append(chat, table, schemas.CHAT_TABLE_PARTITIONS) == chat.count()
    assert tables.clustered_append(chat.filter("false"), table, schemas.CHAT_TABLE_PARTITIONS) == 0
    assert tables.clustered_append(chat.filter("message_id = 'none'"), table, schemas.CHAT_TABLE_PARTITIONS) == 0
    assert read_landed(spark, table).count() == chat.count()


def test_a_load_counts_the_whole_table_once(spark, odd, monkeypatch):
    d, table = DataFolder(spark, odd), new_location(spark, "t-once")
    before, counted = tables.clustered_append(d.landed_chat, table, schemas.CHAT_TABLE_PARTITIONS), []
    monkeypatch.setattr(tables, "row_count", lambda *a, f=tables.row_count: counted.append(a) or f(*a))
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    result = batch_load.load_chat_batch(spark, d.topic_log, reg, table, new_location(spark, "t-rej"))
    assert len(counted) == 1 and result.appended > 0
    assert result.landed == before + result.appended == read_landed(spark, table).count()


def test_many_folders_are_listed_by_few_tasks(spark):
    table, cores = new_location(spark, "t-folders"), spark.sparkContext.defaultParallelism
    folders = 4 * cores + 33
    spark.range(folders).selectExpr("id", "id AS part").repartition(cores).write.partitionBy("part").parquet(table)
    spark.sparkContext.setJobGroup("t-listing", "")
    rows = read_landed(spark, table, schemas.T.StructType.fromDDL("id bigint, part bigint"))
    spark.sparkContext.setJobGroup("t-other", "")
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("t-listing") for s in status.getJobInfo(job).stageIds]
    assert stages and max(status.getStageInfo(s).numTasks for s in stages) <= 4 * cores
    assert rows.count() == folders


# Made-up values that a folder name has to escape, beside NULL and ordinary ones.
ODD_VALUES = ["a b+c", "100%", "%41", "é:x/y", "[q]{r}^'\"", "=?#*\\", "tab\tx", "日本 語", "00471", "&;,~!@$()<>|`", None]


def test_appended_folders_are_named_and_read_as_sparks_own(spark):
    rows = spark.createDataFrame([(i, v, "2026-04-06") for i, v in enumerate(ODD_VALUES)], "id int, part string, day string")
    ours, sparks, by = new_location(spark, "t-ours"), new_location(spark, "t-sparks"), ["part", "day"]
    tables.append(rows, ours, by)
    rows.write.partitionBy(*by).parquet(sparks)
    want = {(i, v, "2026-04-06") for i, v in enumerate(ODD_VALUES)}
    for table in (ours, sparks):
        assert {tuple(r) for r in read_landed(spark, table, rows.schema, by).collect()} == want
        assert {tuple(r) for r in spark.read.schema(rows.schema).parquet(table).collect()} == want


def test_appends_start_no_process_for_each_file(spark):
    """A file that Hadoop creates has a checksum file beside it; one that a task writes itself has none."""
    table = new_location(spark, "t-plain-files")
    tables.clustered_append(spark.range(40).selectExpr("id", "CAST(id % 7 AS string) AS part"), table, ["part"])
    files = [f for _, _, names in os.walk(table.removeprefix("file:")) for f in names]
    assert len(files) == 7 and all(f.endswith(".parquet") for f in files)


def test_files_hold_no_more_rows_than_asked(spark):
    table, schema = new_location(spark, "t-file-rows"), schemas.T.StructType.fromDDL("id bigint, part string")
    tables.append(spark.range(0, 25000, 1, 1).selectExpr("id", "IF(id < 11, 'few', 'many') AS part"), table, ["part"], 6000)
    stats = {r.part: (r.rows, r.files) for r in tables.file_stats(spark, table, schema, ["part"]).collect()}
    assert stats == {"few": (11, 1), "many": (24989, 5)}


def test_a_failed_append_leaves_no_rows(spark):
    table = new_location(spark, "t-failed")
    rows = spark.range(100).selectExpr("IF(id = 99, raise_error('made up for the test'), id) AS id", "CAST(id % 3 AS string) AS part")
    with pytest.raises(Exception, match="made up for the test"):
        tables.append(rows, table, ["part"])
    assert os.listdir(table.removeprefix("file:")) == []


def test_only_files_of_wanted_partitions_are_read(spark):
    table, schema = new_location(spark, "t-pruned"), schemas.T.StructType.fromDDL("id bigint, part string")
    tables.append(spark.range(9).selectExpr("id", "CAST(id AS string) AS part"), table, ["part"])
    folder = f"{table.removeprefix('file:')}/part=3"
    for name in os.listdir(folder):
        with open(f"{folder}/{name}", "w") as f:
            f.write("no Parquet; made up for the test")
    assert [r.id for r in read_landed(spark, table, schema, ["part"]).where("part = '4'").collect()] == [4]


def test_rows_appended_by_name_are_written_by_the_tasks(spark):
    location, name = new_location(spark, "t-by-name"), "t_by_name"
    schema = schemas.T.StructType.fromDDL("id bigint, part string")
    tables.ensure_table(spark, name, schema, ["part"], location)
    rows = spark.range(20).selectExpr("id", "IF(id % 3 = 0, NULL, CAST(id % 3 AS string)) AS part")
    for times in (1, 2):
        tables.append_by_name(rows, name, ["part"])
        assert Counter(tuple(r) for r in spark.table(name).collect()) == Counter({tuple(r): times for r in rows.collect()})
    files = [f for _, _, names in os.walk(location.removeprefix("file:")) for f in names]
    assert len(files) == 6 and all(f.endswith(".parquet") for f in files)
    spark.sql(f"DROP TABLE {name}")


def test_a_reload_overwrites_only_partitions_that_the_table_has(spark, monkeypatch):
    table, by, schema = new_location(spark, "t-new-parts"), ["part"], schemas.T.StructType.fromDDL("id bigint, part string")
    rows = spark.createDataFrame([(1, "old"), (2, "a b"), (3, None), (4, "a b")], schema)
    tables.append(rows, table, by)
    overwritten = []
    monkeypatch.setattr(tables, "reload_partitions", lambda df, *a, f=tables.reload_partitions:
                        overwritten.extend(r.part for r in df.select("part").distinct().collect()) or f(df, *a))
    new = spark.createDataFrame([(5, "a b"), (6, None), (7, "new"), (8, "new")], schema)
    tables.load_partitions(new, table, by)
    assert set(overwritten) == {"a b", None}
    for _ in range(2):
        assert Counter(tuple(r) for r in read_landed(spark, table, schema, by).collect()) == Counter([(1, "old"), *map(tuple, new.collect())])
        tables.load_partitions(new, table, by)
