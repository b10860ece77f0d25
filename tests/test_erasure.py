"""Erasing chatters: what goes, what stays, and which files change."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from chatlake import schemas
from chatlake.plans import table_jobs
from chatlake.session import new_location
from chatlake.sinks import tables
from chatlake.sources.tables import DataFolder
from compare import plain


def rows_of(df):
    return Counter(plain(r) for r in df.collect())


def files_of(table):
    return {(r.file, r.changed): r.rows for r in table.groupBy(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("changed")).agg(F.count("*").alias("rows")).collect()}


def small_table(spark, rows):
    """A chat table of made-up rows: (broadcaster, day, chatter, message)."""
    wanted = {"broadcaster_user_id": 0, "event_date": 1, "chatter_user_id": 2, "message_id": 3}
    table = new_location(spark, "t-erase")
    chat = spark.createDataFrame([tuple(r[wanted[f.name]] if f.name in wanted else None for f in schemas.CHAT_TABLE) for r in rows], schemas.CHAT_TABLE)
    tables.clustered_append(chat, table, schemas.CHAT_TABLE_PARTITIONS)
    return table


ROWS = [
    ("0047113", "2026-04-06", "7", "a"), ("0047113", "2026-04-06", "8", "b"), ("0047113", "2026-04-07", "8", "c"), ("5", "2026-04-06", "7", "d"),
    ("5", None, "7", "e"), ("5", None, None, "f"), ("5", None, "07", "g"), ("a b+c:%", "2026-04-06", "7", "h"), ("6", "2026-04-06", None, "i"), ("6", "2026-04-06", None, "i"),
]


def test_loads_leave_erased_chatters_out(spark, sf001):
    d = DataFolder(spark, sf001)
    chat = d.landed_chat
    busy = [r[0] for r in chat.where("chatter_user_id IS NOT NULL").groupBy("chatter_user_id").count().orderBy(F.desc("count"), "chatter_user_id").limit(2).collect()]
    everything = chat.unionByName(table_jobs.load_chat_batch(spark, sf001))
    stays = F.col("chatter_user_id").isNull() | ~F.col("chatter_user_id").isin(busy)
    assert rows_of(table_jobs.erase_chatters(spark, sf001, tuple(busy))) == rows_of(everything.where(stays))
    assert everything.where(~stays).count() > 2
