"""Jobs against results worked out another way from the same tables: records
decoded one by one with the codec, and DuckDB over the landed rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F, types as T

from chatlake import schemas
from chatlake.plans import feed_jobs, stream_jobs, table_jobs, topic_jobs
from chatlake.sinks import tables
from compare import assert_same, spark_rows
from conftest import duck

LANDED = schemas.CHAT_TABLE.fieldNames()


@pytest.mark.parametrize("scan, where", [
    (topic_jobs.scan_topic_bounded, f"WHERE topic = '{schemas.CHAT_TOPIC}'"),
    (stream_jobs.scan_topic_resume, f"WHERE topic = '{schemas.CHAT_TOPIC}'"),
    (stream_jobs.restartable_ingest, ""),
])
def test_topic_copies_hold_every_record(spark, sf001, scan, where):
    columns = ["partition", "offset", "key", "value"]
    assert_same(scan(spark, sf001), duck(sf001), f'SELECT partition, "offset", key, value FROM topic_log {where}', columns)


def test_streamed_table_holds_every_row_with_a_full_partition(spark, sf001):
    columns = [*schemas.CHAT_FIELDS, "source_timestamp"]
    assert_same(stream_jobs.append_stream(spark, sf001), duck(sf001),
                "SELECT * FROM landed_chat WHERE broadcaster_user_id <> '' AND stream_id <> ''", columns)


def test_nested_fields_agree_with_the_flattened_records(spark, sf001):
    nested = feed_jobs.nested_fields(spark, sf001).filter(F.col("kind") == "chat")
    assert spark_rows(nested, ["delivery_id", "badges"]) == spark_rows(feed_jobs.flatten_chat(spark, sf001), ["delivery_id", "badges"])


def test_catalog_table_is_loaded_once_and_refuses_other_columns(spark, sf001):
    name = "made_db.chat_messages"
    want = "SELECT * FROM landed_chat WHERE broadcaster_user_id IS DISTINCT FROM '' AND event_date IS DISTINCT FROM ''"
    assert_same(table_jobs.ensure_table(spark, sf001, name), duck(sf001), want, LANDED)
    wider = T.StructType([*schemas.CHAT_TABLE.fields, T.StructField("extra", T.StringType())])
    with pytest.raises(ValueError):
        tables.ensure_table(spark, name, wider, schemas.CHAT_TABLE_PARTITIONS, "unused")
    assert_same(table_jobs.ensure_table(spark, sf001, name), duck(sf001), want, LANDED)
