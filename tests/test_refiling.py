"""Refiling stored chat under the stream that was live."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chatlake.functions.times import parse_event_time
from chatlake.plans.batch_load import seed_table
from chatlake.session import new_location
from chatlake.sinks.refiling import correct_stream_ids
from chatlake.sources.tables import DataFolder, read_landed
from compare import assert_same
from conftest import duck

EXPECTED_SQL = """
WITH c AS (SELECT *, row_number() OVER () AS rid FROM stale),
live AS (
  SELECT rid, arg_max(s.stream_id, (s.started_at, s.stream_id)) AS found
  FROM c JOIN live_streams s ON s.channel_id = c.broadcaster_user_id AND s.started_at <= ts AND (s.ended_at IS NULL OR ts < s.ended_at)
  GROUP BY rid)
SELECT c.* EXCLUDE (stream_id, ts, rid), CASE WHEN ts IS NULL THEN c.stream_id ELSE found END AS stream_id
FROM c LEFT JOIN live USING (rid)
"""


def files_of(spark, table):
    return {tuple(r) for r in spark.read.parquet(table).select("_metadata.file_path", "_metadata.file_modification_time").distinct().collect()}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_stale_ids_are_corrected_once(spark, request, data):
    folder = request.getfixturevalue(data)
    d, table, con = DataFolder(spark, folder), new_location(spark, "t-stale"), duck(folder)
    stale = d.landed_chat.withColumn("stream_id", F.lit("stale"))
    con.register("stale", stale.withColumn("ts", parse_event_time(F.col("source_timestamp"))).toArrow())
    seed_table(stale, table)
    assert correct_stream_ids(spark, table, d.live_streams) > 0
    assert_same(read_landed(spark, table), con, EXPECTED_SQL)

    before = files_of(spark, table)
    assert correct_stream_ids(spark, table, d.live_streams) == 0 and files_of(spark, table) == before

    # One wrong partition: only its files change.
    day = read_landed(spark, table).where("stream_id IS NOT NULL AND source_timestamp IS NOT NULL").select("broadcaster_user_id", "event_date").first()
    one = f"broadcaster_user_id={day[0]}/event_date={day[1]}/"
    rows = spark.read.parquet(table + "/" + one).withColumn("stream_id", F.lit("stale again"))
    rows.limit(1).write.mode("append").parquet(table + "/" + one)
    before = {f for f in files_of(spark, table) if one not in f[0]}
    assert correct_stream_ids(spark, table, d.live_streams) == 1
    assert {f for f in files_of(spark, table) if one not in f[0]} == before
