"""Refiling stored chat under the stream that was live when it was published.

The publisher looks a channel's stream up once, at its start, so chat of a later
stream is stored under the earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chatlake import schemas
from chatlake.functions.times import parse_event_time
from chatlake.operators.lookup import attach_stream_at_time
from chatlake.session import new_location
from chatlake.sinks import tables
from chatlake.sources.tables import read_landed


def with_live_stream(chat: DataFrame, live_streams: DataFrame) -> DataFrame:
    """Chat rows with the `stream_id` that was live in their channel at the
    publisher's time, NULL when none was. Rows without a readable time keep theirs.
    The id that each row had is in `_stored`."""
    timed = (chat.withColumnRenamed("stream_id", "_stored").withColumn("channel_id", F.col("broadcaster_user_id"))
             .withColumn("received_at", parse_event_time(F.col("source_timestamp"))))
    found = attach_stream_at_time(timed, live_streams)
    stream = F.when(F.col("received_at").isNull(), F.col("_stored")).otherwise(F.col("stream_id"))
    return found.withColumn("stream_id", stream).select(*chat.columns, "_stored")


def correct_stream_ids(spark: SparkSession, table: str, live_streams: DataFrame) -> int:
    """Correct the stream ids of the chat table at `table`; the number of rows changed.

    Only partitions with a wrong row are written again, the files of all others
    stay as they are. The corrected rows are first written aside and then put in
    place, so a job that is lost in between can run again: correcting twice
    changes nothing more.
    """
    partition_by = schemas.CHAT_TABLE_PARTITIONS
    stored = read_landed(spark, table)
    changed = ~F.col("stream_id").eqNullSafe(F.col("_stored"))
    # This pass reads four columns only.
    wrong_at = new_location(spark, "wrong-stream-ids")
    (with_live_stream(stored.select(*partition_by, "stream_id", "source_timestamp"), live_streams)
     .where(changed).groupBy(*partition_by).count().write.parquet(wrong_at))
    wrong = spark.read.parquet(wrong_at)
    rows = wrong.agg(F.sum("count")).first()[0] or 0
    if rows:
        same = [F.col(f"t.{c}").eqNullSafe(F.col(f"w.{c}")) for c in partition_by]
        affected = stored.alias("t").join(wrong.alias("w"), same, "left_semi")
        copy = new_location(spark, "corrected-chat")
        with_live_stream(affected, live_streams).drop("_stored").write.parquet(copy)
        tables.reload_partitions(spark.read.schema(schemas.CHAT_TABLE).parquet(copy), table, partition_by)
    return rows
