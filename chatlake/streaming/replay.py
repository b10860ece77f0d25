"""Replaying a topic archive in time order.

A file stream takes files by age, and an archive usually has one file (or
several) per topic partition, each over a long time. Read that way, a replay
jumps back to the start with every file, so no window could close before the
end. Here the archive's new records are first copied range by range of their
topic time, oldest first. A stateful stream over the copy then keeps about one
range's windows at a time, however long the archive is.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chatlake import schemas
from chatlake.sources.topics import stream_topic
from chatlake.streaming.runner import AVAILABLE_NOW, run_to_end

# Records in a time range: what the windows of a replay may have to keep at once.
ROWS_PER_RANGE = 200_000_000


def time_ranges(records: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> list[Column]:
    """Conditions that cut records into ranges of `timestamp`, oldest first, of
    about the given number of rows. Rows without a time belong to the first."""
    count = records.count()
    n = max(1, -(-count // rows_per_range))
    time = F.col("timestamp")
    if n == 1:
        return [F.lit(True)]
    shares = [i / n for i in range(1, n)]
    cuts = records.agg(F.percentile_approx(F.unix_micros(time), shares, 10 * n)).first()[0] or []
    bounds = [F.timestamp_micros(F.lit(c)) for c in sorted(set(cuts))]
    if not bounds:
        return [F.lit(True)]
    return [time.isNull() | (time < bounds[0]),
            *((time >= a) & (time < b) for a, b in zip(bounds, bounds[1:])),
            time >= bounds[-1]]


def copy_in_time_order(spark: SparkSession, archive: str, topic: str, location: str,
                       rows_per_range: int = ROWS_PER_RANGE) -> str:
    """Copy the topic's records that came since the last call with this
    `location`, one time range after another; the glob of all copied files.

    The position is a stream's checkpoint, so a later call takes only new files.
    A call that failed half-way writes its ranges again before anyone reads
    them. The stream itself only carries the names of the new files: these are
    then scanned range by range, reading the row groups that the times lie in.
    """
    def write(names: DataFrame, batch_id: int) -> None:
        # One name per file, as many as the stream's own file listing holds.
        files = [unquote(r.file) for r in names.distinct().collect()]
        records = spark.read.schema(schemas.TOPIC_ARCHIVE).parquet(*files) if files else spark.createDataFrame([], schemas.TOPIC_ARCHIVE)
        records = records.filter(F.col("topic") == topic)
        for i, inside in enumerate(time_ranges(records, rows_per_range)):
            records.filter(inside).write.mode("overwrite").parquet(f"{location}/rows/{batch_id:06d}/{i:06d}")

    names = stream_topic(spark, archive, topic).select(F.col("_metadata.file_path").alias("file"))
    run_to_end(names.writeStream.foreachBatch(write)
               .option("checkpointLocation", f"{location}/checkpoint").trigger(**AVAILABLE_NOW).start())
    return f"{location}/rows/*/*"
