"""Starting streaming queries and keeping update-mode results.

Every query runs with a checkpoint location, so a stopped query resumes from
its saved position. `trigger` is a `DataStreamWriter.trigger` keyword dict:
`{"processingTime": "5 minutes"}` for continuous ingest, or
`{"availableNow": True}` to process everything present and stop (replays,
backfills, tests).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from chatlake.sinks.partition_files import add_folder, mounted_path
from chatlake.sinks.tables import ARROW_OPTIONS, PARQUET_OPTIONS

AVAILABLE_NOW = {"availableNow": True}


def file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict,
              partition_by: list[str] | None = None, options: dict[str, str] | None = None,
              name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files. The sink's `_spark_metadata` log
    and the checkpoint commit together: each micro-batch is visible to
    readers of `path` exactly once, and no partial file is ever listed."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def partitioned_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, partition_by: list[str],
                     file_rows: int) -> StreamingQuery:
    """Append a stream to a table with very many partitions, at most `file_rows` rows in a file.

    On a mounted file system, tasks write the files themselves, and each
    micro-batch enters the table as one folder `_batch=<id>`: readers see it
    exactly once, and whole. Other stores get a `file_sink`, and so does a table
    that one has written before, since readers keep to that sink's log.
    """
    folder = mounted_path(df.sparkSession, path)
    if not folder or os.path.exists(f"{folder}/_spark_metadata"):
        options = {**PARQUET_OPTIONS, "maxRecordsPerFile": str(file_rows)}
        return file_sink(df, path, checkpoint, trigger, partition_by, options)
    os.makedirs(folder, exist_ok=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        add_folder(batch, folder, f"_batch={batch_id}", partition_by, ARROW_OPTIONS, file_rows)

    return df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def table_sink(df: DataFrame, name: str, checkpoint: str, trigger: dict, partition_by: list[str],
               options: dict[str, str] | None = None) -> StreamingQuery:
    """Append a stream to an existing catalog table of Parquet files.

    The table keeps the same commit log as `file_sink`: readers see each
    micro-batch exactly once, and files of an attempt that failed are never
    listed. So only streams may write to it: rows that a batch job appends are
    not in the log and stay unseen."""
    writer = (df.writeStream.format("parquet").outputMode("append").partitionBy(*partition_by)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.toTable(name)


def changelog_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict,
                   output_mode: str = "update", name: str | None = None) -> StreamingQuery:
    """Keep the rows an update-mode aggregation emits, one folder per
    micro-batch.

    Each batch overwrites its own `_batch=<id>` folder, so a batch replayed
    after a failure replaces its earlier attempt instead of adding to it:
    exactly-once without a transactional table format. `read_latest` gives
    the current value of every key.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")

    writer = (df.writeStream.outputMode(output_mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The last emitted row of every key of a changelog."""
    full = T.StructType(schema.fields + [T.StructField("_batch", T.LongType())])
    rows = spark.read.schema(full).parquet(path)
    last = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return (rows.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") == 1)
            .select(*schema.fieldNames()))


class LateRowsDropped(RuntimeError):
    """A stateful stream met rows behind its watermark and left them out."""


def _refuse_dropped_rows(query: StreamingQuery) -> None:
    for progress in query.recentProgress:
        dropped = sum(s["numRowsDroppedByWatermark"] for s in progress["stateOperators"])
        if dropped:
            raise LateRowsDropped(f"micro-batch {progress['batchId']} left out {dropped} rows behind the watermark; "
                                  "run again from a new checkpoint with a longer delay")


def run_to_end(*queries: StreamingQuery, refuse_late: bool = False) -> None:
    """Wait for all queries to finish. The first failure stops the others and
    is raised; with `refuse_late`, rows dropped by a watermark are a failure."""
    running = list(queries)
    try:
        while running:
            for q in list(running):
                ended = q.awaitTermination(0.5)
                if refuse_late:
                    _refuse_dropped_rows(q)
                if ended:
                    running.remove(q)
    finally:
        for q in running:
            q.stop()
