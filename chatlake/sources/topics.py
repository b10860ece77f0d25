"""Reading topics: bounded batches, resumable streams and tails.

Two backends share one row shape `(key, value, topic, partition, offset,
timestamp)`: a Kafka broker (`format="kafka"`, needs the Kafka connector on
the classpath) and a topic archive, i.e. Parquet files with those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from chatlake import schemas

ARCHIVE = "archive"
KAFKA = "kafka"


def stream_path(path: str) -> str:
    """File streams need a folder or glob; a single file is read through a
    glob that matches only itself."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        head, _, name = path.rpartition("/")
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path


def read_topic_bounded(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    fmt: str = ARCHIVE,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """A whole topic from the earliest offset to the end offsets present when
    the query starts. Nothing is decoded or filtered beyond the topic."""
    if fmt == KAFKA:
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest"))
        if topic:
            reader = reader.option("subscribe", topic)
        for k, v in (kafka_options or {}).items():
            reader = reader.option(k, v)
        df = reader.load()
        return df.select(*schemas.TOPIC_ARCHIVE.fieldNames())
    df = spark.read.schema(schemas.TOPIC_ARCHIVE).parquet(source)
    return df.filter(F.col("topic") == topic) if topic else df


def stream_topic(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    fmt: str = ARCHIVE,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as a stream. The query's checkpoint holds the position: a
    restart resumes from it; a first start begins at `starting`
    ('earliest' or, for Kafka, 'latest'). An archive's micro-batches take at
    most the given number of files or bytes, and one file at least; the rest
    follows in later micro-batches."""
    if fmt == KAFKA:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("startingOffsets", starting))
        if topic:
            reader = reader.option("subscribe", topic)
        for k, v in (kafka_options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*schemas.TOPIC_ARCHIVE.fieldNames())
    reader = spark.readStream.schema(schemas.TOPIC_ARCHIVE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    df = reader.parquet(stream_path(source))
    return df.filter(F.col("topic") == topic) if topic else df


def replay_disorder(spark: SparkSession, archive: str) -> int:
    """Seconds by which a replay of a topic archive can step back in time.

    A file stream takes files by modification time, so an archive with one
    file per topic partition jumps back to the start with each file. The
    result is the longest way from the latest record of the files up to one
    (itself included) back to that file's earliest record: a watermark with
    this delay drops nothing, however the files are dealt into micro-batches.
    """
    files = (spark.read.schema(schemas.TOPIC_ARCHIVE).parquet(archive)
             .groupBy(F.col("_metadata.file_path"), F.col("_metadata.file_modification_time").alias("modified"))
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    # One small row per file, so a single ordered window is enough. Files of equal age count as read in any order.
    latest = F.max("last").over(Window.orderBy("modified"))
    back = files.select((F.unix_micros(latest) - F.unix_micros("first")).alias("micros"))
    return -(-(back.agg(F.max("micros")).first()[0] or 0) // 1_000_000)


def start_offsets(spark: SparkSession, archive: str, topic: str, saved_at: str) -> DataFrame:
    """End offset of each partition of a topic archive, saved at first start.

    The first call records the largest offset per partition present now into
    `saved_at` (a small JSON file per partition count, written once); later
    calls read the saved offsets, so a restart never moves the start to a
    newer end.
    """
    try:
        return spark.read.schema("partition int, end_offset bigint").json(saved_at)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
    now = (spark.read.schema(schemas.TOPIC_ARCHIVE).parquet(archive)
           .filter(F.col("topic") == topic)
           .groupBy("partition").agg(F.max("offset").alias("end_offset")))
    now.coalesce(1).write.mode("errorifexists").json(saved_at)
    return spark.read.schema("partition int, end_offset bigint").json(saved_at)


def stream_topic_tail(
    spark: SparkSession,
    source: str,
    topic: str,
    saved_at: str,
    fmt: str = ARCHIVE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Only the records that arrive after the query first started.

    Kafka does this with `startingOffsets=latest`. An archive cannot be
    tailed by time, so the end offsets present at first start are saved and
    the stream keeps records beyond them (every record of a partition that
    was empty then). The saved offsets are one row per partition and are
    broadcast into the stream-static join.
    """
    if fmt == KAFKA:
        return stream_topic(spark, source, topic, fmt=KAFKA, starting="latest")
    ends = start_offsets(spark, source, topic, saved_at)
    stream = stream_topic(spark, source, topic, max_files_per_trigger=max_files_per_trigger)
    # One row per topic partition: bounded by the topic's partition count.
    joined = stream.join(F.broadcast(ends), "partition", "left")
    return (joined.filter(F.col("end_offset").isNull() | (F.col("offset") > F.col("end_offset")))
            .select(*schemas.TOPIC_ARCHIVE.fieldNames()))
