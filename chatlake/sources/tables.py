"""Reading the input tables and landed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from chatlake import schemas
from chatlake.session import session_conf

LISTING_TASKS_PER_CORE = 4


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class DataFolder:
    """The input tables of one data folder, each read by name.

    Tables: event_feed, topic_log, schema_subjects, channels, live_streams,
    landed_chat.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    @property
    def event_feed(self) -> DataFrame:
        return self.read("event_feed", schemas.EVENT_FEED)

    @property
    def topic_log(self) -> DataFrame:
        return self.read("topic_log", schemas.TOPIC_ARCHIVE)

    @property
    def schema_subjects(self) -> DataFrame:
        return self.read("schema_subjects")

    @property
    def channels(self) -> DataFrame:
        return self.read("channels")

    @property
    def live_streams(self) -> DataFrame:
        return self.read("live_streams")

    @property
    def landed_chat(self) -> DataFrame:
        return self.read("landed_chat", schemas.CHAT_TABLE)


def partition_value(column: str, data_type: T.DataType) -> Column:
    """A partition column's value, taken from the folder that a row's file lies in."""
    # Folder names are escaped once by their writer and once more in the file's address, where '+' stands for itself.
    name = F.substring_index(F.substring_index("_metadata.file_path", f"/{column}=", -1), "/", 1)
    text = name
    for _ in range(2):
        text = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(name != "__HIVE_DEFAULT_PARTITION__", text).cast(data_type).alias(column)


def few_listing_tasks(spark: SparkSession):
    """A table has very many partition folders. Inside the `with` block they are listed by a few
    tasks for each core, as one task for each folder takes longer to start than to list it."""
    tasks = str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return session_conf(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks)


def stored_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]) -> DataFrame:
    """The partitions that a table has files of, from the files' paths alone."""
    with few_listing_tasks(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        return files.select(*[partition_value(c, schema[c].dataType) for c in partition_by]).distinct()


def read_landed(spark: SparkSession, path: str, schema: T.StructType = schemas.CHAT_TABLE,
                partition_by: list[str] | None = None) -> DataFrame:
    """A landed table read back with its declared schema, so partition values
    stay text: '0047113' is not turned into a number, and a NULL day stays
    NULL. Columns come back in declared order.

    The time in which Spark matches values to folders grows with the square of
    their number, so values are taken from each file's path where the partition
    columns are known: from `partition_by`, or as the declared tables have them."""
    if partition_by is None:
        partition_by = next((by for table, by in schemas.PARTITIONED_TABLES if table == schema), [])
    with few_listing_tasks(spark):
        stored = T.StructType([f for f in schema.fields if f.name not in partition_by])
        rows = spark.read.schema(stored).option("recursiveFileLookup", bool(partition_by)).parquet(path)
        return rows.select(*[partition_value(f.name, f.dataType) if f.name in partition_by else f.name for f in schema.fields])
