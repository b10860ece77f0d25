"""Writing landed tables: appends, clustered writes, reloads, merges and
compaction, on partitioned Parquet.

Tables are addressed by location; a catalog name can be attached with
`ensure_table`. Partition values must never be '' (Parquet partition
folders cannot hold an empty string; it would read back as NULL), so rows
with an empty partition value are split off to rejects before writing.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, functions as F, types as T

from chatlake.functions.times import parse_event_time
from chatlake.session import new_location, session_conf
from chatlake.sinks.partition_files import append_files, mounted_path
from chatlake.sources.tables import read_landed, stored_partitions

# Parquet writer settings of the landed tables: Snappy, dictionaries,
# 64 KiB pages, 2 MiB dictionary pages.
PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "true",
    "parquet.page.size": str(64 * 1024),
    "parquet.dictionary.page.size": str(2 * 1024 * 1024),
}
# The same settings for files that Arrow writes.
ARROW_OPTIONS = {
    "compression": "snappy",
    "use_dictionary": True,
    "data_page_size": 64 * 1024,
    "dictionary_pagesize_limit": 2 * 1024 * 1024,
}
# Target data file size of the batch table and of the dedup stream table.
BATCH_TARGET_FILE_BYTES = 512 * 1024 * 1024
STREAM_TARGET_FILE_BYTES = 32 * 1024 * 1024
# Smallest shuffle partition adaptive execution coalesces to before a
# clustered write; it bounds write parallelism from below, not file count.
WRITE_MIN_PARTITION_BYTES = 64 * 1024


class KeySplit(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def key_reason(not_null: list[str], not_empty: list[str], record: str = "") -> Column:
    """Why a row fails a declared key (NULL when it passes); the columns are
    read from the struct column `record` if one is named."""
    at = f"{record}." if record else ""
    checks = [(F.col(at + c).isNull(), f"{c} is null") for c in not_null]
    checks += [(F.col(at + c) == "", f"{c} is empty") for c in not_empty]
    return F.coalesce(*[F.when(failed, F.lit(why)) for failed, why in checks])


def split_declared_key(df: DataFrame, not_null: list[str], not_empty: list[str], source: str) -> KeySplit:
    """Apply a declared, unenforced key: repeated keys are all kept, but rows
    with a NULL key column, or an empty partition column, go to rejects with
    a reason."""
    staged = df.withColumn("_reason", key_reason(not_null, not_empty))
    rows = staged.filter(F.col("_reason").isNull()).drop("_reason")
    rejects = (staged.filter(F.col("_reason").isNotNull())
               .select(F.lit(source).alias("source"), F.col("_reason").alias("reason"),
                       F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row")))
    return KeySplit(rows, rejects)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, partition_by: list[str],
                 location: str, properties: dict[str, str] | None = None) -> None:
    """Create the database and the partitioned Parquet table if absent.

    An existing table with different columns is an error rather than a
    silent mix of two layouts.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{location}'{props}"
    )
    existing = {f.name: f.dataType for f in spark.table(name).schema.fields}
    wanted = {f.name: f.dataType for f in schema.fields}
    if existing != wanted:
        raise ValueError(f"table {name} exists with other columns: {sorted(existing)}")


def append(df: DataFrame, location: str, partition_by: list[str], file_rows: int | None = None) -> None:
    """Append rows to a partitioned table, at most `file_rows` in a file if
    given. A rerun appends them again."""
    most = {"file_rows": file_rows} if file_rows else {}
    if path := mounted_path(df.sparkSession, location):
        append_files(df, path, partition_by, ARROW_OPTIONS, **most)
    else:
        (df.write.mode("append").partitionBy(*partition_by).options(**PARQUET_OPTIONS)
         .option("maxRecordsPerFile", file_rows or 0).parquet(location))


def row_count(spark: SparkSession, location: str, schema: T.StructType) -> int:
    """Rows of a table, from its files' footers; 0 when nothing was written yet."""
    try:
        return read_landed(spark, location, schema).count()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise


@contextmanager
def clustered(df: DataFrame, partition_by: list[str], target_file_bytes: int = BATCH_TARGET_FILE_BYTES):
    """Rows clustered by partition value, to be written inside the `with`
    block, so each partition is written by as few tasks (files) as possible.

    The rebalance hint shuffles on the partition columns, so every
    partition value lands in one task (one file), and lets adaptive
    execution split a skewed value into pieces of about `target_file_bytes`,
    so a hot partition is written by several tasks instead of one. The
    minimum coalesced size is kept small so that many small partition
    values are still written by many tasks in parallel.
    """
    spark = df.sparkSession
    with session_conf(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_file_bytes)), \
            session_conf(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", str(WRITE_MIN_PARTITION_BYTES)):
        yield df.hint("rebalance", *partition_by)


def clustered_append(df: DataFrame, location: str, partition_by: list[str],
                     target_file_bytes: int = BATCH_TARGET_FILE_BYTES) -> int:
    """Append rows, clustered by partition value, to the table at `location`; how many there were."""
    written = Observation()
    with clustered(df, partition_by, target_file_bytes) as rows:
        append(rows.observe(written, F.count(F.lit(1)).alias("rows")), location, partition_by)
    return written.get["rows"]


def append_by_name(df: DataFrame, name: str, partition_by: list[str]) -> None:
    """Append rows, clustered by partition value, to a catalog table."""
    spark = df.sparkSession
    location = spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").select(F.get_json_object("json_metadata", "$.location")).first()[0]
    clustered_append(df.select(*spark.table(name).columns), location, partition_by)
    spark.catalog.recoverPartitions(name)


def file_stats(spark: SparkSession, location: str, schema: T.StructType, partition_by: list[str]) -> DataFrame:
    """Rows and data files per partition of a table, from the scan's file
    metadata (no listing on the driver)."""
    return (read_landed(spark, location, schema, partition_by)
            .select(*partition_by, F.col("_metadata.file_path").alias("_file"))
            .groupBy(*partition_by)
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("_file").alias("files")))


def reload_partitions(df: DataFrame, location: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions `df` has rows for; leave all others.

    Dynamic partition overwrite: a rerun with the same rows gives the same
    table, so reloads are idempotent.
    """
    with clustered(df, partition_by) as rows:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).options(**PARQUET_OPTIONS).parquet(location))


def load_partitions(df: DataFrame, location: str, partition_by: list[str]) -> None:
    """Replace the partitions `df` has rows for, as `reload_partitions` does, and
    append those that the table at `location` doesn't have yet.

    An overwrite puts one partition after the other in place. Most of a load's
    partitions are usually new, and tasks write these side by side. A rerun
    gives the same table, also after a load that was lost in between.
    """
    spark, known = df.sparkSession, new_location(df.sparkSession, "stored-partitions")
    # Written aside, as Spark would list the whole table again for kept rows that depend on it.
    stored_partitions(spark, location, df.schema, partition_by).write.parquet(known)
    stored = spark.read.parquet(known).alias("s")
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in partition_by]
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clustered_append(rows.alias("n").join(stored, same, "left_anti"), location, partition_by)
        reload_partitions(rows.alias("n").join(stored, same, "left_semi"), location, partition_by)
    finally:
        rows.unpersist()


def new_version(location_root: str) -> str:
    """A fresh folder for a rewritten table; readers move to it only after
    the write has completed."""
    return f"{location_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def swap_table(spark: SparkSession, name: str | None, location: str) -> None:
    """Point a catalog table at a completed new location (one metadata
    operation); path-only tables are swapped by handing out the new path."""
    if name:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)


def merge_by_key(target: DataFrame, source: DataFrame, key: list[str], time_text: str = "source_timestamp") -> DataFrame:
    """Upsert `source` into `target` on `key`: one row per key present in
    either, the one with the latest parsed time (NULL times lose), a source
    row beating a target row on equal times, and among source rows the
    smallest topic offset (`_offset`).

    The target carries no `_offset`. The merged rows are meant to be written
    to a new table version and swapped in.
    """
    t = target.withColumn("_src", F.lit(0)).withColumn("_offset", F.lit(None).cast("bigint"))
    s = source.withColumn("_src", F.lit(1))
    both = t.unionByName(s)
    rank = Window.partitionBy(*key).orderBy(
        parse_event_time(F.col(time_text)).desc_nulls_last(), F.col("_src").desc(),
        F.col("_offset").asc_nulls_last())
    return (both.withColumn("_r", F.row_number().over(rank)).filter(F.col("_r") == 1)
            .drop("_r", "_src", "_offset"))


def compact(spark: SparkSession, source: str, target: str, schema: T.StructType, partition_by: list[str],
            target_file_bytes: int = BATCH_TARGET_FILE_BYTES) -> None:
    """Rewrite a fragmented table into few large files at a new location.

    Rows are unchanged (repeats kept). The source stays readable throughout;
    callers swap readers to `target` once this returns.
    """
    rows = read_landed(spark, source, schema, partition_by)
    clustered_append(rows, target, partition_by, target_file_bytes)


def compaction_report(spark: SparkSession, source: str, target: str, schema: T.StructType,
                      partition_by: list[str]) -> DataFrame:
    """Per partition: rows and data files before and after a compaction."""
    before = file_stats(spark, source, schema, partition_by).withColumnsRenamed(
        {"rows": "rows_before", "files": "files_before"})
    after = file_stats(spark, target, schema, partition_by).withColumnsRenamed(
        {"rows": "rows_after", "files": "files_after"})
    b, a = before.alias("b"), after.alias("a")
    cond = [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in partition_by]
    return b.join(a, cond, "full").select(
        *[F.coalesce(F.col(f"b.{c}"), F.col(f"a.{c}")).alias(c) for c in partition_by],
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        F.coalesce("files_before", F.lit(0)).alias("files_before"),
        F.coalesce("files_after", F.lit(0)).alias("files_after"))
