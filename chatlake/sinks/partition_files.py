"""Partitioned Parquet on mounted file systems, written by the tasks themselves.

Without its native library, Hadoop starts a process for each local file and
folder that it creates, to set permissions. A table with very many small
partitions then takes nearly all its time for that. Here each task writes its
files with Arrow, in the layout of Spark's own partitioned tables.
"""

from __future__ import annotations

import os
import re
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, functions as F

from chatlake.session import ship_package

# Data that a file's row group holds at most, before encoding.
ROW_GROUP_BYTES = 64 * 1024 * 1024
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """The plain path of a location on a mounted file system; None for one in another store."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def partition_folder(columns: list[str], values: tuple[str | None, ...]) -> str:
    """The folder of a partition inside its table, named as Spark names it."""
    return "/".join(f"{c}={ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', v) if v else NO_VALUE}"
                    for c, v in zip(columns, values, strict=True))


def runs(batch: pa.RecordBatch, columns: list[str]) -> Iterator[tuple[tuple[str | None, ...], pa.RecordBatch]]:
    """Neighbouring rows with equal values in `columns`: the values, and the other columns."""
    if not batch.num_rows:
        return
    keys = [batch.column(c) for c in columns]
    codes = [pc.fill_null(k.dictionary_encode().indices, -1).to_numpy(zero_copy_only=False) for k in keys]
    cuts = np.flatnonzero(np.any([np.diff(c) != 0 for c in codes], axis=0)) + 1
    data = batch.drop_columns(columns)
    for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
        yield tuple(k[start].as_py() for k in keys), data.slice(start, end - start)


def by_file(pieces: Iterable[pa.RecordBatch], file_rows: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pieces with the number of the file they go to, cut so that none gets more than `file_rows`."""
    at = 0
    for piece in pieces:
        while piece.num_rows:
            part = piece.slice(0, file_rows - at % file_rows)
            yield at // file_rows, part
            at += part.num_rows
            piece = piece.slice(part.num_rows)


def write_file(folder: str, pieces: Iterable[pa.RecordBatch], schema: pa.Schema, writer: dict) -> None:
    with pq.ParquetWriter(f"{folder}/part-{uuid.uuid4().hex}.snappy.parquet", schema, store_schema=False, **writer) as file:
        held, size = [], 0
        for piece in pieces:
            held.append(piece)
            size += piece.nbytes
            if size >= ROW_GROUP_BYTES:
                file.write_table(pa.Table.from_batches(held))
                held, size = [], 0
        if held:
            file.write_table(pa.Table.from_batches(held))


def append_files(df: DataFrame, path: str, partition_by: list[str], writer: dict, file_rows: int = sys.maxsize) -> None:
    """Append rows to the partitioned table at the mounted `path`.

    Tasks write to a hidden folder of their own, and only the files of those that
    ended well are moved into the table once all rows are written, so neither a
    task that runs twice nor a job that fails leaves rows there. `writer` are
    settings of Arrow's Parquet writer.
    """
    spark, staging = df.sparkSession, f"{path}/_writing-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = f"{staging}/{uuid.uuid4().hex}"
        parts = (run for batch in batches for run in runs(batch, partition_by))
        for values, part in groupby(parts, itemgetter(0)):
            folder = f"{own}/{partition_folder(partition_by, values)}"
            os.makedirs(folder, exist_ok=True)
            for _, pieces in groupby(by_file((p for _, p in part), file_rows), itemgetter(0)):
                first = next(pieces)[1]
                write_file(folder, (p for q in ([(0, first)], pieces) for _, p in q), first.schema, writer)
        if os.path.exists(own):
            yield pa.RecordBatch.from_pydict({"folder": [own]})

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in (f for batch in batches for f in batch.column("folder").to_pylist()):
            for folder, _, files in os.walk(own):
                target = f"{path}/{os.path.relpath(folder, own)}"
                if files:
                    os.makedirs(target, exist_ok=True)
                for name in files:
                    with suppress(FileNotFoundError):  # another attempt of this task has moved it
                        os.replace(f"{folder}/{name}", f"{target}/{name}")
            shutil.rmtree(own, ignore_errors=True)
        yield from ()

    ship_package(spark)
    os.makedirs(staging)
    try:
        others = [c for c in df.columns if c not in partition_by]
        rows = df.select(*others, *[F.col(c).cast("string").alias(c) for c in partition_by])
        written = rows.sortWithinPartitions(*partition_by).mapInArrow(write, "folder string").collect()
        if written:
            spark.createDataFrame(written, "folder string").mapInArrow(publish, "folder string").collect()
    finally:
        shutil.rmtree(staging, ignore_errors=True)


def add_folder(df: DataFrame, path: str, name: str, partition_by: list[str], writer: dict, file_rows: int = sys.maxsize) -> None:
    """Add rows to the table at the mounted `path` as one folder `name`, with their partitions inside.

    Readers see all of the rows or none. A folder that is already there stays as it
    is, so rows that are written again after a failure are not added twice.
    """
    written = f"{path}/_writing-{uuid.uuid4().hex}"
    append_files(df, written, partition_by, writer, file_rows)
    if os.path.exists(f"{path}/{name}"):
        shutil.rmtree(written)
    else:
        os.rename(written, f"{path}/{name}")
