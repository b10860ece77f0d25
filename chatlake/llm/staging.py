"""Steps that the text operators share: Arrow portions, staged tables, row choice."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.words import utf8
from chatlake.session import new_location, ship_package

#: Text bytes that a task works on at once; one longer text is worked on alone.
PORTION_BYTES = 3 << 20


def portions(batches: Iterator[pa.RecordBatch], text: str, size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with a bounded amount of text."""
    for batch in batches:
        _, offsets = utf8(batch.column(text))
        at = 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
            upto = min(max(upto, at + 1), batch.num_rows)
            yield batch.slice(at, upto - at)
            at = upto


def map_text(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """`mapInArrow` with this package available to the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)


def staged(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts lineage: what follows survives lost executors without running
    the steps before it again.
    """
    spark, path = df.sparkSession, new_location(df.sparkSession, label)
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose id is not in `dropped`; rows without an id stay."""
    return docs.join(dropped.select(id_col).where(F.col(id_col).isNotNull()).distinct(), id_col, "left_anti").select(docs.columns)
