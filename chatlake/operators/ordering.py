"""Ranks and running numbers over whole tables, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from chatlake.session import ensure_checkpoint_dir


def rank_descending(rows: DataFrame, value: str, out: str) -> DataFrame:
    """Add `out`: 1 + the number of rows with a greater `value`; NULL where that is NULL.

    Distinct values are dealt into ranges, each range counts its own rows, and
    only the ranges' totals (one row per shuffle partition) are added up in one
    place.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    counted = rows.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranges = counted.repartitionByRange(F.desc(value)).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range").agg(F.sum("_n").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before(Window.orderBy("_range"))), F.lit(0)).alias("_earlier"))
    inside = F.coalesce(F.sum("_n").over(before(Window.partitionBy("_range").orderBy(F.desc(value)))), F.lit(0))
    ranked = ranges.withColumn("_inside", inside).join(totals, "_range").select(value, (1 + F.col("_earlier") + F.col("_inside")).alias(out))
    return rows.join(ranked, value, "left").select(*rows.columns, out)


def number_within(rows: DataFrame, group: str, order: list, out: str) -> DataFrame:
    """Add `out`: 1, 2, 3, ... within each `group`, by the columns `order`, NULLs last.

    The rows are sorted as a whole, in ranges, so that a large group is numbered by
    several tasks: each numbers its own part, after those of earlier ranges.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys = [F.asc(group), *(F.asc_nulls_last(c) for c in order)]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of these ids are the range, the lower ones count its rows.
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    parts = placed.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(group, "_range", "_first", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    return placed.join(parts, [group, "_range"]).select(*rows.columns, (F.col("_at") - F.col("_first") + F.col("_earlier") + 1).alias(out))
