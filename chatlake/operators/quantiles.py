"""Exact percentiles of integer values without gathering a group in one task.

Each wanted rank keeps a value range [low, high] known to hold it and the
number of values below `low`. Every round splits each range into `buckets`
equal buckets, counts the values per bucket (a distributed aggregation whose
output is at most groups x ranks x buckets rows), and narrows the range to
the bucket holding the rank. Ranges shrink by a factor of `buckets` per
round, so a 64-bit range is exact after at most 7 rounds of 1024 buckets.
The values are scanned once per round; only the small target table moves
between rounds (checkpointed, so its lineage stays short).

Interpolation between the two closest ranks is linear, as in `percentile`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window, functions as F

from chatlake.operators.lookup import broadcast_if_small
from chatlake.session import ensure_checkpoint_dir

BUCKETS = 1024


def exact_percentiles(values: DataFrame, groups: list[str], value: str, probs: dict[str, float],
                      buckets: int = BUCKETS) -> DataFrame:
    """Per group: `n` and, for each output name in `probs`, the exact
    percentile of the integer column `value` with linear interpolation
    between closest ranks. Groups with no values give no row."""
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    vals = values.select(*groups, F.col(value).cast("long").alias("_v")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"),
                                          F.max("_v").alias("_max")).checkpoint()
        ranks = F.array_distinct(F.flatten(F.array(*[
            F.array(F.floor(F.lit(p) * (F.col("n") - 1)), F.ceil(F.lit(p) * (F.col("n") - 1)))
            for p in probs.values()])))
        targets = (stats.select(*groups, F.explode(ranks).alias("rank"), "_min", "_max")
                   .select(*groups, F.col("rank").cast("long").alias("rank"),
                           F.col("_min").alias("low"), F.col("_max").alias("high"),
                           F.lit(0).cast("long").alias("below")))
        widest = stats.agg(F.max(F.col("_max") - F.col("_min"))).first()[0] or 0
        size, rounds = widest + 1, 0
        while size > 1:
            size, rounds = -(-size // buckets), rounds + 1
        for _ in range(rounds):
            targets = _narrow(vals, targets, groups, buckets).checkpoint()
        found = targets.select(*groups, "rank", F.col("low").alias("_at"))
        out = stats.select(*groups, "n")
        for name, p in probs.items():
            pos = F.lit(p) * (F.col("n") - 1)
            lo = found.select(*groups, F.col("rank").alias("_lr"), F.col("_at").alias("_lo"))
            hi = found.select(*groups, F.col("rank").alias("_hr"), F.col("_at").alias("_hi"))
            out = (out.withColumn("_lr", F.floor(pos).cast("long")).withColumn("_hr", F.ceil(pos).cast("long"))
                   .join(lo, [*groups, "_lr"]).join(hi, [*groups, "_hr"])
                   .withColumn(name, F.col("_lo") + (pos - F.col("_lr")) * (F.col("_hi") - F.col("_lo")))
                   .drop("_lr", "_hr", "_lo", "_hi"))
        return out
    finally:
        vals.unpersist()


def _narrow(vals: DataFrame, targets: DataFrame, groups: list[str], buckets: int) -> DataFrame:
    """One round: move each target's range to the bucket holding its rank."""
    width = F.greatest(F.lit(1), F.ceil((F.col("high") - F.col("low") + 1) / F.lit(buckets))).cast("long")
    t = targets.withColumn("width", width)
    # One row per (group, wanted rank): broadcast while that stays small.
    hist = (vals.join(broadcast_if_small(t), groups)
            .filter((F.col("_v") >= F.col("low")) & (F.col("_v") <= F.col("high")))
            .groupBy(*groups, "rank", "low", "high", "below", "width",
                     F.floor((F.col("_v") - F.col("low")) / F.col("width")).cast("long").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("c")))
    order = Window.partitionBy(*groups, "rank").orderBy("bucket")
    cum = F.sum("c").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    picked = (hist.withColumn("_cum", cum)
              .filter((F.col("below") + F.col("_cum") - F.col("c") <= F.col("rank"))
                      & (F.col("rank") < F.col("below") + F.col("_cum"))))
    new_low = F.col("low") + F.col("bucket") * F.col("width")
    return picked.select(
        *groups, "rank",
        new_low.alias("low"),
        F.least(F.col("high"), new_low + F.col("width") - 1).alias("high"),
        (F.col("below") + F.col("_cum") - F.col("c")).alias("below"))
