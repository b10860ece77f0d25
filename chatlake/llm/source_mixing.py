"""Mixing document sources by temperature.

Each source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are). The exponent is found by bisection, to
reach a wanted entropy or to keep the smallest source from repeating too often.
The weights are then realised in passes: a source's documents are taken in
permutations, whole ones first, and one that stops where the token budget ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.staging import map_text, portions, staged
from chatlake.llm.tokens import shared_encoder

#: Parts of a source's permutation whose token sums locate the end of its last pass.
BLOCKS = 1024
#: Sources are summarised for the bisection by their log share in steps of this size.
LOG_STEP = 0.001
BISECTIONS = 60


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(vocabulary)
    for batch in portions(batches, "text"):
        _, at = encoder.encode(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("source"), pa.array(np.diff(at))], ["id", "source", "tokens"])


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Each row's `id`, `source` and number of `tokens`; a null source is the source named ''."""
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), F.col(text_col).alias("text"))
    return map_text(own, partial(_counted, vocabulary=vocabulary), f"id {own.schema['id'].dataType.simpleString()}, source string, tokens long")


def weights(shares: np.ndarray, exponent: float, counts: np.ndarray) -> np.ndarray:
    """Weights of sources with the given shares; `counts` sources have each share."""
    raised = shares**exponent
    return raised / (raised * counts).sum()


def entropy(shares: np.ndarray, exponent: float, counts: np.ndarray) -> float:
    """Entropy of the weights in nats."""
    w = weights(shares, exponent, counts)
    return float(-(counts * w * np.log(w)).sum())


def most_repeats(shares: np.ndarray, exponent: float, counts: np.ndarray) -> float:
    """How often the most repeated source is passed while the least repeated one is passed once."""
    passes = weights(shares, exponent, counts) / shares
    return float(passes.max() / passes.min())


def find_exponent(shares: np.ndarray, counts: np.ndarray, target_entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent at which the weights have the target entropy, or the smallest that keeps to the repetition limit.

    Both the entropy and the repeats fall as the exponent rises. With both given,
    the larger exponent counts. An entropy out of reach gives the nearest end.
    """
    def smallest(holds) -> float:
        low, high = 0.0, 1.0
        if holds(low):
            return low
        for _ in range(BISECTIONS):
            middle = (low + high) / 2
            low, high = (low, middle) if holds(middle) else (middle, high)
        return high

    found = [0.0 if target_entropy is not None or max_repeats is not None else 1.0]
    if target_entropy is not None:
        found.append(smallest(lambda e: entropy(shares, e, counts) <= target_entropy))
    if max_repeats is not None:
        found.append(smallest(lambda e: most_repeats(shares, e, counts) <= max_repeats))
    return max(found)


def mix_sources(
    counted: DataFrame, budget: int | None = None, target_entropy: float | None = None, max_repeats: float | None = None, seed: int = 0
) -> DataFrame:
    """Choose how often and where each document comes in a mixture of its sources.

    `counted` has `id`, `source` and `tokens`. Returns one row for each time that a
    document is used: `id`, `source`, `tokens`, `pass_no` (from 0), `position` (0 to
    1) and its source's `weight`. Sorted by position, every stretch of the mixture
    has about the target weights, and no document comes twice before all others
    of its source came once. `budget` is the mixture's number of tokens; without
    it, the mixture is just large enough for every document to be used. A source
    is exceeded by less than one document. Sources without tokens are passed once.
    Repeated rows count as documents of their own.
    """
    rows = staged(counted.select("id", "source", "tokens").withColumn("row", F.monotonically_increasing_id()), "mixture-rows")
    totals = rows.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    whole = totals.agg(F.sum("source_tokens")).first()[0] or 0
    if not whole:
        return rows.select("id", "source", "tokens", F.lit(0).alias("pass_no"), F.rand(seed).alias("position"), F.lit(None).cast("double").alias("weight"))
    # However many sources there are, their log shares fall into a bounded number of steps.
    step = F.round(F.log(F.col("source_tokens") / F.lit(float(whole))) / LOG_STEP)
    steps = totals.where("source_tokens > 0").groupBy(step.alias("step")).count().orderBy("step").collect()
    shares, counts = np.exp(np.array([r["step"] for r in steps]) * LOG_STEP), np.array([r["count"] for r in steps], float)
    exponent = find_exponent(shares, counts, target_entropy, max_repeats)

    share = F.col("source_tokens") / F.lit(float(whole))
    raised = totals.where("source_tokens > 0").withColumn("raised", F.pow(share, F.lit(exponent)))
    sums = raised.agg(F.sum("raised").alias("all"), F.min(F.col("raised") / F.col("source_tokens")).alias("least")).first()
    size = float(budget) if budget is not None else sums["all"] / sums["least"]
    weight = F.pow(share, F.lit(exponent)) / F.lit(sums["all"])
    # Rounding errors must not take the last document from a source that is to be passed just once.
    passes = F.when(F.col("source_tokens") > 0, F.round(weight * F.lit(size) / F.col("source_tokens"), 9)).otherwise(1.0)
    plan = totals.select("source", "source_tokens", weight.alias("weight"), passes.alias("passes"), F.floor(passes).cast("int").alias("full"))
    planned = rows.join(plan, "source")

    def place(pass_no):
        """A document's place in a permutation of its source, from 0 to 1."""
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), pass_no, "id", "row"), 11) / F.lit(float(1 << 53))

    last = planned.where("passes > full").withColumn("place", place(F.col("full"))).withColumn("block", F.floor(F.col("place") * BLOCKS))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = last.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens"), F.first(F.expr("(passes - full) * source_tokens")).alias("quota"))
    blocks = blocks.withColumn("earlier", F.coalesce(F.sum("block_tokens").over(before), F.lit(0))).where("earlier < quota")
    inside = Window.partitionBy("source", "block").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, -1)
    reached = last.join(blocks, ["source", "block"])
    complete = reached.where("earlier + block_tokens <= quota")
    partial_block = reached.where("earlier + block_tokens > quota").withColumn("own", F.coalesce(F.sum("tokens").over(inside), F.lit(0))).where("earlier + own < quota")

    columns = ["id", "source", "tokens", "pass_no", "place", "passes", "weight"]
    full = planned.where("full > 0").withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.col("full") - 1))).withColumn("place", place(F.col("pass_no")))
    ends = [part.withColumn("pass_no", F.col("full")).select(columns) for part in (complete, partial_block)]
    used = full.select(columns).unionByName(ends[0]).unionByName(ends[1])
    position = F.least(F.lit(1.0), (F.col("pass_no") + F.col("place")) / F.col("passes"))
    return used.select("id", "source", "tokens", "pass_no", position.alias("position"), "weight")
