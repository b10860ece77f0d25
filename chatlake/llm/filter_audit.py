"""How text filters overlap: what each one removes, in every order of applying them.

A document survives a set of filters if it fails none of them. Its survival word
has one bit for each of the 32 sets of up to five filters, set where it survives.
Adding up words bit by bit gives the survivors of all sets at once, and these 32
counts answer every question about orders: what a filter removes after others is
the difference between two of them. Words are added with carry-save adders, which
handle all 32 positions of many words in a few operations on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.staging import map_text, staged

#: Filters in one audit, and the sets that they form.
FILTERS = 5
SETS = 1 << FILTERS
#: For each combination of failed filters, the survival word: bit s is set if no filter of set s fails.
SURVIVAL_WORDS = np.array([sum(1 << s for s in range(SETS) if not s & failed) for failed in range(SETS)], np.uint32)

BLANKS = r"[\x20\x09-\x0D]+"


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Three words of equal weight become one of that weight and one carry of twice
    the weight, until one word is left for each power of two.
    """
    counts, weight = np.zeros(SETS, np.int64), 0
    while len(words):
        carries = []
        while len(words) > 1:
            third = -(-len(words) // 3)
            a, b, c = np.concatenate([words, np.zeros(3 * third - len(words), np.uint32)]).reshape(3, third)
            half = a ^ b
            carries.append(a & b | half & c)
            words = half ^ c
        counts += (words[0] >> np.arange(SETS, dtype=np.uint32) & np.uint32(1)).astype(np.int64) << weight
        words, weight = np.concatenate([*carries, words[:0]]), weight + 1
    return counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = ["part", "good", "toxic"]
        found = [(*key, positional_counts(SURVIVAL_WORDS[rows.to_numpy()])) for key, rows in batch.to_pandas().groupby(keys)["failed"]]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=[*keys, "survivors"]), preserve_index=False)


def survivors(flagged: DataFrame) -> DataFrame:
    """The survivors of each set of filters.

    `flagged` has a row per document: `part` (string), `good` and `toxic` (boolean)
    and `failed`, in which bit i says that it fails filter i. None may be null.
    Returns `part`, `filters` (a set, as bits), and of its survivors the numbers
    `alive`, `good` and `toxic`.
    """
    counted = map_text(flagged.select("part", "good", "toxic", "failed"), _counted, "part string, good boolean, toxic boolean, survivors array<long>")
    n = F.col("n")
    return counted.select("part", "good", "toxic", F.posexplode("survivors").alias("filters", "n")).groupBy("part", "filters").agg(
        F.sum(n).alias("alive"), F.sum(F.when(F.col("good"), n).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic")
    )


def order_report(counts: DataFrame, names: str) -> DataFrame:
    """What each filter removes at each step of every order, for each part, from the counts of `survivors`.

    `names` has a letter for each filter. One row per part, `filter_order` and
    `step`; its filter is the letter at that place:
    `kept` and `removed` after and by the step, `redundant` (fail the filter but went
    earlier), `unique_fails` (fail no other filter), `good_lost` and `toxic_lost`
    (removed ones so labelled), `shapley` (removed by the filter, over all orders).
    """
    orders = ["".join(order) for order in permutations(names)]
    bits = {name: 1 << i for i, name in enumerate(names)}
    before = [sum(bits[name] for name in order[:step]) for order in orders for step in range(len(names))]
    own = [bits[name] for order in orders for name in order]
    everything = sum(bits.values())

    table = counts.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("filters", F.struct("alive", "good", "toxic")))).alias("of"))
    at = F.explode(F.sequence(F.lit(0), F.lit(len(own) - 1))).alias("at")
    steps = table.select("part", "of", at).select(
        "part", "of", F.get(F.lit(orders), F.expr(f"at div {len(names)}").cast("int")).alias("filter_order"), (F.col("at") % len(names) + 1).alias("step"),
        F.get(F.lit(before), "at").alias("before"), F.get(F.lit(own), "at").alias("own"),
    )

    def alive(filters: Column, which: str = "alive") -> Column:
        return F.col("of")[filters][which]

    def removed(filters: Column, which: str = "alive") -> Column:
        """Survivors of `filters` that the step's filter removes."""
        return alive(filters, which) - alive(filters.bitwiseOR(F.col("own")), which)

    before_step, others = F.col("before"), F.lit(everything) - F.col("own")
    return steps.select(
        "part", "filter_order", "step", "own", alive(before_step.bitwiseOR(F.col("own"))).alias("kept"), removed(before_step).alias("removed"),
        (removed(F.lit(0)) - removed(before_step)).alias("redundant"), removed(others).alias("unique_fails"),
        removed(before_step, "good").alias("good_lost"), removed(before_step, "toxic").alias("toxic_lost"),
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def text_failures(text: Column) -> Column:
    """Bits of the failed rules that need only the text itself.

    In this order: fewer than 100 words; fewer than 80 % distinct words; more than 10 %
    capital letters; any of the marks #$%&*|.
    """
    words = F.array_remove(F.split(text, BLANKS), "")
    size, capitals = F.size(words), F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    rules = [size < 100, 100 * F.size(F.array_distinct(words)) < 80 * size, 100 * capitals > 10 * F.char_length(text), text.rlike("[#$%&*|]")]
    return sum((rule.cast("int") * (1 << i) for i, rule in enumerate(rules)), F.lit(0))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the rules of `text_failures` (A to D) and a filter of repeated texts (E) over documents, for each language.

    A text fails E if a row with a smaller id has the same one, in any language and
    whether or not that row is removed. Rows without an id come after all others.
    Repeated rows count each; as none has a smaller id, they don't fail E for
    one another. A null text is empty, a null language the one named ''. Labels
    (`quality`, `toxic`) are those of any row in `labels` with the document's id;
    unlabelled documents are neither good nor toxic. Other columns are ignored,
    and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    own = docs.select(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("failed"),
    )
    rows = staged(own, "filter-failures")
    # Joined by id as well, so that the copies of one text don't meet in one task.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marked = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeats = F.when(F.col("first").isNull(), 1 << 4).otherwise(0)
    flagged = rows.join(first, ["id", "digest"], "left").withColumn("doc_id", F.col("id.doc_id")).join(marked, "doc_id", "left").select(
        "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"), (F.col("failed") + repeats).alias("failed")
    )
    return order_report(survivors(flagged), "ABCDE")


#: The same report from every document's failed filters, for any order the first of them that it meets.
AUDIT_FILTERS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
         min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS first_id
  FROM documents
), failures AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
         CASE WHEN len(words) < 100 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN doc_id > first_id THEN 'E' ELSE '' END AS failed
  FROM texts LEFT JOIN labels USING (doc_id)
), grouped AS (
  SELECT part, failed, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM failures GROUP BY ALL
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), met AS (
  SELECT *, substr(filter_order, step, 1) AS own,
         coalesce(list_min([strpos(filter_order, substr(failed, i, 1)) for i in range(1, len(failed) + 1)]), 6) AS gone
  FROM grouped, orders, (SELECT unnest(range(1, 6)) AS step)
), steps AS (
  SELECT part, filter_order, step, own,
         coalesce(sum(n) FILTER (gone > step), 0) AS kept, coalesce(sum(n) FILTER (gone = step), 0) AS removed,
         coalesce(sum(n) FILTER (contains(failed, own) AND gone < step), 0) AS redundant, coalesce(sum(n) FILTER (failed = own), 0) AS unique_fails,
         coalesce(sum(good) FILTER (gone = step), 0) AS good_lost, coalesce(sum(toxic) FILTER (gone = step), 0) AS toxic_lost
  FROM met GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, sum(removed) OVER (PARTITION BY part, own) AS shapley
FROM steps
"""
