"""Shared chat audiences between broadcasters, and the communities they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chatlake.session import ensure_checkpoint_dir

# A chatter's broadcasters are split into blocks of about this size before
# pairs are formed, so one chatter who chats everywhere spreads its pair
# work over many tasks (each handles about BLOCK * BLOCK pairs).
PAIR_BLOCK = 64


def audiences(chat: DataFrame) -> DataFrame:
    """Distinct (broadcaster, chatter) pairs; NULL ids are left out."""
    return (chat.filter(F.col("broadcaster_user_id").isNotNull() & F.col("chatter_user_id").isNotNull())
            .select("broadcaster_user_id", "chatter_user_id").distinct())


def audience_overlap(chat: DataFrame, min_shared: int = 2, block: int = PAIR_BLOCK) -> DataFrame:
    """Pairs of broadcasters (a < b by code point) sharing at least
    `min_shared` chatters, with the shared count, union size and Jaccard.

    Shared chatters come from a self-join of the audience on the chatter.
    The join key also carries a pair of block numbers: each chatter's
    broadcasters are hashed into ceil(degree / block) blocks and every row is
    replicated once per block of the other side, so each (chatter, block,
    block) key meets exactly once and holds at most ~block^2 pairs. Light
    chatters (one block) are not replicated at all. Counts are exact.
    """
    aud = audiences(chat)
    degree = aud.groupBy("chatter_user_id").agg(F.count(F.lit(1)).alias("_deg"))
    blocked = (aud.join(degree, "chatter_user_id")
               .withColumn("_nb", F.ceil(F.col("_deg") / F.lit(block)).cast("int"))
               .withColumn("_blk", F.pmod(F.xxhash64("broadcaster_user_id"), F.col("_nb")).cast("int")))
    others = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    left = blocked.select("chatter_user_id", F.col("broadcaster_user_id").alias("broadcaster_a"),
                          F.col("_blk").alias("_ba"), others.alias("_bb"))
    right = blocked.select("chatter_user_id", F.col("broadcaster_user_id").alias("broadcaster_b"),
                           others.alias("_ba"), F.col("_blk").alias("_bb"))
    shared = (left.join(right, ["chatter_user_id", "_ba", "_bb"])
              .filter(F.col("broadcaster_a") < F.col("broadcaster_b"))
              .groupBy("broadcaster_a", "broadcaster_b").agg(F.count(F.lit(1)).alias("shared"))
              .filter(F.col("shared") >= min_shared))
    sizes = aud.groupBy("broadcaster_user_id").agg(F.count(F.lit(1)).alias("_n"))
    size_a = sizes.select(F.col("broadcaster_user_id").alias("broadcaster_a"), F.col("_n").alias("_na"))
    size_b = sizes.select(F.col("broadcaster_user_id").alias("broadcaster_b"), F.col("_n").alias("_nb2"))
    union = F.col("_na") + F.col("_nb2") - F.col("shared")
    return (shared.join(size_a, "broadcaster_a").join(size_b, "broadcaster_b")
            .select("broadcaster_a", "broadcaster_b", "shared", union.alias("union_size"),
                    (F.col("shared") / union).cast("double").alias("jaccard")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id reachable from it.

    `nodes` has column `node`; `edges` has `src`, `dst` (undirected). Min-label
    propagation: each round every node takes the smallest label among itself
    and its neighbours, then jumps to its label's own label (a label is
    always a node of the same component), which halves the distance to the
    component's smallest node on long chains. Rounds repeat until no label
    changes (the fixed point). Labels are checkpointed every round so lineage
    does not grow with the round count.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        offers = (both.join(labels.withColumnRenamed("node", "src"), "src")
                  .select(F.col("dst").alias("node"), "label"))
        merged = labels.union(offers).groupBy("node").agg(F.min("label").alias("label"))
        via = merged.select(F.col("node").alias("label"), F.col("label").alias("_via"))
        updated = (merged.join(via, "label", "left")
                   .select("node", F.least("label", F.coalesce("_via", "label")).alias("label"))
                   .checkpoint())
        changed = (updated.alias("n").join(labels.alias("o"), "node")
                   .filter(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = updated
        if changed == 0:
            return labels


def audience_communities(chat: DataFrame, min_shared: int = 2) -> DataFrame:
    """Broadcasters grouped into communities linked by shared audiences:
    the component's smallest broadcaster id and its size."""
    nodes = (chat.filter(F.col("broadcaster_user_id").isNotNull())
             .select(F.col("broadcaster_user_id").alias("node")).distinct())
    pairs = audience_overlap(chat, min_shared)
    edges = pairs.select(F.col("broadcaster_a").alias("src"), F.col("broadcaster_b").alias("dst"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("broadcaster_user_id"), F.col("label").alias("component"), "size"))


AUDIENCE_OVERLAP_SQL = """
WITH aud AS (
  SELECT DISTINCT broadcaster_user_id AS b, chatter_user_id AS c FROM landed_chat
  WHERE broadcaster_user_id IS NOT NULL AND chatter_user_id IS NOT NULL
), sizes AS (SELECT b, count(*) AS n FROM aud GROUP BY b),
shared AS (
  SELECT x.b AS broadcaster_a, y.b AS broadcaster_b, count(*) AS shared
  FROM aud x JOIN aud y ON x.c = y.c AND x.b < y.b
  GROUP BY x.b, y.b HAVING count(*) >= 2
)
SELECT broadcaster_a, broadcaster_b, shared, sa.n + sb.n - shared AS union_size,
       shared / (sa.n + sb.n - shared) AS jaccard
FROM shared JOIN sizes sa ON sa.b = broadcaster_a JOIN sizes sb ON sb.b = broadcaster_b
"""
