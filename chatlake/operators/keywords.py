"""The words and emotes that set one stream's chat apart from others."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from chatlake.session import ensure_checkpoint_dir, ship_package

#: Unicode's White_Space characters.
WHITE_SPACE = r"[\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


@F.pandas_udf(T.StringType())
def folded(text: pd.Series) -> pd.Series:
    """Lower case, composed (NFC): Spark has no function for the latter."""
    return text.str.lower().str.normalize("NFC")


def stream_keywords(chat: DataFrame, live_streams: DataFrame, top: int = 10) -> DataFrame:
    """The `top` words of each known stream by how many chatters wrote them there
    and how few streams have them: `users * ln(streams / streams with the word)`.

    A chatter counts once for a word, however often it was written or loaded.
    Equal scores are ranked by word.
    """
    ensure_checkpoint_dir(chat.sparkSession)
    ship_package(chat.sparkSession)
    known = (chat.where("chatter_user_id IS NOT NULL AND message_text IS NOT NULL")
             .join(live_streams.select("stream_id"), "stream_id", "left_semi")
             .select("stream_id", "chatter_user_id", "message_text").distinct())
    words = known.select("stream_id", "chatter_user_id", F.explode(F.split(folded("message_text"), WHITE_SPACE)).alias("word"))
    users = (words.where("word <> ''").distinct().groupBy("stream_id", "word").agg(F.count(F.lit(1)).alias("users"))).checkpoint()
    streams = users.select("stream_id").distinct().count()
    spread = users.groupBy("word").agg(F.count(F.lit(1)).alias("k"))
    score = F.round(F.col("users") * F.log(F.lit(float(streams)) / F.col("k")), 6)
    # With the filter on the rank, each task first cuts a stream's words down to its own best ones.
    best = Window.partitionBy("stream_id").orderBy(F.desc("score"), "word")
    return (users.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top).select("stream_id", "rank", "word", "users", "score"))
