"""Preference examples: one prompt and two completions, with the parts to train on marked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is rendered: a header that names its role, its text, and an end mark.
HEADER, END = "<|{role}|>\n", "<|end|>\n"
TURNS = "array<struct<role:string,text:string>>"


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """The number of turns that two conversations have in common from the start."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    places = F.when(shorter > 0, F.sequence(F.lit(1), shorter)).otherwise(F.array().cast("array<int>"))
    differing = F.filter(places, lambda i: ~F.element_at(chosen, i).eqNullSafe(F.element_at(rejected, i)))
    return F.coalesce(F.try_element_at(differing, F.lit(1)) - 1, shorter)


def _header(turn: Column) -> Column:
    before, after = HEADER.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("unknown")), F.lit(after))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def _segments(turns: Column, trained_role: str) -> Column:
    """Headers are context; a turn's text with its end mark is trained on if the trained role speaks."""
    parts = lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("train")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == trained_role, F.lit(False)).alias("train")),
    )
    return F.flatten(F.transform(turns, parts))


def format_preferences(pairs: DataFrame, id_col: str = "pair_id", trained_role: str = "assistant") -> DataFrame:
    """Render pairs of conversations that begin alike.

    `pairs` has an id and the arrays `chosen` and `rejected` of turns (role,
    text). The longest common prefix of whole turns becomes `prompt`, rendered
    once. What follows on each side becomes `chosen` and `rejected`: segments of
    text in order, each marked whether to `train` on it. Conversations that are
    equal, or of which one is the beginning of the other, leave an empty
    completion. A null conversation counts as empty, a null text as an empty turn,
    and a null role is called unknown. Other columns are left out.
    """
    turns = lambda c: F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS))
    own = pairs.select(F.col(id_col), turns("chosen").alias("good"), turns("rejected").alias("bad"))
    own = own.withColumn("shared_turns", shared_turns(F.col("good"), F.col("bad")))
    rest = lambda c: F.slice(F.col(c), F.col("shared_turns") + 1, F.greatest(F.size(c), F.lit(1)))
    prompt = F.array_join(F.transform(F.slice("good", F.lit(1), F.col("shared_turns")), lambda t: F.concat(_header(t), _body(t))), "")
    return own.select(
        id_col, "shared_turns", prompt.alias("prompt"), _segments(rest("good"), trained_role).alias("chosen"),
        _segments(rest("bad"), trained_role).alias("rejected"),
    )
