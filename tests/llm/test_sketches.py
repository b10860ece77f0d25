"""Sketch estimates against exact sets of shingles."""

import random

from pyspark.sql import functions as F

from chatlake.llm import sketches as sk


def exact(text, size=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_estimates_are_close(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for i in range(40):
        a = rng.choices(vocabulary, k=2000)
        cut = rng.randrange(2000)
        rows.append((i, " ".join(a), " ".join(a[:cut] + rng.choices(vocabulary, k=rng.randrange(1500)))))
    rows += [(90, None, ""), (91, "one two", "ONE  two"), (92, "a b c d e f", None), (93, "x " * 9000, "x x x x x")]
    docs = spark.createDataFrame(rows, "id long, a string, b string").withColumn("left", F.lit("clash"))
    a, b = F.col("left"), F.col("right")
    found = sk.with_sketches(docs, {"left": "a", "right": "b"}).select(
        "id", sk.resemblance(a, b).alias("alike"), sk.containment(a, b).alias("inside"), sk.distinct_shingles(a).alias("count"), sk.as_text(a).alias("text"), "left"
    ).collect()
    errors = []
    for (_, x, y), r in zip(rows, found):
        x, y = exact(x), exact(y)
        errors.append(abs(r.alike - (len(x & y) / len(x | y) if x | y else 1)))
        assert abs(r.inside - (len(x & y) / len(x) if x else 1)) < 0.25
        assert abs(r["count"] - len(x)) <= 0.35 * len(x)
        assert len(r.text) == 16 * len(r.left)
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.04


def test_merged_parts_equal_the_whole(spark):
    parts = ["a b c d e f g h", "e f g h i j k l m"]
    whole = "a b c d e f g h i j k l m"  # the parts share four words, so they have all its shingles
    row = sk.with_sketches(spark.createDataFrame([(*parts, whole)], "a string, b string, c string"), {"x": "a", "y": "b", "z": "c"})
    assert row.select(sk.merge(F.col("x"), F.col("y")) == F.col("z")).first()[0]
