"""The classifier on held-out labels, its statistics, and odd tables."""

import os

import numpy as np
import pyarrow as pa

from chatlake.llm import boosted_trees, jobs, quality


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    score, truth = np.array([r.score for r in rows]), np.array([r.quality for r in rows])
    order = score.argsort().argsort()
    area = (order[truth == 1].mean() - (truth.sum() - 1) / 2) / (truth == 0).sum()
    right = [(np.array([r.predicted for r in rows])[truth == k] == k).mean() for k in (0, 1)]
    print("area under the curve", area, "right by label", right)
    assert area > 0.97 and min(right) > 0.9


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    trees = boosted_trees.fit(rows[:3000], labels[:3000], trees=60)
    assert ((trees.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_statistics_do_not_depend_on_neighbours():
    texts = ["", None, "a", "word word word " * 30, " x  y\n", "É " * 40, "Plain text, then more."]
    whole = quality.statistics(pa.array(texts))
    for text, row in zip(texts, whole):
        assert np.allclose(quality.statistics(pa.array([text], pa.string()))[0], row, atol=1e-6)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a b"), (2, "x " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = quality.quality_scores(docs, quality.fit_quality(docs, known)).collect()
        assert len(scores) == 4 and all(0 <= r.score <= 1 for r in scores)
    assert quality.quality_scores(docs.limit(0), quality.fit_quality(docs, labels)).collect() == []
