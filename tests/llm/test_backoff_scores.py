"""Backoff scores against counting in plain Python."""

import math
import random
from collections import Counter

import pytest

from chatlake.llm import backoff_scores as bs


def expected(texts):
    docs = ["".join(c.lower() if c.isascii() else c for c in t or "").split() for t in texts]

    def grams(d):
        return Counter(tuple(d[i : i + n]) for n in (1, 2, 3) for i in range(len(d) - n + 1))

    every, total = sum(map(grams, docs), Counter()), sum(map(len, docs))
    for d in docs:
        own = grams(d)

        def others(gram):
            return every[gram] - own[gram]

        def likely(gram):
            if len(gram) == 1:
                return max(others(gram), 0.5) / max(1, total - len(d))
            return others(gram) / others(gram[:-1]) if others(gram) else bs.DISCOUNT * likely(gram[1:])

        score = sum(math.log(likely(tuple(d[max(0, i - 2) : i + 1]))) for i in range(len(d)))
        yield len(d), score / len(d) if d else None, sum(others(p) > 0 for p in zip(d, d[1:]))


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(bs, "RANGE_WORDS", 1000)  # several hash ranges
    rng = random.Random(9)
    vocabulary = [f"W{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(80))) for _ in range(150)]
    texts += ["", None, " \n ", "alone", "É é a A", texts[3], "the same " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in bs.backoff_scores(docs).collect()}
    assert len(found) == len(texts)
    for i, (size, score, known) in enumerate(expected(texts)):
        assert (found[i].n_words, found[i].known_pairs) == (size, known)
        assert found[i].log_score == (None if score is None else pytest.approx(score, abs=1e-9))


def test_known_pairs_in_an_unknown_order_score_lower(spark):
    texts = ["a b c", "a b d", *["a b c", "x b d"] * 50]
    found = {r.doc_id: r for r in bs.backoff_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found[0].known_pairs == found[1].known_pairs == 2
    assert found[0].log_score > found[1].log_score + 0.4


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert [(r.n_words, r.log_score) for r in bs.backoff_scores(docs).collect()] == [(0, None)] * 3
    assert bs.backoff_scores(docs.limit(0)).collect() == []
