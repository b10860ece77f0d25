"""Mixtures have the wanted weights, entropy and repeats."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from chatlake.llm import source_mixing as sm


@pytest.fixture(scope="module")
def counted(spark):
    rows = [(i, s, 5 + i % 11) for s, n in (("big", 3000), ("mid", 700), ("small", 150), ("", 40)) for i in range(n)]
    return spark.createDataFrame([*rows, (1, "none", 0)], "id long, source string, tokens long").repartition(5)


def by_source(rows):
    tokens = defaultdict(int)
    for r in rows:
        tokens[r.source] += r.tokens
    return tokens


def test_every_document_is_used_and_repeats_are_limited(counted):
    rows = sm.mix_sources(counted, max_repeats=3).collect()
    uses = Counter((r.source, r.id) for r in rows)
    assert len(uses) == counted.count() and max(uses.values()) == 3
    for source in ("big", "mid", "small", ""):
        counts = {n for (s, _), n in uses.items() if s == source}
        assert max(counts) - min(counts) <= 1
    total = sum(r.tokens for r in rows)
    for source, tokens in by_source(rows).items():
        weight = next(r.weight for r in rows if r.source == source)
        assert source == "none" or abs(tokens - weight * total) < 40


def test_budget_and_entropy(counted):
    rows = sm.mix_sources(counted, budget=20_000, target_entropy=1.2).collect()
    got = by_source(rows)
    assert 20_000 <= sum(got.values()) < 20_000 + 15 * 5
    w = np.array([got[s] for s in ("big", "mid", "small", "")]) / sum(got.values())
    assert abs(-(w * np.log(w)).sum() - 1.2) < 0.01
    # Any stretch of the mixture has about the same weights.
    rows.sort(key=lambda r: r.position)
    half = by_source(rows[: len(rows) // 2])
    assert all(abs(half[s] / sum(half.values()) - got[s] / sum(got.values())) < 0.04 for s in got)


def test_natural_weights_pass_each_document_once(counted):
    assert Counter(sm.mix_sources(counted).groupBy("source", "id").count().toPandas()["count"]) == {1: counted.count()}


def test_odd_tables(spark, counted):
    assert sm.mix_sources(counted.limit(0)).collect() == []
    assert sm.mix_sources(counted.where("tokens = 0")).count() == 1
    one = spark.createDataFrame([(None, "a", 3), (None, "a", 3)], "id long, source string, tokens long")
    assert sm.mix_sources(one, target_entropy=5.0).count() == 2
