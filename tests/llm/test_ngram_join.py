"""Links and components against comparing all pairs."""

import random

import numpy as np
import pytest

from chatlake.llm import ngram_join as nj


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(rows)))
    links = [0] * len(rows)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                x, y = top(i), top(j)
                if x != y:
                    x, y = sorted((x, y), key=lambda k: rows[k][0])
                    root[y] = x
    return sorted((rows[i][0], len(sets[i]), rows[top(i)][0], links[i]) for i in range(len(rows)))


def texts(seed, count):
    """Texts of all lengths with edited and exact copies, and lines that many of them share."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(900)]
    line = rng.choices(vocabulary, k=12)
    out = []
    while len(out) < count:
        base = rng.choices(vocabulary, k=rng.choice([1, 2, 4, 9, 15, 25, 40, 90, 200]))
        if rng.random() < 0.4:
            base[0:0] = line
        for _ in range(rng.choice([1, 1, 2, 5])):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out.append(" ".join(copy))
    return [*out, "", None, "  \n", "A a A a a A a", "a a a a a"]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_all_links_are_found(spark, monkeypatch, words, percent):
    monkeypatch.setattr(nj, "PART_SETS", 3)  # so that blocks span several parts
    rows = [(1000 - i, t) for i, t in enumerate(texts(7, 500))]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = sorted(tuple(r) for r in nj.linked_texts(docs, words, percent).collect())
    assert found == brute_force(rows, words, percent)


def test_alike_sets_share_a_signature():
    rng = np.random.default_rng(4)
    for percent in (80, 90):
        for size in [*range(10, 60, 3), 150, 400, 2500]:
            for _ in range(20):
                a = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
                most = len(a) * (100 - percent) // 100
                b = np.unique(np.append(rng.permutation(a)[: len(a) - most // 2], rng.integers(0, 1 << 63, most // 3, np.uint64)))
                both = len(np.intersect1d(a, b))
                common = np.sort(rng.choice(a, int(rng.random() * len(a)), replace=False))
                if 100 * both >= percent * (len(a) + len(b) - both) and set(a) != set(b):
                    assert len(np.intersect1d(nj.signatures(a, common, percent), nj.signatures(b, common, percent)))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (3, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    found = sorted(nj.linked_texts(docs, 3, 90).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.n_links) for r in found if r.doc_id] == [(2, 2, 1), (3, 2, 1)]
    assert len(found) == 4
    assert nj.linked_texts(docs.limit(0)).collect() == []
