"""Collocations against counting every phrase in plain Python."""

import os
import random
import re
from collections import Counter

import pytest

from chatlake.llm import phrase_mining as pm
from chatlake.llm.jobs import phrase_collocations


def folded(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def brute_force(rows, least=10, longest=3, top=2000, cover=50):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, *found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1))
    out, covering = [], {}
    candidates = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    for (lang, *long), a in candidates.items():
        for n in range(2, len(long)):
            for i in range(len(long) - n + 1):
                part = (lang, *long[i : i + n])
                covering[part] = max(covering.get(part, 0), a)
    for (lang, *phrase), a in candidates.items():
        if 100 * covering.get((lang, *phrase), -1) >= cover * a:
            continue
        cuts = []
        for k in range(1, len(phrase)):
            l, r = counts[lang, *phrase[:k]], counts[lang, *phrase[k:]]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        out.append((lang, -score, -a, " ".join(phrase).encode(), l, r))
    ranked, place = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, l, r, words[lang], -score))
    return ranked


def result(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(data, "documents.parquet")).select("lang", "text").collect()]
    assert result(phrase_collocations(spark, data)) == brute_force(rows)


@pytest.mark.parametrize("share, bits", [(0.25, 26), (0.02, 26), (0.0, 26), (0.25, 15)])
def test_no_sample_misses_a_phrase(spark, monkeypatch, share, bits):
    """Too small a sample costs passes, and too small a map extra counts, but the result stays."""
    monkeypatch.setattr(pm, "SAMPLE_SHARE", share)
    monkeypatch.setattr(pm, "MAP_BITS", bits)
    rng = random.Random(5)
    vocabulary = ["The", "the", "é", "x y", "\U0001f600", *(f"w{i}" for i in range(60))]
    rows = []
    for _ in range(300):
        words = [rng.choice(vocabulary[: rng.choice([5, 30, 65])]) for _ in range(rng.randrange(80))]
        rows.append((rng.choice(["en", "en", "", None, "und"]), "".join(w + rng.choice([" ", " ", " \t", ", ", "\n", "?"]) for w in words)))
    rows += rows[:5] + [("en", None), ("en", ""), ("fr", "a " * 5000), ("en", " .. ")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(3)
    wanted = brute_force(rows, longest=4, top=50)
    assert len(wanted) > 50
    assert result(pm.collocations(docs, longest=4, top=50)) == wanted


def test_empty_table(spark):
    assert pm.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
