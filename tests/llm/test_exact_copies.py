"""Exact duplicates against grouping by the text in plain Python."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlake.llm import exact_copies as ec


def expected(rows):
    fold = lambda t: (t or "").translate({c: c + 32 for c in range(65, 91)})
    groups = {}
    for i, t in rows:
        groups.setdefault(fold(t), []).append(-1 if i is None else i)
    return {fold(t): (max(g), len(g)) for t, g in ((t, groups[fold(t)]) for _, t in rows)}


@pytest.mark.parametrize("primes", [ec.PRIMES, (3,)], ids=["strong", "colliding"])
def test_groups_equal_texts(spark, primes):
    chars = random.Random(5)
    long = "".join(chars.choice("abÉ ") for _ in range(150_000))
    rows = [(1, "One Text"), (2, "one text"), (3, "oNE tEXT "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, long), (9, long[:-1] + "x"), (10, long), (2, "one text"), (None, "one text"), (11, "abc"), (12, "acb"), (13, "bac")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    found = ec.exact_copies(docs, describe={"digest": F.sha2("folded", 256)}, primes=primes).collect()
    assert len(found) == len(rows)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): v for t, v in expected(rows).items()}
    for r in found:
        assert (r.keep_id, r.group_size) == by_digest[r.digest]
    assert sum(r.kept for r in found) == len(by_digest)


def test_empty_table(spark):
    assert ec.exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_chunk_values_combine():
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    for prime in ec.PRIMES:
        exact = sum((int(b) + 1) * pow(ec.BASE, i, prime) for i, b in enumerate(data)) % prime
        assert ec.polynomial(data, prime, ec.chunk_powers(prime, 333)) == exact
        a, b = (ec.polynomial(x, prime, ec.chunk_powers(prime)) for x in (data[:777], data[777:]))
        assert ec.combine((a, 777), (b, 5000 - 777), prime) == (exact, 5000)
