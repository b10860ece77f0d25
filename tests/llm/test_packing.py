"""Packed sequences hold every token once, without gaps, in few sequences."""

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatlake.llm import pattern_packing as pp

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def check(rows, texts, capacity):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    whole = sorted(tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for t in texts)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 <= capacity
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    found = []
    for parts in pieces.values():
        parts.sort(key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts)))
        ids = b"".join(bytes(r.ids) for r in parts)
        assert all(r.start * 4 == sum(len(p.ids) for p in parts[: r.piece]) for r in parts)
        assert len(parts) == -(-len(ids) // 4 // capacity)
        found.append(tuple(np.frombuffer(ids, "<u4").tolist()))
    assert sorted(found) == whole
    return len(sequences)


def test_round_trip(spark):
    texts = ["", None, "word " * 300, "a b  c\n\n d", "É" * 50, *(f"text {i} " * (i % 40) for i in range(400)), "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("clash")).repartition(3)
    rows = pp.pack_documents(docs, VOCABULARY, end_id=0, capacity=64).collect()
    used = check(rows, texts, 64)
    assert used <= 1.02 * sum(r.length for r in rows) / 64 + 1


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b c"), (1, "x"), (1, "x")], "doc_id long, text string")
    assert sorted(r.length for r in pp.pack_documents(docs, VOCABULARY, end_id=0, capacity=8).collect()) == [2, 2, 2, 3]
    assert pp.pack_documents(docs.limit(0), VOCABULARY, end_id=0).collect() == []


def test_plan_holds_each_piece_once():
    rng = np.random.default_rng(3)
    for counts in (rng.integers(0, 900, 257), np.eye(1, 257, 256, dtype=int)[0] * 7, np.eye(1, 257, 100, dtype=int)[0] * 5, np.zeros(257, int)):
        counts[0] = 0
        held = np.zeros(257, int)
        sequences = 0
        for pattern, repeats in pp.plan_sequences(counts):
            assert sum(pattern) <= 256 and repeats > 0
            np.add.at(held, list(pattern), repeats)
            sequences += repeats
        assert (held == counts).all()
        if counts.any() and np.count_nonzero(counts) > 1:
            assert sequences <= sum(n for _, n in pp.best_fit(counts))
            assert sequences <= 1.01 * (counts * np.arange(257)).sum() / 256 + 1
