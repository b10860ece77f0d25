"""Token files give back each document's ids, alone or all together."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatlake.llm import token_files as tf
from chatlake.session import new_location

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_round_trip_in_id_order(spark):
    texts = ["", None, "Hello  there, word's end.\n\n", "É a ß", "long text " * 5000, *(f"row {i} of many" for i in range(300))]
    rows = [((i * 37) % 1000, t) for i, t in enumerate(texts)]
    found = tf.token_file_round_trip(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), VOCABULARY, end_id=2).collect()
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    found.sort(key=lambda r: r.doc_id)
    assert len(found) == len(rows)
    for (i, text), r in zip(sorted(rows, key=lambda x: x[0]), found):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(bytes(r.ids), "<u4").tolist()) == (i, start, len(ids), ids)
        start += len(ids)


def test_single_document_access_and_odd_rows(spark):
    folder = new_location(spark, "token-test")
    docs = spark.createDataFrame([(5, "five"), (None, "none"), (5, "five"), (7, None)], "doc_id long, text string").coalesce(1)
    shards, dictionary = tf.write_token_files(docs, VOCABULARY, 2, folder)
    for row in shards.collect():
        shard = tf.Shard(f"{folder}/{row.file}", dictionary)
        for k, i in enumerate(shard.doc_ids.to_pylist()):
            assert len(shard.read(k, k + 1)[0]) == 4 * (1 if i == 7 else 2)
        with pytest.raises(ValueError):
            tf.Shard(f"{folder}/{row.file}", b"another")
    assert sum(r.documents for r in shards.collect()) == 4
    assert tf.token_file_round_trip(docs.limit(0), VOCABULARY, 2).collect() == []


def test_dictionary_learns_from_the_whole_table_and_whole_texts(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(tf, "SAMPLE_DOCUMENTS", 50)
    monkeypatch.setattr(tf.zstandard, "train_dictionary", lambda size, found: samples.extend(found) or tf.zstandard.ZstdCompressionDict(b""))
    start = F.when(F.col("id") < 200, F.repeat(F.lit("early "), 1100)).otherwise(F.repeat(F.lit("late "), 1100))
    tf.train_dictionary(spark.range(0, 400, 1, 4).select("id", F.concat(start, F.repeat(F.lit("end "), 1100)).alias("text")), VOCABULARY)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    wanted = {tokenizer.encode(f"{w} {w} {w}", add_special_tokens=False).ids[-1] for w in ("early", "late", "end")}
    assert 20 < len(samples) < 100
    assert wanted <= set(np.frombuffer(b"".join(samples), "<u4").tolist())
