"""Ids of text columns equal those of encoding each text whole."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chatlake.llm import tokens
from chatlake.llm.tokens import TextEncoder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
#: Parts of made-up texts: special tokens, halves of them, and what may stand next to them.
PARTS = ["<|endoftext|>", "<|startoftext|>", "<|endof", "text|>", "<|", "|>", " ", "  ", "\n", "\n\n", "word", "It's", "((", ".", "7", "É", "ß", "日本"]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
@pytest.mark.parametrize("as_text", [False, True])
def test_special_tokens_in_texts(name, as_text):
    path = os.path.join(FOLDER, f"{name}.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = as_text
    rng = random.Random(3)
    texts = ["", None, "<|endoftext|>", *("".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(3000))]
    ids, offsets = TextEncoder(path, special_as_text=as_text).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_equal_texts_are_encoded_once(monkeypatch):
    encoder, seen = TextEncoder(os.path.join(FOLDER, "byte_bpe_50k.json")), []
    monkeypatch.setattr(tokens, "cut_points", lambda data, cut=tokens.cut_points: seen.append(len(data)) or cut(data))
    texts = ["one two", None, "one two", "", "three", None, "one two"]
    ids, offsets = encoder.encode(pa.array(texts))
    assert seen == [len("one twothree")]
    alone = [encoder.encode(pa.array([text], pa.string()))[0].tolist() for text in texts]
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == alone


def test_recurring_pieces_are_learned_once(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    path, learned = os.path.join(FOLDER, "byte_bpe_50k.json"), []
    encoder, whole = TextEncoder(path), Tokenizer.from_file(path)
    monkeypatch.setattr(encoder, "_learn", lambda data, keys, *at, learn=encoder._learn: learned.extend(keys) or learn(data, keys, *at))
    for i in range(30):
        text = "these words come every time" + "".join(f" once{i}x{k}" for k in range(10))
        assert encoder.encode(pa.array([text]))[0].tolist() == whole.encode(text, add_special_tokens=False).ids
        assert len(encoder._slots) <= 50
    assert len(learned) == len(set(learned)) > 50
    text = " ".join(f"many{k}" for k in range(80))
    assert encoder.encode(pa.array([text]))[0].tolist() == whole.encode(text, add_special_tokens=False).ids
