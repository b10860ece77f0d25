"""Token ids of Arrow text columns by a `tokenizers` vocabulary file.

Natural text repeats its words, so each distinct piece of text is encoded once
per task and its ids are reused. Pieces are cut only where every byte-pair
tokenizer that splits words before merging starts a new word anyway; the ids
equal those of encoding each text whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa

from chatlake.llm.words import hash_spans, utf8

#: Distinct pieces remembered per task; beyond it, those that have not come again are forgotten.
REMEMBERED = 600_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)  # visible ASCII that is neither letter nor digit
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_LATIN_TAIL = np.zeros(256, bool)  # second bytes of the accented letters U+00C0 to U+00FF
_LATIN_TAIL[0x80:0xC0] = True
_LATIN_TAIL[[0x97, 0xB7]] = False


def cut_points(data: np.ndarray) -> np.ndarray:
    """Flags the bytes before which a word of the tokenizer surely begins.

    These are a single space between visible characters, a mark after a
    letter, and a visible character after a single line break. Whatever is
    not plainly one of these stays uncut.
    """
    n = len(data)
    cut = np.zeros(n, bool)
    if n < 3:
        return cut
    accented = np.zeros(n, bool)  # at a letter's last byte
    accented[1:] = (data[:-1] == 0xC3) & _LATIN_TAIL[data[1:]]
    letter = _LETTER[data] | accented
    seen = letter | _MARK[data] | _DIGIT[data]
    opens = seen | (data == 0xC3)
    cut[1:-1] = (data[1:-1] == 0x20) & seen[:-2] & opens[2:]
    cut[1:] |= letter[:-1] & _MARK[data[1:]]
    cut[2:] |= seen[:-2] & (data[1:-1] == 0x0A) & opens[2:]
    return cut


class TextEncoder:
    """Encodes text columns.

    A special token's string in a text gets the special id, as the tokenizer does
    by default; with `special_as_text` it is ordinary text.
    """

    def __init__(self, vocabulary_file: str, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(vocabulary_file)
        self._tokenizer.encode_special_tokens = special_as_text
        special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values() if not (special_as_text and t.special)]
        self._special = re.compile(b"|".join(re.escape(t) for t in sorted(special, key=len, reverse=True))) if special else None
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[int, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._starts = np.zeros(1, np.int64)
        self._again = np.zeros(0, bool)

    def _forget_rare(self) -> None:
        """Keep only pieces that came again since they were learned, or since this was last done."""
        kept = np.flatnonzero(self._again)
        keys = np.fromiter(self._slots, np.uint64, len(self._slots))[kept]
        sizes = np.diff(self._starts)
        self._ids = self._ids[np.repeat(self._again, sizes)]
        self._starts = np.append(0, np.cumsum(sizes[kept]))
        self._slots = dict(zip(keys.tolist(), range(len(keys))))
        self._again = np.zeros(len(keys), bool)

    def _learn(self, data: np.ndarray, keys: list[int], starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        pieces = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        found = [e.ids for e in self._tokenizer.encode_batch(pieces, add_special_tokens=False)]
        base = len(self._slots)
        self._slots.update(zip(keys, range(base, base + len(keys))))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(sizes)])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        self._again = np.append(self._again, np.zeros(len(keys), bool))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flags the bytes at which a piece begins: each row, each special token and what follows it, and the cut points between."""
        cut = cut_points(data)
        spans = [m.span() for m in self._special.finditer(data)] if self._special else []
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        within = np.searchsorted(offsets, starts, "right") == np.searchsorted(offsets, ends - 1, "right")
        for a, b in zip(starts[within].tolist(), ends[within].tolist()):
            cut[a + 1 : b] = False
            cut[a] = True
            cut[b : b + 1] = True
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        return cut

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids in one array, and the row offsets into it; null counts as empty. Equal texts are encoded once."""
        texts = column.dictionary_encode(null_encoding="encode")
        if len(texts.dictionary) == len(column):
            return self._encode_each(column)
        ids, offsets = self._encode_each(texts.dictionary)
        rows = texts.indices.to_numpy()
        sizes = np.diff(offsets)[rows]
        upto = np.append(0, np.cumsum(sizes))
        return ids[np.repeat(offsets[rows] - upto[:-1], sizes) + np.arange(upto[-1])], upto

    def _encode_each(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = np.flatnonzero(self._cuts(data, offsets))
        ends = np.append(starts[1:], len(data))
        codes, keys = pd.factorize(hash_spans(data, starts, ends, fold_case=False))
        if len(self._slots) + len(keys) > REMEMBERED:
            self._forget_rare()
        if len(self._slots) + len(keys) > REMEMBERED:
            self._forget()
        first = np.full(len(keys), -1, np.int64)
        first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
        wanted = keys.tolist()
        slots = np.fromiter(map(self._slots.get, wanted, repeat(-1)), np.int64, len(wanted))
        self._again[slots[slots >= 0]] = True
        new = np.flatnonzero(slots < 0)
        if len(new):
            slots[new] = len(self._slots) + np.arange(len(new))
            self._learn(data, keys[new].tolist(), starts[first[new]], ends[first[new]])
        slots = slots[codes]
        begin = self._starts[slots]
        sizes = self._starts[slots + 1] - begin
        upto = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, out=upto[1:])
        ids = self._ids[np.repeat(begin - upto[:-1], sizes) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def shared_encoder(vocabulary_file: str) -> TextEncoder:
    """This process's encoder for a vocabulary; tasks of one worker share what it remembers."""
    return TextEncoder(vocabulary_file)
