"""Phrases whose words occur together far more often than each alone, by Toivonen's method.

A phrase can only be frequent if the shorter phrases that it begins and ends with
are. So a sample of the documents proposes frequent phrases, and one pass over all of
them counts the proposals and their border: phrases that weren't proposed, but whose
two shorter parts were. If none of the border turns out frequent, nothing can have
been missed. Otherwise another pass counts the phrases that have come into reach, and
so on until the result is closed. The sample only decides how much is counted and in
how many passes; every count is over all documents.

These passes count hashes. A last one spells out the phrases that came out frequent
and counts them again by their text, so two phrases with one hash do no harm.

Proposals reach the tasks as maps with a bit for each hash range. Their size is
fixed: in a corpus with very many frequent phrases they let more phrases through to be
counted, and never fewer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.staging import map_text, portions, staged
from chatlake.llm.words import ASCII_LOWER, hash_spans, mix, utf8, word_spans

_U = np.uint64
#: Text bytes whose phrases are counted together before they are shuffled.
PORTION_BYTES = 4 << 20
#: Phrases spelled out at once.
SPELLED = 1 << 16
#: Share of the documents in the sample, and the part of the expected count at which it proposes a phrase.
SAMPLE_SHARE, LOWERED = 0.25, 0.5
#: Bits in a map of phrases, as a power of two.
MAP_BITS = 26
#: Parts in which a language's best phrases are looked for first.
SLICES = 64

#: Bytes that end a piece of text: . , ; : ! ? and the controls from line feed to carriage return.
PIECE_END = np.zeros(256, bool)
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


def _held(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a map has the bits of these phrases."""
    bit = hashes >> _U(65 - (8 * len(found)).bit_length())
    return (found[(bit >> _U(3)).astype(np.int64)] >> (bit & _U(7)).astype(np.uint8) & 1).astype(bool)


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Phrases as strings, with single spaces; row i of `starts` and `ends` has the places of its words."""
    count, words = starts.shape
    blank = len(data)  # where the space is, behind the text
    a, b = np.full((count, 2 * words), blank), np.full((count, 2 * words), blank + 1)
    a[:, ::2], b[:, ::2] = starts, ends
    a, sizes = a[:, :-1].ravel(), (b - a)[:, :-1].ravel()
    upto = np.append(0, np.cumsum(sizes))
    letters = np.append(ASCII_LOWER[data], np.uint8(0x20))[np.repeat(a - upto[:-1], sizes) + np.arange(upto[-1])]
    return pa.Array.from_buffers(pa.string(), count, [None, pa.py_buffer(upto[:: 2 * words - 1].astype(np.int32)), pa.py_buffer(letters)])


class _Portion:
    """The words of some texts, and hashes of their phrases of growing size."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, offsets = utf8(batch.column("text"))
        ended = PIECE_END[self.data]
        self.starts, self.ends, first = word_spans(np.where(ended, np.uint8(0x20), self.data), offsets)
        self.row = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(first))
        self.languages = batch.column("lang")
        codes, names = pd.factorize(self.languages.to_pandas())
        named = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in names], _U)
        self.words = mix(hash_spans(self.data, self.starts, self.ends, fold_case=True) + named[codes[self.row]])
        # Words of one piece of one text have the same number.
        self.piece = (np.cumsum(ended, dtype=np.int32)[self.starts] if len(self.starts) else np.zeros(0, np.int32)) + self.row

    def runs(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each number of words: where phrases start, and the hashes of all runs of that size and of one word less."""
        runs = shorter = self.words
        for size in range(1, longest + 1):
            if size > 1:
                shorter, runs = runs, mix(runs[:-1] * _U(0x9E3779B97F4A7C15) + self.words[size - 1 :])
            if not len(runs):
                return
            yield size, np.flatnonzero(self.piece[size - 1 :] == self.piece[: len(runs)]), runs, shorter


Maps = list[np.ndarray | None]


def _counted(batches: Iterator[pa.RecordBatch], sizes: range, reached: Maps, before: Maps) -> Iterator[pa.RecordBatch]:
    """Counts of each portion's phrases by their hashes, for each number of words in `sizes`.

    A phrase of several words counts if `reached` holds its two shorter parts,
    unless `before` holds both, too. No map holds everything, or in `before` nothing.
    """
    for batch in portions(batches, "text", PORTION_BYTES):
        for size, at, runs, shorter in _Portion(batch).runs(sizes.stop - 1):
            if size not in sizes:
                continue
            if size > 1 and reached[size - 1] is not None:
                held = _held(reached[size - 1], shorter)
                at = at[held[at] & held[at + 1]]
            if size > 1 and before[size - 1] is not None:
                held = _held(before[size - 1], shorter)
                at = at[~(held[at] & held[at + 1])]
            which, hashes = pd.factorize(runs[at])
            counts = np.bincount(which, minlength=len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), size, np.int8)), pa.array(hashes.view(np.int64)), pa.array(counts)], ["size", "hash", "n"])


def _named(batches: Iterator[pa.RecordBatch], frequent: Maps) -> Iterator[pa.RecordBatch]:
    """Each portion's phrases that the maps hold, spelled out, with their counts; and as phrases of no words, its languages' words."""
    columns = ["lang", "size", "phrase", "n"]
    for batch in portions(batches, "text", PORTION_BYTES):
        portion = _Portion(batch)
        words = pd.Series(np.bincount(portion.row, minlength=batch.num_rows)).groupby(batch.column("lang").to_pandas()).sum()
        yield pa.RecordBatch.from_arrays([pa.array(words.index, pa.string()), pa.array([0] * len(words), pa.int32()), pa.array([""] * len(words)), pa.array(words.to_numpy())], columns)
        for size, at, runs, _ in portion.runs(len(frequent) - 1):
            at = at[_held(frequent[size], runs)[at]]
            which, hashes = pd.factorize(runs[at])
            place = np.empty(len(hashes), np.int64)
            place[which[::-1]] = at[::-1]
            counts = np.bincount(which, minlength=len(hashes))
            for low in range(0, len(place), SPELLED):
                some = place[low : low + SPELLED]
                span = some[:, None] + np.arange(size)
                phrases = _spelled(portion.data, portion.starts[span], portion.ends[span])
                languages = portion.languages.take(pa.array(portion.row[some]))
                yield pa.RecordBatch.from_arrays([languages, pa.array(np.full(len(some), size, np.int32)), phrases, pa.array(counts[low : low + SPELLED])], columns)


def _map_of(phrases: DataFrame) -> np.ndarray:
    """The map of some phrases' hashes; however many they are, it has the same size."""
    value = F.shiftrightunsigned("hash", 64 - MAP_BITS) + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(value).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
    found = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for row in parts.collect():
        bits = np.frombuffer(row.bits, np.uint8)
        found[(row.part - 1) * len(bits) : row.part * len(bits)] = bits
    return found


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """All phrases of up to `longest` words that occur `least` times in a language: `lang`, `size`, `phrase` and `n`.

    `texts` has `lang` and `text`, neither null. A row of size 0 has all words of its language.
    """
    def count(docs: DataFrame, sizes: range, reached: Maps, before: Maps, least: float) -> list[np.ndarray]:
        """Maps of the phrases that are frequent, by size; by hash, so that some others may be among them."""
        found = map_text(docs, partial(_counted, sizes=sizes, reached=reached, before=before), "size tinyint, hash long, n long")
        kept = staged(found.groupBy("size", "hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("n"), "frequent-phrases")
        return [_map_of(kept.where(F.col("size") == size)) for size in range(1, longest + 1)]

    nothing: Maps = [None] * longest
    proposed = count(texts.sample(SAMPLE_SHARE, seed=1), range(1, longest), nothing, nothing, max(1, least * SAMPLE_SHARE * LOWERED))
    reached, before, sizes = [None, *proposed[:-1]], nothing, range(1, longest + 1)
    frequent = [np.zeros_like(found) for found in proposed]
    while True:
        frequent = [a | b for a, b in zip(frequent, count(texts, sizes, reached, before, least))]
        before, reached = reached, [None, *(a | b for a, b in zip(reached[1:], frequent))]
        grown = [size + 1 for size in range(1, longest) if (reached[size] != before[size]).any()]
        if not grown:
            break
        sizes = range(min(grown), longest + 1)
    # Spelled out, phrases with one hash are told apart, and the counts are exact.
    named = map_text(texts, partial(_named, frequent=[None, *frequent]), "lang string, size int, phrase string, n long")
    return staged(named.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0)), "phrase-counts")


def _words(first: Column, count: Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(
    docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, cover: int = 50, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The phrases of each language whose words most belong together.

    A phrase of 2 to `longest` words that occurs `least` times or more (a) is cut in
    two parts that occur l and r times; its score is a * a / (l * r) in millionths,
    rounded down, for the cut where that is lowest, or the first of these. Phrases
    inside a longer one that has at least `cover` % of their occurrences are left out.
    Returns the `top` phrases by score, then occurrences, then text: `lang`, `rank`,
    `phrase`, `a`, `l`, `r`, `n` (all words of the language) and `score`.

    Letters A-Z count as lower case. Words end at spaces and tabs; phrases also end at
    line breaks and the marks . , ; : ! ?. Repeated rows count each. A null text is
    empty, a null language is `und`. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    frequent = frequent_phrases(texts, least, longest)
    totals = frequent.where("size = 0").select("lang", F.col("n").alias("words"))
    known = frequent.where("size > 0").select("lang", "phrase", "n")
    candidates = frequent.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", _words(F.lit(1), F.col("cut"))).withColumn("right", _words(F.col("cut") + 1, F.col("size") - F.col("cut"))).drop("words")
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Products of counts can pass 64 bits.
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (whole("a") * whole("a")).cast("decimal(31,0)"), whole("l") * whole("r"))
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    long = candidates.where("size > 2").withColumn("part", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inside = long.withColumn("from", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)))
    covered = inside.groupBy("lang", _words(F.col("from"), F.col("part")).alias("phrase")).agg(F.max("a").alias("longer"))
    open_ = scored.join(covered, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < cover * F.col("a")))

    order = [F.desc("best.score"), F.desc("a"), F.asc("phrase")]
    in_slice = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))).orderBy(*order))
    chosen = open_.withColumn("rank", in_slice).where(F.col("rank") <= top)
    chosen = chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return chosen.join(totals, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", F.col("words").alias("n"), "best.score")
