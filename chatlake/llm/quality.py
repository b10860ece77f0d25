"""Document quality from statistics of the text, by boosted trees.

The statistics cover the whole text: shares of kinds of characters and words, and
the same shares in the worst run of words, so that a bad passage in a long
document shows. Nothing but the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.boosted_trees import Trees, fit
from chatlake.llm.staging import map_text, portions
from chatlake.llm.words import hash_spans, utf8, word_spans

#: Labelled documents that a model is fitted to, about; the rest of the labels isn't needed.
TRAINING_DOCUMENTS = 20_000
#: Words in a run whose shares are looked at on their own.
RUN_WORDS = 24

_KINDS = np.zeros((6, 256), np.int32)
_KINDS[0, [*range(65, 91)]] = 1  # upper-case letters
_KINDS[1, [*range(97, 123)]] = 1  # lower-case letters
_KINDS[2, [*range(48, 58)]] = 1  # digits
_KINDS[3, [ord(c) for c in ".,;:'\"-"]] = 1  # marks of ordinary prose
_KINDS[4, [i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,;:'\"-"]] = 1  # other marks
_KINDS[5, 128:] = 1


def _by_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of word values for each row."""
    return np.diff(np.append(0, np.cumsum(values))[first])


def _worst_run(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The largest mean over RUN_WORDS successive words of each row; over all words of a shorter row."""
    count = np.diff(first)
    sums = np.append(0, np.cumsum(values))
    out = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(count, 1)
    if len(values) >= RUN_WORDS:
        runs = sums[RUN_WORDS:] - sums[:-RUN_WORDS]
        long = np.flatnonzero(count >= RUN_WORDS)
        # Each long row's runs lie between its first word and its last full run.
        edges = np.stack([first[long], first[long + 1] - RUN_WORDS + 1], 1).ravel()
        if len(long):
            out[long] = np.maximum.reduceat(np.append(runs, 0), edges)[::2] / RUN_WORDS
    return out


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; a null or blank text has zeros."""
    data, offsets = utf8(texts)
    starts, ends, first = word_spans(data, offsets)
    count = np.diff(first)
    if not len(starts):
        return np.zeros((len(count), 24), np.float32)
    length = ends - starts
    kinds = []
    for table in _KINDS:
        sums = np.append(0, np.cumsum(table[data]))
        kinds.append(sums[ends] - sums[starts])
    upper, lower, digits, prose, marks, other = kinds
    hashes = hash_spans(data, starts, ends, fold_case=True)
    inside = np.ones(len(starts), bool)
    inside[first[:-1][count > 0]] = False  # a row's first word has none before it
    repeats = np.append(False, hashes[1:] == hashes[:-1]) & inside
    skips = np.append([False, False], hashes[2:] == hashes[:-2])[: len(hashes)] & inside
    words = [
        repeats, skips, (upper > 1) & (lower == 0), marks > 0, (marks + prose) == length, digits > 0, np.minimum(length, 40) / 40,
        marks / length, upper / length,
    ]
    per_word = np.maximum(count, 1)
    columns = [_by_row(v, first) / per_word for v in words] + [_worst_run(v, first) for v in words]
    order = np.lexsort((hashes, np.repeat(np.arange(len(count)), count)))
    ranked = hashes[order]
    new = np.append(True, ranked[1:] != ranked[:-1]) | ~inside
    columns += [
        _by_row(new, first) / np.sqrt(per_word), _by_row(new, first) / per_word, np.log1p(count), _by_row(prose, first) / per_word,
        _by_row(other, first) / np.maximum(np.diff(offsets), 1), np.diff(offsets) / per_word,
    ]
    return np.stack(columns, 1).astype(np.float32)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, "text"):
        rows = statistics(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = TRAINING_DOCUMENTS) -> Trees:
    """Fit trees to labelled documents: to all of them, or to about `most` picked by a hash of their id.

    Rows without an id or a label don't count; a document with differing labels
    has their rounded mean. Without usable labels every score is one half.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna().groupBy("id").agg(F.round(F.avg("label")).alias("label"))
    share = min(1.0, most / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")  # about `most` rows
    found = map_text(texts.select("label", "text"), _described, "label double, features binary").collect()
    rows = np.frombuffer(b"".join(r.features for r in found), np.float32).reshape(len(found), -1) if found else np.zeros((0, 1), np.float32)
    # Rows come in any order; sums of floats, and so the trees, must not depend on it.
    order = np.lexsort(rows.T) if len(rows) else np.zeros(0, np.int64)
    return fit(rows[order], np.array([r.label for r in found])[order] if found else np.zeros(0))


def _scored(batches: Iterator[pa.RecordBatch], trees: Trees, text: str) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, text):
        rest = [n for n in batch.schema.names if n != text]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(trees.score(statistics(batch.column(text))))], [*rest, "score"])


def quality_scores(docs: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and `score`, the chance from 0 to 1 that its text is good.

    Empty and null texts are scored like any other; columns other than the id and
    the text are left out.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = map_text(own, partial(_scored, trees=trees, text="text"), f"id {own.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", id_col)
