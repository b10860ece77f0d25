"""Scoring documents by how likely their words are, after the two before them, in the rest of the corpus.

A stupid-backoff model needs counts, not training: a word after two others scores the
triple's count over that of the pair before it. If the triple is unseen, it scores a
fixed discount times the same for the pair, and if that is unseen too, the discount
again times the word's share of all words. Counts leave out the document that is being
scored, or else each of its n-grams would be known.

Documents are worked on in portions. Each portion becomes one compact row (its
words as numbers into its own vocabulary), and asks for its distinct n-grams in
slices by hash. Slices of one hash range from all portions meet in one group, where
they are added up to the count table of that range and joined back to what was
asked; the answers return to their portion and are summed for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.staging import map_text, portions, staged
from chatlake.llm.words import mix, word_hashes

_U = np.uint64
DISCOUNT = 0.4
#: Words in the longest n-grams.
ORDER = 3
#: Text bytes in a portion: the larger, the fewer n-grams are asked for more than once.
PORTION_BYTES = 8 << 20
#: Words that a hash range's counts come from, about.
RANGE_WORDS = 2_000_000


def _coded(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """One row for each portion of documents, with its words as codes into a vocabulary of hashes."""
    task = TaskContext.get().partitionId()
    for nth, batch in enumerate(portions(batches, "text", PORTION_BYTES)):
        words, first = word_hashes(batch.column("text"))
        codes, vocabulary = pd.factorize(words)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([task << 32 | nth]), pa.array([batch.column("id").to_pylist()], pa.list_(kind)), pa.array([np.diff(first).tolist()], pa.list_(pa.int64())),
                pa.array([_planes(codes, 4)], pa.binary()), pa.array([np.asarray(vocabulary, np.uint64).tobytes()], pa.binary()),
            ],
            ["portion", "ids", "sizes", "codes", "vocabulary"],
        )


def _grams(codes: np.ndarray, sizes: np.ndarray, vocabulary: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each length up to ORDER, the number of the n-gram that ends at each position (-1 where the text has too few words before), and the n-grams' hashes."""
    before = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    size = max(1, len(vocabulary))
    places, hashes = [codes], [vocabulary]
    for n in range(1, ORDER):
        ends = np.flatnonzero(before >= n)
        found, distinct = pd.factorize(places[-1][ends - 1] * size + codes[ends])
        place = np.full(len(codes), -1)
        place[ends] = found
        places.append(place)
        hashes.append(mix(mix(hashes[-1][distinct // size]) + vocabulary[distinct % size]))
    return places, hashes


def _asked(row_codes: bytes, row_sizes: list[int], row_vocabulary: bytes) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray], np.ndarray]:
    """A portion's text sizes, its n-grams by position and their hashes, and the order of all hashes."""
    sizes = np.array(row_sizes, np.int64)
    places, hashes = _grams(_numbers(row_codes, 4).astype(np.int64), sizes, np.frombuffer(row_vocabulary, np.uint64))
    return sizes, places, hashes, np.argsort(np.concatenate(hashes), kind="stable")


def _planes(values: np.ndarray, width: int) -> bytes:
    """Numbers of `width` bytes, byte by byte, the highest bytes of all first: these hardly change and compress well."""
    return np.ascontiguousarray(values.astype(f">u{width}").view(np.uint8).reshape(-1, width).T).tobytes()


def _numbers(planes: bytes, width: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(f">u{width}").ravel().astype(f"u{width}")


def _requests(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    for batch in batches:
        for row in batch.to_pylist():
            _, places, grams, order = _asked(row["codes"], row["sizes"], row["vocabulary"])
            hashes = np.concatenate(grams)[order]
            counts = np.concatenate([np.bincount(p[p >= 0], minlength=len(g)) for p, g in zip(places, grams)])[order]
            cuts = [0, *np.searchsorted(hashes, bounds).tolist(), len(hashes)]
            used = [i for i in range(ranges) if cuts[i] < cuts[i + 1]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(used, pa.int64()), pa.array([row["portion"]] * len(used), pa.int64()),
                    pa.array([_planes(hashes[cuts[i] : cuts[i + 1]], 8) for i in used], pa.binary()),
                    pa.array([_planes(counts[cuts[i] : cuts[i + 1]], 4) for i in used], pa.binary()),
                ],
                ["range", "portion", "hashes", "counts"],
            )


def _answers(requests: pa.Table) -> pa.Table:
    """The count table of one hash range, joined back to each portion's request."""
    hashes = [_numbers(x, 8) for x in requests.column("hashes").to_pylist()]
    counts = np.concatenate([_numbers(x, 4) for x in requests.column("counts").to_pylist()])
    codes, known = pd.factorize(np.concatenate(hashes))
    totals = np.bincount(codes, counts, len(known))[codes]
    ends = np.cumsum([0, *map(len, hashes)]).tolist()
    return pa.table({
        "portion": requests.column("portion"), "range": requests.column("range"),
        "totals": pa.array([_planes(totals[a:b], 8) for a, b in zip(ends, ends[1:])], pa.binary()),
    })


def _own_counts(document: np.ndarray, items: np.ndarray, size: int) -> np.ndarray:
    """How often each position's item occurs in its own document."""
    codes, _ = pd.factorize(document * size + items)
    return np.bincount(codes)[codes] if len(codes) else codes


def _scores(portion: pa.Table, answers: pa.Table, words: int) -> pa.Table:
    """Each document's mean log score per word."""
    row = portion.to_pylist()[0]
    sizes, places, grams, order = _asked(row["codes"], row["sizes"], row["vocabulary"])
    found = sorted(zip(answers.column("range").to_pylist(), answers.column("totals").to_pylist()))
    totals = np.empty(len(order))
    totals[order] = np.concatenate([_numbers(x, 8) for _, x in found] or [np.zeros(0)])
    document = np.repeat(np.arange(len(sizes)), sizes)
    known, at = [], 0
    for n, (place, hashes) in enumerate(zip(places, grams)):
        inside = place >= 0
        others = np.zeros(len(place))
        others[inside] = totals[at + place[inside]] - _own_counts(document[inside], place[inside], max(1, len(hashes)))
        at += len(hashes)
        if n:
            seen = others > 0
            score = np.where(seen, np.log(np.maximum(others, 1) / np.maximum(context, 1)), score + np.where(inside, np.log(DISCOUNT), 0))
            known.append(np.bincount(document, seen, len(sizes)))
        else:
            # A word that no other document has counts as half an occurrence.
            score = np.log(np.maximum(others, 0.5) / np.maximum(1.0, words - sizes[document]))
        context = np.append(1.0, others[:-1])[: len(others)]
    sums = np.bincount(document, score, len(sizes))
    return pa.table({
        "id": pa.array(row["ids"], portion.schema.field("ids").type.value_type), "n_words": pa.array(sizes),
        "log_score": pa.array(np.where(sizes > 0, sums / np.maximum(sizes, 1), np.nan), mask=sizes == 0), "known_pairs": pa.array(known[0].astype(np.int64)),
    })


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each text by a model of all other texts, of words after the two before them.

    Returns for each row its id, `n_words`, `log_score` (the mean natural
    logarithm of its words' scores; higher is more usual) and `known_pairs`, the
    pairs that other rows have too. Letters A-Z count as lower case, words end at
    white space, and n-grams don't cross documents. A text without words has no score.
    Repeated rows are texts of their own; other columns are left out.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    coded = staged(
        map_text(own, partial(_coded, kind=arrow), f"portion long, ids array<{kind}>, sizes array<long>, codes binary, vocabulary binary"), "coded-portions"
    )
    words = coded.agg(F.sum(F.length("codes") / 4)).first()[0] or 0
    ranges = max(1, int(words // RANGE_WORDS))
    requests = map_text(coded, partial(_requests, ranges=ranges), "range long, portion long, hashes binary, counts binary")
    answers = requests.groupBy("range").applyInArrow(lambda t: _answers(t), "portion long, range long, totals binary")
    scored = coded.groupBy("portion").cogroup(answers.groupBy("portion")).applyInArrow(
        lambda a, b: _scores(a, b, int(words)), f"id {kind}, n_words long, log_score double, known_pairs long"
    )
    return scored.withColumnRenamed("id", id_col)
