"""Packing token pieces into fixed-length sequences by repeated length patterns.

Only the histogram of piece lengths reaches the driver: as many numbers as a
sequence has tokens, however large the corpus. There, non-negative least squares
fits how often each pattern of few lengths that fills a sequence exactly should
repeat; counts are rounded down, and what remains is packed best fit. Each piece
then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.staging import map_text, portions, staged
from chatlake.llm.tokens import shared_encoder
from chatlake.operators.lookup import broadcast_if_small

#: Partner lengths tried in patterns of three and four pieces.
PARTNERS = 24
#: Steps of the least-squares fit.
FIT_STEPS = 400
#: Shares of the fitted repeats that are tried.
SHARES = (1, 0.9, 0.75, 0.5, 0)
#: Counts by length and task that are sent to every task; with more, pieces are shuffled to theirs.
COUNTS_SENT = 1_000_000
#: Token ids in one Arrow batch of pieces.
BATCH_IDS = 8 << 20


def exact_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns of two to four lengths that fill a sequence, one per row, zero-padded.

    `counts[n]` is the number of pieces of length n. Pairs are complete; threes
    and fours combine each length with partners spread evenly over the pieces.
    """
    capacity = len(counts) - 1
    used = np.flatnonzero(counts[:capacity])
    if not len(used):
        return np.zeros((0, 4), np.int64)
    share = np.cumsum(counts[:capacity]) / counts[:capacity].sum()
    partners = np.unique(np.searchsorted(share, (np.arange(PARTNERS) + 0.5) / PARTNERS))
    rows = [np.stack([used, capacity - used, 0 * used, 0 * used], 1)]
    first, second = (x.ravel() for x in np.meshgrid(used, partners))
    rows.append(np.stack([first, second, capacity - first - second, 0 * first], 1))
    a, b, c = (x.ravel() for x in np.meshgrid(used, partners[::2], partners[::2]))
    rows.append(np.stack([a, b, c, capacity - a - b - c], 1))
    # A pattern that would need a negative length, or a length that no piece has, is none.
    found = np.concatenate([r[(r >= 0).all(1)] for r in rows])
    found = found[((counts[found] > 0) | (found == 0)).all(1)]
    return np.unique(np.sort(found, 1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeats of the patterns whose pieces come closest to the histogram, in least squares.

    Projected gradient steps with momentum; each pattern's step is scaled by
    how much the other patterns use its lengths.
    """
    real = patterns > 0
    uses = np.bincount(patterns[real], minlength=len(counts)).astype(float)
    step = 1 / np.maximum(np.where(real, uses[patterns], 0).sum(1), 1)
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(FIT_STEPS):
        made = np.bincount(patterns[real], np.broadcast_to(ahead[:, None], patterns.shape)[real], len(counts))
        miss = np.where(real, (counts - made)[patterns], 0).sum(1)
        new = np.maximum(0, ahead + step * miss)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = np.maximum(0, new + (momentum - 1) / following * (new - x))
        x, momentum = new, following
    return x


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack a histogram's pieces, longest first, each into the fullest sequence that has room.

    Sequences with equal contents are handled as one entry with a count.
    """
    capacity = len(counts) - 1
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    free = np.zeros(capacity + 1, bool)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            fits = length + int(np.argmax(free[length:])) if free[length:].any() else capacity
            if free[fits]:
                held, n = room[fits].pop()
                free[fits] = bool(room[fits])
                now = min(n, left)
                if now < n:
                    room[fits].append((held, n - now))
                    free[fits] = True
            else:
                # New sequences take as many pieces of this length as fit into each.
                held, each = (), min(capacity // length, left)
                now = left // each
                room[capacity - length * each].append(((length,) * each, now))
                free[capacity - length * each] = True
                left -= now * each
                continue
            rest = fits - length
            room[rest].append(((*held, length), now))
            free[rest] = rest > 0
            left -= now
    return [entry for entries in room.values() for entry in entries]


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and their repeats that hold exactly the pieces of a histogram.

    Where lengths are so uneven that the fitted patterns use up the short pieces
    that the rest needs, a smaller share of each pattern's repeats is taken, or
    none: the plan never needs more sequences than best fit alone.
    """
    patterns = exact_patterns(counts)
    fitted = fit_repeats(patterns, counts.astype(float)) if len(patterns) else np.zeros(0)
    plans = [_with_share(patterns, fitted * share, counts) for share in (SHARES if len(patterns) else (1,))]
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def _with_share(patterns: np.ndarray, fitted: np.ndarray, counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []
    repeats = np.floor(fitted).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable")[: int((repeats > 0).sum())]:
        pattern = tuple(int(n) for n in patterns[i] if n)
        now = min(int(repeats[i]), *(int(left[n]) // pattern.count(n) for n in pattern))
        if now > 0:
            plan.append((pattern, now))
            np.subtract.at(left, list(pattern), now)
    return plan + best_fit(left)


def places(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[str, np.ndarray]:
    """For each length and range of ranks, the first sequence and the offset there."""
    rows, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            rows.append((length, int(taken[length]), sequence, offset))
            taken[length] += repeats
            offset += length
        sequence += repeats
    rows.sort()
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    return dict(zip(("length", "rank", "sequence", "offset"), columns))


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(vocabulary)
    task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    for batch in portions(batches, "text"):
        ids, offsets = encoder.encode(batch.column("text"))
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        starts = offsets + np.arange(len(offsets))
        sizes = np.diff(starts)
        parts = -(-sizes // capacity)
        doc = np.repeat(np.arange(len(sizes)), parts)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
        shorter = sizes - (parts - 1) * capacity  # the first piece of a document
        length = np.where(piece == 0, shorter[doc], capacity)
        start = np.where(piece == 0, 0, shorter[doc] + (piece - 1) * capacity)
        order = np.argsort(length, kind="stable")
        ranked = length[order]
        nth = np.empty(len(doc), np.int64)
        nth[order] = np.arange(len(doc)) - np.searchsorted(ranked, ranked) + seen[ranked]
        seen += np.bincount(length, minlength=capacity + 1)
        ends = np.append(0, np.cumsum(length))
        at = 0
        while at < len(doc):
            upto = max(at + 1, int(np.searchsorted(ends, ends[at] + BATCH_IDS, "right")) - 1)
            data = pa.py_buffer(ids[ends[at] : ends[upto]])
            cut = pa.py_buffer(((ends[at : upto + 1] - ends[at]) * 4).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(doc[at:upto])), pa.array(piece[at:upto].astype(np.int32)), pa.array(start[at:upto]),
                    pa.array(length[at:upto]), pa.array(np.full(upto - at, task, np.int32)), pa.array(nth[at:upto]),
                    pa.Array.from_buffers(pa.binary(), upto - at, [None, cut, data]),
                ],
                ["id", "piece", "start", "length", "task", "nth", "ids"],
            )
            at = upto


def _placed(batches: Iterator[pa.RecordBatch], at: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    key = at["length"] << 48 | at["rank"]
    for batch in batches:
        length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
        found = np.searchsorted(key, length << 48 | rank, "right") - 1
        new = {"sequence_id": at["sequence"][found] + rank - at["rank"][found], "offset": at["offset"][found]}
        rest = [n for n in batch.schema.names if n != "rank"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), *map(pa.array, new.values())], [*rest, *new])


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text",
    outputs: dict[str, Column] | None = None,
) -> DataFrame:
    """Tokenize texts, end each with `end_id`, and pack them into sequences of at most `capacity` tokens.

    Only documents longer than a sequence are cut; their first piece takes the
    remainder. Returns for each piece the document's id, `piece` (from 0),
    `start` (the document's tokens before it), `length`, `sequence_id` and
    `offset` there, and `outputs`: columns computed from `ids`, the piece's
    token ids as little-endian 32-bit integers; the ids themselves by default.
    A null text counts as empty, and an empty text is its end token. Repeated
    rows and null ids are packed like any other; further columns are left out.
    """
    outputs = outputs or {"ids": F.col("ids")}
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    cut = partial(_pieces, vocabulary=vocabulary, end_id=end_id, capacity=capacity)
    found = map_text(own, cut, f"id {kind}, piece int, start long, length long, task int, nth long, ids binary")
    facts = F.struct(*(c.alias(n) for n, c in outputs.items())).alias("facts")
    pieces = staged(found.select("id", "piece", "start", "length", "task", "nth", facts), "token-pieces")

    # Ranks among all pieces of a length: those of earlier tasks come first.
    by_task = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most `capacity` rows
        counts[row.length] = row.n
    # Unless there are very many tasks, the ids stay where they are.
    ranked = pieces.join(broadcast_if_small(before, COUNTS_SENT), ["length", "task"]).select("id", "piece", "start", "length", "facts", (F.col("nth") + F.col("before")).alias("rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema.fields if f.name != "rank")
    placed = map_text(ranked, partial(_placed, at=places(plan_sequences(counts), capacity)), f"{schema}, sequence_id long, offset long")
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", "length", *(F.col(f"facts.`{n}`").alias(n) for n in outputs), "sequence_id", "offset"
    )
