"""Linking texts whose sets of word shingles are nearly equal, without missing a link.

Alike sets differ in few shingles. So each set is cut into a few more segments
than two alike sets can differ in, by hash ranges of its shingles: at least one
segment is then the same in both. Sets that share a segment, directly or through
others, form a block; within a block, prefix trees find exactly the alike sets.
Equal sets are one member of a block, however many documents have them, and
large blocks are dealt out in tiles of two parts each.

At a low threshold alike sets differ in so much that segments get too short to
tell texts apart. There, sets are tied by groups of smallest hashes instead: of two
sets with a similarity of 0.8, all groups differ once in some billions of pairs.

Shingles that very many documents have, such as those of a common line, say
little. They are left out of the segments, which never hides a link: without them
two sets differ in no more shingles than before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.shingle_trie import ShingleTrie
from chatlake.llm.staging import map_text, portions, staged
from chatlake.llm.words import mix, shingle_sets, word_hashes
from chatlake.operators.audience import connected_components

_U = np.uint64
#: Sets and shingles in one part of a block.
PART_SETS, PART_SHINGLES = 512, 500_000
#: With fewer shingles in a segment, unlike sets would share segments by chance. Groups of smallest hashes tie sets together instead.
SEGMENT_SHINGLES = 4
GROUPS, GROUP_HASHES = 56, 5
#: Documents that common shingles are looked for in, about, and the share of them that makes a shingle common.
SAMPLE_DOCUMENTS, COMMON_SHARE = 5000, 0.002


@lru_cache(maxsize=None)
def size_class(size: int) -> tuple[int, int]:
    """The smallest and largest set size of the class that a size belongs to."""
    low = 1
    while True:
        high = max(low, low * 5 // 4)
        if size <= high:
            return low, high
        low = high + 1


def difference(size: int, percent: int) -> int:
    """The most shingles that two alike sets of at most this size can differ in."""
    return 2 * size * (100 - percent) // (100 + percent)


def _segments(values: np.ndarray, low: int, differ: int, label: int) -> list[np.ndarray]:
    """Hashes of the segments of a set, such that two sets that differ in at most `differ` shingles share one.

    Empty segments say nothing. Some spare segments make up for them; a set with
    more empty ones is also cut another way, as is any set alike to it that has too many.
    """
    count = differ + 1
    empty = count * np.exp(-low / count)
    spare = int(1.3 * empty + 1.5 * np.sqrt(empty))
    count += spare
    found = []
    for way in range(64):
        at = values if way == 0 else np.sort(mix(values + _U(way)))
        place = (at >> _U(32)) * _U(count) >> _U(32)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        content = np.add.reduceat(mix(at), first)
        found.append(mix(content + mix(place[first] + _U((label * 64 + way) << 32))))
        if count - len(first) <= spare:
            return found
    # So many ways fail only for sets with fewer shingles than segments; these are found by each of their shingles.
    return [*found, mix(values + _U(label))]


@lru_cache(maxsize=1)
def _orders() -> tuple[np.ndarray, np.ndarray]:
    """Numbers that define the orders for smallest hashes."""
    numbers = mix(np.arange(1, 2 * GROUPS * GROUP_HASHES + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)
    return numbers[0], numbers[1] | np.uint32(1)


def _smallest(shingles: np.ndarray) -> np.ndarray:
    """Hashes of groups of smallest shingles, each in an order of its own."""
    flip, times = _orders()
    short = (shingles >> _U(32)).astype(np.uint32)[:, None]
    least = np.full(len(times), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, ((short[at : at + 1024] ^ flip) * times).min(0), out=least)
    total = np.arange(GROUPS, dtype=np.uint64)
    for column in least.reshape(GROUPS, GROUP_HASHES).T:
        total = mix(total * _U(0x9E3779B97F4A7C15) + column.astype(np.uint64))
    return total


def signatures(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which any two alike but different sets share at least one, surely or all but surely."""
    size = len(shingles)
    rare = shingles[common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles] if len(common) else shingles
    found, at, smallest = [], size, False
    while at <= 100 * size // percent:  # the classes of all sets that are as large or larger, and may be alike
        low, high = size_class(at)
        differ = difference(high, percent)
        if differ and percent * low < 100 * SEGMENT_SHINGLES * (differ + 1):
            smallest = True
        elif differ:
            least = 3 * (differ + 1)  # below it, too few rare shingles are left to cut
            if len(rare) >= least:
                found += _segments(rare, least, differ, 2 * high)
            if len(rare) < least + differ:
                found += _segments(shingles, int(low * percent / 100), differ, 2 * high + 1)
        at = high + 1
    if smallest:
        found.append(_smallest(shingles))
    return np.unique(np.concatenate(found)) if found else shingles[:0]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def set_key(shingles: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + _U(len(shingles))).view(np.int64)[0])


def _described(batches: Iterator[pa.RecordBatch], words: int, percent: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in portions(batches, "text"):
        sizes, keys, marks = [], [], []
        for shingles in shingle_sets(*word_hashes(batch.column("text")), words):
            key = set_key(shingles) if len(shingles) else None
            sizes.append(len(shingles))
            keys.append(key)
            # Copies in one task share their signatures.
            marks.append(signatures(shingles, common, percent) if key is not None and key not in seen else shingles[:0])
            seen.add(key)
        ends = pa.array(np.cumsum([0, *map(len, marks)]).astype(np.int32))
        lists = pa.ListArray.from_arrays(ends, _signed(np.concatenate([*marks, np.zeros(0, np.uint64)])))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), lists], ["id", "n_shingles", "set_key", "marks"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, "text"):
        found = list(shingle_sets(*word_hashes(batch.column("text")), words))
        rest = [n for n in batch.schema.names if n != "text"]
        made = [pa.array([set_key(s) if len(s) else None for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), *made], [*rest, "found_key", "shingles"])


def common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Shingles that a sample of documents has often. Any choice gives the same links; a good one gives small blocks."""
    count = texts.count()
    sample = texts.select("text").sample(min(1.0, SAMPLE_DOCUMENTS / max(1, count)), seed=1)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            sets = list(shingle_sets(*word_hashes(batch.column("text")), words))
            values, often = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([_signed(values), pa.array(often)], ["shingle", "documents"])

    least = max(5, int(COMMON_SHARE * min(count, SAMPLE_DOCUMENTS)))
    found = map_text(sample, tally, "shingle long, documents long").groupBy("shingle").agg(F.sum("documents").alias("n")).where(F.col("n") >= least)
    return np.sort(np.array([r.shingle for r in found.select("shingle").collect()], np.int64).view(np.uint64))


def alike_sets(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """All alike pairs (i in left, j in right), or i < j within left, by a prefix tree of the left sets."""
    every = [*left, *(right or [])]
    values, ranks, often = np.unique(np.concatenate(every), return_inverse=True, return_counts=True)
    place = np.empty(len(values), np.int64)
    place[np.argsort(-often, kind="stable")] = np.arange(len(values))
    ordered, at = [], 0
    for s in every:
        ordered.append(np.sort(place[ranks[at : at + len(s)]]))
        at += len(s)
    trie = ShingleTrie(ordered[: len(left)], percent)
    wanted = ordered[len(left) :] if right is not None else ordered
    return [(i, j) for j, s in enumerate(wanted) for i in trie.similar(s, len(values)) if right is not None or i < j]


def _links(tile: pa.Table, percent: int) -> pa.Table:
    """For each set of a tile: the documents it is linked to there, and another set of the same linked group."""
    members: dict[int, tuple[int, np.ndarray, int]] = {}
    for key, part, raw, copies in zip(*(tile.column(c).to_pylist() for c in ("set_key", "part", "shingles", "copies"))):
        members[key] = (part, np.frombuffer(raw, np.uint64), copies)
    low, high = tile.column("low")[0].as_py(), tile.column("high")[0].as_py()
    keys = [[k for k, m in members.items() if m[0] == p] for p in dict.fromkeys((low, high))]
    sides = [[members[k][1] for k in side] for side in keys]
    found = alike_sets(sides[0], sides[1] if low != high else None, percent) if all(sides) else []
    root = {k: k for k in members}

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    links = dict.fromkeys(members, 0)
    for i, j in found:
        a, b = keys[0][i], keys[-1][j]
        links[a] += members[b][2]
        links[b] += members[a][2]
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    linked = [k for k, n in links.items() if n]
    return pa.table({"set_key": pa.array(linked, pa.int64()), "other": pa.array([top(k) for k in linked], pa.int64()), "links": pa.array([links[k] for k in linked], pa.int64())})


def linked_texts(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link all texts whose shingle sets have 100 * intersection >= percent * union.

    Returns for each row its id, `n_shingles`, `component_id` (the smallest id that
    links lead to, its own included) and `n_links` (rows linked to it directly).
    Letters A-Z count as lower case. A text with fewer words than a shingle has one,
    the whole; without words it has none and no links. Rows without an id are no
    part of any link and have no component. Repeated rows are linked to each other.
    Other columns are left out.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    describe = partial(_described, words=words, percent=percent, common=common_shingles(own, words))
    rows = staged(map_text(own.where("id IS NOT NULL"), describe, f"id {kind}, n_shingles long, set_key long, marks array<long>"), "shingle-marks")
    classes = rows.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.max("n_shingles").alias("size"))

    # Sets with a common signature are tied to the smallest of them.
    marks = rows.select(F.explode("marks").alias("mark"), "set_key")
    tied = marks.withColumn("other", F.min("set_key").over(Window.partitionBy("mark"))).where("set_key <> other").select("set_key", "other").distinct()
    # A set tied to several others needs one tie, to the smallest; the others get theirs to it, which most share.
    tied = tied.withColumn("least", F.min("other").over(Window.partitionBy("set_key")))
    ends = F.explode(F.array("set_key", "other")).alias("src")
    tied = staged(tied.select(ends, F.col("least").alias("dst")).where("src <> dst").distinct(), "shingle-ties")
    nodes = tied.select(F.col("src").alias("node")).union(tied.select("dst")).distinct()
    blocks = connected_components(nodes, tied).select(F.col("node").alias("set_key"), F.col("label").alias("block"))

    members = blocks.join(classes, "set_key")
    sizes = members.groupBy("block").agg(F.ceil(F.greatest(F.count("*") / PART_SETS, F.sum("size") / PART_SHINGLES)).cast("int").alias("parts"))
    placed = members.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("set_key"), "parts").cast("int"))
    wanted = own.join(placed.withColumnRenamed("first_id", "id"), "id").select("block", "parts", "part", "set_key", "copies", "text")
    sets = map_text(wanted, partial(_sets, words=words), "block long, parts int, part int, set_key long, copies long, found_key long, shingles binary")
    tiles = sets.where("set_key = found_key").withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "block", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part", "set_key", "copies", "shingles"
    )
    found = tiles.groupBy("block", "low", "high").applyInArrow(lambda tile: _links(tile, percent), "set_key long, other long, links long")
    links = staged(found, "shingle-links")

    linked = links.select(F.col("set_key").alias("node")).distinct()
    groups = connected_components(linked, links.select(F.col("set_key").alias("src"), F.col("other").alias("dst"))).withColumnRenamed("node", "set_key")
    smallest = groups.join(classes, "set_key").groupBy("label").agg(F.min("first_id").alias("component_id"))
    direct = links.groupBy("set_key").agg(F.sum("links").alias("links"))
    facts = classes.join(groups.join(smallest, "label"), "set_key", "left").join(direct, "set_key", "left").select(
        "set_key", F.coalesce("component_id", "first_id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    known = rows.select("id", "n_shingles", "set_key").join(facts, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    unnamed = map_text(own.where("id IS NULL"), partial(_described, words=words, percent=percent, common=np.zeros(0, np.uint64)), rows.schema)
    return known.unionByName(unnamed.select(F.col("id").alias(id_col), "n_shingles", F.col("id").alias("component_id"), F.lit(0).cast("long").alias("n_links")))
