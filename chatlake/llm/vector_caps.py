"""Near-duplicate vectors, found by the spherical caps that they lie in.

A filter is a direction; vectors close to it lie in its cap. Near vectors share caps,
unlike ones hardly ever do. The directions form a product code: a rotated vector is
cut into blocks, each block has its own random codewords, and every combination of
codewords is a direction. So the best of many millions of directions are decoded from
a few thousand scores. Each vector takes the directions above a threshold of its own,
set so that a fixed number are: under a common one, some vectors would get none.

Vectors that share a filter, directly or through others, form a block of candidates.
All pairs of a block are then compared exactly, in tiles of two parts each. The more
vectors there are, the more directions the code has, to keep unlike vectors apart;
but it never gets so fine that trial pairs at the threshold would miss each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.staging import map_text, staged
from chatlake.llm.words import mix
from chatlake.operators.audience import connected_components

#: Independent codes, and the filters that a vector takes from each.
CODES, TAKEN = 2, 32
#: Codewords in a block of the code, at most; larger codes have more blocks.
CODEWORDS = 8192
#: Unlike vectors that a vector shares a filter with, about, if directions are evenly spread.
CHANCE_PARTNERS = 0.1
#: Trial pairs at the threshold, and how many of them may miss each other.
TRIALS, MISSES = 2000, 1
#: Vectors whose scores are held at once, and vectors in one part of a block.
SCORED, PART_VECTORS = 256, 1024


class CapCode:
    """A product code for vectors of one length."""

    def __init__(self, dims: int, blocks: int, codewords: int, seed: int):
        rng = np.random.default_rng([dims, blocks, codewords, seed])
        self._rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0].astype(np.float32)
        self._cuts = [part for part in np.array_split(np.arange(dims), blocks) if len(part)]
        words = [rng.standard_normal((codewords, len(part))) for part in self._cuts]
        self._words = [(w / np.linalg.norm(w, axis=1, keepdims=True)).astype(np.float32).T for w in words]
        self._size = codewords

    def filters(self, units: np.ndarray) -> np.ndarray:
        """The numbers of each vector's best directions, one row per vector."""
        return np.concatenate([self._decode(units[at : at + SCORED].astype(np.float32)) for at in range(0, len(units), SCORED)])

    def _decode(self, units: np.ndarray) -> np.ndarray:
        turned = units @ self._rotation
        sums, numbers = np.zeros((len(units), 1), np.float32), np.zeros((len(units), 1), np.int64)
        for part, words in zip(self._cuts, self._words):
            # A direction among the best TAKEN has a codeword among the best TAKEN of each block.
            scores = turned[:, part] @ words
            best = _top(scores)
            sums = (sums[:, :, None] + np.take_along_axis(scores, best, 1)[:, None]).reshape(len(units), -1)
            numbers = (numbers[:, :, None] * self._size + best[:, None]).reshape(len(units), -1)
            best = _top(sums)
            sums, numbers = np.take_along_axis(sums, best, 1), np.take_along_axis(numbers, best, 1)
        return numbers


def _top(scores: np.ndarray) -> np.ndarray:
    """Positions of each row's TAKEN highest scores, or of all."""
    width = scores.shape[1]
    if width <= TAKEN:
        return np.broadcast_to(np.arange(width), scores.shape)
    return np.argpartition(scores, width - TAKEN, axis=1)[:, width - TAKEN :]


@lru_cache(maxsize=8)
def fitting_codes(dims: int, vectors: int, cosine: float) -> list[CapCode]:
    """Codes as fine as the number of vectors asks for and the threshold allows."""
    wanted, blocks = CODES * TAKEN**2 * max(1, vectors) / CHANCE_PARTNERS, 2
    while CODEWORDS**blocks < wanted and blocks < dims:
        blocks += 1
    codewords = min(CODEWORDS, int(np.ceil(wanted ** (1 / blocks))))
    rng = np.random.default_rng(dims)
    first, other = rng.standard_normal((2, TRIALS, dims))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(1, keepdims=True) * first
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    near = cosine * first + np.sqrt(1 - cosine**2) * other
    while True:
        if codewords <= TAKEN:  # so few directions don't tell vectors apart: one cap holds all
            return [CapCode(dims, 1, 1, 0)]
        codes = [CapCode(dims, blocks, codewords, seed) for seed in range(CODES)]
        missed = np.ones(TRIALS, bool)
        for code in codes:
            both = np.sort(np.concatenate([code.filters(first), code.filters(near)], 1), 1)
            missed &= (both[:, 1:] != both[:, :-1]).all(1)
        if missed.sum() <= MISSES:
            return codes
        codewords = codewords * 2 // 3


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision; scaled first, so that squares neither overflow nor vanish."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _marked(batches: Iterator[pa.RecordBatch], vectors: int, cosine: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists, labels = batch.column("vector"), batch.column("label").to_pylist()
        flat, sizes = lists.flatten().to_numpy() + 0.0, np.diff(lists.offsets.to_numpy())  # the sum turns -0.0 into 0.0
        starts = np.cumsum(sizes) - sizes
        keys, marks, raw = ([None] * len(sizes) for _ in range(3))
        for dims in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == dims)
            found = flat[starts[rows][:, None] + np.arange(dims)]
            units = unit_vectors(found.astype(np.float64))
            filters = np.concatenate([mix(code.filters(units).astype(np.uint64) + np.uint64(k << 60)) for k, code in enumerate(fitting_codes(dims, vectors, cosine))], 1)
            for row, vector, own in zip(rows.tolist(), found, filters.view(np.int64)):
                raw[row], marks[row] = vector.tobytes(), own
                keys[row] = blake2b(raw[row], digest_size=16, key=blake2b(labels[row].encode()).digest()).digest()
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), pa.array(keys, pa.binary()), pa.array(raw, pa.binary()), pa.array(marks, pa.list_(pa.int64()))],
            ["id", "label", "key", "vector", "marks"],
        )


def _links(tile: pa.Table, cosine: float, dtype: str) -> pa.Table:
    """For each vector of a tile that has links there: the rows it is linked to, and the first vector of its linked group."""
    frame = tile.to_pandas()
    low, high = frame["low"].iloc[0], frame["high"].iloc[0]
    units = unit_vectors(np.frombuffer(b"".join(frame["vector"]), dtype).reshape(len(frame), -1).astype(np.float64))
    part, copies = frame["part"].to_numpy(), frame["copies"].to_numpy()
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    if low != high:  # pairs within a part belong to that part's own tile
        linked &= part[:, None] != part
    group = np.arange(len(frame))
    while True:
        least = np.minimum(group, np.where(linked, group, len(group)).min(1))
        least = least[least]
        if (least == group).all():
            break
        group = least
    some = linked.any(1)
    keys = frame["key"].to_numpy()
    return pa.table({"key": pa.array(keys[some], pa.binary()), "other": pa.array(keys[group[some]], pa.binary()), "links": pa.array((linked @ copies)[some], pa.int64())})


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null, not zero, and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_vectors(
    vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of one label whose cosine is `cosine` or more.

    Returns for each row its id, `n_links` (other rows linked to it), `component_id`
    (the smallest id that links lead to, its own included) and `kept`, whether it is
    that one. Rows without an id or a label, and vectors that have no direction (null,
    empty, zero, or with parts that are null or not finite) have no links. Vectors of
    different lengths aren't compared. Repeated rows are linked to each other. Other
    columns are left out.

    No link is below the threshold. One just at it can be missed if the two share no
    filter and no chain of shared filters leads from one to the other, about once in
    a thousand; closer vectors hardly ever miss each other.
    """
    own = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"))
    kind = own.schema["id"].dataType.simpleString()
    single = own.schema["vector"].dataType.elementType.simpleString() == "float"
    own = own if single else own.withColumn("vector", F.col("vector").cast("array<double>"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & comparable(F.col("vector"))
    most = own.where(usable).groupBy("label").count().agg(F.max("count")).first()[0] or 0

    # The scale of the code changes only when the table has grown by half.
    scale = int(1.5 ** np.ceil(np.log(max(1, most)) / np.log(1.5)))
    mark = partial(_marked, vectors=scale, cosine=cosine)
    rows = staged(map_text(own.where(usable), mark, f"id {kind}, label string, key binary, vector binary, marks array<long>"), "vector-caps")
    # Equal vectors count as one, however many rows have them.
    classes = staged(
        rows.groupBy("key").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("label", "vector", "marks"))), "vector-classes"
    )

    shared = classes.select("label", F.length("vector").alias("size"), F.explode("marks").alias("mark"), "key").select(F.xxhash64("label", "size", "mark").alias("mark"), "key")
    least = shared.groupBy("mark").agg(F.min("key").alias("dst"), F.count("*").alias("n")).where("n > 1").drop("n")
    ties = staged(shared.join(least, "mark").where("key <> dst").select(F.col("key").alias("src"), "dst").distinct(), "vector-ties")
    nodes = ties.select(F.col("src").alias("node")).union(ties.select("dst")).distinct()
    blocks = connected_components(nodes, ties).select(F.col("node").alias("key"), F.col("label").alias("block"))

    sizes = blocks.groupBy("block").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts"))
    placed = blocks.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int"))
    members = placed.join(classes.select("key", "copies", "vector"), "key").withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = members.select("block", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part", "key", "copies", "vector")
    dtype = "f4" if single else "f8"
    found = tiles.groupBy("block", "low", "high").applyInArrow(lambda tile: _links(tile, cosine, dtype), "key binary, other binary, links long")
    links = staged(found, "vector-links")

    linked = links.select(F.col("key").alias("node")).distinct()
    groups = connected_components(linked, links.select(F.col("key").alias("src"), F.col("other").alias("dst")).where("src <> dst")).withColumnRenamed("node", "key")
    counted = classes.select("key", "first_id", "copies").join(groups.withColumnRenamed("label", "group"), "key", "left").withColumn("group", F.coalesce("group", "key"))
    smallest = counted.groupBy("group").agg(F.min("first_id").alias("component_id"))
    direct = links.groupBy("key").agg(F.sum("links").alias("links"))
    facts = counted.join(smallest, "group").join(direct, "key", "left").select(
        "key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    known = rows.select("id", "key").join(facts, "key").select("id", "n_links", "component_id")
    alone = own.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )
