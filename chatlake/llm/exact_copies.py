"""Exact duplicate texts by composable polynomial fingerprints.

A text's fingerprint is the value of its bytes as a polynomial, modulo several
primes. Chunks are hashed on their own and combined by shifting with the length
before them, so a text of any size needs the memory of one chunk. Texts with
equal fingerprints are then compared chunk by chunk, and groups that turn out to
hold different texts are split by the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from chatlake.llm.staging import map_text, portions, staged
from chatlake.llm.words import ASCII_LOWER, utf8

CHUNK_BYTES = 1 << 16
#: Primes below 2**31: a chunk's products and sums stay within 64 bits.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
BASE = 1_000_003
#: Tasks that the copies of one text are spread over for comparison.
SALTS = 16


def chunk_powers(prime: int, size: int = CHUNK_BYTES) -> np.ndarray:
    """BASE**i modulo a prime, for each position in a chunk."""
    out = np.ones(size, np.uint64)
    known = 1
    while known < size:
        step = min(known, size - known)
        out[known : known + step] = out[:step] * np.uint64(pow(BASE, known, prime)) % np.uint64(prime)
        known += step
    return out


def combine(left: tuple[int, int], right: tuple[int, int], prime: int) -> tuple[int, int]:
    """The (value, length) of two byte strings joined, from those of each."""
    return (left[0] + right[0] * pow(BASE, left[1], prime)) % prime, left[1] + right[1]


def polynomial(data: np.ndarray, prime: int, powers: np.ndarray) -> int:
    """A byte string's value modulo a prime, combined from its chunks; bytes count from 1."""
    total = (0, 0)
    for at in range(0, len(data), len(powers)):
        part = data[at : at + len(powers)].astype(np.uint64) + np.uint64(1)
        value = int(np.dot(part, powers[: len(part)]) % np.uint64(prime))
        total = combine(total, (value, len(part)), prime) if at else (value, len(part))
    return total[0]


def _fingerprints(batches: Iterator[pa.RecordBatch], text: str, primes: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    powers = [chunk_powers(p) for p in primes]
    for batch in portions(batches, text):
        data, offsets = utf8(batch.column(text))
        data = ASCII_LOWER[data]
        at = offsets.tolist()
        prints = [
            b"".join(polynomial(data[a:b], p, w).to_bytes(4, "big") for p, w in zip(primes, powers)) + (b - a).to_bytes(8, "big")
            for a, b in zip(at, at[1:])
        ]
        folded = pa.Array.from_buffers(pa.binary(), len(prints), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
        rest = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != text]
        yield pa.RecordBatch.from_arrays([*(c for _, c in rest), folded, pa.array(prints, pa.binary())], [*(n for n, _ in rest), "folded", "fingerprint"])


def with_fingerprint(docs: DataFrame, text_col: str, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """Replace the text by `folded`, its UTF-8 with A-Z in lower case, and add the `fingerprint` of that and its length.

    A null text counts as empty.
    """
    fields = [f for f in docs.schema.fields if f.name != text_col]
    schema = StructType([*fields, StructField("folded", BinaryType()), StructField("fingerprint", BinaryType())])
    return map_text(docs, partial(_fingerprints, text=text_col, primes=primes), schema)


def mixed_groups(suspects: DataFrame) -> DataFrame:
    """Fingerprints whose texts (`folded`) differ somewhere.

    Texts are cut into chunks, and for each chunk position the smallest and
    the largest content must be one. The extremes are taken within each task
    before anything moves, so thousands of copies shuffle as a few rows.
    """
    size = F.lit(CHUNK_BYTES)
    last = F.floor(F.length("folded") / size).cast("int")
    chunks = suspects.select("fingerprint", "folded", F.explode(F.sequence(F.lit(0), last)).alias("chunk")).select(
        "fingerprint", "chunk", F.substring(F.col("folded"), F.col("chunk") * size + 1, size).alias("part")
    )
    ends = chunks.groupBy("fingerprint", "chunk").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    return ends.where("low <> high").select("fingerprint").distinct()


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", describe: dict[str, Column] | None = None, primes: tuple[int, ...] = PRIMES
) -> DataFrame:
    """Group rows whose texts are equal once A-Z is in lower case.

    Returns for each row its id, `keep_id` (the largest id of the group),
    `group_size` and `kept`, true for one row of each group. `describe` names
    further columns, computed from `folded`, the text's normalised bytes. A null
    text counts as empty; a null id is smaller than any other; of repeated rows
    with the kept id one is kept. Other columns of the table are left out, so
    their names can't clash; an empty table gives an empty result.
    """
    describe = describe or {}
    own = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("row_text"))
    texts = with_fingerprint(own, "row_text", primes)

    def listed(key: Column) -> tuple[DataFrame, DataFrame]:
        facts = F.struct(F.lit(0).alias("_"), *(c.alias(n) for n, c in describe.items()))
        rows = staged(texts.select("row_id", key.alias("copy_key"), facts.alias("facts"), F.monotonically_increasing_id().alias("row")), "copy-keys")
        last = F.max(F.struct("row_id", "row")).alias("last")
        return rows, rows.groupBy("copy_key").agg(last, F.count("*").alias("group_size"))

    rows, groups = listed(F.col("fingerprint"))
    # Salted, so that the copies of one text are compared by many tasks.
    repeated = groups.where("group_size > 1").select(F.col("copy_key").alias("fingerprint"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = texts.withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    if not mixed_groups(salted.join(repeated, ["fingerprint", "salt"], "left_semi")).isEmpty():
        # Different texts share a fingerprint, which is rarer than a disk error: tell them apart by a strong digest too.
        rows, groups = listed(F.concat("fingerprint", F.sha2("folded", 512).cast("binary")))
    return rows.join(groups, "copy_key").select(
        F.col("row_id").alias(id_col), F.col("last.row_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), *(F.col(f"facts.`{n}`").alias(n) for n in describe),
    )
