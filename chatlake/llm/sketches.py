"""Bottom-k sketches of texts: the smallest hashes of their distinct word shingles.

Two sketches estimate how alike their texts are, how much of one lies in the
other, and how many distinct shingles each has; sketches of a text's parts merge
into that of the whole. A sketch is an ascending array of non-negative longs, so
everything after its creation is plain column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from chatlake.llm.staging import map_text, portions
from chatlake.llm.words import shingle_sets, word_hashes

#: Hashes in a sketch: estimates of a share are off by about 0.04 (one standard deviation, at one half).
SIZE = 128
SHINGLE_WORDS = 5
#: Hashes are below this bound.
RANGE = float(1 << 63)


def _sketch_column(texts: pa.Array, size: int, shingle_words: int) -> pa.Array:
    found = [s[:size] for s in shingle_sets(*word_hashes(texts), shingle_words)]
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    hashes = np.concatenate([*found, np.zeros(0, np.uint64)]) >> np.uint64(1)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.astype(np.int64)))


def _sketches(batches: Iterator[pa.RecordBatch], texts: dict[str, str], size: int, shingle_words: int) -> Iterator[pa.RecordBatch]:
    longest = next(iter(texts.values()))
    for batch in portions(batches, longest):
        kept = [n for n in batch.schema.names if n not in texts.values()]
        made = [_sketch_column(batch.column(t), size, shingle_words) for t in texts.values()]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *made], [*kept, *texts])


def with_sketches(docs: DataFrame, texts: dict[str, str], size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace text columns by their sketches: `texts` maps each new column to the text column it describes.

    Letters A-Z count as lower case and words end at white space. A text with
    fewer words than a shingle has one shingle, the whole; a null text or one
    without words has an empty sketch. Equal texts have equal sketches.
    """
    clash = set(texts) & (set(docs.columns) - set(texts.values()))
    docs = docs.drop(*clash)
    kept = [f for f in docs.schema.fields if f.name not in texts.values()]
    schema = StructType([*kept, *(StructField(n, ArrayType(LongType())) for n in texts)])
    return map_text(docs, partial(_sketches, texts=texts, size=size, shingle_words=shingle_words), schema)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts' shingles taken together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of all shingles that both texts have; 1 if neither has any."""
    both = merge(a, b, size)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the sketch size."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / (F.element_at(a, -1) / F.lit(RANGE)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(sketch: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
