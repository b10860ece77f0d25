"""Token ids in compact files that give access to single documents.

A shard file holds one zstandard frame per document, compressed with a dictionary
shared by all shards, then an index of document ids, frame ends and token counts,
and a fixed-size tail with the dictionary's SHA-256. A reader needs the tail, the
index and one frame to get one document.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.staging import map_text, portions, staged
from chatlake.llm.tokens import shared_encoder
from chatlake.session import new_location

MAGIC = b"IDSHARD1"
#: Documents in the shard, start of the index, dictionary SHA-256, magic.
TAIL = struct.Struct("<QQ32s8s")
#: The dictionary is trained on a run of ids from each of about this many documents, from anywhere in the table. A poor sample costs space, not correctness.
SAMPLE_DOCUMENTS, SAMPLE_IDS, DICTIONARY_BYTES = 1000, 1024, 32 << 10
#: Token ids in one Arrow batch read back.
BATCH_IDS = 4 << 20


def storage(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a shared location, given as a path or URI."""
    return pyarrow.fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and path[5:7] != "//" else path)


def _samples(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    encoder, random = shared_encoder(vocabulary), np.random.default_rng(TaskContext.get().partitionId())
    for batch in portions(batches, "text"):
        ids, at = encoder.encode(batch.column("text"))
        starts = random.integers(at[:-1], np.maximum(at[:-1], at[1:] - SAMPLE_IDS), endpoint=True)
        yield pa.RecordBatch.from_arrays([pa.array([ids[a : min(b, a + SAMPLE_IDS)].astype("<u4").tobytes() for a, b in zip(starts, at[1:])], pa.binary())], ["ids"])


def train_dictionary(texts: DataFrame, vocabulary: str) -> bytes:
    """A zstandard dictionary for serialised ids; empty where the sample is too small for one."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, texts.count()))
    # The row's number counts too, so that rows with one id, or none, are not all picked together.
    place = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(1 << 40))
    picked = texts.withColumn("place", place).where(F.col("place") < int(share * (1 << 40))).select("text")
    rows = map_text(picked, partial(_samples, vocabulary=vocabulary), "ids binary").collect()
    samples = [bytes(r.ids) for r in rows if len(r.ids) >= 8]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _codec(kind, dictionary: bytes):
    return kind(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else kind()


def _write_shard(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, dictionary: bytes, folder: str) -> Iterator[pa.RecordBatch]:
    encoder, codec = shared_encoder(vocabulary), _codec(zstandard.ZstdCompressor, dictionary)
    shard = TaskContext.get().partitionId()
    files, root = storage(folder)
    # A name of its own for each attempt: the list of shards names those of successful tasks only.
    name = f"{shard:06d}-{uuid.uuid4().hex[:12]}.ids"
    out, names, ends, counts, at = None, [], [], [], 0
    for batch in portions(batches, "text"):
        if out is None:
            out = files.open_output_stream(f"{root}/{name}")
        ids, offsets = encoder.encode(batch.column("text"))
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
            frame = codec.compress(ids[a:b].data)
            out.write(frame)
            at += len(frame)
            ends.append(at)
        names.append(batch.column("id").cast(pa.int64()))
        counts.append(np.diff(offsets))
    if out is None:
        return
    known = pa.chunked_array(names).combine_chunks()
    tokens = np.concatenate(counts).astype("<i8")
    absent = np.asarray(known.is_null()).astype(np.uint8)
    for part in (np.asarray(known.fill_null(0)).astype("<i8"), absent, np.array(ends, "<i8"), tokens):
        out.write(part.tobytes())
    out.write(TAIL.pack(len(tokens), at, hashlib.sha256(dictionary).digest(), MAGIC))
    out.close()
    yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "file": [name], "documents": [len(tokens)], "tokens": [int(tokens.sum())]})


class Shard:
    """Random access to one shard file."""

    def __init__(self, path: str, dictionary: bytes):
        files, at = storage(path)
        self._file = files.open_input_file(at)
        size = self._file.size()
        count, self._index, digest, magic = TAIL.unpack(self._file.read_at(TAIL.size, size - TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is no token id file")
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} was written with another dictionary")
        raw = self._file.read_at(count * 25, self._index)
        ids, absent = np.frombuffer(raw, "<i8", count), np.frombuffer(raw, np.uint8, count, 8 * count)
        self.doc_ids = pa.array(ids, pa.int64(), mask=absent.astype(bool))
        self.ends = np.frombuffer(raw, "<i8", count, 9 * count)
        self.tokens = np.frombuffer(raw, "<i8", count, 17 * count)
        self._codec = _codec(zstandard.ZstdDecompressor, dictionary)

    def read(self, first: int, last: int) -> list[bytes]:
        """The ids of documents first to last - 1, each as little-endian 32-bit integers."""
        start = int(self.ends[first - 1]) if first else 0
        raw = memoryview(self._file.read_at(int(self.ends[last - 1]) - start, start))
        cuts = [0, *(self.ends[first:last] - start).tolist()]
        return [self._codec.decompress(raw[a:b]) for a, b in zip(cuts, cuts[1:])]


def _read_shards(batches: Iterator[pa.RecordBatch], dictionary: bytes, folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = Shard(f"{folder}/{row['file']}", dictionary)
            upto = np.append(0, np.cumsum(shard.tokens))
            at, count = 0, len(shard.tokens)
            while at < count:
                last = max(at + 1, int(np.searchsorted(upto, upto[at] + BATCH_IDS, "right")) - 1)
                yield pa.RecordBatch.from_arrays(
                    [shard.doc_ids[at:last], pa.array(upto[at:last] + row["start"]), pa.array(shard.tokens[at:last]), pa.array(shard.read(at, last), pa.binary())],
                    ["id", "start", "n_tokens", "ids"],
                )
                at = last


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, bytes]:
    """Encode texts and write their ids to shard files in ascending id order.

    Ids are integers; a null id comes first, a null text counts as empty, and
    every document ends with `end_id`. Repeated ids stay neighbours. Returns the
    list of shards (`file`, `documents`, `tokens`, and `start`, the tokens in
    shards before it) and the dictionary, which is also stored beside them. An
    empty table gives no shards.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    dictionary = train_dictionary(own, vocabulary)
    files, root = storage(folder)
    files.create_dir(root, recursive=True)
    with files.open_output_stream(f"{root}/{hashlib.sha256(dictionary).hexdigest()}.dictionary") as out:
        out.write(dictionary)
    write = partial(_write_shard, vocabulary=vocabulary, end_id=end_id, dictionary=dictionary, folder=folder)
    ordered = own.repartitionByRange("id").sortWithinPartitions("id")
    shards = staged(map_text(ordered, write, "shard int, file string, documents long, tokens long"), "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    return shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))), dictionary


def read_token_files(shards: DataFrame, dictionary: bytes, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Each document's id, `start` (tokens of all documents before it), `n_tokens` and `ids` (little-endian 32-bit integers)."""
    spread = shards.repartition(max(1, shards.count()), "file")
    found = map_text(spread, partial(_read_shards, dictionary=dictionary, folder=folder), "id long, start long, n_tokens long, ids binary")
    return found.withColumnRenamed("id", id_col)


def token_file_round_trip(docs: DataFrame, vocabulary: str, end_id: int, **columns: str) -> DataFrame:
    """Write token files to a new shared folder and read every document back from them."""
    folder = new_location(docs.sparkSession, "token-files")
    shards, dictionary = write_token_files(docs, vocabulary, end_id, folder, **columns)
    return read_token_files(shards, dictionary, folder)
