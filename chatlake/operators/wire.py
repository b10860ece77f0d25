"""Bulk decoding and encoding of schema-framed Avro topic values.

A topic value is byte 0, a 4-byte big-endian schema id, then the Avro binary
body written under that schema. The registry (`schema_subjects`) is a small
dimension: it is collected once, size-checked, and shipped to every task,
which parses it once and then decodes whole Arrow batches.

Filters on topic, partition and offset must be applied before these
operators: a `mapInArrow` step is opaque to predicate pushdown.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from chatlake import schemas
from chatlake.operators import avro_codec as avro
from chatlake.session import ship_package

# Reasons a value cannot be decoded, in the order they are checked.
NULL_VALUE = "null_value"
SHORT_FRAME = "short_frame"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"

MAX_SCHEMA_ID = 2**31 - 1

# The registry is a dimension table; refuse to ship an unbounded one.
MAX_REGISTRY_ROWS = 100_000


@dataclass(frozen=True)
class SchemaRegistry:
    """Registered schemas: id -> (subject, version, schema text)."""

    entries: tuple[tuple[int, str, int, str], ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> "SchemaRegistry":
        rows = (df.select("schema_id", "subject", "version", "schema_text")
                .limit(MAX_REGISTRY_ROWS + 1).collect())
        if len(rows) > MAX_REGISTRY_ROWS:
            raise ValueError(f"schema registry holds more than {MAX_REGISTRY_ROWS} rows")
        return cls(tuple(sorted((int(r[0]), r[1], int(r[2]), r[3]) for r in rows)))

    @property
    def texts(self) -> dict[int, str]:
        return {sid: text for sid, _, _, text in self.entries}

    def ids_by_subject(self) -> dict[str, set[int]]:
        out: dict[str, set[int]] = {}
        for sid, subject, _, _ in self.entries:
            out.setdefault(subject, set()).add(sid)
        return out

    def latest(self, subject: str) -> int:
        """Id of the highest version of a subject: what a publisher fetches as latest."""
        found = [(v, sid) for sid, s, v, _ in self.entries if s == subject]
        if not found:
            raise KeyError(subject)
        return max(found)[1]

    def parsed(self) -> dict[int, object]:
        return avro.parse_registry(self.texts)

    def spark_type(self, schema_id: int) -> T.StructType:
        """The Spark struct a schema decodes to."""
        return avro_to_spark(self.parsed()[schema_id])


def avro_to_spark(node) -> T.DataType:
    """Spark type of an Avro schema node; `["null", T]` becomes nullable T."""
    simple = {
        "null": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(),
        "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
        "bytes": T.BinaryType(), "string": T.StringType(),
    }
    if isinstance(node, str):
        return simple[node]
    if isinstance(node, avro.Named):
        if node.kind == "enum":
            return T.StringType()
        if node.kind == "fixed":
            return T.BinaryType()
        return T.StructType([T.StructField(n, avro_to_spark(t)) for n, t, _, _ in node.fields])
    if node[0] == "array":
        return T.ArrayType(avro_to_spark(node[1]))
    if node[0] == "map":
        return T.MapType(T.StringType(), avro_to_spark(node[1]))
    branches = [b for b in node[1] if b != "null"]
    if len(branches) == 1:
        return avro_to_spark(branches[0])
    raise ValueError("only [null, T] unions map to a Spark type")


def _projector(dtype: T.DataType):
    """Project decoded Python values onto a Spark type, by field name."""
    if isinstance(dtype, T.StructType):
        subs = [(f.name, _projector(f.dataType)) for f in dtype.fields]

        def proj(v):
            if v is None:
                return None
            return {n: (p(v.get(n)) if p else v.get(n)) for n, p in subs}
        return proj
    if isinstance(dtype, T.ArrayType):
        inner = _projector(dtype.elementType)
        if inner is None:
            return None
        return lambda v: None if v is None else [inner(x) for x in v]
    if isinstance(dtype, T.MapType):
        inner = _projector(dtype.valueType)
        return lambda v: None if v is None else [(k, inner(x) if inner else x) for k, x in v]
    return None


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    return False


def frame_error(value: bytes | None, allowed: set[int]) -> tuple[str | None, int | None]:
    """Header check of one value: (reason or None, schema id or None)."""
    if value is None:
        return NULL_VALUE, None
    if len(value) < 5:
        return SHORT_FRAME, None
    if value[0] != 0:
        return BAD_MAGIC, None
    sid = int.from_bytes(value[1:5], "big")
    if sid not in allowed:
        # Four corrupt bytes can exceed the column's signed integer.
        return UNKNOWN_SCHEMA, sid if sid <= MAX_SCHEMA_ID else None
    return None, sid


def decode_values(
    frames: DataFrame,
    registry: SchemaRegistry,
    readers: dict[str, tuple[str, T.StructType]],
    keep: Iterable[str] = ("topic", "partition", "offset", "timestamp"),
    writer_json: bool = False,
    reader_schemas: dict[str, int] | None = None,
) -> DataFrame:
    """Decode the `value` column of topic rows in bulk.

    `readers` maps a topic to (output column, reader struct). Each record is
    read under its writer schema, then matched onto the reader by field name:
    reader fields the writer lacks are NULL, or take the default declared in
    the topic's schema of `reader_schemas` (topic to schema id); writer fields
    the reader lacks are dropped. A value whose schema cannot be parsed counts
    as one of an unknown schema. Output: the `keep` columns, `schema_id`, `decode_error`
    (NULL when the value decodes) and one struct column per reader; with
    `writer_json`, also `writer_record`, the record with exactly its writer's
    fields as JSON text.
    """
    keep = list(keep)
    texts = registry.texts
    by_subject = registry.ids_by_subject()
    allowed = {t: by_subject.get(schemas.subject_of(t), set()) for t in {*readers, *schemas.TOPIC_RECORDS}}
    reader_cols = [(topic, col, struct) for topic, (col, struct) in readers.items()]
    out_fields = [frames.schema[c] for c in keep] + [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("decode_error", T.StringType()),
    ] + [T.StructField(col, struct) for _, col, struct in reader_cols]
    if writer_json:
        out_fields.append(T.StructField("writer_record", T.StringType()))
    out_schema = T.StructType(out_fields)
    arrow_types = {col: to_arrow_type(struct) for _, col, struct in reader_cols}
    frames = frames.select(*keep, *[c for c in ("value",) if c not in keep],
                           *[c for c in ("topic",) if c not in keep])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = avro.parse_registry(texts)
        cache: dict = {}
        read_fns = {sid: avro.reader_for(node, cache) for sid, node in parsed.items()}
        readable = {topic: sids & parsed.keys() for topic, sids in allowed.items()}
        fillers = {(topic, sid): avro.default_filler(parsed[sid], parsed[reader])
                   for topic, reader in (reader_schemas or {}).items() for sid in readable[topic]}
        # Arrow matches record dicts to the reader struct by field name
        # (extra fields dropped, missing ones NULL); only maps need reshaping.
        projectors = {col: _projector(struct) if _has_map(struct) else None for _, col, struct in reader_cols}
        col_of_topic = {topic: col for topic, col, _ in reader_cols}
        for batch in batches:
            values = batch.column("value").to_pylist()
            topics = batch.column("topic").to_pylist()
            n = len(values)
            sids: list = [None] * n
            errors: list = [None] * n
            outs = {col: [None] * n for _, col, _ in reader_cols}
            wjson: list = [None] * n
            for i in range(n):
                topic = topics[i]
                reason, sid = frame_error(values[i], readable.get(topic, set()))
                sids[i] = sid
                if reason:
                    errors[i] = reason
                    continue
                try:
                    rec = avro.decode_body(read_fns[sid], values[i], 5)
                except avro.AvroError:
                    errors[i] = BAD_BODY
                    continue
                if writer_json:
                    wjson[i] = json.dumps(avro.to_json_value(rec), ensure_ascii=False)
                col = col_of_topic.get(topic)
                if col is not None:
                    fill = fillers.get((topic, sid))
                    if fill:
                        fill(rec)
                    proj = projectors[col]
                    outs[col][i] = proj(rec) if proj else rec
            arrays = [batch.column(c) for c in keep] + [
                pa.array(sids, pa.int32()), pa.array(errors, pa.string())
            ] + [pa.array(outs[col], arrow_types[col]) for _, col, _ in reader_cols]
            if writer_json:
                arrays.append(pa.array(wjson, pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=out_schema.fieldNames())

    ship_package(frames.sparkSession)
    return frames.mapInArrow(decode, out_schema)


def chat_frames(topic_log: DataFrame, registry: SchemaRegistry, keep=None) -> DataFrame:
    """Decode the chat topic's rows into a `chat` struct (reader: the chat
    record with `color`, NULL for writers without it)."""
    keep = keep or ("topic", "partition", "offset", "timestamp")
    chat = topic_log.filter(F.col("topic") == schemas.CHAT_TOPIC)
    return decode_values(chat, registry, {schemas.CHAT_TOPIC: ("chat", schemas.CHAT_RECORD)}, keep)


def decoded_chat(topic_log: DataFrame, registry: SchemaRegistry) -> DataFrame:
    """Chat records that decode, flattened: partition, offset, topic_time,
    schema_id, then the record's fields (12 strings, badges, timestamp, color)."""
    frames = chat_frames(topic_log, registry)
    return (frames.filter(F.col("decode_error").isNull())
            .select("partition", "offset", F.col("timestamp").alias("topic_time"),
                    "schema_id", "chat.*"))


def all_frames(topic_log: DataFrame, registry: SchemaRegistry, keep=None, writer_json=False,
               fields: Iterable[str] | None = None) -> DataFrame:
    """Decode rows of all three topics, each into its own record column
    (`chat`, `notification`, `update`), with all of its fields or only `fields`."""
    keep = keep or ("topic", "partition", "offset", "timestamp", "key", "value")
    readers = {
        schemas.CHAT_TOPIC: ("chat", schemas.CHAT_RECORD),
        schemas.NOTIFICATION_TOPIC: ("notification", schemas.NOTIFICATION_RECORD),
        schemas.UPDATE_TOPIC: ("update", schemas.UPDATE_RECORD),
    }
    if fields is not None:
        wanted = set(fields)
        readers = {topic: (col, T.StructType([f for f in struct.fields if f.name in wanted]))
                   for topic, (col, struct) in readers.items()}
    return decode_values(topic_log, registry, readers, keep, writer_json)


def quarantine(frames: DataFrame) -> DataFrame:
    """Rows that did not decode, with their original bytes and the reason."""
    return (frames.filter(F.col("decode_error").isNotNull())
            .select("topic", "partition", "offset", "key", "value",
                    F.col("decode_error").alias("reason")))


def frame_header(schema_id: Column) -> Column:
    """Byte 0 followed by the schema id as 4 big-endian bytes."""
    return F.concat(F.unhex(F.lit("00")), F.unhex(F.lpad(F.hex(schema_id.cast("int")), 8, "0")))


def encode_values(
    rows: DataFrame,
    registry: SchemaRegistry,
    record_cols: dict[str, str],
    schema_id_col: str = "schema_id",
    keep: Iterable[str] = (),
) -> DataFrame:
    """Encode typed records into framed Avro values, in bulk.

    `record_cols` maps a topic to the struct column holding its record; each
    row is encoded from the column of its `topic` under the schema id in
    `schema_id_col`. Fields outside the schema are dropped. Output: the
    `keep` columns, `value` (NULL when the record does not fit the schema)
    and `encode_error`.
    """
    keep = list(keep)
    texts = registry.texts
    cols = list(dict.fromkeys(record_cols.values()))
    inputs = list(dict.fromkeys(keep + ["topic", schema_id_col] + cols))
    out_schema = T.StructType([rows.schema[c] for c in keep] + [
        T.StructField("value", T.BinaryType()),
        T.StructField("encode_error", T.StringType()),
    ])
    rows = rows.select(*inputs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = avro.parse_registry(texts)
        writers: dict = {}
        for batch in batches:
            topics = batch.column("topic").to_pylist()
            sids = batch.column(schema_id_col).to_pylist()
            recs = {c: batch.column(c).to_pylist() for c in cols}
            n = len(topics)
            values: list = [None] * n
            errors: list = [None] * n
            for i in range(n):
                sid = sids[i]
                col = record_cols.get(topics[i])
                rec = recs[col][i] if col else None
                if sid not in parsed or rec is None:
                    errors[i] = "no record or schema"
                    continue
                w = writers.get(sid)
                if w is None:
                    w = writers[sid] = avro.record_writer(parsed[sid])
                try:
                    values[i] = b"\x00" + int(sid).to_bytes(4, "big") + w(rec)
                except (avro.AvroError, TypeError, AttributeError, KeyError) as e:
                    errors[i] = f"schema mismatch: {e}"
            arrays = [batch.column(c) for c in keep] + [
                pa.array(values, pa.binary()), pa.array(errors, pa.string())
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=out_schema.fieldNames())

    ship_package(rows.sparkSession)
    return rows.mapInArrow(encode, out_schema)
