"""Time texts, envelopes, schemas and schema ids at the edge of what is accepted. The values are made up for the test."""

from pyspark.sql import functions as F

from chatlake import schemas
from chatlake.functions.json_fields import member, text
from chatlake.functions.times import parse_event_time
from chatlake.operators.normalize import with_envelope
from chatlake.operators.wire import UNKNOWN_SCHEMA, SchemaRegistry, decode_values, frame_error


def test_line_break_after_a_time_is_refused(spark):
    rows = spark.createDataFrame([("2026-04-14T12:21:40",), ("2026-04-14T12:21:40\n",), ("2026-04-14T12:21:40Z\n",)], "text string")
    assert [r[0] for r in rows.select(parse_event_time(F.col("text")).isNotNull()).collect()] == [True, False, False]


def test_schema_id_beyond_the_column_is_unknown():
    assert frame_error(bytes([0, 255, 255, 255, 255, 1]), {1}) == (UNKNOWN_SCHEMA, None)
    assert frame_error(bytes([0, 0, 0, 0, 99, 1]), {1}) == (UNKNOWN_SCHEMA, 99)


def test_envelope_may_repeat_a_key(spark):
    texts = {'{"a": 1}': "1", ' {"a": 1} \n': "1", '{"a": 1, "a": 2}': "2", '{"a": 1': None, "": None, "null": None, None: None}
    rows = with_envelope(spark.createDataFrame([(t,) for t in texts], "envelope string"))
    assert dict(rows.select("envelope", text(member(F.col("_v"), "$.a"))).collect()) == texts


def test_missing_reader_fields_take_their_defaults(spark):
    old = '{"type": "record", "name": "R", "fields": [{"name": "a", "type": "string"}]}'
    new = old[:-2] + ', {"name": "tier", "type": "string", "default": "basic"}, {"name": "b", "type": ["null", "int"], "default": null}]}'
    # The third schema, of another subject, is malformed on purpose.
    broken = '{"type": "record", "name": "Other", "fields": [{"name": "x"'
    subject = schemas.subject_of(schemas.CHAT_TOPIC)
    registry = SchemaRegistry(((1, subject, 1, old), (2, subject, 2, new), (3, "other-value", 1, broken)))
    values = [bytes([0, 0, 0, 0, 1, 2]) + b"x", bytes([0, 0, 0, 0, 2, 2]) + b"y" + bytes([6]) + b"pro" + bytes([2, 14])]
    frames = spark.createDataFrame([(schemas.CHAT_TOPIC, v) for v in values], "topic string, value binary")
    rows = decode_values(frames, registry, {schemas.CHAT_TOPIC: ("r", registry.spark_type(2))}, keep=("topic",),
                         reader_schemas={schemas.CHAT_TOPIC: 2})
    assert sorted(tuple(r) for r in rows.select("r.*").collect()) == [("x", "basic", None), ("y", "pro", 7)]
