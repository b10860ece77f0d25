"""Flatten rules, cell by cell, on hand-built envelopes.

The events below are made up for the test; they only mimic the shape of a
provider's chat, notification and channel-update payloads.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chatlake.functions.json_fields import is_object, parse_envelope
from chatlake.operators import normalize
from chatlake.operators.feed import late_arrivals
from chatlake.plans import feed_jobs

T0 = dt.datetime(2026, 4, 20, 12, 0, 0)


def chat_event(**changes):
    event = {"broadcaster_user_id": "7", "broadcaster_user_name": "Caster", "broadcaster_user_login": "caster",
             "chatter_user_id": "9", "chatter_user_name": "Fan", "chatter_user_login": "fan",
             "message_id": "m1", "message": {"text": "hi", "fragments": [{"type": "text", "text": "hi"}]},
             "badges": [{"set_id": "vip", "id": "1", "info": ""}], "color": "#fff"}
    for k, v in changes.items():
        if v is ...:
            event.pop(k)
        else:
            event[k] = v
    return event


def feed_row(i, kind, event, subscription=None, raw=None):
    env = raw if raw is not None else json.dumps(
        {"subscription": subscription or {"id": "s1", "type": "channel.chat.message"}, "event": event})
    return (f"d{i}", kind, "7", T0 + dt.timedelta(seconds=i), env)


def feed(spark, rows):
    return spark.createDataFrame(rows, "delivery_id string, kind string, channel_id string, "
                                       "received_at timestamp, envelope string")


CHAT_CASES = [
    ("absent name gives ''", chat_event(broadcaster_user_name=...), {"broadcaster_user_name": ""}),
    ("null name stays NULL", chat_event(broadcaster_user_name=None), {"broadcaster_user_name": None}),
    ("absent message_id rejects", chat_event(message_id=...), None),
    ("null message_id is NULL", chat_event(message_id=None), {"message_id": None}),
    ("empty fragments reject", chat_event(message={"text": "x", "fragments": []}), None),
    ("null fragments reject", chat_event(message={"text": "x", "fragments": None}), None),
    ("absent fragments give ''", chat_event(message={"text": "x"}), {"message_type": ""}),
    ("null message rejects", chat_event(message=None), None),
    ("absent message gives ''", chat_event(message=...), {"message_text": "", "message_type": ""}),
    ("null badges reject", chat_event(badges=None), None),
    ("absent badges give []", chat_event(badges=...), {"badges": []}),
    ("badge without id rejects", chat_event(badges=[{"set_id": "vip"}]), None),
    ("null broadcaster id kept", chat_event(broadcaster_user_id=None), {"broadcaster_user_id": None}),
    ("badge order kept", chat_event(badges=[{"set_id": "b", "id": "2"}, {"set_id": "a", "id": "1", "info": None}]),
     {"badges": [("b", "2", None), ("a", "1", None)]}),
    ("text exact", chat_event(message={"text": "  Ünï​ ", "fragments": [{"type": None}]}),
     {"message_text": "  Ünï​ ", "message_type": None}),
]


@pytest.mark.parametrize("label,event,expect", CHAT_CASES, ids=[c[0] for c in CHAT_CASES])
def test_chat_cells(spark, label, event, expect):
    out = normalize.flatten_chat(feed(spark, [feed_row(0, "chat", event)]))
    rows = out.rows.collect()
    if expect is None:
        assert rows == [] and out.rejects.count() == 1
        return
    assert len(rows) == 1
    for k, v in expect.items():
        got = rows[0][k]
        if k == "badges":
            got = [tuple(b) for b in got]
        assert got == v, (k, got)


def test_null_as_absent(spark):
    rows = [feed_row(0, "chat", chat_event(broadcaster_user_name=None, badges=None, color=None,
                                           message={"text": None, "fragments": None}))]
    out = normalize.flatten_chat(feed(spark, rows), null_as_absent=True).rows.collect()
    assert len(out) == 1
    r = out[0]
    assert (r.broadcaster_user_name, r.color, r.message_text, r.message_type, r.badges) == ("", "", "", "", [])
    rejected = normalize.flatten_chat(feed(spark, [feed_row(1, "chat", chat_event(message_id=None))]),
                                      null_as_absent=True).rows.count()
    assert rejected == 0


def test_envelope_shapes_reject(spark):
    rows = [feed_row(0, "chat", None, raw='{"event": {'), feed_row(1, "chat", None, raw="[1, 2]"),
            feed_row(2, "chat", None, raw=""), feed_row(3, "chat", None, raw=json.dumps({"event": chat_event()})),
            ("d4", "chat", "7", T0, None)]
    out = normalize.flatten_chat(feed(spark, rows))
    assert out.rows.count() == 0 and out.rejects.count() == 5


def test_notification_and_update_cells(spark):
    sub = {"id": "s2", "type": "channel.chat.notification"}
    base = {"broadcaster_user_id": "7", "broadcaster_user_name": "C", "broadcaster_user_login": "c",
            "chatter_user_id": "9", "chatter_user_name": "F", "message_id": "n1", "message": {"text": "t"},
            "notice_type": "sub", "badges": []}
    rows = [
        feed_row(0, "notification", {**base}, sub),
        feed_row(1, "notification", {**base, "resub": None}, sub),
        feed_row(2, "notification", {**base, "resub": {"cumulative_months": 3, "is_gift": True, "x": 1}}, sub),
        feed_row(3, "notification", {**base, "broadcaster_user_name": None}, sub),
        feed_row(4, "notification", {k: v for k, v in base.items() if k != "message_id"}, sub),
        feed_row(5, "notification", {**base, "broadcaster_user_id": ""}, sub),
    ]
    got = {r.delivery_id: r for r in normalize.flatten_notification(feed(spark, rows)).rows.collect()}
    assert set(got) == {"d0", "d1", "d2", "d4", "d5"}
    assert tuple(got["d0"].resub) == (None,) * 5
    assert got["d1"].resub is None
    assert tuple(got["d2"].resub) == (3, None, None, None, True)
    assert got["d4"].message_id == ""
    kept = normalize.require_broadcaster(normalize.flatten_notification(feed(spark, rows)).rows)
    assert {r.delivery_id for r in kept.collect()} == {"d0", "d1", "d2", "d4"}

    ub = {"broadcaster_user_id": "7", "broadcaster_user_name": "C", "title": "T", "language": "en",
          "category_id": "1", "category_name": "Cat", "content_classification_labels": ["b", "a", "b"]}
    usub = {"id": "s3", "type": "channel.update"}
    urows = [
        feed_row(0, "update", {**ub}, usub),
        feed_row(1, "update", {k: v for k, v in ub.items() if k != "content_classification_labels"}, usub),
        feed_row(2, "update", {**ub, "content_classification_labels": ["a", 5]}, usub),
        feed_row(3, "update", {**ub, "title": None}, usub),
        feed_row(4, "update", {k: v for k, v in ub.items() if k != "title"}, usub),
        feed_row(5, "update", {**ub}, {"type": "channel.update"}),
    ]
    u = {r.delivery_id: r for r in normalize.flatten_channel_update(feed(spark, urows)).rows.collect()}
    assert set(u) == {"d0", "d1", "d4"}
    assert u["d0"].content_classification_labels == ["b", "a", "b"]
    assert u["d1"].content_classification_labels == [] and u["d4"].title == ""


def test_conform_counts_match_flatten(spark, sf001):
    from chatlake.sources.tables import DataFolder
    f = DataFolder(spark, sf001).event_feed
    conform = normalize.conform_records(normalize.conformance(f))
    for kind, fn in [("chat", normalize.flatten_chat), ("notification", normalize.flatten_notification),
                     ("update", normalize.flatten_channel_update)]:
        accepted = conform.filter((conform.kind == kind) & conform.accepted).count()
        assert accepted == fn(f).rows.count()
    assert conform.filter(~conform.accepted & conform.reject_reason.isNull()).count() == 0


def test_late_arrivals_against_brute_force(spark, tmp_path):
    times = [0, 60, 30, 400, 20, 410, 100, 1000, 500, 990]
    rows = [(f"d{i}", "chat", "c" if i % 3 else None, T0 + dt.timedelta(seconds=s), "{}")
            for i, s in enumerate(times)]
    path = str(tmp_path / "feed")
    feed(spark, rows).coalesce(1).write.parquet(path)
    got = late_arrivals(spark.read.parquet(path), slice_rows=3).collect()
    best, late, delay = None, 0, 0.0
    per = {}
    for (_, _, ch, ts, _) in rows:
        key = ch
        g = per.setdefault(key, [0, 0, 0.0])
        g[0] += 1
        if best is not None and (best - ts).total_seconds() > 300:
            g[1] += 1
            g[2] = max(g[2], (best - ts).total_seconds())
        best = ts if best is None else max(best, ts)
    assert {(r.channel_id, r.rows, r.late_rows, r.max_delay_s) for r in got} == \
        {(k, v[0], v[1], v[2]) for k, v in per.items()}


def test_envelope_is_one_whole_json_value(spark):
    """Made-up envelopes: text behind the object makes it no JSON."""
    texts = {'{"event": {}}': True, ' {"a": 1}\n ': True, '{"a": 1} xyz': False, '{"a": 1}{"b": 2}': False, '{"a": 1}, {"b": 2}': False, '{"a": 1}]': False,
             '{"a": ': False, "": False, "  ": False, "[1]": False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "envelope string")
    found = rows.select("envelope", is_object(parse_envelope(F.col("envelope"))).alias("ok")).collect()
    assert {r.envelope: r.ok for r in found} == texts


def test_rejected_events_are_kept_apart_with_their_envelope(spark, odd):
    feed = spark.read.parquet(f"{odd}/event_feed.parquet")
    out = normalize.flatten_chat(feed)
    table = spark.read.parquet(feed_jobs._landed_apart(spark, out.staged, "reject_reason", "t-apart", ["envelope"]))
    accepted, rejected = table.where("rejected = 'false'"), table.where("rejected = 'true'")
    assert accepted.count() == out.rows.count() > 0 and accepted.where("envelope IS NOT NULL OR reject_reason IS NOT NULL").count() == 0
    kept = lambda df, reason: sorted((r.delivery_id, r[reason], r.envelope or "") for r in df.collect())
    assert kept(rejected, "reject_reason") == kept(out.rejects, "reason") != []
