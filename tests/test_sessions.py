"""Session reports against reference SQL, and on small made-up sessions."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatlake.functions.times import parse_event_time
from chatlake.operators import chatter_paths, keywords, ordering, sessions, wire
from chatlake.plans import session_jobs, table_jobs, topic_jobs
from chatlake.sources.tables import DataFolder
from compare import assert_same
from conftest import duck

UTC = dt.timezone.utc
START = dt.datetime(2026, 4, 6, 23, 50, tzinfo=UTC)
OPEN_END = "2026-05-04 00:00:00"


@pytest.fixture(params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def con(spark, data):
    """DuckDB over the input tables, with the rows that a load adds and the whole chat table."""
    con, d = duck(data), DataFolder(spark, data)
    published = table_jobs.load_chat_batch(spark, data)
    chat = published.unionByName(d.landed_chat)
    con.register("published", published.toArrow())
    con.register("chat", chat.withColumn("ts", parse_event_time(F.col("source_timestamp"))).toArrow())
    frames = wire.all_frames(d.topic_log, wire.SchemaRegistry.from_table(d.schema_subjects))
    notices = frames.where("decode_error IS NULL AND topic = 'chat-notifications'").select("partition", "offset", "notification.*")
    con.register("notices", notices.withColumn("ts", parse_event_time(F.col("timestamp"))).toArrow())
    con.register("history", topic_jobs.channel_state_history(spark, data).toArrow())
    return con


@pytest.mark.parametrize("job, sql", [
    (session_jobs.stream_session_chat_rate, sessions.SESSION_CHAT_RATE_SQL), (session_jobs.chat_highlights, sessions.CHAT_HIGHLIGHTS_SQL),
    (session_jobs.stream_transcripts, sessions.STREAM_TRANSCRIPTS_SQL), (session_jobs.notice_stream_totals, sessions.NOTICE_STREAM_TOTALS_SQL),
    (session_jobs.landing_completeness, sessions.LANDING_COMPLETENESS_SQL),
    (session_jobs.chat_before_subscribing, chatter_paths.CHAT_BEFORE_SUBSCRIBING_SQL),
    (session_jobs.audience_flow, chatter_paths.AUDIENCE_FLOW_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_reference_sql(spark, data, con, job, sql):
    assert_same(job(spark, data), con, sql)


def test_keywords_match_plain_counting(spark, data, con):
    said = con.execute("SELECT c.stream_id, chatter_user_id, message_text FROM chat c SEMI JOIN live_streams USING (stream_id) "
                       "WHERE chatter_user_id IS NOT NULL AND message_text IS NOT NULL").fetchall()
    assert _keywords(session_jobs.stream_keywords(spark, data)) == expected_keywords(said)


def test_keywords_fold_case_and_composition(spark):
    """Made-up lines with unusual spaces, capitals and accents."""
    lines = [("s", "u1", "Cafe\u0301 ΟΔΟΣ\u3000İx a\u200bb"), ("s", "u2", "CAFÉ οδος\x85hi\u00a0hi"), ("s", "u1", "café"), ("t", "u1", "hi \x1c"), ("t", "u3", " "),
             ("w", "u3", " \n"), ("t", None, "none"), ("t", "u2", None), ("unknown", "u2", "word")]
    chat = spark.createDataFrame(lines * 2, "stream_id string, chatter_user_id string, message_text string")
    found = _keywords(keywords.stream_keywords(chat, session(spark, *((s, "c", START, None) for s in "stw"))))
    assert found == expected_keywords([r for r in lines if None not in r and r[0] != "unknown"])
    assert ("s", 1, "café", 2) in {r[:4] for r in found}


def _keywords(rows):
    return {tuple(r) for r in rows.select("stream_id", "rank", "word", "users", "score").collect()}


def expected_keywords(said):
    users = {}
    for stream, who, text in said:
        for word in re.split(keywords.WHITE_SPACE, text):
            if word:
                users.setdefault(stream, {}).setdefault(unicodedata.normalize("NFC", word.lower()), set()).add(who)
    streams = Counter(word for words in users.values() for word in words)
    return {(stream, rank, word, len(words[word]), -score) for stream, words in users.items()
            for rank, (score, word) in enumerate(sorted((-round(len(who) * math.log(len(users) / streams[w]), 6) + 0.0, w) for w, who in words.items())[:10], 1)}


def session(spark, *rows):
    """Made-up sessions: (stream, channel, start, end)."""
    return spark.createDataFrame([(s, c, a, b, "first") for s, c, a, b in rows], "stream_id string, channel_id string, started_at timestamp, ended_at timestamp, category_id string")


def chat_at(spark, rows):
    """Made-up messages: (stream, message, seconds after START)."""
    text = lambda s: None if s is None else (START + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%S")
    return spark.createDataFrame([(s, m, text(at), "name", "hello") for s, m, at in rows], "stream_id string, message_id string, source_timestamp string, chatter_user_name string, message_text string")


def test_surges_cross_midnight_and_end_with_the_stream(spark):
    rows = [("s", f"{minute}-{i}", 60 * minute + i) for minute, count in {0: 1, 9: 6, 10: 7, 12: 5, 119: 9, 120: 50}.items() for i in range(count)]
    live = session(spark, ("s", "c", START, START + dt.timedelta(hours=2)))
    found = sorted(tuple(r)[1:] for r in sessions.chat_highlights(chat_at(spark, rows + rows), live, OPEN_END).collect())
    at = lambda minute: (START + dt.timedelta(minutes=minute)).replace(tzinfo=None)
    assert found == [(at(9), at(11), 13, 7), (at(12), at(13), 5, 5), (at(119), at(120), 9, 9)]


def test_equal_rates_share_a_rank(spark):
    values = [3.0, 1.0, 3.0, None, 2.0, 1.0, 0.0, 7.5] * 5
    found = ordering.rank_descending(spark.createDataFrame([(v,) for v in values], "v double"), "v", "place").collect()
    assert len(found) == len(values)
    assert all(r.place == (None if r.v is None else 1 + sum(x is not None and x > r.v for x in values)) for r in found)


def test_a_hot_stream_is_numbered_by_several_tasks(spark):
    rows = [("hot", f"{i:05}", None if i % 10 == 0 else 7 * i % 3000) for i in range(6000)] + [(f"s{i}", "m", i) for i in range(300)]
    chat = chat_at(spark, rows).select("stream_id", "message_id", "source_timestamp")
    # Treat the few rows as a table that is too large for one task or to be broadcast.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        lines = ordering.number_within(chat, "stream_id", ["source_timestamp", "message_id"], "line").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    wanted = sorted((r for r in lines if r.stream_id == "hot"), key=lambda r: (r.source_timestamp is None, r.source_timestamp or "", r.message_id))
    assert [r.line for r in wanted] == list(range(1, 6001))
    assert len({r.task for r in wanted}) > 1
    assert all(r.line == 1 for r in lines if r.stream_id != "hot")


def test_notices_meet_only_versions_of_their_hour(spark):
    """Versions with one time, notices outside the stream, and notices repeated or without a time."""
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    live = session(spark, ("s", "c", START, at(300)), ("t", "c", at(400), None))
    versions = [(1, -5, "before"), (2, 10, "a"), (3, 10, "b"), (4, 200, None), (5, 299, "last"), (6, 300, "after")]
    history = spark.createDataFrame([("c", v, at(m), at(versions[i + 1][1]) if i < 5 else None, cat) for i, (v, m, cat) in enumerate(versions)],
                                    "broadcaster_user_id string, version int, valid_from timestamp, valid_to timestamp, category_id string")
    moments = {"s": [-9, 0, 9, 10, 199, 200, 299, 300, 5000, None], "t": [399, 401], "unknown": [5], None: [5]}
    rows = [("c", f"{s}{m}", s, "sub" if m == 10 else "sub_gift", None if m is None else at(m).strftime("%Y-%m-%d %H:%M:%SZ"), 0, i) for i, (s, m) in enumerate((s, m) for s in moments for m in moments[s])]
    rows += [(*r[:5], 1, 1) for r in rows]
    notices = spark.createDataFrame(rows, "broadcaster_user_id string, message_id string, stream_id string, notice_type string, timestamp string, partition int, offset int")
    found = {(r.stream_id, r.category_id): r.notices for r in sessions.notice_stream_totals(notices, history, live, OPEN_END).collect()}
    assert found == {("s", "first"): 4, ("s", "b"): 2, ("s", None): 1, ("s", "last"): 3, ("t", "first"): 2, ("unknown", None): 1, (None, None): 1}
