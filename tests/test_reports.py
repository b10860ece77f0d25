"""Reports with stated error bounds, graph components and category time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chatlake.operators import audience, history
from chatlake.plans import table_jobs, topic_jobs
from chatlake.sources.tables import DataFolder


def test_approx_chatters_within_bound(spark, sf001):
    d = DataFolder(spark, sf001)
    approx = table_jobs.approx_chatters_per_broadcaster_day(spark, sf001)
    exact = d.landed_chat.groupBy("broadcaster_user_id", "event_date").agg(
        F.count(F.lit(1)).alias("rows_x"), F.countDistinct("chatter_user_id").alias("exact")).alias("x")
    a = approx.alias("a")
    on = [F.col("a.broadcaster_user_id").eqNullSafe(F.col("x.broadcaster_user_id")),
          F.col("a.event_date").eqNullSafe(F.col("x.event_date"))]
    j = a.join(exact, on, "full")
    assert j.filter(F.col("rows").isNull() | F.col("exact").isNull()).count() == 0
    assert j.filter(F.col("rows") != F.col("rows_x")).count() == 0
    bad = j.filter(F.abs(F.col("approx_chatters") - F.col("exact")) > F.greatest(F.lit(2.0), 0.05 * F.col("exact")))
    assert bad.count() == 0


def test_approx_lag_quantiles_rank_error(spark, sf001):
    lags = topic_jobs._lags(spark, sf001)
    approx = {(r.topic, r.partition): r for r in topic_jobs.approx_publish_lag_quantiles(spark, sf001).collect()}
    values = {}
    for r in lags.select("topic", "partition", "lag_ms").collect():
        values.setdefault((r.topic, r.partition), []).append(r.lag_ms)
    assert approx.keys() == values.keys()
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert approx[key].records == n
        for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
            v = approx[key][col]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (key, q)


def test_components_are_the_fixed_point(spark, sf001):
    d = DataFolder(spark, sf001)
    comps = {r.broadcaster_user_id: (r.component, r.size) for r in table_jobs.audience_communities(spark, sf001).collect()}
    pairs = [(r.broadcaster_a, r.broadcaster_b) for r in audience.audience_overlap(d.landed_chat, 2).collect()]
    nodes = {r[0] for r in d.landed_chat.select("broadcaster_user_id").distinct().collect() if r[0] is not None}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert comps == want


def test_category_time_sums_to_stream_length(spark):
    # Streams and channel versions made up for the test.
    t = dt.datetime(2026, 4, 20, 10, 0, 0)
    streams = spark.createDataFrame([
        ("s1", "c1", t, t + dt.timedelta(hours=3), "A"),
        ("s2", "c1", t + dt.timedelta(days=1), None, "B"),
        ("s3", "c2", t, t + dt.timedelta(hours=1), "C"),
    ], "stream_id string, channel_id string, started_at timestamp, ended_at timestamp, category_id string")
    hist = spark.createDataFrame([
        ("c1", 1, t, "X"),                                   # at the start: replaces A at once
        ("c1", 2, t + dt.timedelta(hours=1), "Y"),
        ("c1", 3, t + dt.timedelta(hours=2), "X"),
        ("c1", 4, t + dt.timedelta(days=1, hours=23), "Z"),  # inside s2, crosses midnight after
        ("c2", 1, t + dt.timedelta(hours=5), "W"),           # after s3 ended
    ], "broadcaster_user_id string, version int, valid_from timestamp, category_id string")
    open_end = "2026-04-23 00:00:00"
    got = {(r.stream_id, r.category_id): r.seconds
           for r in history.category_time_per_stream(streams, hist, open_end).collect()}
    assert got == {("s1", "X"): 7200.0, ("s1", "Y"): 3600.0,
                   ("s2", "B"): 23 * 3600.0, ("s2", "Z"): 15 * 3600.0, ("s3", "C"): 3600.0}


def test_components_on_a_long_chain(spark):
    # A made-up path graph 0-1-2-...-199 plus a separate pair.
    n = 200
    ids = [f"n{i:04d}" for i in range(n)]
    nodes = spark.createDataFrame([(i,) for i in ids + ["x1", "x2"]], "node string")
    edges = spark.createDataFrame([(ids[i + 1], ids[i]) for i in range(n - 1)] + [("x2", "x1")], "src string, dst string")
    got = {r.node: r.label for r in audience.connected_components(nodes, edges).collect()}
    assert all(got[i] == "n0000" for i in ids) and got["x1"] == got["x2"] == "x1"


# Unicode White_Space characters (PropList), for the brute-force line normalisation.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def _normalise(text: str) -> str:
    out, gap = [], False
    for ch in text.strip(WHITE_SPACE):
        if ch in WHITE_SPACE:
            gap = True
            continue
        if gap:
            out.append(" ")
            gap = False
        out.append(ch)
    return "".join(out).lower()


def test_repeated_line_bursts_brute_force(spark, sf001):
    from chatlake.functions.times import parse_event_time
    from chatlake.operators import wire
    d = DataFolder(spark, sf001)
    chat = wire.decoded_chat(d.topic_log, wire.SchemaRegistry.from_table(d.schema_subjects))
    rows = (chat.withColumn("ts", parse_event_time(F.col("timestamp")))
            .filter(F.col("ts").isNotNull() & F.col("broadcaster_user_id").isNotNull()
                    & F.col("message_text").isNotNull())
            .select("broadcaster_user_id", F.date_trunc("minute", "ts").alias("minute"), "message_text",
                    "chatter_user_id", "message_id").collect())
    groups = {}
    for r in rows:
        line = _normalise(r.message_text)
        if line:
            g = groups.setdefault((r.broadcaster_user_id, r.minute, line), (set(), set()))
            if r.chatter_user_id is not None:
                g[0].add(r.chatter_user_id)
            if r.message_id is not None:
                g[1].add(r.message_id)
    want = {k: (len(c), len(m)) for k, (c, m) in groups.items() if len(c) >= 5}
    got = {(r.broadcaster_user_id, r.minute, r.line): (r.chatters, r.messages)
           for r in topic_jobs.repeated_line_bursts(spark, sf001).collect()}
    assert got == want and got


def test_notice_summary_brute_force(spark, sf001):
    from chatlake import schemas
    from chatlake.operators import wire
    d = DataFolder(spark, sf001)
    reg = wire.SchemaRegistry.from_table(d.schema_subjects)
    topic = schemas.NOTIFICATION_TOPIC
    frames = wire.decode_values(d.topic_log.filter(F.col("topic") == topic), reg,
                                {topic: ("n", schemas.NOTIFICATION_RECORD)})
    rows = frames.filter(F.col("decode_error").isNull()).select("partition", "offset", "n.*").collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        first.setdefault((r.broadcaster_user_id, r.message_id), r)
    groups = {}
    for r in first.values():
        g = groups.setdefault((r.broadcaster_user_id, r.notice_type), [])
        g.append(r)
    want = {}
    for k, rs in groups.items():
        months = [r.resub.cumulative_months for r in rs if r.resub and r.resub.cumulative_months is not None]
        want[k] = (len(rs), len({r.chatter_user_id for r in rs if r.chatter_user_id is not None}),
                   sum(1 for r in rs if r.resub is not None),
                   round(sum(months) / len(months), 9) if months else None,
                   sum(1 for r in rs if r.resub and r.resub.is_prime), sum(1 for r in rs if r.resub and r.resub.is_gift))
    got = {(r.broadcaster_user_id, r.notice_type): (r.notices, r.chatters, r.with_resub,
                                                     None if r.avg_cumulative_months is None
                                                     else round(r.avg_cumulative_months, 9), r.prime, r.gifted)
           for r in topic_jobs.notice_summary_per_broadcaster(spark, sf001).collect()}
    assert got == want


def test_declared_key_and_offline_share_brute_force(spark, sf001):
    from collections import Counter
    from chatlake.operators import wire
    d = DataFolder(spark, sf001)
    rows = wire.decoded_chat(d.topic_log, wire.SchemaRegistry.from_table(d.schema_subjects)).collect()
    keys = Counter((r.broadcaster_user_id, r.stream_id, r.message_id) for r in rows)
    got = {(r.partition, r.offset): (r.accepted, r.key_copies) for r in topic_jobs.declared_key(spark, sf001).collect()}
    want = {(r.partition, r.offset): (
        None not in (r.broadcaster_user_id, r.stream_id, r.message_id) and r.broadcaster_user_id != ""
        and r.stream_id != "", keys[(r.broadcaster_user_id, r.stream_id, r.message_id)]) for r in rows}
    assert got == want
    share = {}
    for r in rows:
        s = share.setdefault(r.broadcaster_user_id, [0, 0, 0])
        s[0] += 1
        s[1] += r.stream_id is None
        s[2] += r.stream_id == ""
    got_share = {r.broadcaster_user_id: (r.records, r.no_stream, r.empty_stream, round(r.share, 12))
                 for r in topic_jobs.offline_chat_share(spark, sf001).collect()}
    assert got_share == {k: (a, b, c, round(b / a, 12)) for k, (a, b, c) in share.items()}


def test_category_time_sums_to_length_on_the_tables(spark, sf001):
    d = DataFolder(spark, sf001)
    got = topic_jobs.category_time_per_stream(spark, sf001).groupBy("stream_id").agg(F.sum("seconds").alias("s"))
    end = F.coalesce(F.col("ended_at"), F.lit(topic_jobs.OPEN_STREAM_END).cast("timestamp"))
    length = d.live_streams.select("stream_id", ((F.unix_micros(end) - F.unix_micros("started_at")) / 1e6).alias("len"))
    j = length.filter(F.col("len") > 0).join(got, "stream_id", "full")
    assert j.filter(F.col("s").isNull() | F.col("len").isNull() | (F.abs(F.col("s") - F.col("len")) > 1e-6)).count() == 0
