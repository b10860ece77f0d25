"""Jobs compared with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from chatlake.operators import audience, audit, feed, lookup, normalize, reports
from chatlake.plans import feed_jobs, table_jobs, topic_jobs
from compare import assert_same
from conftest import duck

CASES = {
    "scan_event_feed": (feed_jobs.scan_event_feed, feed.SCAN_EVENT_FEED_SQL),
    "receipt_timestamp": (feed_jobs.receipt_timestamp, feed.RECEIPT_TIMESTAMP_SQL),
    "dedup_feed_deliveries": (feed_jobs.dedup_feed_deliveries, feed.DEDUP_FEED_DELIVERIES_SQL),
    "field_or_default": (feed_jobs.field_or_default, feed.FIELD_OR_DEFAULT_SQL),
    "first_fragment_type": (feed_jobs.first_fragment_type, feed.FIRST_FRAGMENT_TYPE_SQL),
    "flatten_chat": (feed_jobs.flatten_chat, normalize.FLATTEN_CHAT_SQL),
    "flatten_notification": (feed_jobs.flatten_notification, normalize.FLATTEN_NOTIFICATION_SQL),
    "flatten_channel_update": (feed_jobs.flatten_channel_update, normalize.FLATTEN_CHANNEL_UPDATE_SQL),
    "route_events": (feed_jobs.route_events, normalize.ROUTE_EVENTS_SQL),
    "attach_live_stream": (feed_jobs.attach_live_stream, lookup.ATTACH_LIVE_STREAM_SQL),
    "attach_stream_at_time": (feed_jobs.attach_stream_at_time, lookup.ATTACH_STREAM_AT_TIME_SQL),
    "topic_census": (topic_jobs.topic_census, audit.TOPIC_CENSUS_SQL),
    "sample_raw_records": (topic_jobs.sample_raw_records, audit.SAMPLE_RAW_RECORDS_SQL),
    "duplicate_record_report": (topic_jobs.duplicate_record_report, audit.DUPLICATE_RECORD_REPORT_SQL),
    "latest_schema_per_subject": (topic_jobs.latest_schema_per_subject, audit.LATEST_SCHEMA_PER_SUBJECT_SQL),
    "chatters_per_stream": (table_jobs.chatters_per_stream, reports.CHATTERS_PER_STREAM_SQL),
    "message_type_mix": (table_jobs.message_type_mix, reports.MESSAGE_TYPE_MIX_SQL),
    "badge_mix_per_broadcaster": (table_jobs.badge_mix_per_broadcaster, reports.BADGE_MIX_SQL),
    "top_chatters_per_broadcaster": (table_jobs.top_chatters_per_broadcaster, reports.TOP_CHATTERS_SQL),
    "stream_session_stats": (table_jobs.stream_session_stats, reports.STREAM_SESSION_STATS_SQL),
    "audience_overlap": (table_jobs.audience_overlap, audience.AUDIENCE_OVERLAP_SQL),
    "returning_chatters": (table_jobs.returning_chatters, reports.RETURNING_CHATTERS_SQL),
    "new_chatters_per_day": (table_jobs.new_chatters_per_day, reports.NEW_CHATTERS_PER_DAY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, data), duck(data), sql)
