"""Flattening raw events into the three record types.

Each rule is a pair of column builders over the parsed envelope `v`: the
record's columns and a reject reason (NULL when the event is accepted,
otherwise the first failed check). Keeping both as expressions lets one
projection serve the flatten jobs, the conformance report, the nested-field
view and the publisher in a single pass over the feed, all inside
whole-stage code generation.

Field rules (paths are under `event`):
* chat: message_id must be present; `message` must not be null; fragments
  must not be null or empty; badges must not be null and each badge needs a
  set_id and id. Names, logins, chatter id, message text and type are ''
  when absent and NULL when null; badges are [] when absent.
* notification: subscription id and type are required; names, logins,
  chatter id and name, message_id, message and its text may be absent ('')
  but not null; `resub` is a struct of NULLs when absent and NULL when null.
* update: subscription id and broadcaster id are required; the five text
  fields may be absent ('') but not null; labels must be strings.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from chatlake import schemas
from chatlake.functions.json_fields import (
    field_or_default, is_absent, is_json_null, is_object, member, only_strings,
    parse_envelope, text,
)

CHAT, NOTIFICATION, UPDATE = "chat", "notification", "update"
KINDS = (CHAT, NOTIFICATION, UPDATE)

BADGES_DDL = "array<struct<set_id:string,id:string,info:string>>"
RESUB_DDL = ("struct<cumulative_months:int,duration_months:int,sub_tier:string,"
             "is_prime:boolean,is_gift:boolean>")


def empty_resub() -> Column:
    """The resub struct with all five fields NULL (resub absent)."""
    return F.struct(
        F.lit(None).cast("int").alias("cumulative_months"),
        F.lit(None).cast("int").alias("duration_months"),
        F.lit(None).cast("string").alias("sub_tier"),
        F.lit(None).cast("boolean").alias("is_prime"),
        F.lit(None).cast("boolean").alias("is_gift"),
    )


class Flattened(NamedTuple):
    """Accepted records and rejected events (with reason and raw envelope),
    both projected from `staged`, which a caller writing both can persist so
    the envelopes are parsed once."""

    rows: DataFrame
    rejects: DataFrame
    staged: DataFrame


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first failing check, or NULL."""
    out = None
    for failed, reason in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def _envelope_rules(v: Column) -> list[tuple[Column, str]]:
    return [
        (~is_object(v), "envelope is not a JSON object"),
        (~is_object(member(v, "$.subscription")), "subscription missing or not an object"),
        (~is_object(member(v, "$.event")), "event missing or not an object"),
    ]


def _badges(v: Column, null_as_absent: bool) -> Column:
    b = member(v, "$.event.badges")
    return F.when(is_absent(b, null_as_absent), F.array().cast(BADGES_DDL)).otherwise(
        F.try_variant_get(b, "$", BADGES_DDL))


def _badge_rules(v: Column, null_as_absent: bool) -> list[tuple[Column, str]]:
    b = member(v, "$.event.badges")
    typed = F.try_variant_get(b, "$", BADGES_DDL)
    present = ~is_absent(b, null_as_absent)
    return [
        (is_json_null(b) if not null_as_absent else F.lit(False), "badges is null"),
        (present & typed.isNull(), "badges is not a list of badges"),
        (present & F.coalesce(
            F.exists(typed, lambda x: x.isNull() | x["set_id"].isNull() | x["id"].isNull()),
            F.lit(False)), "badge without set_id or id"),
    ]


def _null_rules(v: Column, fields: list[str], prefix: str = "$.event.") -> list[tuple[Column, str]]:
    return [(is_json_null(member(v, prefix + f)), f"{f} is null") for f in fields]


# ------------------------------------------------------------------ chat

def chat_reject_reason(v: Column, null_as_absent: bool = False) -> Column:
    frags = member(v, "$.event.message.fragments")
    frag_list = F.try_variant_get(frags, "$", "array<variant>")
    checks = _envelope_rules(v) + [
        (is_absent(member(v, "$.event.message_id"), null_as_absent), "message_id absent"),
    ]
    if not null_as_absent:
        checks.append((is_json_null(member(v, "$.event.message")), "message is null"))
        checks.append((is_json_null(frags), "fragments is null"))
    checks.append((F.coalesce(F.size(frag_list) == 0, F.lit(False)), "fragments is empty"))
    checks += _badge_rules(v, null_as_absent)
    return _first_failure(checks)


def chat_columns(v: Column, null_as_absent: bool = False) -> dict[str, Column]:
    def blank(path: str) -> Column:
        return field_or_default(v, "$.event." + path, "", null_as_absent)

    return {
        "subscription_id": text(member(v, "$.subscription.id")),
        "subscription_type": text(member(v, "$.subscription.type")),
        "message_id": text(member(v, "$.event.message_id")),
        "broadcaster_user_id": text(member(v, "$.event.broadcaster_user_id")),
        "broadcaster_user_name": blank("broadcaster_user_name"),
        "broadcaster_user_login": blank("broadcaster_user_login"),
        "chatter_user_id": blank("chatter_user_id"),
        "chatter_user_name": blank("chatter_user_name"),
        "chatter_user_login": blank("chatter_user_login"),
        "message_text": blank("message.text"),
        "message_type": blank("message.fragments[0].type"),
        "badges": _badges(v, null_as_absent),
        "color": blank("color"),
    }


# ---------------------------------------------------------- notification

_NOTIFICATION_TEXT = ["broadcaster_user_name", "broadcaster_user_login", "chatter_user_id",
                      "chatter_user_name", "message_id"]


def notification_reject_reason(v: Column) -> Column:
    checks = _envelope_rules(v) + [
        (is_absent(member(v, "$.subscription.id"), True), "subscription.id absent or null"),
        (is_absent(member(v, "$.subscription.type"), True), "subscription.type absent or null"),
    ] + _null_rules(v, _NOTIFICATION_TEXT) + [
        (is_json_null(member(v, "$.event.message")), "message is null"),
        (is_json_null(member(v, "$.event.message.text")), "message.text is null"),
    ] + _badge_rules(v, False)
    return _first_failure(checks)


def notification_columns(v: Column) -> dict[str, Column]:
    resub = member(v, "$.event.resub")
    return {
        "subscription_id": text(member(v, "$.subscription.id")),
        "subscription_type": text(member(v, "$.subscription.type")),
        "broadcaster_user_id": text(member(v, "$.event.broadcaster_user_id")),
        **{f: field_or_default(v, "$.event." + f, "") for f in _NOTIFICATION_TEXT},
        "message_text": field_or_default(v, "$.event.message.text", ""),
        "notice_type": text(member(v, "$.event.notice_type")),
        "badges": _badges(v, False),
        "resub": F.when(resub.isNull(), empty_resub()).otherwise(F.try_variant_get(resub, "$", RESUB_DDL)),
    }


# ---------------------------------------------------------------- update

_UPDATE_TEXT = ["broadcaster_user_name", "title", "language", "category_id", "category_name"]


def update_reject_reason(v: Column) -> Column:
    labels = member(v, "$.event.content_classification_labels")
    checks = _envelope_rules(v) + [
        (is_absent(member(v, "$.subscription.id"), True), "subscription.id absent or null"),
        (is_absent(member(v, "$.event.broadcaster_user_id"), True), "broadcaster_user_id absent or null"),
    ] + _null_rules(v, _UPDATE_TEXT) + [
        (is_json_null(labels), "content_classification_labels is null"),
        (labels.isNotNull() & ~only_strings(labels), "content_classification_labels holds a non-string"),
    ]
    return _first_failure(checks)


def update_columns(v: Column) -> dict[str, Column]:
    labels = member(v, "$.event.content_classification_labels")
    return {
        "subscription_id": text(member(v, "$.subscription.id")),
        "broadcaster_user_id": text(member(v, "$.event.broadcaster_user_id")),
        **{f: field_or_default(v, "$.event." + f, "") for f in _UPDATE_TEXT},
        "content_classification_labels": F.when(labels.isNull(), F.array().cast("array<string>"))
        .otherwise(F.try_variant_get(labels, "$", "array<string>")),
    }


# ------------------------------------------------------------------ jobs

RULES = {
    CHAT: (chat_reject_reason, chat_columns),
    NOTIFICATION: (notification_reject_reason, notification_columns),
    UPDATE: (update_reject_reason, update_columns),
}


def with_envelope(feed: DataFrame) -> DataFrame:
    """Feed rows with the envelope parsed once into column `_v`. Of a repeated
    key, the last value counts."""
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return feed.withColumn("_v", parse_envelope(F.col("envelope")))


def _flatten(feed: DataFrame, kind: str, reason: Column, columns: dict[str, Column]) -> Flattened:
    staged = (with_envelope(feed.filter(F.col("kind") == kind))
              .select("delivery_id", "received_at", "kind", "channel_id", "envelope",
                      reason.alias("reject_reason"), *[c.alias(n) for n, c in columns.items()]))
    names = [c for c in staged.columns
             if c not in ("kind", "channel_id", "envelope", "reject_reason")]
    rows = staged.filter(F.col("reject_reason").isNull()).select(*names)
    rejects = staged.filter(F.col("reject_reason").isNotNull()).select(
        "delivery_id", "received_at", "kind", "channel_id",
        F.col("reject_reason").alias("reason"), "envelope")
    return Flattened(rows, rejects, staged)


def flatten_chat(feed: DataFrame, null_as_absent: bool = False) -> Flattened:
    """Raw chat events to chat records (without stream id and timestamp,
    which the publisher adds). With `null_as_absent`, an explicit JSON null
    is treated as an absent key, for feeds holding the provider's JSON
    unchanged."""
    v = F.col("_v")
    return _flatten(feed, CHAT, chat_reject_reason(v, null_as_absent), chat_columns(v, null_as_absent))


def flatten_notification(feed: DataFrame) -> Flattened:
    """Raw notifications to notification records with nested resub details."""
    v = F.col("_v")
    return _flatten(feed, NOTIFICATION, notification_reject_reason(v), notification_columns(v))


def flatten_channel_update(feed: DataFrame) -> Flattened:
    """Raw channel updates to update records: title, language, category, labels."""
    v = F.col("_v")
    return _flatten(feed, UPDATE, update_reject_reason(v), update_columns(v))


def reject_reason_by_kind(v: Column) -> Column:
    """The reject reason under the rule of the row's kind (NULL = accepted)."""
    kind = F.col("kind")
    return (F.when(kind == CHAT, chat_reject_reason(v))
            .when(kind == NOTIFICATION, notification_reject_reason(v))
            .when(kind == UPDATE, update_reject_reason(v)))


def conformance(feed: DataFrame) -> DataFrame:
    """Every routed raw event with its reject reason (NULL when accepted)
    and raw envelope, from one parse of each envelope."""
    reason = reject_reason_by_kind(F.col("_v"))
    return (with_envelope(feed.filter(F.col("kind").isin(*KINDS)))
            .select("delivery_id", "received_at", "kind", "channel_id", reason.alias("reason"), "envelope"))


def conform_records(checked: DataFrame) -> DataFrame:
    """Per event of `conformance`: accepted, or the first check it failed.

    A notification that `require_broadcaster` later drops still counts as
    accepted here.
    """
    return checked.select("delivery_id", "received_at", "kind",
                          F.col("reason").isNull().alias("accepted"), F.col("reason").alias("reject_reason"))


def nested_values(feed: DataFrame) -> DataFrame:
    """Every routed event with its reject reason and its badges, resub
    details and content labels as typed nested values in their original
    element order (NULL where the kind has no such field)."""
    v = F.col("_v")
    kind = F.col("kind")
    chat_badges = _badges(v, False)
    resub = member(v, "$.event.resub")
    labels = member(v, "$.event.content_classification_labels")
    return (with_envelope(feed.filter(kind.isin(*KINDS)))
            .select(
                "delivery_id", "received_at", "kind",
                reject_reason_by_kind(v).alias("reason"),
                F.when(kind.isin(CHAT, NOTIFICATION), chat_badges).alias("badges"),
                F.when(kind == NOTIFICATION,
                       F.when(resub.isNull(), empty_resub())
                        .otherwise(F.try_variant_get(resub, "$", RESUB_DDL))).alias("resub"),
                F.when(kind == UPDATE,
                       F.when(labels.isNull(), F.array().cast("array<string>"))
                        .otherwise(F.try_variant_get(labels, "$", "array<string>"))).alias("labels"),
            ))


def nested_fields(feed: DataFrame) -> DataFrame:
    """Badges, resub details and content labels of accepted events."""
    return nested_values(feed).filter(F.col("reason").isNull()).drop("reason")


def require_broadcaster(notifications: DataFrame) -> DataFrame:
    """Drop notifications whose broadcaster id is NULL or ''. White space
    only is kept. Dropped rows are not rejects."""
    b = F.col("broadcaster_user_id")
    return notifications.filter(b.isNotNull() & (b != ""))


def route_events(feed: DataFrame, target_channels: DataFrame) -> DataFrame:
    """Events of the target channels whose kind is one of the three routed
    kinds, each labelled with its topic. The envelope is not inspected.

    `target_channels` holds one `channel_id` column; it is a dimension
    (broadcast behind a size check by the caller or by AQE).
    """
    kind = F.col("kind")
    topic = F.when(kind == CHAT, F.lit(schemas.CHAT_TOPIC))
    topic = topic.when(kind == NOTIFICATION, F.lit(schemas.NOTIFICATION_TOPIC))
    topic = topic.when(kind == UPDATE, F.lit(schemas.UPDATE_TOPIC))
    return (feed.filter(kind.isin(*KINDS) & F.col("channel_id").isNotNull())
            .join(target_channels.select("channel_id").distinct(), "channel_id", "left_semi")
            .select("delivery_id", "received_at", "kind", "channel_id", topic.alias("topic")))


# Reference SQL (DuckDB) for the flatten rules. `json_type` is NULL for an
# absent path and 'NULL' for a JSON null, the same distinction the rules use.
_FEED_JSON = """
WITH f AS (
  SELECT delivery_id, received_at, kind, channel_id,
         CASE WHEN json_valid(envelope) THEN envelope::JSON END AS j
  FROM event_feed
), g AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.subscription') = 'OBJECT'
                     AND json_type(j, '$.event') = 'OBJECT', false) AS shaped,
         json_extract(j, '$.event.badges[*]') AS badge_list
  FROM f
)
"""
_BADGES_OK = """
  coalesce(json_type(j, '$.event.badges'), '') <> 'NULL'
  AND NOT coalesce(list_bool_or(list_transform(badge_list,
        lambda b: coalesce(json_type(b, '$.set_id'), 'NULL') = 'NULL'
             OR coalesce(json_type(b, '$.id'), 'NULL') = 'NULL')), false)
"""
_BADGES = """
  CASE WHEN json_type(j, '$.event.badges') IS NULL THEN []
       ELSE list_transform(badge_list, lambda b: {'set_id': json_extract_string(b, '$.set_id'),
                                             'id': json_extract_string(b, '$.id'),
                                             'info': json_extract_string(b, '$.info')}) END
"""


def _blank(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') IS NULL THEN '' ELSE json_extract_string(j, '{path}') END"


FLATTEN_CHAT_SQL = _FEED_JSON + f"""
SELECT delivery_id, received_at,
  json_extract_string(j, '$.subscription.id') AS subscription_id,
  json_extract_string(j, '$.subscription.type') AS subscription_type,
  json_extract_string(j, '$.event.message_id') AS message_id,
  json_extract_string(j, '$.event.broadcaster_user_id') AS broadcaster_user_id,
  {_blank('$.event.broadcaster_user_name')} AS broadcaster_user_name,
  {_blank('$.event.broadcaster_user_login')} AS broadcaster_user_login,
  {_blank('$.event.chatter_user_id')} AS chatter_user_id,
  {_blank('$.event.chatter_user_name')} AS chatter_user_name,
  {_blank('$.event.chatter_user_login')} AS chatter_user_login,
  {_blank('$.event.message.text')} AS message_text,
  {_blank('$.event.message.fragments[0].type')} AS message_type,
  {_BADGES} AS badges,
  {_blank('$.event.color')} AS color
FROM g
WHERE kind = 'chat' AND shaped
  AND json_type(j, '$.event.message_id') IS NOT NULL
  AND coalesce(json_type(j, '$.event.message'), '') <> 'NULL'
  AND coalesce(json_type(j, '$.event.message.fragments'), '') <> 'NULL'
  AND NOT (coalesce(json_type(j, '$.event.message.fragments'), '') = 'ARRAY'
           AND json_array_length(j, '$.event.message.fragments') = 0)
  AND {_BADGES_OK}
"""

FLATTEN_NOTIFICATION_SQL = _FEED_JSON + f"""
SELECT delivery_id, received_at,
  json_extract_string(j, '$.subscription.id') AS subscription_id,
  json_extract_string(j, '$.subscription.type') AS subscription_type,
  json_extract_string(j, '$.event.broadcaster_user_id') AS broadcaster_user_id,
  {_blank('$.event.broadcaster_user_name')} AS broadcaster_user_name,
  {_blank('$.event.broadcaster_user_login')} AS broadcaster_user_login,
  {_blank('$.event.chatter_user_id')} AS chatter_user_id,
  {_blank('$.event.chatter_user_name')} AS chatter_user_name,
  {_blank('$.event.message_id')} AS message_id,
  {_blank('$.event.message.text')} AS message_text,
  json_extract_string(j, '$.event.notice_type') AS notice_type,
  {_BADGES} AS badges,
  CASE WHEN json_type(j, '$.event.resub') IS NULL
         THEN {{'cumulative_months': NULL::INT, 'duration_months': NULL::INT, 'sub_tier': NULL::VARCHAR,
                'is_prime': NULL::BOOLEAN, 'is_gift': NULL::BOOLEAN}}
       WHEN json_type(j, '$.event.resub') = 'NULL' THEN NULL
       ELSE {{'cumulative_months': json_extract(j, '$.event.resub.cumulative_months')::INT,
              'duration_months': json_extract(j, '$.event.resub.duration_months')::INT,
              'sub_tier': json_extract_string(j, '$.event.resub.sub_tier'),
              'is_prime': json_extract(j, '$.event.resub.is_prime')::BOOLEAN,
              'is_gift': json_extract(j, '$.event.resub.is_gift')::BOOLEAN}} END AS resub
FROM g
WHERE kind = 'notification' AND shaped
  AND coalesce(json_type(j, '$.subscription.id'), 'NULL') <> 'NULL'
  AND coalesce(json_type(j, '$.subscription.type'), 'NULL') <> 'NULL'
  AND coalesce(json_type(j, '$.event.broadcaster_user_name'), '') <> 'NULL'
  AND coalesce(json_type(j, '$.event.broadcaster_user_login'), '') <> 'NULL'
  AND coalesce(json_type(j, '$.event.chatter_user_id'), '') <> 'NULL'
  AND coalesce(json_type(j, '$.event.chatter_user_name'), '') <> 'NULL'
  AND coalesce(json_type(j, '$.event.message_id'), '') <> 'NULL'
  AND coalesce(json_type(j, '$.event.message'), '') <> 'NULL'
  AND coalesce(json_type(j, '$.event.message.text'), '') <> 'NULL'
  AND {_BADGES_OK}
"""

FLATTEN_CHANNEL_UPDATE_SQL = _FEED_JSON + f"""
SELECT delivery_id, received_at,
  json_extract_string(j, '$.subscription.id') AS subscription_id,
  json_extract_string(j, '$.event.broadcaster_user_id') AS broadcaster_user_id,
  {_blank('$.event.broadcaster_user_name')} AS broadcaster_user_name,
  {_blank('$.event.title')} AS title,
  {_blank('$.event.language')} AS language,
  {_blank('$.event.category_id')} AS category_id,
  {_blank('$.event.category_name')} AS category_name,
  CASE WHEN json_type(j, '$.event.content_classification_labels') IS NULL THEN []::VARCHAR[]
       ELSE json_extract_string(j, '$.event.content_classification_labels[*]') END
    AS content_classification_labels
FROM g
WHERE kind = 'update' AND shaped
  AND coalesce(json_type(j, '$.subscription.id'), 'NULL') <> 'NULL'
  AND coalesce(json_type(j, '$.event.broadcaster_user_id'), 'NULL') <> 'NULL'
  AND coalesce(json_type(j, '$.event.broadcaster_user_name'), '') <> 'NULL'
  AND coalesce(json_type(j, '$.event.title'), '') <> 'NULL'
  AND coalesce(json_type(j, '$.event.language'), '') <> 'NULL'
  AND coalesce(json_type(j, '$.event.category_id'), '') <> 'NULL'
  AND coalesce(json_type(j, '$.event.category_name'), '') <> 'NULL'
  AND coalesce(json_type(j, '$.event.content_classification_labels'), '') <> 'NULL'
  AND NOT coalesce(list_bool_or(list_transform(json_extract(j, '$.event.content_classification_labels[*]'),
        lambda x: json_type(x) <> 'VARCHAR')), false)
"""

ROUTE_EVENTS_SQL = """
SELECT delivery_id, received_at, kind, channel_id,
       CASE kind WHEN 'chat' THEN 'chat-messages' WHEN 'notification' THEN 'chat-notifications'
                 ELSE 'channel-updates' END AS topic
FROM event_feed
WHERE kind IN ('chat', 'notification', 'update')
  AND channel_id IN (SELECT channel_id FROM channels)
"""
