"""Clock and time-text column functions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Publisher time text: date, 'T' or one space, time, optional 1-6 digit
# fraction, optional 'Z'. Nothing else, not even surrounding blanks.
EVENT_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?Z?\z"


def parse_event_time(text: Column) -> Column:
    """The publisher's timestamp text as a UTC timestamp, or NULL.

    Accepts 'yyyy-MM-ddTHH:mm:ss', a space instead of 'T', a fraction of one
    to six digits and a trailing 'Z'; calendar values must be valid. Other
    text ('', 'N/A', bare epoch digits, zero dates) gives NULL.
    """
    m = text.rlike(EVENT_TIME_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(text, EVENT_TIME_PATTERN, i)

    seconds = F.concat(part(6), F.coalesce(F.nullif(part(7), F.lit("")), F.lit(".0")))
    parsed = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds.cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    valid = m & (part(6).cast("int") < 60) & (part(1).cast("int") >= 1)
    return F.when(valid, parsed)


def event_date(text: Column) -> Column:
    """Day partition value 'yyyy-MM-dd' (UTC) of the publisher's time text."""
    return F.date_format(parse_event_time(text), "yyyy-MM-dd")


def receipt_timestamp(ts: Column) -> Column:
    """ISO text of a receipt time as the publisher writes it: six fraction
    digits, letter T, no zone, and no fraction at all when it is zero."""
    text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(text, r"\.000000$", "")


def processing_time() -> Column:
    """Local wall-clock time of the running batch as TIMESTAMP_NTZ; every row
    of one batch or micro-batch shares the value."""
    return F.localtimestamp()


def minute_start(ts: Column) -> Column:
    """Start of the whole UTC minute holding `ts`."""
    return F.date_trunc("minute", ts)
