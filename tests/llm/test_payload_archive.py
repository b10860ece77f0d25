"""The archive gives back every record, and stores each payload once."""

import base64
import hashlib
import re

from pyspark.sql import functions as F

from chatlake.llm.payload_archive import read_archive, record_bytes, write_archive
from chatlake.session import new_location

ROWS = [(3, "http://a/é", "<p>É</p>"), (1, "http://b", "<p>É</p>"), (2, "http://c\r\nX: y", ""), (4, None, None), (5, "u", "x" * 100_000), (None, "n", "<p>É</p>"), (7, "t", "a"), (7, "t", "a")]


def archive(spark, rows, **options):
    folder = new_location(spark, "archive-test")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("row", F.lit(1)), folder, **options)
    return folder, read_archive(spark, folder).withColumn("bytes", record_bytes()).collect()


def test_records_come_back(spark):
    folder, found = archive(spark, ROWS)
    assert len(found) == len(ROWS) and all(r.intact for r in found)
    payloads = {i: (h or "").encode() for i, _, h in ROWS}
    for r in found:
        page = None if r.record_page == "none" else int(r.record_page)
        payload = payloads[page]
        same = [i for i, p in payloads.items() if p == payload and i is not None]
        assert bytes(r.payload) == payload and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type == "response") == (r.refers_to is None)
        assert r.record_type == "revisit" and int(r.refers_to) == min(same) or page == min(same)
        header, _, body = bytes(r.bytes).partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert body == (payload if r.record_type == "response" else b"") + b"\r\n\r\n" and length == len(body) - 4
        assert b"\nX:" not in header
    assert sum(r.record_type == "response" for r in found) == 4
    assert spark.read.parquet(f"{folder}/payloads").count() == 4


def test_small_payloads_are_all_responses(spark):
    _, found = archive(spark, ROWS, smallest_revisit=9)
    assert {r.record_type for r in found if r.payload_bytes < 9} == {"response"}
    assert sum(r.record_type == "revisit" for r in found) == 2
    assert archive(spark, [])[1] == []
