"""A content-addressed web archive: each payload is stored once, under its digest.

The archive is two tables in a shared folder. `payloads` maps a strong digest to
the bytes, `records` holds every WARC record's exact header block and the digest
of its payload. A join of the two gives back the original records byte by byte.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.staging import map_text, portions, staged

RECORD_END = b"\r\n\r\n"
RECORD_ID = "<urn:page:{}>"


def base32_sha1(payload: bytes) -> str:
    """The digest form that WARC headers use, without its `sha1:` label."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the SHA-256, the header digest and the length of each payload; null counts as empty."""
    for batch in portions(batches, "payload"):
        payloads = [p or b"" for p in batch.column("payload").to_pylist()]
        rest = [n for n in batch.schema.names if n != "payload"]
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(n) for n in rest), pa.array(payloads, pa.binary()),
                pa.array([hashlib.sha256(p).digest() for p in payloads], pa.binary()),
                pa.array([base32_sha1(p) for p in payloads], pa.string()), pa.array([len(p) for p in payloads], pa.int64()),
            ],
            [*rest, "payload", "content_key", "payload_digest", "payload_bytes"],
        )


def _header(page: Column, first: Column, revisit: Column, url: Column, date: str) -> Column:
    """The header block of a record, with its closing blank line. A revisit has no block of its own."""
    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))

    def urn(value: Column) -> Column:
        return F.format_string(RECORD_ID.format("%s"), F.coalesce(value.cast("string"), F.lit("none")))

    refers = F.concat(line("WARC-Refers-To", urn(first)), line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", urn(page)),
        # A line break inside a URL would end its header early.
        line("WARC-Date", date), line("WARC-Target-URI", F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))), F.when(revisit, refers).otherwise(""),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")), F.lit("\r\n"),
    ).cast("binary")


def write_archive(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    smallest_revisit: int = 0, date: datetime | None = None,
) -> None:
    """Write one WARC record per page, and each distinct payload once.

    Payloads are the column's UTF-8 bytes; null counts as empty. Of records with
    equal payloads of at least `smallest_revisit` bytes the one with the smallest
    id is the response and the others are revisits of it; records with smaller
    payloads are all responses. A null id comes after all others; of repeated
    rows with the smallest id one is the response. Other columns are left out.
    """
    own = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.col(payload_col).cast("binary").alias("payload"))
    kind = own.schema["page"].dataType.simpleString()
    found = map_text(own, _digests, f"page {kind}, url string, payload binary, content_key binary, payload_digest string, payload_bytes long")
    facts = staged(found.drop("payload").withColumn("row", F.monotonically_increasing_id()), "archive-facts")
    first = facts.groupBy("content_key").agg(F.min(F.struct(F.col("page").isNull().alias("unnamed"), "page", "row")).alias("first"))
    revisit = (F.col("payload_bytes") >= smallest_revisit) & (F.col("row") != F.col("first.row"))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    header = _header(F.col("page"), F.col("first.page"), revisit, F.col("url"), stamp)
    facts.join(first, "content_key").select("content_key", header.alias("header")).write.option("compression", "zstd").parquet(f"{folder}/records")
    found.select("content_key", "payload").dropDuplicates(["content_key"]).write.option("compression", "zstd").parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's records with their payloads, and the fields that their headers hold.

    Each stored payload is hashed again: `intact` is false where its bytes no
    longer have the digest they are stored under. A revisit comes with the payload
    of the record that it refers to.
    """
    records = spark.read.schema("content_key binary, header binary").parquet(f"{folder}/records")
    payloads = spark.read.schema("content_key binary, payload binary").parquet(f"{folder}/payloads").withColumnRenamed("content_key", "stored_key")
    checked = map_text(payloads, _digests, "stored_key binary, payload binary, content_key binary, payload_digest string, payload_bytes long")
    checked = checked.withColumn("intact", F.col("stored_key") == F.col("content_key")).drop("content_key").withColumnRenamed("stored_key", "content_key")

    head = F.col("header").cast("string")
    field = lambda name, value: F.nullif(F.regexp_extract(head, rf"\r\n{name}: {value}\r\n", 1), F.lit(""))
    page = RECORD_ID.format("(.*)")
    return records.select(
        "content_key", "header", field("WARC-Record-ID", page).alias("record_page"), field("WARC-Type", "(.*)").alias("record_type"),
        field("WARC-Refers-To", page).alias("refers_to"), field("WARC-Target-URI", "(.*)").alias("url"),
    ).join(checked, "content_key").drop("content_key")


def record_bytes() -> Column:
    """A record as it stands in a WARC file: header block, the payload of a response, and closing line breaks."""
    return F.concat("header", F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b"")), F.lit(RECORD_END))
