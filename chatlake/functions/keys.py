"""Record keys and their topic partition."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Partitions of each topic.
TOPIC_PARTITIONS = 6


def partition_key(broadcaster_id: Column, stream_id: Column) -> Column:
    """'<broadcaster id>_<stream id>'; a NULL id is written as the text 'None'
    and an empty id stays empty."""
    return F.concat(
        F.coalesce(broadcaster_id, F.lit("None")), F.lit("_"), F.coalesce(stream_id, F.lit("None"))
    )


def key_partition(key_bytes: Column, partitions: int = TOPIC_PARTITIONS) -> Column:
    """Topic partition of a key: CRC-32 (IEEE) of its bytes modulo the
    partition count, so one key always lands on one partition."""
    return F.pmod(F.crc32(key_bytes), F.lit(partitions)).cast("int")
