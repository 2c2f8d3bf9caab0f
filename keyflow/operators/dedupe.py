"""Removing export copies and finding producer resends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (topic, partition, offset) names one record; rows sharing it are export copies.
RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies agree in every column, so any row of a copy set may stand for it.  The
    de-duplication is an aggregate on the record id: its partial step collapses
    the copies that share a map task before the exchange, so even one record
    copied into a large share of all rows reaches the exchange once per task.
    On a stream the ids are kept in state, so copies in later micro-batches drop.
    """
    return records.dropDuplicates(RECORD_ID)


def resend_groups(records: DataFrame) -> DataFrame:
    """Producer resends: records of one topic partition with equal key, value,
    headers and timestamp at different offsets.

    One row per group with the smallest offset and ``resends`` = records - 1.
    Nulls compare equal and bytes compare exactly; copies of one offset count once.
    Key, value and headers are compared by their SHA-256 digest, so payloads are not shuffled.
    """
    headers = F.transform("headers", lambda h: F.when(
        h.isNotNull(), F.struct(h["key"].cast("binary").alias("key"), h["value"].alias("value"))))
    content = F.to_json(F.struct("key", "value", headers.alias("headers")), {"ignoreNullFields": "false"})
    return (records.select("topic", "partition", "offset", "timestamp", F.sha2(content, 256).alias("content"))
            .groupBy("topic", "partition", "timestamp", "content")
            .agg(F.min("offset").alias("offset"),
                 (F.count_distinct("offset") - 1).alias("resends"))
            .select("topic", "partition", "offset", "resends"))
