"""Checks and clean-up of landed topic exports, and consumer-group positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.functions import header_count, utf8_text, utf8_valid
from keyflow.operators import (add_range_bucket, broadcast_if_small, current_commits,
                               distinct_records, records_ahead, resend_groups, running_aggregate)
from keyflow.session import job_dir
from keyflow.sources import Data, read_all_records, read_offset_commits, read_records, write_and_read


def records_decode(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Keys and values of all record tables as UTF-8 text, flagging invalid payloads."""
    records = distinct_records(read_all_records(spark, data_dir))
    return records.select(
        "topic", "partition", "offset", "timestamp",
        utf8_text(F.col("key")).alias("key_text"), utf8_text(F.col("value")).alias("value_text"),
        utf8_valid(F.col("value")).alias("value_valid"),
        header_count(F.col("headers")).alias("header_count"))


def records_dedupe(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """All record tables without export copies, written partitioned by topic."""
    out = out_dir or job_dir(spark, "records_dedupe")
    records = distinct_records(read_all_records(spark, data_dir))
    written = write_and_read(spark, records, out, partition_by=["topic"])
    return written.select("key", "value", "topic", "partition", "offset", "timestamp", "headers")


def records_resend_dedupe(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Producer resends: one row per group of equal content at different offsets."""
    return resend_groups(read_all_records(spark, data_dir))


def with_prior_max(records: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """Distinct records with ``ts`` (micros), ``prior_max`` and the columns ``keep``.

    ``prior_max`` is the greatest ``ts`` at a lower offset of the same topic partition, over
    ranges of equal row counts.  The distinct records are written below ``path`` once, since
    the ordered steps read them twice."""
    spark = records.sparkSession
    distinct = write_and_read(spark, distinct_records(
        records.select("topic", "partition", "offset", "timestamp", *(keep or []))), f"{path}/distinct")
    bucketed = add_range_bucket(distinct.withColumn("ts", F.unix_micros("timestamp")),
                                ["topic", "partition", "offset"], f"{path}/ranged")
    return running_aggregate(bucketed, ["topic", "partition"], [F.col("offset")], "_bucket",
                             "ts", "prior_max", how="max", inclusive=False)


def topic_partition_stats(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """Per topic partition: records, copies, offset and time range, late records.

    A record is late when its timestamp is earlier than the greatest timestamp at a
    lower offset of its partition.  That running maximum is computed over offset
    buckets, since one partition is far too long for one task.
    """
    rows = read_all_records(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    basic = rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("offset").alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    out = out_dir or job_dir(spark, "topic_partition_stats")
    late = (with_prior_max(rows, f"{out}/distinct").groupBy("topic", "partition")
            .agg(F.sum((F.col("ts") < F.col("prior_max")).cast("long")).alias("late")))
    return (basic.join(late, ["topic", "partition"], "left")
            .select("topic", "partition", "records", (F.col("rows") - F.col("records")).alias("copies"),
                    "min_offset", "max_offset", "first_ts", "last_ts",
                    F.coalesce("late", F.lit(0)).cast("bigint").alias("late")))


def late_records(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """The late records of every topic partition and how far behind they are.

    A record is late when its timestamp is earlier than the greatest timestamp at
    a lower offset of its partition; ``latest_before`` is that greatest timestamp
    and ``behind_seconds`` the gap.
    """
    out = out_dir or job_dir(spark, "late_records")
    prior = with_prior_max(read_all_records(spark, data_dir), f"{out}/distinct")
    return (prior.filter(F.col("ts") < F.col("prior_max"))
            .select("topic", "partition", "offset", "timestamp",
                    F.timestamp_micros("prior_max").alias("latest_before"),
                    ((F.col("prior_max") - F.col("ts")) / F.lit(1_000_000.0)).alias("behind_seconds")))


def feed_lag_by_hour(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """Per feed and UTC hour: text-line records landed and the share that came late.

    A feed is the record key as text; records without a key are the feed null.  A record is
    late when its timestamp is earlier than the greatest timestamp at a lower offset of its
    partition, whichever feed that came from.
    """
    out = out_dir or job_dir(spark, "feed_lag_by_hour")
    lines = read_records(spark, data_dir, schemas.LINE_RECORDS).select(
        "topic", "partition", "offset", "timestamp", utf8_text(F.col("key")).alias("feed"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    late = F.coalesce(F.col("ts") < F.col("prior_max"), F.lit(False)).cast("long")
    return (with_prior_max(lines, out, ["feed"]).groupBy("feed", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum(late).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("records")))


def consumer_lag(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Per group and topic partition: current commit, partition end and records left.

    ``lag`` counts distinct records at or past the commit, so gaps in offsets do
    not count.
    """
    commits = current_commits(read_offset_commits(spark, data_dir))
    records = distinct_records(read_all_records(spark, data_dir).select("topic", "partition", "offset"))
    positions = commits.select("topic", "partition", F.col("committed_offset").alias("position"))
    ahead = records_ahead(records, positions).withColumnsRenamed({"topic": "_topic", "partition": "_partition"})
    same = ((F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
            & F.col("committed_offset").eqNullSafe(F.col("position")))
    return commits.join(ahead, same, "left").select(
        "group_id", "topic", "partition", "committed_offset", "commit_ts", "end_offset",
        F.coalesce("ahead", F.lit(0)).cast("bigint").alias("lag"))


def records_after_commits(spark: SparkSession, data_dir: Data) -> DataFrame:
    """For each group, the records of each topic it committed on that it has not yet
    processed: at or past its partition's current commit, or all of a partition
    without a commit from that group."""
    current = current_commits(read_offset_commits(spark, data_dir))
    group_topics = broadcast_if_small(current.select("group_id", "topic").distinct())
    positions = broadcast_if_small(current.select("group_id", "topic", "partition", "committed_offset"))
    records = distinct_records(read_all_records(spark, data_dir).select(
        "topic", "partition", "offset", "timestamp"))
    return (records.join(group_topics, "topic")
            .join(positions, ["group_id", "topic", "partition"], "left")
            .filter(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
            .select("group_id", "topic", "partition", "offset", "timestamp"))


def commit_regressions(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Commits that move a group's position backwards (resets), with the number of
    distinct records the group will read again because of each.

    Commits are taken in (commit_ts, committed_offset) order per group and topic
    partition; verbatim repeats count once.  ``reread`` counts the records from
    the new position up to the previous one.
    """
    commits = read_offset_commits(spark, data_dir).dropDuplicates()
    order = Window.partitionBy("group_id", "topic", "partition").orderBy("commit_ts", "committed_offset")
    resets = (commits.withColumn("previous_offset", F.lag("committed_offset").over(order))
              .filter(F.col("committed_offset") < F.col("previous_offset"))
              .select("group_id", "topic", "partition", "commit_ts", "committed_offset", "previous_offset"))
    records = distinct_records(read_all_records(spark, data_dir).select("topic", "partition", "offset"))
    ends = F.explode(F.array("committed_offset", "previous_offset")).alias("position")
    ahead = records_ahead(records, resets.select("topic", "partition", ends))

    def ahead_of(position: str) -> DataFrame:
        return ahead.select("topic", "partition", F.col("position").alias(position), F.col("ahead").alias(f"_{position}"))

    for position in ("committed_offset", "previous_offset"):
        resets = resets.join(ahead_of(position), ["topic", "partition", position], "left")
    reread = F.coalesce(F.col("_committed_offset") - F.col("_previous_offset"), F.lit(0))
    return resets.select("group_id", "topic", "partition", "commit_ts", "committed_offset", "previous_offset",
                         reread.cast("bigint").alias("reread"))


# Reference SQL (DuckDB) over the record tables and the commit log registered as
# views under their table names; the tests compare the jobs above with them.
# Timestamps are returned as UTC wall-clock values, as a UTC Spark session shows them.

_ALL_RECORDS = """(SELECT * FROM line_records UNION ALL SELECT * FROM vote_records
  UNION ALL SELECT * FROM keyed_votes UNION ALL SELECT * FROM txn_records)"""

_CURRENT_COMMITS = """(SELECT group_id, topic, "partition", committed_offset, commit_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY commit_ts DESC, committed_offset DESC) AS rn
    FROM offset_commits) WHERE rn = 1)"""

CONSUMER_LAG_SQL = f"""
WITH recs AS (SELECT DISTINCT topic, "partition", "offset" FROM {_ALL_RECORDS}),
cur AS {_CURRENT_COMMITS},
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY ALL),
lags AS (SELECT c.group_id, c.topic, c."partition", count(*) AS lag
         FROM cur c JOIN recs r ON r.topic = c.topic AND r."partition" = c."partition"
         WHERE r."offset" >= c.committed_offset GROUP BY ALL)
SELECT c.group_id, c.topic, c."partition", c.committed_offset,
       timezone('UTC', c.commit_ts) AS commit_ts, e.end_offset, coalesce(l.lag, 0) AS lag
FROM cur c LEFT JOIN ends e USING (topic, "partition")
LEFT JOIN lags l USING (group_id, topic, "partition")
"""

RECORDS_AFTER_COMMITS_SQL = f"""
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM {_ALL_RECORDS}),
cur AS {_CURRENT_COMMITS},
gt AS (SELECT DISTINCT group_id, topic FROM cur)
SELECT gt.group_id, r.topic, r."partition", r."offset", timezone('UTC', r."timestamp") AS "timestamp"
FROM recs r JOIN gt ON r.topic = gt.topic
LEFT JOIN cur c ON c.group_id = gt.group_id AND c.topic = r.topic AND c."partition" = r."partition"
WHERE c.committed_offset IS NULL OR r."offset" >= c.committed_offset
"""

TOPIC_PARTITION_STATS_SQL = f"""
WITH allr AS (SELECT topic, "partition", "offset", "timestamp" FROM {_ALL_RECORDS}),
d AS (SELECT DISTINCT * FROM allr),
l AS (SELECT topic, "partition", "timestamp",
             max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM d),
late AS (SELECT topic, "partition", count(*) FILTER (WHERE "timestamp" < prior) AS late
         FROM l GROUP BY ALL),
b AS (SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS records,
             min("offset") AS min_offset, max("offset") AS max_offset,
             min("timestamp") AS first_ts, max("timestamp") AS last_ts
      FROM allr GROUP BY ALL)
SELECT b.topic, b."partition", b.records, b.n_rows - b.records AS copies, b.min_offset,
       b.max_offset, timezone('UTC', b.first_ts) AS first_ts, timezone('UTC', b.last_ts) AS last_ts,
       late.late
FROM b JOIN late USING (topic, "partition")
"""

RECORDS_RESEND_DEDUPE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM {_ALL_RECORDS})
SELECT topic, "partition", min("offset") AS "offset", count(*) - 1 AS resends
FROM d GROUP BY topic, "partition", key, value, headers, "timestamp"
"""

RECORDS_DEDUPE_SQL = f"""
SELECT DISTINCT ON (topic, "partition", "offset")
       key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", headers
FROM {_ALL_RECORDS}
"""
