"""The keyed colour topic read as an upsert table (user -> colour).

A key's newest record is the one with the greatest offset, the greater partition
on ties; a null value deletes the key; null keys are skipped; keys compare as
exact bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.functions import utf8_text
from keyflow.operators import (add_range_bucket, counts_with_zeros, current_commits, distinct_records,
                               latest_per_key, regroup_deltas, running_aggregate, running_counts,
                               split_at_commits)
from keyflow.session import job_dir
from keyflow.sources import Data, read_offset_commits, read_records, table_path, write_and_read, write_table

LOG_ORDER = ["offset", "partition"]
TABLE_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


def _keyed(spark: SparkSession, data_dir: Data) -> DataFrame:
    return read_records(spark, data_dir, schemas.KEYED_VOTES).filter(F.col("key").isNotNull())


def newest_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each non-null key's newest record, deletes included, with the ``keep`` columns
    (default: the whole record).

    Copies share offset and content, so they cannot change the newest record and
    no copy-removal shuffle is needed.  Columns not kept are not read.
    """
    keep = keep or [c for c in schemas.RECORD_COLUMNS if c != "key"]
    return latest_per_key(records.filter(F.col("key").isNotNull()), "key", LOG_ORDER, keep)


def as_text_table(newest: DataFrame) -> DataFrame:
    """Live rows of a newest-record table, with key and value as UTF-8 text."""
    return newest.filter(F.col("value").isNotNull()).select(
        utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"),
        "partition", "offset", "timestamp")


def table_latest(spark: SparkSession, data_dir: Data) -> DataFrame:
    """The keyed colour topic as an upsert table: newest value per key, deletes applied."""
    return as_text_table(newest_records(_keyed(spark, data_dir), TABLE_COLUMNS[1:]))


def topic_compact(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """Compact the keyed topic: each key's newest record, unless it is a delete.

    Writes the compacted records and returns them as written.
    """
    out = out_dir or job_dir(spark, "topic_compact")
    newest = newest_records(_keyed(spark, data_dir)).filter(F.col("value").isNotNull())
    return write_and_read(spark, newest.select(*schemas.RECORD_COLUMNS), out)


def topic_repartition(spark: SparkSession, data_dir: Data, partitions: int = 12,
                      out_dir: str | None = None) -> DataFrame:
    """Move the keyed topic to ``partitions`` partitions, every record kept.

    A key's records share a partition and keep their log order; records without a key are
    spread.  Offsets run from 0 without gaps.  The new topic is written below ``out_dir``
    under the table's own name, so every job can read it from there.
    """
    out = out_dir or job_dir(spark, "topic_repartition")
    records = write_and_read(spark, distinct_records(read_records(spark, data_dir, schemas.KEYED_VOTES)), f"{out}/distinct")
    spread = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64("partition", "offset"))
    placed = add_range_bucket(records.withColumns({
        "to": F.pmod(spread, F.lit(partitions)).cast("int"), "one": F.lit(1).cast("long")}), LOG_ORDER, f"{out}/ranged")
    moved = running_aggregate(placed, ["to"], LOG_ORDER, "_bucket", "one", "position", inclusive=False).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "topic", F.col("to").alias("partition"), F.col("position").alias("offset"), "key", "value", "timestamp", "headers")
    return write_and_read(spark, moved, table_path(out, schemas.KEYED_VOTES)).drop("topic")


def stream_count_by_key(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Records ever seen per key (every update counts; copies once, resends again)."""
    records = read_records(spark, data_dir, schemas.KEYED_VOTES).select(
        "topic", "partition", "offset", "key", "value")
    counted = distinct_records(records).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    return counted.groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def _deltas(spark: SparkSession, data_dir: Data, out: str) -> DataFrame:
    """Retraction/addition rows; the copy-free keyed records are written once to
    ``out`` first, since the ordered steps read them in several branches."""
    records = write_and_read(spark, distinct_records(_keyed(spark, data_dir).select(
        "topic", "partition", "offset", "key", "value")), f"{out}/records")
    return regroup_deltas(add_range_bucket(records, LOG_ORDER, f"{out}/ranged"), "key", "value", LOG_ORDER)


def table_regroup_deltas(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """The table regrouped by value: per update a retraction from the old group
    (step 0, delta -1) and an addition to the new one (step 1, delta +1)."""
    out = out_dir or job_dir(spark, "table_regroup_deltas")
    return _deltas(spark, data_dir, out).select(
        "partition", "offset", F.col("step").cast("int"), utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("grp")).alias("grp"), F.col("delta").cast("int"))


def table_count_every_step(spark: SparkSession, data_dir: Data,
                           out_dir: str | None = None) -> DataFrame:
    """Every intermediate per-value key count, one per retraction and addition.

    Records are applied in log order (offset, then partition); a key always
    stays in one partition, so each key sees its own records in offset order.
    The running count per value is computed over offset buckets, from deltas
    written once to the job folder.
    """
    out = out_dir or job_dir(spark, "table_count_every_step")
    deltas = write_and_read(spark, _deltas(spark, data_dir, out).withColumn("grp", utf8_text(F.col("grp"))),
                            f"{out}/deltas")
    counted = running_counts(deltas, "grp", ["offset", "partition", "step"])
    return counted.select("partition", "offset", F.col("step").cast("int"),
                          utf8_text(F.col("key")).alias("key"), F.col("grp").alias("value"),
                          F.col("delta").cast("int"), "count")


def count_by_value(records: DataFrame) -> DataFrame:
    """Keys currently holding each value, over every value any keyed record carried."""
    current = newest_records(records, ["value"]).filter(F.col("value").isNotNull()).select(
        utf8_text(F.col("value")).alias("value"))
    seen = records.filter(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        utf8_text(F.col("value")).alias("value"))
    return counts_with_zeros(current, "value", seen)


def table_count_by_value(spark: SparkSession, data_dir: Data,
                         out_dir: str | None = None) -> DataFrame:
    """Per value, the number of keys now holding it; emptied values stay at 0.

    The counts are published as the view ``table_count_by_value``.
    """
    out = out_dir or job_dir(spark, "table_count_by_value")
    counts = write_and_read(spark, count_by_value(_keyed(spark, data_dir)), out)
    counts.createOrReplaceTempView("table_count_by_value")
    return counts


def table_latest_merge(spark: SparkSession, data_dir: Data, group_id: str = "colour-table",
                       out_dir: str | None = None) -> DataFrame:
    """The latest-value table built in two increments split at ``group_id``'s commits.

    Stage one stores the table over the records below each partition's current
    commit.  Stage two reads only the remaining records, takes each key's newest
    of them and merges: a value inserts or replaces the key, a delete removes it.
    """
    out = out_dir or job_dir(spark, "table_latest_merge")
    records = _keyed(spark, data_dir)
    positions = current_commits(read_offset_commits(spark, data_dir), group_id).filter(
        F.col("topic") == schemas.KEYED_VOTE_TOPIC)
    before, after = split_at_commits(records, positions, uncommitted="start")

    stage1 = newest_records(before).filter(F.col("value").isNotNull())
    stored = write_and_read(spark, stage1.select(*schemas.RECORD_COLUMNS), f"{out}/stage1/table")
    write_table(positions.select("topic", "partition", "committed_offset"), f"{out}/stage1/positions")

    changes = newest_records(after).select(*schemas.RECORD_COLUMNS)
    kept = stored.join(changes.select("key"), "key", "left_anti")
    merged = kept.unionByName(changes.filter(F.col("value").isNotNull()))
    table = write_and_read(spark, merged, f"{out}/stage2/table")
    return as_text_table(table)


# Reference SQL (DuckDB) over ``keyed_votes`` registered as a view; the tests
# compare :func:`stream_count_by_key` with it.
STREAM_COUNT_BY_KEY_SQL = """
SELECT key, count(*) AS "count"
FROM (SELECT DISTINCT ON (topic, "partition", "offset") key, value FROM keyed_votes)
WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key
"""

_NEWEST_PER_KEY = """(SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM keyed_votes WHERE key IS NOT NULL) WHERE rn = 1)"""

# Reference SQL for :func:`table_latest`.
TABLE_LATEST_SQL = f"""
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp"
FROM {_NEWEST_PER_KEY} WHERE value IS NOT NULL
"""

# Reference SQL for :func:`topic_compact`.
TOPIC_COMPACT_SQL = f"""
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", headers
FROM {_NEWEST_PER_KEY} WHERE value IS NOT NULL
"""

# Reference SQL for :func:`table_count_by_value`.
TABLE_COUNT_BY_VALUE_SQL = f"""
WITH latest AS (SELECT decode(value) AS value FROM {_NEWEST_PER_KEY} WHERE value IS NOT NULL),
seen AS (SELECT DISTINCT decode(value) AS value FROM keyed_votes
         WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT s.value, count(l.value) AS "count" FROM seen s LEFT JOIN latest l ON l.value = s.value
GROUP BY s.value
"""

# Reference SQL for :func:`table_regroup_deltas`.
TABLE_REGROUP_DELTAS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM keyed_votes WHERE key IS NOT NULL),
o AS (SELECT *, lag(value) OVER (PARTITION BY key ORDER BY "offset", "partition") AS old FROM d)
SELECT "partition", "offset", 0 AS step, decode(key) AS key, decode(old) AS grp, -1 AS delta
FROM o WHERE old IS NOT NULL
UNION ALL
SELECT "partition", "offset", 1 AS step, decode(key) AS key, decode(value) AS grp, 1 AS delta
FROM o WHERE value IS NOT NULL
"""
