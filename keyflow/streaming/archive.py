"""One archive of all topics, filed by topic and day and kept up to date by a stream.

Each micro-batch adds a folder, written by one Spark job together with the positions it
reached, as bitmaps of all offsets archived so far (:mod:`keyflow.streaming.seen`):

    ARCHIVE/batch_id=7/kind=records/filed=payments-in/day=2026-03-02/part-...parquet
                      /kind=seen/...
                      /_SUCCESS

Spark adds ``_SUCCESS`` when all of it is in place, and readers skip folders without it.  So
a record is archived once, even if its copies arrive weeks apart or a micro-batch is repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow import schemas
from keyflow.session import job_dir
from keyflow.sources import Data, finished_batches, output_rows, write_table
from keyflow.streaming.run import record_stream, start
from keyflow.streaming.seen import SEEN, mark, unseen

_RECORD = schemas.RECORD.simpleString()
_ROW = f"records {_RECORD}, seen struct<{SEEN}>, kind string, filed string, day date"


def _read(spark: SparkSession, archive: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], _ROW)
    return spark.read.schema(_ROW).option("basePath", archive).parquet(*folders)


def archived_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every record of the archive in ``out_dir`` with its ``day``; filters on ``filed`` (the topic) and ``day`` skip folders."""
    archive = f"{out_dir}/archive"
    rows = _read(spark, archive, list(finished_batches(spark, archive).values()))
    return rows.filter("kind = 'records'").select("records.*", "filed", "day")


def archive_topics(spark: SparkSession, data_dir: Data, out_dir: str, tables: tuple[str, ...] = schemas.RECORD_TABLES,
                   max_files_per_trigger: int | None = None, starting: str = "earliest") -> StreamingQuery:
    """Start archiving the records of ``tables`` into ``out_dir``, or go on where it stopped.

    The query ends when it has read all there is, or keeps running as records arrive if
    ``spark.keyflow.trigger`` sets an interval.  A day is the UTC date of the record's own
    timestamp, so late records join their earlier day.  Columns are archived unchanged.
    """
    archive = f"{out_dir}/archive"

    def write(batch: DataFrame, batch_id: int) -> None:
        finished = finished_batches(spark, archive)
        if batch_id in finished:  # repeated after a stop between this write and the stream's own commit
            return
        last = [finished[max(finished)]] if finished else []
        seen = _read(spark, archive, last).filter("kind = 'seen'").select("seen.*")
        new = output_rows(unseen(batch, seen), {"records": (F.lit(True), [F.col(c) for c in schemas.RECORD_COLUMNS])})
        marks = output_rows(mark(batch, seen), {"seen": (F.lit(True), [F.col(c) for c in seen.columns])})
        filed = new.unionByName(marks, allowMissingColumns=True).select(
            "*", F.col("records.topic").alias("filed"), F.to_date("records.timestamp").alias("day"))
        # Few files for each day, while Spark still splits a day that holds most records.
        write_table(filed.hint("rebalance", "kind", "filed", "day"), f"{archive}/batch_id={batch_id}",
                    ["kind", "filed", "day"], mode="overwrite")

    streams = [record_stream(spark, data_dir, t, f"{out_dir}/{t}", max_files_per_trigger, starting) for t in tables]
    return start(reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(write), f"{out_dir}/checkpoint")


def topics_archive(spark: SparkSession, data_dir: Data, out_dir: str | None = None,
                   max_files_per_trigger: int | None = None, starting: str = "earliest") -> DataFrame:
    """Bring the archive of all topics up to date and account for it.

    One row per topic and day: its records, those without a key or a value, and the bytes of
    all values.
    """
    out = out_dir or job_dir(spark, "topics_archive")
    archive_topics(spark, data_dir, out, max_files_per_trigger=max_files_per_trigger, starting=starting).awaitTermination()
    return archived_records(spark, out).groupBy("topic", "day").agg(
        F.count("*").alias("records"), F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"))
