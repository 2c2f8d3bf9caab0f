"""Reading record-topic exports and the offset-commit log, in batch or as a stream."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.operators.commits import broadcast_if_small

# What jobs read: the folder of the exported tables, or DataFrames (from a broker, say) by table name.
Data = str | Mapping[str, DataFrame]

# Files in one micro-batch unless a job says otherwise.
MAX_FILES_PER_TRIGGER = 1_000


def table_path(data_dir: str, table: str) -> str:
    """Location of one exported table below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _scan(spark: SparkSession, data_dir: Data, table: str) -> DataFrame:
    if not isinstance(data_dir, str):
        return data_dir[table].select(*schemas.RECORD_COLUMNS)
    return spark.read.schema(schemas.RECORD).parquet(table_path(data_dir, table))


def read_records(spark: SparkSession, data_dir: Data, table: str) -> DataFrame:
    """One record table with the declared envelope schema (no inference)."""
    return _scan(spark, data_dir, table)


def read_all_records(spark: SparkSession, data_dir: Data,
                     tables: tuple[str, ...] = schemas.RECORD_TABLES) -> DataFrame:
    """The record tables stacked together; each row keeps its own topic."""
    frames = [_scan(spark, data_dir, t) for t in tables]
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_offset_commits(spark: SparkSession, data_dir: Data) -> DataFrame:
    """The consumer groups' offset-commit log."""
    if not isinstance(data_dir, str):
        return data_dir[schemas.OFFSET_COMMITS].select(*schemas.OFFSET_COMMIT.names)
    return spark.read.schema(schemas.OFFSET_COMMIT).parquet(
        table_path(data_dir, schemas.OFFSET_COMMITS))


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    return _status(spark, path) is not None


def _is_dir(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def read_record_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Record files read as an unbounded stream with the declared envelope schema.

    ``path`` is a folder that record files land in, or one record file.  New files
    in the folder become new micro-batches; ``max_files_per_trigger`` bounds how
    many files one micro-batch takes, so a long backlog is read in several.
    """
    reader = spark.readStream.schema(schemas.RECORD).option(
        "maxFilesPerTrigger", max_files_per_trigger or MAX_FILES_PER_TRIGGER)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def read_table_stream(spark: SparkSession, data_dir: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """One exported record table of ``data_dir`` read as a stream."""
    return read_record_stream(spark, table_path(data_dir, table), max_files_per_trigger)


def start_positions(spark: SparkSession, path: str, positions_path: str) -> DataFrame:
    """Each topic partition's end offset when a stream first starts, saved once.

    The first call scans the record files now present at ``path`` and writes one
    row per (topic, partition) with ``start_offset`` = last offset + 1 to
    ``positions_path``; later calls read the saved rows, so a restarted stream
    keeps its original starting point.
    """
    if not path_exists(spark, positions_path):
        current = spark.read.schema(schemas.RECORD).parquet(path)
        ends = current.groupBy("topic", "partition").agg(
            (F.max("offset") + 1).alias("start_offset"))
        ends.write.mode("errorifexists").parquet(positions_path)
    return spark.read.parquet(positions_path)


def read_record_stream_from(spark: SparkSession, path: str, starting: str,
                            positions_path: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Record files as a stream, from the oldest records or from new records only.

    ``starting="earliest"`` reads everything.  ``starting="latest"`` skips the
    records that were already present when the stream first started: their
    per-partition end offsets are saved at ``positions_path`` and every later
    micro-batch keeps only records at or past them (partitions that did not exist
    yet are read whole).  The saved positions hold one row per partition; they are
    broadcast into the stream once counted under the broadcast limit.
    """
    stream = read_record_stream(spark, path, max_files_per_trigger)
    if starting == "earliest":
        return stream
    if starting != "latest" or positions_path is None:
        raise ValueError("starting must be 'earliest', or 'latest' with a positions_path")
    starts = broadcast_if_small(start_positions(spark, path, positions_path))
    joined = stream.join(starts, ["topic", "partition"], "left")
    keep = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    return joined.filter(keep).select(*schemas.RECORD_COLUMNS)
