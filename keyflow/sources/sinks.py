"""Writing job outputs: record folders, stored tables and idempotent batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet to a new folder.

    An existing folder is never replaced: jobs write into fresh per-run folders.
    Only a streaming query re-writing its own micro-batch passes
    ``mode="overwrite"`` (see :func:`write_batch`).
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_batch(df: DataFrame, path: str) -> None:
    """Write one micro-batch's output folder, replacing the folder an earlier
    attempt of the same micro-batch left behind.

    Only streaming queries call this, for ``.../batch_id=N`` folders that the
    query itself creates; a replayed micro-batch thus lands exactly once.
    """
    write_table(df, path, mode="overwrite")


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` and return the written table, which also cuts the lineage.

    The table is read back with the schema it was written with, so an empty
    result (a partitioned write with no partitions) reads as an empty table.
    """
    write_table(df, path, partition_by, mode)
    return spark.read.schema(df.schema).parquet(path)


def batch_writer(path: str, partition_by: list[str] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``.

    A replayed micro-batch overwrites its own folder, so the sink holds every
    batch once even after a failure between the write and the commit.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{path}/batch_id={batch_id}", partition_by, mode="overwrite")
    return write


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path`` (none if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def list_batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the ``batch_id=N`` folders below ``path`` (empty if none)."""
    return [int(name.split("=", 1)[1]) for name in _names(spark, path) if name.startswith("batch_id=")]
