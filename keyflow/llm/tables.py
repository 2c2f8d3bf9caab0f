"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators.commits import broadcast_if_small
from keyflow.session import job_dir
from keyflow.sources.sinks import write_and_read

# Rows of a few numbers each that may be broadcast (tens of MB at most).
NARROW_BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``benchmark``) below ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared work folder and read it back.

    Later steps then survive lost executors without repeating the work behind it.
    """
    return write_and_read(df.sparkSession, df, job_dir(df.sparkSession, name))


def broadcast_narrow(df: DataFrame) -> DataFrame:
    """Broadcast a table of a few numeric columns if it has at most a million rows.

    Larger ones are joined by a shuffle, whose skewed partitions Spark splits.
    """
    return broadcast_if_small(df, NARROW_BROADCAST_ROWS)
