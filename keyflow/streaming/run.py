"""Starting a streaming job: what it reads, and how long it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyflow import schemas
from keyflow.sources import Data, read_record_stream_from, read_table_stream, table_path

# Unset: a stream ends when it has read all there is.  An interval such as "1 minute": it looks
# for new records that often and runs until it is stopped.
TRIGGER_CONF = "spark.keyflow.trigger"


def record_stream(spark: SparkSession, data_dir: Data, table: str, out: str,
                  max_files_per_trigger: int | None, starting: str) -> DataFrame:
    """The table's record files as a stream, from the oldest records or from the
    records that arrive after the job's first start (positions kept in ``out``).
    A stream passed in place of the folder is read as it is: it has its own start."""
    if not isinstance(data_dir, str):
        return data_dir[table].select(*schemas.RECORD_COLUMNS)
    if starting == "earliest":
        return read_table_stream(spark, data_dir, table, max_files_per_trigger)
    return read_record_stream_from(spark, table_path(data_dir, table), starting,
                                   f"{out}/start_positions", max_files_per_trigger)


def start(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a stream that continues from ``checkpoint``, running as :data:`TRIGGER_CONF` says."""
    every = writer._spark.conf.get(TRIGGER_CONF, None)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
