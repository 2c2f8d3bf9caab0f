"""Handing the records of a stream to the caller's own code, for its side effects."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import DataStreamWriter


def deliver_records(df: DataFrame, setup: Callable[[], object], process: Callable[[object, Row], None],
                    teardown: Callable[[object], None]) -> DataStreamWriter:
    """A writer that runs ``process`` on every record of the stream ``df``.

    ``setup`` builds a resource (a client, a file) once for each partition of a micro-batch,
    ``process`` gets it with each record, and ``teardown`` releases it, also after a failure.
    A replayed micro-batch delivers its records again.  Start the writer with a checkpoint.
    """
    class Delivery:
        def open(self, partition: int, batch_id: int) -> bool:
            self.resource = setup()
            return True

        def process(self, row: Row) -> None:
            process(self.resource, row)

        def close(self, error: Exception | None) -> None:
            if hasattr(self, "resource"):
                teardown(self.resource)

    return df.writeStream.foreach(Delivery())
