"""Sources and sinks for record-topic exports."""

from keyflow.sources.records import (
    Data,
    path_exists,
    read_all_records,
    read_offset_commits,
    read_record_stream,
    read_record_stream_from,
    read_records,
    read_table_stream,
    start_positions,
    table_path,
)
from keyflow.sources.sinks import (batch_writer, list_batch_ids, write_and_read,
                                  write_batch, write_table)

__all__ = [
    "Data", "batch_writer", "list_batch_ids", "path_exists", "read_all_records",
    "read_offset_commits", "read_record_stream", "read_record_stream_from", "read_records",
    "read_table_stream", "start_positions", "table_path", "write_and_read", "write_batch",
    "write_table",
]
