"""Streaming jobs with checkpointed state (Structured Streaming)."""

from keyflow.streaming.archive import archive_topics, archived_records, topics_archive
from keyflow.streaming.deliver import deliver_records
from keyflow.streaming.jobs import (
    counts_in_state,
    preference_changelog_stream,
    preference_counts_stream,
    table_count_stream,
    transactions_rekey_exactly_once,
    txn_amount_by_name_stream,
    word_count_stream,
)
from keyflow.streaming.state import newest_per_key_in_partition, previous_values, value_deltas

__all__ = [
    "archive_topics", "archived_records", "counts_in_state", "deliver_records",
    "newest_per_key_in_partition", "preference_changelog_stream", "preference_counts_stream",
    "previous_values", "table_count_stream", "topics_archive",
    "transactions_rekey_exactly_once", "txn_amount_by_name_stream", "value_deltas",
    "word_count_stream",
]
