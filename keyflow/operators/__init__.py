"""DataFrame operators shared by the jobs."""

from keyflow.operators.commits import broadcast_if_small, current_commits, records_ahead, split_at_commits
from keyflow.operators.components import connected_components
from keyflow.operators.dedupe import RECORD_ID, distinct_records, resend_groups
from keyflow.operators.records import (fail_on, filter_values, flat_map_values, map_values,
                                      map_values_with_key, process_partitions, select_key)
from keyflow.operators.ordered import (add_range_bucket, previous_in_order,
                                      running_aggregate)
from keyflow.operators.sketches import approx_distinct
from keyflow.operators.tables import counts_with_zeros, latest_per_key, regroup_deltas, running_counts

__all__ = [
    "RECORD_ID", "approx_distinct", "add_range_bucket", "broadcast_if_small", "connected_components", "counts_with_zeros",
    "current_commits", "distinct_records", "latest_per_key", "previous_in_order", "records_ahead",
    "regroup_deltas", "resend_groups", "running_aggregate", "running_counts",
    "split_at_commits", "fail_on", "filter_values", "flat_map_values", "map_values",
    "map_values_with_key", "process_partitions", "select_key",
]
