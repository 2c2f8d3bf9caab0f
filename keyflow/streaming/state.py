"""Keyed state for retractable counts: each key's current value, kept across micro-batches.

A record replaces its key's stored value only if its order is greater than the
stored order, so copies, replays and late arrivals of older records change
nothing.  Each replacement gives a ``-1`` for the old value and a ``+1`` for
the new one; a later streaming sum per value turns these into counts that can
fall to zero.

Before the shuffle, :func:`newest_per_key_in_partition` keeps only the newest row of
each key within pieces of an input partition, so a key holding a large share of a
micro-batch sends one row per piece, not all of its rows.

Calling the state function costs far more than handling a row, so the keys are dealt
over :data:`BLOCKS` blocks by their hash and the state of a block holds all its keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Rows held at once before the shuffle.
HELD_ROWS = 100_000

# Groups that the keys are dealt over.  A checkpoint depends on it.
BLOCKS = 1_024

# Order of a record within its key, as (o1, o2, o3); compared lexicographically.
ORDER_COLUMNS = ["o1", "o2", "o3"]

# The keys of a block with their newest values and the order of these, as parallel lists.
STATE = "key array<string>, value array<string>, o1 array<long>, o2 array<long>, o3 array<long>"

# A touched key: value and order from before the micro-batch, and the value after it.
CHANGE = "key string, value string, o1 long, o2 long, o3 long, new_value string"


def newest_per_key_in_partition(df: DataFrame, key: str) -> DataFrame:
    """Keep each key's newest row (by ``o1, o2, o3``) within every input partition.

    A partition is reduced whenever :data:`HELD_ROWS` rows have come.  If that leaves more
    than half of them, they are passed on, so a key may keep several rows; the state takes
    the newest anyway.

    Input columns: ``key``, ``value`` (nullable text) and the three order columns.
    A stateless ``mapInArrow`` step, so it runs before the exchange and also in
    streaming queries.
    """
    order, most = [(c, "ascending") for c in ORDER_COLUMNS], HELD_ROWS

    def newest(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by(order)
        at = pa.table({"key": rows[key], "at": np.arange(len(rows))}).group_by("key", use_threads=False)
        return rows.take(at.aggregate([("at", "max")])["at_max"]).combine_chunks().to_batches()

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= most:
                held = newest(held)
                if sum(b.num_rows for b in held) > most // 2:
                    yield from held
                    held = []
        if held:
            yield from newest(held)

    return df.mapInArrow(reduce, df.schema)


def _newest_values():
    """The state function of a block of keys, built as a closure so that it is
    shipped to Python workers by value and needs no installed package there."""
    columns = ["key", "value", *ORDER_COLUMNS]
    out = [*columns, "new_value"]

    def apply(block, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stored = {key: row for key, *row in zip(*state.get)} if state.exists else {}
        newest, touched = dict(stored), {}
        for rows in batches:
            for key, value, *order in zip(*(rows[c].tolist() for c in columns)):
                touched[key] = True
                if key not in newest or order > newest[key][1:]:
                    newest[key] = [value, *order]
        if not touched:
            return
        state.update(([*newest], *(list(c) for c in zip(*newest.values()))))
        new = [None] * 4
        yield pd.DataFrame([(key, *stored.get(key, new), newest[key][0]) for key in touched], columns=out, dtype=object)

    return apply


def _changes(df: DataFrame, key: str) -> DataFrame:
    """The keys touched by a micro-batch, as :data:`CHANGE`; the state then keeps the newest records."""
    reduced = newest_per_key_in_partition(df, key).withColumnRenamed(key, "key")
    blocks = reduced.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(BLOCKS)))
    return blocks.groupBy("block").applyInPandasWithState(
        _newest_values(), CHANGE, STATE, "append", GroupStateTimeout.NoTimeout)


def value_deltas(df: DataFrame, key: str) -> DataFrame:
    """Stream of (grp, delta) retractions and additions from a keyed update stream.

    ``df`` holds ``key``, ``value`` (null deletes) and ``o1, o2, o3``.  Declared in
    append mode so that a streaming aggregation may follow it.
    """
    changed = _changes(df, key).filter(~F.col("value").eqNullSafe(F.col("new_value")))
    deltas = F.array(*(F.struct(F.col(c).alias("grp"), F.lit(n).cast("long").alias("delta"))
                       for c, n in (("value", -1), ("new_value", 1))))
    return changed.select(F.inline(deltas)).filter(F.col("grp").isNotNull())


def previous_values(df: DataFrame, key: str) -> DataFrame:
    """Per key touched by a micro-batch: its stored value and order from before the
    micro-batch (nulls for a new key); the state then keeps the newest record.

    Like :func:`value_deltas`, only each key's newest rows of an input partition
    reach the keyed state.
    """
    return _changes(df, key).drop("new_value")
