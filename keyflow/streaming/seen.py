"""Which records a stream has handled, as one bitmap for every block of offsets.

A stream that drops copies must know every record that it has seen.  Offsets of a topic
partition are dense, so a bit for each is enough: what is kept grows with the blocks of
offsets (:data:`BLOCK_OFFSETS` each), not with the records, and a complete block keeps none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyflow.operators import RECORD_ID, distinct_records

# Offsets of one bitmap, as Spark's bitmap functions cut them.
BLOCK_OFFSETS = 32_768

SEEN = "topic string, partition int, block long, bits binary"

_BLOCK = ["topic", "partition", "block"]


def _with_block(records: DataFrame) -> DataFrame:
    return records.withColumn("block", F.bitmap_bucket_number(F.col("offset") + 1))


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The distinct ``records`` that ``seen`` does not mark."""
    at = F.bitmap_bit_position(F.col("offset") + 1)
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.col("known") & F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(True))
    known = _with_block(distinct_records(records)).join(seen.withColumn("known", F.lit(True)), _BLOCK, "left")
    return known.filter(~F.coalesce(marked, F.lit(False))).select(*records.columns)


def mark(records: DataFrame, seen: DataFrame) -> DataFrame:
    """``seen`` with ``records`` marked; a complete block has null ``bits``."""
    new = _with_block(records).groupBy(*_BLOCK).agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("offset") + 1)).alias("bits"))
    both = new.unionByName(seen).groupBy(*_BLOCK).agg(
        F.bitmap_or_agg("bits").alias("bits"), F.bool_or(F.col("bits").isNull()).alias("full"))
    return both.select(*_BLOCK, F.when(~F.col("full") & _has_gaps(F.col("bits")), F.col("bits")).alias("bits"))


def _has_gaps(bits: Column) -> Column:
    return F.bitmap_count(bits) < BLOCK_OFFSETS


def first_copies(stream: DataFrame, value: str = "value") -> DataFrame:
    """Record ids and ``value`` of a stream, without records that came before.

    The state of a block of offsets is its bitmap, so it grows with blocks.  For jobs whose
    next step is a streaming aggregation; others can use :func:`unseen` on micro-batches.
    """
    size, columns = BLOCK_OFFSETS, [*RECORD_ID, value]

    def apply(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if not state.exists:
            known = np.zeros(size, np.uint8)
        elif state.get[0] is None:
            return
        else:
            known = np.unpackbits(np.frombuffer(state.get[0], np.uint8))
        for rows in batches:
            at = (rows["offset"] % size).to_numpy()
            new = (known[at] == 0) & ~rows["offset"].duplicated().to_numpy()
            known[at] = 1
            if new.any():
                yield rows.loc[new, columns]
        state.update((None if known.all() else np.packbits(known).tobytes(),))

    records = stream.select(*columns, F.floor(F.col("offset") / size).alias("block"))
    return records.groupBy(*_BLOCK).applyInPandasWithState(
        apply, records.select(*columns).schema, "bits binary", "append", GroupStateTimeout.NoTimeout)
