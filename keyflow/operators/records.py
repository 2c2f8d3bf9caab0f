"""Record-level operators taking the caller's logic as Column functions.

Each takes a function from Column to Column (or to a Column of arrays, or a
predicate Column), so the caller's logic compiles into the same whole-stage code
as the rest of the plan.  None of them shuffles: re-keying only changes a column,
and Spark shuffles by the new key when a later aggregation needs it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnFn = Callable[[Column], Column]
KeyedColumnFn = Callable[[Column, Column], Column]


def map_values(df: DataFrame, fn: ColumnFn) -> DataFrame:
    """Replace ``value`` by ``fn(value)``; the key is kept."""
    return df.withColumn("value", fn(F.col("value")))


def map_values_with_key(df: DataFrame, fn: KeyedColumnFn) -> DataFrame:
    """Replace ``value`` by ``fn(key, value)``; the key is kept."""
    return df.withColumn("value", fn(F.col("key"), F.col("value")))


def flat_map_values(df: DataFrame, fn: ColumnFn, position: str | None = None) -> DataFrame:
    """Expand each record into one per element of ``fn(value)`` (an array), same key.

    With ``position`` the element's 0-based index is kept in that column.
    """
    if position is None:
        return df.withColumn("value", F.explode(fn(F.col("value"))))
    rest = [c for c in df.columns if c != "value"]
    return df.select(*rest, F.posexplode(fn(F.col("value"))).alias(position, "value"))


def select_key(df: DataFrame, fn: KeyedColumnFn) -> DataFrame:
    """Set ``key`` to ``fn(key, value)``."""
    return df.withColumn("key", fn(F.col("key"), F.col("value")))


def filter_values(df: DataFrame, predicate: KeyedColumnFn) -> DataFrame:
    """Keep records for which ``predicate(key, value)`` is true (null drops)."""
    return df.filter(F.coalesce(predicate(F.col("key"), F.col("value")), F.lit(False)))


def process_partitions(df: DataFrame, setup: Callable[[], object],
                       process: Callable[[object, pd.DataFrame], pd.DataFrame | None],
                       teardown: Callable[[object], None], schema: StructType | str) -> DataFrame:
    """Run custom Python logic over Arrow batches with per-partition setup and teardown.

    ``setup`` builds a resource once per partition (a client, a model), ``process``
    maps each batch with it and may return nothing, and ``teardown`` releases it.
    This is the slow path: prefer Column functions where they can express the logic.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for batch in batches:
                out = process(resource, batch)
                if out is not None and len(out):
                    yield out
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


def fail_on(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Strict mode: raise ``message`` as soon as a row meets ``condition``."""
    return df.filter(F.when(condition, F.raise_error(message)).isNull())
