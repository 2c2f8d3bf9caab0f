"""Latest-value tables, retraction deltas and per-value counts that can fall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import previous_in_order, running_aggregate


def latest_per_key(df: DataFrame, key: str, order_cols: list[str],
                   keep_cols: list[str]) -> DataFrame:
    """The newest row per ``key`` by ``order_cols``, as ``key`` plus ``keep_cols``.

    A single hash aggregate with ``max_by``: partial aggregation collapses a hot
    key inside each input partition before the shuffle, so a key holding a large
    share of rows costs one row per map task.  A null value in the newest row is
    kept (it marks a delete).
    """
    newest = F.max_by(F.struct(*keep_cols), F.struct(*order_cols))
    return (df.groupBy(key).agg(newest.alias("_newest"))
              .select(key, *[F.col(f"_newest.{c}").alias(c) for c in keep_cols]))


def counts_with_zeros(current: DataFrame, value: str, universe: DataFrame) -> DataFrame:
    """Per value of ``universe``: how many rows of ``current`` hold it, 0 if none.

    Both sides are already reduced to one row per value, so the join is between
    two small aggregates.
    """
    counts = current.groupBy(value).agg(F.count(F.lit(1)).alias("count"))
    return (universe.select(value).distinct().join(counts, value, "left")
            .select(value, F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def regroup_deltas(records: DataFrame, key: str, value: str,
                   order_cols: list[str]) -> DataFrame:
    """Retraction and addition rows for a table regrouped by its value.

    For each record in key order: if the key's old value (that of its previous
    record; null if none or a delete) is not null, a row ``step 0, grp old,
    delta -1``; then if the record's value is not null, ``step 1, grp value,
    delta +1``.  ``records`` has the ``_bucket`` of its range of ``order_cols``
    (see :func:`add_range_bucket`), which spreads long keys over tasks.
    """
    with_old = previous_in_order(records, [key], order_cols, "_bucket", value, "_old")
    rows = F.array(
        F.when(F.col("_old").isNotNull(),
               F.struct(F.lit(0).alias("step"), F.col("_old").alias("grp"), F.lit(-1).alias("delta"))),
        F.when(F.col(value).isNotNull(),
               F.struct(F.lit(1).alias("step"), F.col(value).alias("grp"), F.lit(1).alias("delta"))))
    return (with_old.select("*", F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("_d"))
            .select(*records.columns,
                    F.col("_d.step").alias("step"), F.col("_d.grp").alias("grp"),
                    F.col("_d.delta").alias("delta")))


def running_counts(deltas: DataFrame, grp: str, order_cols: list[str],
                   bucket: str = "_bucket") -> DataFrame:
    """Adds ``count``: the running sum of ``delta`` per ``grp`` in ``order_cols`` order."""
    return running_aggregate(deltas, [grp], [F.col(c) for c in order_cols], bucket,
                             "delta", "count", how="sum").withColumn("count", F.col("count").cast("bigint"))
