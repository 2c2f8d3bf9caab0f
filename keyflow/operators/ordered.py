"""Running aggregates and previous-row lookups over very long ordered groups.

A window partitioned only by a group key sends the whole group to one task, and
here the groups are few and hot (three colours; one user or relay key holding a
large share of all rows; one topic partition holding a twelfth of a topic).  These
operators cut each group's order into buckets, work within (group, bucket)
windows, and carry the state across buckets through a small per-(group, bucket)
summary.  No task holds more than one bucket of one group, plus the summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket aimed for; a bucket is the most one task sorts at once.
DEFAULT_BUCKET_ROWS = 2_000_000

# Session setting that overrides the rows per bucket.
BUCKET_ROWS_CONF = "spark.keyflow.orderBucketRows"


def add_range_bucket(df: DataFrame, order_cols: list[str], path: str, name: str = "_bucket",
                     target_rows: int | None = None, mode: str = "errorifexists") -> DataFrame:
    """Tag rows with the number of their range of ``order_cols`` and write them to ``path``.

    ``order_cols`` must be unique per row (a record's seq).  Range partitioning on
    the whole unique order gives buckets of about ``target_rows`` rows each, even
    when one value of the first column (one timestamp, say) is shared by a large
    share of all rows.  The table is written once, so every later step sees the
    same ranges.  ``mode`` is the write mode (a streaming micro-batch replaying
    itself passes ``"overwrite"``).
    """
    spark = df.sparkSession
    if target_rows is None:
        target_rows = int(spark.conf.get(BUCKET_ROWS_CONF, str(DEFAULT_BUCKET_ROWS)))
    ranges = max(1, -(-df.count() // target_rows))
    ranged = df.repartitionByRange(ranges, *order_cols).withColumn(
        name, F.spark_partition_id().cast("long"))
    ranged.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def running_aggregate(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                      bucket: str, value: str, out: str, how: str = "sum",
                      inclusive: bool = True) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` per group in ``order_cols`` order.

    With ``inclusive`` the current row is included; otherwise only earlier rows
    count (null when there are none).  Group columns must not be null.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    end = Window.currentRow if inclusive else -1
    within = (Window.partitionBy(*group_cols, bucket).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, end))
    local = df.withColumn("_local", agg(value).over(within))
    totals = df.groupBy(*group_cols, bucket).agg(agg(value).alias("_bucket_total"))
    before = (Window.partitionBy(*group_cols).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, -1))
    prior = totals.select(*group_cols, bucket, agg("_bucket_total").over(before).alias("_prior"))
    joined = local.join(prior, [*group_cols, bucket], "left")
    if how == "sum":
        result = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_prior"), F.lit(0))
    else:
        result = F.greatest(F.col("_local"), F.col("_prior"))
    return joined.withColumn(out, result).drop("_local", "_prior")


def previous_in_order(df: DataFrame, group_cols: list[str], order_cols: list[str],
                      bucket: str, value: str, out: str) -> DataFrame:
    """``out`` = ``value`` of the previous row of the same group in order, else null."""
    within = Window.partitionBy(*group_cols, bucket).orderBy(*order_cols)
    local = (df.withColumn("_lag", F.lag(value).over(within))
               .withColumn("_first", F.row_number().over(within) == 1))
    last = (df.groupBy(*group_cols, bucket)
              .agg(F.max_by(value, F.struct(*order_cols)).alias("_last")))
    across = Window.partitionBy(*group_cols).orderBy(bucket)
    prev = last.select(*group_cols, bucket, F.lag("_last").over(across).alias("_prev_last"))
    joined = local.join(prev, [*group_cols, bucket], "left")
    return (joined.withColumn(out, F.when(F.col("_first"), F.col("_prev_last"))
                              .otherwise(F.col("_lag")))
            .drop("_lag", "_first", "_prev_last"))
