"""Distinct-count estimates that scale out.

Values are split into ``buckets`` by a hash; each bucket keeps a DataSketches HLL
sketch (``hll_sketch_agg``) and the bucket estimates are summed.  Buckets see
disjoint values, so the sum estimates the whole, with a relative standard error
of about 1.04 / sqrt(2^lg_k * buckets) (about 0.1% with the defaults).  Small
buckets stay in the sketch's exact coupon mode, so small inputs are counted
almost exactly.  Every sketch is at most a few kilobytes and the per-bucket
unions run on many reducers, instead of every map task's sketch meeting in one
final task as in a single global sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hash buckets and the log2 of HLL registers per bucket sketch.
DISTINCT_BUCKETS = 64
SKETCH_LG_K = 14


def approx_distinct(df: DataFrame, value: Column, out: str,
                    buckets: int = DISTINCT_BUCKETS, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row with ``out``: an estimate of the number of distinct non-null string ``value``s.

    The sketch skips the empty string, so it is counted separately (exactly).
    """
    keyed = df.select(value.cast("string").alias("_v")).filter(F.col("_v").isNotNull())
    per_bucket = (keyed.groupBy(F.pmod(F.hash("_v"), F.lit(buckets)).alias("_b"))
                  .agg(F.hll_sketch_estimate(F.hll_sketch_agg("_v", lg_k)).alias("_n"),
                       F.max((F.col("_v") == "").cast("int")).alias("_empty")))
    return per_bucket.agg(
        (F.coalesce(F.sum("_n"), F.lit(0)) + F.coalesce(F.max("_empty"), F.lit(0)))
        .cast("double").alias(out))
