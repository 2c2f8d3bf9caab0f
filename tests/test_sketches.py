"""The bucketed distinct sketch on built inputs: empty strings, nulls, many values."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyflow.operators import approx_distinct


def test_counts_empty_string_and_skips_null(spark):
    df = spark.createDataFrame([("",), ("a",), ("a",), (None,), ("b",)], "v string")
    assert approx_distinct(df, F.col("v"), "n").first()["n"] == 3.0


def test_large_input_within_half_percent(spark):
    df = spark.range(200_000).select((F.col("id") % 150_000).cast("string").alias("v"))
    got = approx_distinct(df, F.col("v"), "n").first()["n"]
    assert abs(got - 150_000) <= 0.005 * 150_000


def test_empty_input(spark):
    df = spark.createDataFrame([], "v string")
    assert approx_distinct(df, F.col("v"), "n").first()["n"] == 0.0
