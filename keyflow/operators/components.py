"""Linking rows into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import job_dir
from keyflow.sources.sinks import write_and_read


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component = its least node.

    Alternating large-star and small-star steps: every step points nodes at smaller
    neighbours, so a few passes suffice even for long chains.  The edges stay in
    Spark tables; a node with very many edges is reduced by partial aggregation.
    """
    def store(df: DataFrame) -> DataFrame:
        return write_and_read(df.sparkSession, df, job_dir(df.sparkSession, "links"))

    edges = store(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b").distinct()))
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(least, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = store(small.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
                      .union(least.select("a", "m")).distinct())
