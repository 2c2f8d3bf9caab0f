"""Consumer-group positions from the offset-commit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most rows a side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it under ``max_rows``."""
    return F.broadcast(df) if _at_most(df, max_rows) else df


def _at_most(df: DataFrame, rows: int) -> bool:
    return df.limit(rows + 1).count() <= rows


def records_ahead(records: DataFrame, positions: DataFrame) -> DataFrame:
    """(topic, partition, position, ahead, end_offset) for every distinct row of ``positions``.

    ``ahead`` counts the ``records`` at or past the position, 0 for a null one; ``end_offset``
    is one past the partition's last record, null without records.  Each record is counted
    once, at the last position it has reached; the counts are then added up from the end.
    So the work does not grow with the number of groups that read a partition.
    """
    where = ["topic", "partition"]
    positions = positions.select(*where, "position").distinct()
    cuts = positions.groupBy(*where).agg(F.collect_set("position").alias("cuts"))
    cuts = F.broadcast(cuts) if _at_most(positions, BROADCAST_MAX_ROWS) else cuts
    reached = F.array_max(F.filter("cuts", lambda cut: cut <= F.col("offset")))
    counts = (records.join(cuts, where).groupBy(*where, reached.alias("position"))
              .agg(F.count(F.lit(1)).alias("n"), (F.max("offset") + 1).alias("end_offset")))
    wanted = positions.select(*where, "position", F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("end_offset"),
                              F.lit(True).alias("wanted"))
    steps = (counts.withColumn("wanted", F.lit(False)).unionByName(wanted).groupBy(*where, "position")
             .agg(F.sum("n").alias("n"), F.max("end_offset").alias("end_offset"), F.bool_or("wanted").alias("wanted")))
    partition = Window.partitionBy(*where)
    ahead = F.when(F.col("position").isNull(), 0).otherwise(F.sum("n").over(partition.orderBy(F.desc("position"))))
    return steps.select(*where, "position", ahead.cast("long").alias("ahead"),
                        F.max("end_offset").over(partition).alias("end_offset"), "wanted").filter("wanted").drop("wanted")


def current_commits(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """Each (group_id, topic, partition)'s current commit.

    The current commit has the latest ``commit_ts``, the larger ``committed_offset``
    on ties; verbatim repeats change nothing.
    """
    if group_id is not None:
        commits = commits.filter(F.col("group_id") == group_id)
    latest = F.max_by(F.struct("committed_offset", "commit_ts"),
                      F.struct("commit_ts", "committed_offset"))
    return (commits.groupBy("group_id", "topic", "partition").agg(latest.alias("c"))
            .select("group_id", "topic", "partition", "c.committed_offset", "c.commit_ts"))


def split_at_commits(records: DataFrame, positions: DataFrame,
                     uncommitted: str) -> tuple[DataFrame, DataFrame]:
    """Split records into those below and those at or past their partition's commit.

    ``positions`` holds (topic, partition, committed_offset) for one group.  For a
    partition without a commit, ``uncommitted`` decides: ``"start"`` puts all its
    records past the commit (the group has read nothing), ``"end"`` puts them all
    below it (the group starts at the end and skips them).
    """
    positions = positions.select("topic", "partition", "committed_offset")
    pos = broadcast_if_small(positions)
    no_commit = F.col("committed_offset").isNull()
    past = F.col("offset") >= F.col("committed_offset")
    later = (no_commit | past) if uncommitted == "start" else (~no_commit & past)
    later = F.coalesce(later, F.lit(False))

    # Bounds over all partitions reach the scan, which then skips files and row groups.
    bounds = positions.agg(F.min("committed_offset"), F.max("committed_offset"),
                           F.collect_set("partition")).first()
    lowest, highest, committed = bounds
    below, above = F.lit(True), F.lit(True)
    if committed:
        elsewhere = ~F.col("partition").isin(committed)
        one_topic = positions.select("topic").distinct().limit(2).count() == 1
        if uncommitted == "start":
            below = F.col("offset") < highest
            above = (F.col("offset") >= lowest) | elsewhere if one_topic else above
        else:
            below = (F.col("offset") < highest) | elsewhere if one_topic else below
            above = F.col("offset") >= lowest

    def side(bound: Column, keep: Column) -> DataFrame:
        return (records.filter(bound).join(pos, ["topic", "partition"], "left")
                .filter(keep).drop("committed_offset"))

    return side(below, ~later), side(above, later)
