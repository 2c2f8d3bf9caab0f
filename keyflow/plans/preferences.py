"""Colour preferences: votes ``user,colour`` where a user's newest valid vote
replaces the earlier one, so colour counts fall as well as rise.

A vote's order is ``seq = (timestamp, partition, offset)``.  Users are compared
lower-cased, except in the case-sensitive variant.

The current counts need no ordered window: each user's newest vote is one
``max_by`` aggregate (partially aggregated, so the bot user who casts a tenth of
all votes costs one row per map task), then a count per colour.  Export copies
have the same seq and colour as the original, so they cannot change the result
and no copy-removal shuffle is run for the counts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.functions import count_to_bytes, parse_vote
from keyflow.operators import (add_range_bucket, approx_distinct, distinct_records, previous_in_order,
                               running_counts)
from keyflow.session import job_dir
from keyflow.sources import Data, read_records, write_and_read, write_table

SEQ = ["timestamp", "partition", "offset"]


def parsed_votes(records: DataFrame) -> DataFrame:
    """Every vote record with its fields and the reason it is dropped, if any."""
    return records.select("partition", "offset", "timestamp",
                          parse_vote(F.col("value")).alias("v")).select(
        "partition", "offset", "timestamp", "v.user_raw", "v.user", "v.colour", "v.reason")


def valid_votes(records: DataFrame, cased: bool = False) -> DataFrame:
    """Valid votes as (partition, offset, timestamp, user, colour).

    ``user`` is lower-cased, or as written when ``cased``.
    """
    votes = parsed_votes(records).filter(F.col("reason").isNull())
    user = F.col("user_raw") if cased else F.col("user")
    return votes.select("partition", "offset", "timestamp", user.alias("user"), "colour")


def distinct_votes(records: DataFrame, cased: bool = False) -> DataFrame:
    """Valid votes without export copies.

    Copies agree in every column, so they are removed after parsing: payloads and
    dropped votes never reach the shuffle.
    """
    return valid_votes(records, cased).dropDuplicates(["partition", "offset"])


def current_counts(votes: DataFrame) -> DataFrame:
    """(colour, count): users whose newest valid vote names the colour, 0 kept.

    Colours come from the allow-list, so the per-user set of voted colours is
    bounded by its size.
    """
    per_user = votes.groupBy("user").agg(
        F.max_by("colour", F.struct(*SEQ)).alias("current"),
        F.collect_set("colour").alias("voted"))
    return (per_user.select(F.explode("voted").alias("colour"), "current")
            .groupBy("colour")
            .agg(F.sum((F.col("colour") == F.col("current")).cast("long")).cast("bigint").alias("count")))


def _vote_records(spark: SparkSession, data_dir: Data) -> DataFrame:
    return read_records(spark, data_dir, schemas.VOTE_RECORDS).select(
        "partition", "offset", "timestamp", "value", "topic")


def write_keyed_votes(spark: SparkSession, votes: DataFrame, path: str) -> DataFrame:
    """Write distinct votes as a table bucketed and sorted by user, and return it.

    As in a keyed topic, a user's votes lie together, so steps by user need no further
    shuffle.  There is one file for each shuffle partition.  The table is external, in a new
    folder below ``path``, and stays known to the session's catalog under a name of its own.
    """
    buckets, run = int(spark.conf.get("spark.sql.shuffle.partitions")), uuid.uuid4().hex
    # Copies share their user, so they are removed after the same shuffle.
    keyed = votes.repartition(buckets, "user").dropDuplicates(["user", "partition", "offset"])
    keyed.write.bucketBy(buckets, "user").sortBy("user").option("path", f"{path}/run={run}").saveAsTable(f"keyed_votes_{run}")
    return spark.table(f"keyed_votes_{run}")


def _preference_job(spark: SparkSession, data_dir: Data, cased: bool, name: str,
                    out_dir: str | None) -> DataFrame:
    out = out_dir or job_dir(spark, name)
    keyed = write_keyed_votes(spark, valid_votes(_vote_records(spark, data_dir), cased), f"{out}/keyed_votes")
    counts = write_and_read(spark, current_counts(keyed), f"{out}/counts")
    counts.createOrReplaceTempView(name)
    write_table(counts.select(F.encode("colour", "UTF-8").alias("key"),
                              count_to_bytes(F.col("count")).alias("value")), f"{out}/updates")
    return counts


def preference_counts(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """Users currently preferring each allowed colour, users compared lower-cased.

    Writes the keyed votes, publishes the counts as the view ``preference_counts``
    and writes count updates as records with an 8-byte big-endian count value.
    """
    return _preference_job(spark, data_dir, False, "preference_counts", out_dir)


def preference_counts_cased(spark: SparkSession, data_dir: Data,
                            out_dir: str | None = None) -> DataFrame:
    """As :func:`preference_counts`, with users compared case-sensitively."""
    return _preference_job(spark, data_dir, True, "preference_counts_cased", out_dir)


def vote_parse(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Every vote record parsed into user and colour, with the reason it is dropped."""
    return parsed_votes(distinct_records(_vote_records(spark, data_dir)))


def vote_reject_counts(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Vote records per outcome: ``valid`` or the reason they are dropped."""
    parsed = (parsed_votes(_vote_records(spark, data_dir)).select("partition", "offset", "reason")
              .dropDuplicates(["partition", "offset"]))
    return (parsed.groupBy(F.coalesce("reason", F.lit("valid")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("records")))


def vote_rekey(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """The keyed stage: each valid vote keyed by lower-cased user, value its colour.

    The votes are written to a table bucketed by user and read back, as
    the next stage reads them.
    """
    out = out_dir or job_dir(spark, "vote_rekey")
    keyed = write_keyed_votes(spark, valid_votes(_vote_records(spark, data_dir)), f"{out}/keyed_votes")
    return keyed.select("partition", "offset", "timestamp", "user", "colour")


def current_preferences(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Each voter's current colour: the newest valid vote per lower-cased user,
    with that vote's position and the user's number of valid votes."""
    votes = distinct_votes(_vote_records(spark, data_dir))
    newest = F.max_by(F.struct("colour", "partition", "offset", "timestamp"), F.struct(*SEQ))
    return (votes.groupBy("user").agg(newest.alias("n"), F.count(F.lit(1)).alias("votes"))
            .select("user", "n.colour", "n.partition", "n.offset", "n.timestamp", "votes"))


def changelog_steps(spark: SparkSession, votes: DataFrame, work: str,
                    mode: str = "errorifexists") -> DataFrame:
    """Step rows for valid votes applied one at a time in seq order.

    ``votes`` holds timestamp, partition, offset, user, colour and optionally
    ``_prev_colour``, the user's colour before these votes.  The votes are cut
    into seq ranges (written to ``work``); each vote's previous colour and the
    running count per colour (counting from 0) are computed per range and
    carried across ranges, so neither a hot user nor a colour is handled whole
    by one task.  Returns timestamp, partition, offset, step, colour, count.
    ``mode`` is the write mode of the work tables.
    """
    votes = write_and_read(spark, votes, f"{work}/votes", mode=mode)  # counted, sampled and sorted from here
    ranged = add_range_bucket(votes, SEQ, f"{work}/ranged_votes", mode=mode)
    with_old = previous_in_order(ranged, ["user"], SEQ, "_bucket", "colour", "_old")
    if "_prev_colour" in votes.columns:
        with_old = with_old.withColumn("_old", F.coalesce("_old", "_prev_colour"))
    rows = F.array(
        F.when(F.col("_old").isNotNull(),
               F.struct(F.lit(0).alias("step"), F.col("_old").alias("colour"), F.lit(-1).alias("delta"))),
        F.struct(F.lit(1).alias("step"), F.col("colour").alias("colour"), F.lit(1).alias("delta")))
    deltas = (with_old.select(*SEQ, "_bucket", F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("d"))
              .select(*SEQ, "_bucket", "d.step", "d.colour", "d.delta"))
    deltas = write_and_read(spark, deltas, f"{work}/deltas", mode=mode)
    counted = running_counts(deltas, "colour", [*SEQ, "step"])
    return counted.select("timestamp", "partition", "offset", F.col("step").cast("int"), "colour", "count")


def preference_changelog(spark: SparkSession, data_dir: Data,
                         out_dir: str | None = None) -> DataFrame:
    """Every intermediate colour count while valid votes are applied in seq order.

    Per vote: if the user had a colour, a ``step 0`` row with that colour's
    lowered count; then a ``step 1`` row with the vote colour's raised count
    (see :func:`changelog_steps` for how the order is cut across tasks).
    """
    out = out_dir or job_dir(spark, "preference_changelog")
    votes = distinct_votes(_vote_records(spark, data_dir))
    return changelog_steps(spark, votes, out)


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _midpoint(votes: DataFrame) -> dt.datetime | None:
    micros = F.unix_micros("timestamp")  # collected timestamps would follow the local time zone
    span = votes.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    if span["lo"] is None:
        return None
    return _EPOCH + dt.timedelta(microseconds=(span["lo"] + span["hi"]) // 2)


def preference_counts_asof(spark: SparkSession, data_dir: Data,
                           as_of: dt.datetime | str | None = None) -> DataFrame:
    """Colour counts as they stood at ``as_of`` (UTC): only votes stamped at or
    before it take part, late arrivals included.

    Without ``as_of`` the midpoint of the vote time span is used.
    """
    records = _vote_records(spark, data_dir)
    if as_of is None:
        as_of = _midpoint(records)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of is None:
        return current_counts(valid_votes(records.limit(0)))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    cutoff = (as_of - _EPOCH) // dt.timedelta(microseconds=1)
    in_time = records.filter(F.unix_micros("timestamp") <= F.lit(cutoff))
    return current_counts(valid_votes(in_time))


def _utc_day(ts: F.Column) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def preference_daily(spark: SparkSession, data_dir: Data) -> DataFrame:
    """End-of-day colour counts for every UTC day from the first to the last vote.

    Each user is reduced to their last valid vote per day (partial aggregation
    absorbs the bot user); the change of current colour between a user's voting
    days gives -1/+1 deltas per (colour, day), and a running sum over days gives
    the counts.  Days are few, so the per-colour day series is small.
    """
    votes = valid_votes(_vote_records(spark, data_dir)).withColumn("day", _utc_day(F.col("timestamp")))
    daily = votes.groupBy("user", "day").agg(F.max_by("colour", F.struct(*SEQ)).alias("colour"))
    prev = F.lag("colour").over(Window.partitionBy("user").orderBy("day"))
    changes = daily.withColumn("old", prev).filter(
        F.col("old").isNull() | (F.col("old") != F.col("colour")))
    deltas = changes.select("day", F.explode(F.filter(F.array(
        F.struct(F.col("colour").alias("colour"), F.lit(1).alias("delta")),
        F.when(F.col("old").isNotNull(), F.struct(F.col("old").alias("colour"), F.lit(-1).alias("delta")))),
        lambda r: r.isNotNull())).alias("d"))
    per_day = deltas.groupBy("day", F.col("d.colour").alias("colour")).agg(F.sum("d.delta").alias("delta"))

    span = votes.agg(F.max("day").alias("last")).first()["last"]
    if span is None:
        return per_day.select("day", "colour", F.col("delta").cast("bigint").alias("count")).limit(0)
    first_seen = votes.groupBy("colour").agg(F.min("day").alias("first"))
    calendar = first_seen.select("colour", F.explode(
        F.sequence("first", F.lit(span), F.expr("INTERVAL 1 DAY"))).alias("day"))
    series = calendar.join(per_day, ["colour", "day"], "left")
    running = F.sum(F.coalesce("delta", F.lit(0))).over(
        Window.partitionBy("colour").orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return series.select("day", "colour", running.cast("bigint").alias("count"))


def voter_activity(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Valid votes per lower-cased user and their share of all valid votes, to spot
    users (bots) casting a large fraction of them.  Copies count once."""
    votes = distinct_votes(_vote_records(spark, data_dir))
    per_user = votes.groupBy("user").agg(F.count(F.lit(1)).alias("votes"))
    total = per_user.agg(F.sum("votes")).first()[0] or 0
    return per_user.select("user", "votes", (F.col("votes") / F.lit(max(total, 1))).alias("share"))


def preference_flow(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """For each pair of colours, how often a user's next valid vote went from one to the
    other, and by how many users.  A user's first vote comes from null."""
    out = out_dir or job_dir(spark, "preference_flow")
    votes = write_and_read(spark, distinct_votes(_vote_records(spark, data_dir)), f"{out}/votes")
    ranged = add_range_bucket(votes, SEQ, f"{out}/ranged_votes")
    moves = previous_in_order(ranged, ["user"], SEQ, "_bucket", "colour", "from_colour")
    per_user = moves.groupBy("from_colour", F.col("colour").alias("to_colour"), "user").agg(F.count("*").alias("n"))
    return per_user.groupBy("from_colour", "to_colour").agg(F.sum("n").alias("votes"), F.count("*").alias("users"))


def approx_distinct_voters(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate of the users with at least one valid vote (bucketed HyperLogLog++)."""
    votes = valid_votes(_vote_records(spark, data_dir))
    return approx_distinct(votes, F.col("user"), "voters")
