"""Streaming jobs over record files read as unbounded streams.

Every job reads with the declared record schema, keeps its state in a
checkpoint below the job folder, runs until the available input is consumed (or, with
``spark.keyflow.trigger`` set to an interval, until it is stopped) and returns the final
result read from its output folder.
A stopped job started again with the same ``out_dir`` resumes from its
checkpoint without losing or double counting anything.

``starting="latest"`` skips the records already present when a job first starts
(see ``keyflow.sources.read_record_stream_from``).

Outputs are written with ``foreachBatch`` into ``batch_id=N`` folders: a
micro-batch replayed after a failure overwrites its own folder, so every
micro-batch lands exactly once.  The final result of an update stream is each
key's row from the greatest batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.functions import count_to_bytes, utf8_text
from keyflow.plans.payments import ACCEPTED, amount_by_name, decode_payments, rekey_outputs
from keyflow.plans.preferences import changelog_steps, valid_votes
from keyflow.plans.words import record_tokens
from keyflow.session import job_dir
from keyflow.sources import Data, list_batch_ids, output_rows, path_exists, write_and_read, write_batch, write_table
from keyflow.streaming.run import record_stream, start
from keyflow.streaming.seen import SEEN, first_copies, mark, unseen
from keyflow.streaming.state import previous_values, value_deltas


def _run(query_writer, checkpoint: str) -> None:
    start(query_writer, checkpoint).awaitTermination()


def _batch_writer(path: str, to_records=None):
    """foreachBatch function: write non-empty micro-batches to ``path/batch_id=N``.

    The micro-batch is persisted first: every action on it would otherwise run
    the micro-batch's whole plan, stateful steps included, again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                write_batch(batch if to_records is None else to_records(batch),
                            f"{path}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def _last_per_key(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Each key's row from its greatest micro-batch."""
    updates = spark.read.parquet(path)
    cols = [c for c in updates.columns if c not in (key, "batch_id")]
    newest = F.max_by(F.struct(*cols), F.col("batch_id"))
    return updates.groupBy(key).agg(newest.alias("_n")).select(key, *[f"_n.{c}" for c in cols])


def _count_records(key: str):
    def convert(batch: DataFrame) -> DataFrame:
        return batch.select(F.encode(key, "UTF-8").alias("key"),
                            count_to_bytes(F.col("count")).alias("value"))
    return convert


def _empty_or(spark: SparkSession, path: str, key: str, schema: str) -> DataFrame:
    """The last row per key, or an empty table when no micro-batch produced rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _last_per_key(spark, path, key)


def word_count_stream(spark: SparkSession, data_dir: Data, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None,
                      starting: str = "earliest") -> DataFrame:
    """Running word count over text-line records read as a stream.

    Copies of one record are dropped across micro-batches, by a bitmap for each block of
    offsets; counts live in checkpointed state; each micro-batch writes the changed counts
    as records (word, 8-byte count).
    """
    out = out_dir or job_dir(spark, "word_count_stream")
    lines = record_stream(spark, data_dir, schemas.LINE_RECORDS, out, max_files_per_trigger, starting)
    counts = (record_tokens(first_copies(lines))
              .select(F.explode("tokens").alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        _batch_writer(f"{out}/updates", _count_records("word")))
    _run(writer, f"{out}/checkpoint")
    records = _empty_or(spark, f"{out}/updates", "key", "key binary, value binary")
    return records.select(F.col("key").cast("string").alias("word"),
                          F.conv(F.hex("value"), 16, -10).cast("bigint").alias("count"))


def _previous_totals(spark: SparkSession, path: str, batch_id: int, value_name: str) -> DataFrame:
    """The totals table written by the latest micro-batch before ``batch_id``."""
    earlier = [b for b in list_batch_ids(spark, path) if b < batch_id]
    if not earlier:
        return spark.createDataFrame([], f"{value_name} string, count bigint")
    return spark.read.parquet(f"{path}/batch_id={max(earlier)}")


def _retractable_counts(spark: SparkSession, deltas: DataFrame, seen: DataFrame, out: str,
                        value_name: str, view: str) -> DataFrame:
    """Sum retractions and additions per value and emit the counts that changed.

    ``seen`` adds a zero for every value carried by any record, so a value
    superseded within one micro-batch still appears (at 0).  Each micro-batch
    also writes the full totals table (one row per value) to ``totals``; the
    next micro-batch compares against it and emits only values whose count
    changed or that are new.  A replayed micro-batch compares against the same
    earlier table, so its output is the same.  The current counts (each value's
    last emitted row) are published as the view ``view``.
    """
    zeros = seen.select(F.col("grp"), F.lit(0).cast("long").alias("delta"))
    counts = (deltas.unionByName(zeros).groupBy(F.col("grp").alias(value_name))
              .agg(F.sum("delta").cast("bigint").alias("count")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            before = _previous_totals(spark, f"{out}/totals", batch_id, value_name)
            prior = before.withColumnRenamed("count", "_prior")
            changed = (batch.join(prior, value_name, "left")
                       .filter(F.col("_prior").isNull() | (F.col("_prior") != F.col("count")))
                       .drop("_prior")).persist()
            if not changed.isEmpty():
                write_batch(changed, f"{out}/updates/batch_id={batch_id}")
                write_batch(_count_records(value_name)(changed), f"{out}/records/batch_id={batch_id}")
            totals = before.join(batch.select(value_name), value_name, "left_anti").unionByName(batch)
            write_batch(totals, f"{out}/totals/batch_id={batch_id}")
            changed.unpersist()
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    _run(writer, f"{out}/checkpoint")
    current = _empty_or(spark, f"{out}/updates", value_name, f"{value_name} string, count bigint")
    current.createOrReplaceTempView(view)
    return current


def counts_in_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """(value, count) as the stream that works in ``out_dir`` holds them in its state now.

    For :func:`preference_counts_stream` and :func:`table_count_stream`.  Reads the state
    store of the last finished micro-batch, not the updates written so far.
    """
    checkpoint = f"{out_dir}/checkpoint"
    operators = spark.read.format("state-metadata").load(checkpoint)
    sums = operators.filter("operatorName = 'stateStoreSave'").first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", sums).load(checkpoint)
    return state.select("key.*", "value.*").toDF("value", "count")


def preference_counts_stream(spark: SparkSession, data_dir: Data, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None,
                             starting: str = "earliest") -> DataFrame:
    """Current colour counts over vote records read as a stream.

    Each user's current vote (colour and seq) is checkpointed keyed state; a
    newer vote retracts the old colour and adds the new one, and a streaming sum
    per colour emits the changed counts, falls to 0 included.  An older vote
    arriving late, or a copy, changes nothing.
    """
    out = out_dir or job_dir(spark, "preference_counts_stream")
    votes = valid_votes(record_stream(spark, data_dir, schemas.VOTE_RECORDS, out, max_files_per_trigger, starting))
    updates = votes.select(
        F.col("user").alias("key"), F.col("colour").alias("value"),
        F.unix_micros("timestamp").alias("o1"), F.col("partition").cast("long").alias("o2"),
        F.col("offset").alias("o3"))
    seen = updates.select(F.col("value").alias("grp"))
    return _retractable_counts(spark, value_deltas(updates, "key"), seen, out, "colour",
                               "preference_counts_stream")


def preference_changelog_stream(spark: SparkSession, data_dir: Data, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                starting: str = "earliest") -> DataFrame:
    """Every intermediate colour count, emitted by a streaming job.

    Within each micro-batch the valid votes newer than their user's current vote
    are applied in seq order; each gives a ``step 0`` row (the user's previous
    colour, lowered) when the user had one and a ``step 1`` row (the vote's
    colour, raised).  Counts continue from the totals after the previous
    micro-batch.  A vote older than its user's current one (a late arrival or a
    copy) is not applied.

    The keyed state step sees only each user's newest votes of an input partition
    and returns the user's colour and seq from before the micro-batch; the
    ordering inside the micro-batch uses the same seq-range buckets as the batch
    changelog, so neither a hot user nor a colour is handled whole by one task.
    """
    out = out_dir or job_dir(spark, "preference_changelog_stream")
    votes = valid_votes(record_stream(spark, data_dir, schemas.VOTE_RECORDS, out, max_files_per_trigger, starting))
    updates = votes.select(
        F.col("user").alias("key"), F.col("colour").alias("value"),
        F.unix_micros("timestamp").alias("o1"), F.col("partition").cast("long").alias("o2"),
        F.col("offset").alias("o3"))
    tagged = (updates.withColumn("kind", F.lit("vote"))
              .unionByName(previous_values(updates, "key").withColumn("kind", F.lit("previous"))))

    def write(batch: DataFrame, batch_id: int) -> None:
        work = f"{out}/work/batch_id={batch_id}"
        batch = batch.persist()
        try:
            seq = F.struct("o1", "o2", "o3")
            prev = batch.filter(F.col("kind") == "previous").select(
                F.col("key").alias("user"), F.col("value").alias("_prev_colour"),
                F.when(F.col("o1").isNotNull(), seq).alias("_prev_seq"))
            fresh = (batch.filter(F.col("kind") == "vote").dropDuplicates(["o1", "o2", "o3"])
                     .join(prev, F.col("key") == F.col("user"), "left")
                     .filter(F.col("_prev_seq").isNull() | (seq > F.col("_prev_seq")))
                     .select(F.timestamp_micros("o1").alias("timestamp"),
                             F.col("o2").cast("int").alias("partition"), F.col("o3").alias("offset"),
                             "user", F.col("value").alias("colour"), "_prev_colour"))
            if fresh.isEmpty():
                return
            steps = changelog_steps(spark, fresh, work, mode="overwrite")
            before = _previous_totals(spark, f"{out}/totals", batch_id, "colour")
            rows = (steps.join(before.withColumnRenamed("count", "_before"), "colour", "left")
                    .select("timestamp", "partition", "offset", "step", "colour",
                            (F.col("count") + F.coalesce("_before", F.lit(0))).cast("bigint").alias("count")))
            changelog = write_and_read(spark, rows, f"{out}/changelog/batch_id={batch_id}", mode="overwrite")
            last = changelog.groupBy("colour").agg(
                F.max_by("count", F.struct("timestamp", "partition", "offset", "step")).alias("count"))
            totals = before.join(last.select("colour"), "colour", "left_anti").unionByName(last)
            write_batch(totals, f"{out}/totals/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = tagged.writeStream.outputMode("append").foreachBatch(write)
    _run(writer, f"{out}/checkpoint")
    if not path_exists(spark, f"{out}/changelog"):
        return spark.createDataFrame(
            [], "timestamp timestamp, partition int, offset bigint, step int, colour string, count bigint")
    return spark.read.parquet(f"{out}/changelog").select(
        "timestamp", "partition", "offset", "step", "colour", "count")


def table_count_stream(spark: SparkSession, data_dir: Data, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None,
                       starting: str = "earliest") -> DataFrame:
    """Per-value key counts over the keyed colour topic read as a stream.

    Null keys are skipped and a null value deletes.  A key's newest record is
    kept in checkpointed state by (offset, partition), so copies and replays
    change nothing.
    """
    out = out_dir or job_dir(spark, "table_count_stream")
    records = record_stream(spark, data_dir, schemas.KEYED_VOTES, out, max_files_per_trigger, starting)
    updates = records.filter(F.col("key").isNotNull()).select(
        F.hex("key").alias("key"), utf8_text(F.col("value")).alias("value"),
        F.col("offset").alias("o1"), F.col("partition").cast("long").alias("o2"),
        F.lit(0).cast("long").alias("o3"))
    seen = updates.filter(F.col("value").isNotNull()).select(F.col("value").alias("grp"))
    return _retractable_counts(spark, value_deltas(updates, "key"), seen, out, "value",
                               "table_count_stream")


def txn_amount_by_name_stream(spark: SparkSession, data_dir: Data, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None,
                              starting: str = "earliest") -> DataFrame:
    """Running per-customer payment figures over payment records read as a stream."""
    out = out_dir or job_dir(spark, "txn_amount_by_name_stream")
    payments = record_stream(spark, data_dir, schemas.TXN_RECORDS, out, max_files_per_trigger, starting)
    decoded = decode_payments(first_copies(payments))
    named = decoded.filter(F.col("txn.error").isNull() & F.col("txn.name").isNotNull())
    figures = amount_by_name(named)
    writer = figures.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{out}/updates"))
    _run(writer, f"{out}/checkpoint")
    return _empty_or(spark, f"{out}/updates", "name",
                     "name string, txns bigint, total double, min_amount double, max_amount double")


def transactions_rekey_exactly_once(spark: SparkSession, data_dir: Data, out_dir: str | None = None,
                                    max_files_per_trigger: int | None = None,
                                    starting: str = "earliest") -> DataFrame:
    """Streaming re-key of payments into folders, each record exactly once.

    A micro-batch writes its accepted, quarantined and audit rows in one pass, as the
    ``kind=...`` folders of ``outputs/batch_id=N``, and with them which records were handled
    so far (see :mod:`keyflow.streaming.seen`).  Copies in later micro-batches are thus
    dropped, and a replayed micro-batch replaces its own folder, so nothing is lost or doubled.
    """
    out = out_dir or job_dir(spark, "transactions_rekey_exactly_once")
    outputs = f"{out}/outputs"

    def before(batch_id: int) -> DataFrame:
        earlier = [b for b in list_batch_ids(spark, outputs) if b < batch_id]
        if not earlier:
            return spark.createDataFrame([], SEEN)
        last = spark.read.schema(f"seen struct<{SEEN}>, kind string").parquet(f"{outputs}/batch_id={max(earlier)}")
        return last.filter("kind = 'seen'").select("seen.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = before(batch_id)
        marks = output_rows(mark(batch, seen), {"seen": (F.lit(True), [F.col(c) for c in seen.columns])})
        rows = rekey_outputs(decode_payments(unseen(batch, seen))).unionByName(marks, allowMissingColumns=True)
        write_table(rows, f"{outputs}/batch_id={batch_id}", ["kind"], mode="overwrite")

    payments = record_stream(spark, data_dir, schemas.TXN_RECORDS, out, max_files_per_trigger, starting)
    _run(payments.writeStream.foreachBatch(write), f"{out}/checkpoint")
    if not path_exists(spark, outputs):
        return spark.createDataFrame([], ACCEPTED)
    written = spark.read.schema(f"accepted struct<{ACCEPTED}>, kind string").parquet(outputs)
    return written.filter("kind = 'accepted'").select("accepted.*")
