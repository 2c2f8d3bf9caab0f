"""Payment records: JSON decoding, re-keying by customer, header audit and reports.

Each payment value is decoded once (``keyflow.functions.payload``); accepted
records carry name, amount and payload timestamp, rejected ones a reason.  None
of these jobs needs a shuffle except for copy removal and the per-name reports,
whose hot customer (a tenth of all rows) is absorbed by partial aggregation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.functions import (append_header, first_header, has_header,
                               header_text, named_header, parse_local_timestamp,
                               transaction_json, transaction_text, utf8_text,
                               with_transaction)
from keyflow.operators import (approx_distinct, broadcast_if_small, current_commits, distinct_records, fail_on,
                               split_at_commits)
from keyflow.session import job_dir
from keyflow.sources import (Data, finished_runs, output_rows, read_offset_commits, read_records, read_runs,
                             write_and_read, write_run)

# Accuracy of the quantile sketch: rank error at most N / accuracy, here 0.1% of N,
# a tenth of the 1% allowed.  The sketch size grows with the accuracy, and every
# map task's sketch is merged in one final task, so it is kept no larger.
QUANTILE_ACCURACY = 1_000

# What a run over payments writes: its kinds of rows and their columns.
ACCEPTED = "partition int, offset long, key string, value string"
QUARANTINE = ("topic string, partition int, offset long, timestamp timestamp, key binary, value binary, "
              "headers array<struct<key:string,value:binary>>, error string")
AUDIT = ("partition int, offset long, header_key string, header_value string, name string, amount double, "
         "timestamp string, error string, txn_text string")
POSITIONS = ("group_id string, topic string, partition int, start_offset long, committed_offset long, "
             "commit_ts timestamp")


def _payments(spark: SparkSession, data_dir: Data) -> DataFrame:
    return read_records(spark, data_dir, schemas.TXN_RECORDS)


def decode_payments(records: DataFrame) -> DataFrame:
    """Records plus ``txn`` = struct(name, amount, timestamp, error)."""
    return with_transaction(records, utf8_text(F.col("value")), "txn")


def decoded(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Distinct payment records with their decoded payload."""
    return decode_payments(distinct_records(_payments(spark, data_dir)))


def distinct_decoded(spark: SparkSession, data_dir: Data, keep: Column, *columns: str) -> DataFrame:
    """Distinct payments for which ``keep`` holds, with their record id and ``columns`` only.

    Copies agree in every column, so they are removed last: payloads and unwanted
    records never reach the shuffle.
    """
    found = decode_payments(_payments(spark, data_dir)).filter(keep)
    return distinct_records(found.select("topic", "partition", "offset", *columns))


def txn_decode(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Each payment record's name, amount and payload timestamp, or why it is rejected."""
    return decoded(spark, data_dir).select("partition", "offset", "txn.name", "txn.amount",
                                           "txn.timestamp", "txn.error")


def accepted(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("txn.error").isNull())


def _accepted_columns() -> list[Column]:
    return [F.col("partition"), F.col("offset"), F.col("txn.name").alias("key"),
            transaction_json(F.col("txn.name"), F.col("txn.amount"), F.col("txn.timestamp")).alias("value")]


def _quarantine_columns() -> list[Column]:
    return [*[F.col(c) for c in ("topic", "partition", "offset", "timestamp", "key", "value", "headers")],
            F.col("txn.error").alias("error")]


def _audit_columns() -> list[Column]:
    head, txn = first_header(F.col("headers")), [F.col(f"txn.{c}") for c in ("name", "amount", "timestamp")]
    return [F.col("partition"), F.col("offset"), head["key"].alias("header_key"), header_text(head).alias("header_value"),
            *txn, F.col("txn.error"), F.when(F.col("txn.error").isNull(), transaction_text(*txn)).alias("txn_text")]


def rekeyed(payments: DataFrame) -> DataFrame:
    """Accepted payments keyed by name with normalised JSON."""
    return accepted(payments).select(*_accepted_columns())


def audit_rows(payments: DataFrame) -> DataFrame:
    """Audit rows: first header by position and the decoded transaction."""
    return payments.select(*_audit_columns())


def rekey_outputs(payments: DataFrame) -> DataFrame:
    """Every payment's accepted or quarantined row and its audit row, from one pass over them."""
    good = F.col("txn.error").isNull()
    return output_rows(payments, {"accepted": (good, _accepted_columns()), "quarantine": (~good, _quarantine_columns()),
                                  "audit": (F.lit(True), _audit_columns())})


def _with_positions(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Adds the positions that a run reaches to its outputs, so that both land together."""
    columns = {"positions": (F.lit(True), [F.col(c.split()[0]) for c in POSITIONS.split(", ")])}
    return rows.unionByName(output_rows(positions, columns), allowMissingColumns=True)


def audit_table(spark: SparkSession, audit_dir: str) -> DataFrame:
    """The audit rows of all runs in ``audit_dir``, with the ``run`` that wrote them."""
    return read_runs(spark, audit_dir, "audit", AUDIT)


def header_audit(spark: SparkSession, data_dir: Data, audit_dir: str | None = None,
                 run_id: str | None = None) -> DataFrame:
    """Audit every payment record into an append-only audit table.

    The rows of records that ``audit_dir`` does not hold yet are added to it as the run
    ``run_id`` (a fresh name unless given; a run that has finished adds nothing when it is
    repeated).  Without ``audit_dir`` the table is a fresh one.  All records' rows are returned.
    """
    rows, run = audit_rows(decoded(spark, data_dir)), run_id or uuid.uuid4().hex
    table = audit_dir or job_dir(spark, "header_audit")
    as_output = {"audit": (F.lit(True), [F.col(c) for c in rows.columns])}
    if not finished_runs(spark, table):
        write_run(spark, table, run, output_rows(rows, as_output))
        return audit_table(spark, table).drop("run")
    rows = write_and_read(spark, rows, job_dir(spark, "header_audit"))
    held = audit_table(spark, table).select("partition", "offset")
    write_run(spark, table, run, output_rows(rows.join(held, ["partition", "offset"], "left_anti"), as_output))
    return rows


def strict(payments: DataFrame) -> DataFrame:
    """Fail the job at the first rejected payment, naming its position and reason."""
    message = F.concat(F.lit("rejected payment at partition "), F.col("partition").cast("string"),
                       F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "),
                       F.col("txn.error"))
    return fail_on(payments, F.col("txn.error").isNotNull(), message)


def transactions_rekey(spark: SparkSession, data_dir: Data, out_dir: str | None = None,
                       strict_mode: bool = False) -> DataFrame:
    """Re-key valid payments by customer name with normalised JSON.

    Rejects are quarantined with their reason and every record gets an audit row.  All three
    are written together to ``out_dir`` (see :mod:`keyflow.sources.runs`).  With ``strict_mode``
    the job fails at the first rejected record instead, and writes nothing.
    """
    out = out_dir or job_dir(spark, "transactions_rekey")
    payments = decoded(spark, data_dir)
    if strict_mode:
        payments = strict(payments)
    run = uuid.uuid4().hex
    write_run(spark, out, run, rekey_outputs(payments))
    return read_runs(spark, out, "accepted", ACCEPTED, run).drop("run")


def transactions_rekey_records(spark: SparkSession, data_dir: Data,
                               out_dir: str | None = None) -> DataFrame:
    """Accepted payments as output records keyed by customer name, with the input
    headers and create time; each written once."""
    out = out_dir or job_dir(spark, "transactions_rekey_records")
    rows = accepted(decoded(spark, data_dir)).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.encode("txn.name", "UTF-8").alias("key"),
        F.encode(transaction_json(F.col("txn.name"), F.col("txn.amount"), F.col("txn.timestamp")),
                 "UTF-8").alias("value"),
        "headers", "timestamp")
    return write_and_read(spark, rows, out)


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def txn_reject_counts(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Rejected payment records per UTC day of the record time and reason."""
    bad = distinct_decoded(spark, data_dir, F.col("txn.error").isNotNull(), "timestamp", "txn")
    return (bad.groupBy(utc_day(F.col("timestamp")).alias("day"), F.col("txn.error").alias("error"))
            .agg(F.count(F.lit(1)).alias("rejected")))


def txn_timestamp_parse(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Payload date-time text of accepted payments read as ``timestamp_ntz``."""
    dated = F.col("txn.error").isNull() & F.col("txn.timestamp").isNotNull()
    ok = distinct_decoded(spark, data_dir, dated, "txn")
    return ok.select("partition", "offset", F.col("txn.timestamp").alias("ts_text"),
                     parse_local_timestamp(F.col("txn.timestamp")).alias("local_ts"))


def txn_header_backfill(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Append a ``name`` header from the payload where no header has that name."""
    pay = decoded(spark, data_dir)
    fill = (~has_header(F.col("headers"), "name") & F.col("txn.error").isNull()
            & F.col("txn.name").isNotNull())
    return pay.select("partition", "offset",
                      F.when(fill, append_header(F.col("headers"), "name", F.col("txn.name")))
                      .otherwise(F.col("headers")).alias("headers"))


def txn_header_names(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Accepted payments with the customer as the ``name`` header and the payload give it."""
    return distinct_decoded(spark, data_dir, F.col("txn.error").isNull(), "headers", "txn").select(
        "partition", "offset", header_text(named_header(F.col("headers"), "name")).alias("header_name"),
        F.col("txn.name").alias("payload_name"), "txn.amount")


def txn_header_mismatch(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Accepted payments whose ``name`` header is missing or differs from the payload."""
    pay = txn_header_names(spark, data_dir).drop("amount")
    kind = (F.when(F.col("header_name").isNull(), F.lit("missing_header"))
            .when(F.col("payload_name").isNull() | (F.col("header_name") != F.col("payload_name")),
                  F.lit("mismatch")))
    return pay.withColumn("kind", kind).filter(F.col("kind").isNotNull())


def named() -> Column:
    """True for accepted payments with a customer name."""
    return F.col("txn.error").isNull() & F.col("txn.name").isNotNull()


def named_payments(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Distinct accepted payments with a customer name."""
    return distinct_decoded(spark, data_dir, named(), "txn")


def amount_by_name(payments: DataFrame) -> DataFrame:
    return (payments.groupBy(F.col("txn.name").alias("name"))
            .agg(F.count(F.lit(1)).alias("txns"), F.sum("txn.amount").alias("total"),
                 F.min("txn.amount").alias("min_amount"), F.max("txn.amount").alias("max_amount")))


def txn_amount_by_name(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Per customer name: accepted payments, their total, smallest and largest amount."""
    return amount_by_name(named_payments(spark, data_dir))


def txn_amount_quantiles_approx(spark: SparkSession, data_dir: Data,
                                quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of accepted amounts, rank error at most N / accuracy.

    ``percentile_approx`` merges per-partition sketches, so no data is sorted.
    """
    ok = distinct_decoded(spark, data_dir, F.col("txn.error").isNull(), "txn")
    approx = F.percentile_approx("txn.amount", list(quantiles), accuracy)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (ok.agg(approx.alias("amounts"))
            .select(F.explode(F.arrays_zip(qs.alias("q"), F.col("amounts").alias("amount"))).alias("z"))
            .select(F.col("z.q").alias("q"), F.col("z.amount").alias("amount")))


def txn_latest_by_name(spark: SparkSession, data_dir: Data) -> DataFrame:
    """The newest accepted payment per customer name, by (timestamp, partition, offset).
    Copies cannot change it, so they are not removed."""
    newest = F.max_by(F.struct("partition", "offset", F.col("timestamp").alias("record_ts"),
                               F.col("txn.amount").alias("amount"),
                               F.col("txn.timestamp").alias("payload_ts")),
                      F.struct("timestamp", "partition", "offset"))
    pay = decode_payments(_payments(spark, data_dir)).filter(named())
    return (pay.groupBy(F.col("txn.name").alias("name")).agg(newest.alias("n"))
            .select("name", "n.partition", "n.offset", "n.record_ts", "n.amount", "n.payload_ts"))


def approx_distinct_customers(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate of distinct customer names among accepted payments (bucketed
    HyperLogLog++).  Copies cannot change the figure, so records are decoded
    without copy removal."""
    pay = decode_payments(_payments(spark, data_dir)).filter(F.col("txn.error").isNull())
    return approx_distinct(pay, F.col("txn.name"), "customers")


def _resume_split(spark: SparkSession, data_dir: Data, group_id: str, log: str) -> tuple[DataFrame, DataFrame]:
    """The records past ``group_id``'s positions, and the positions once they are done.

    The current position of a partition is its newest commit, in the commit log or among
    those that earlier runs left in ``log``.  A partition without one is skipped now and
    gets its end as position, so the next run starts there.
    """
    saved = read_runs(spark, log, "positions", POSITIONS).drop("start_offset", "run")
    commits = read_offset_commits(spark, data_dir).unionByName(saved, allowMissingColumns=True)
    positions = current_commits(commits, group_id).filter(F.col("topic") == schemas.PAYMENT_TOPIC)
    records = _payments(spark, data_dir)  # one listing of files for the records and their ends
    lowest = positions.agg(F.min("committed_offset")).first()[0]
    recent = records.filter(F.lit(False) if lowest is None else F.col("offset") >= lowest)
    _, after = split_at_commits(recent, positions, uncommitted="end")
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    reached = (positions.select("topic", "partition", "committed_offset")
               .join(ends, ["topic", "partition"], "full")
               .select(F.lit(group_id).alias("group_id"), "topic", "partition",
                       F.coalesce("committed_offset", "end").alias("start_offset"),
                       F.greatest("committed_offset", "end").alias("committed_offset"),
                       F.current_timestamp().alias("commit_ts")))
    return after, reached


def transactions_rekey_resume(spark: SparkSession, data_dir: Data, group_id: str = "payments-rekey",
                              out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Restart the re-key job from ``group_id``'s committed positions.

    Each partition resumes at its current commit; a partition without one starts
    at its end.  Outputs are those of :func:`transactions_rekey`; the new positions of all
    partitions land in ``out_dir`` together with them, and the next run given the same
    folder starts there.  So a run that fails at any point changes nothing, and one that is
    repeated under its ``run_id`` after it finished is not done again.  Returns the run's rows.
    """
    out, run = out_dir or job_dir(spark, "transactions_rekey_resume"), run_id or uuid.uuid4().hex
    if run not in finished_runs(spark, out):
        after, reached = _resume_split(spark, data_dir, group_id, out)
        write_run(spark, out, run, _with_positions(rekey_outputs(decode_payments(distinct_records(after))), reached))
    return read_runs(spark, out, "accepted", ACCEPTED, run).drop("run")


def header_audit_resume(spark: SparkSession, data_dir: Data, group_id: str = "payments-audit",
                        audit_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Restart the header audit from ``group_id``'s committed positions.

    The audit rows and the new positions of all partitions land in ``audit_dir`` together,
    as with :func:`transactions_rekey_resume`.  Returns the run's rows.
    """
    table, run = audit_dir or job_dir(spark, "header_audit_resume"), run_id or uuid.uuid4().hex
    if run not in finished_runs(spark, table):
        after, reached = _resume_split(spark, data_dir, group_id, table)
        rows = output_rows(decode_payments(distinct_records(after)), {"audit": (F.lit(True), _audit_columns())})
        write_run(spark, table, run, _with_positions(rows, reached))
    return read_runs(spark, table, "audit", AUDIT, run).drop("run")


def day_ends(records: DataFrame) -> DataFrame:
    """(day, topic, partition, lowest, end): where each day's run over ``records`` stops.

    It stops before the partition's lowest offset with a later date, else at its end.  Every
    UTC date from the first record's to the last one's has a row for every partition.
    """
    found = records.groupBy("topic", "partition", utc_day(F.col("timestamp")).alias("day")).agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"))
    found = found.unionByName(found.select("topic", "partition").distinct().crossJoin(
        found.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))), allowMissingColumns=True)
    days = found.groupBy("topic", "partition", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    partition = Window.partitionBy("topic", "partition")  # a row for each day
    later = partition.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    return days.select("day", "topic", "partition", F.min("first").over(partition).alias("lowest"),
                       F.coalesce(F.min("first").over(later), F.max("last").over(partition) + 1).alias("end"))


def transactions_rekey_scheduled(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """The re-key job as it runs once a day under one name, and an account of every run.

    Each run continues where the last one stopped and takes what had arrived by the end of
    its UTC day; late records belong to the run that reaches their offset.  Its outputs are
    those of :func:`transactions_rekey`, and its positions land in ``out_dir`` with them.  A
    call does the days that ``out_dir`` lacks, in order: one after a failure repeats the
    failed day only, and one a day later does that day.

    Returns, for each day and partition, the offsets the run began and ended at and the
    distinct records it read, accepted and rejected.
    """
    out = out_dir or job_dir(spark, "transactions_rekey_scheduled")
    records, done = _payments(spark, data_dir), finished_runs(spark, out)
    ends = write_and_read(spark, day_ends(records), job_dir(spark, "transactions_rekey_scheduled/day-ends"))
    last = done and max(done)
    for day in [r["day"] for r in ends.select("day").distinct().orderBy("day").collect()]:
        if day.isoformat() in done:
            continue
        today = ends.filter(F.col("day") == day)
        saved = (read_runs(spark, out, "positions", POSITIONS, last) if last else
                 spark.createDataFrame([], POSITIONS)).select("topic", "partition", F.col("committed_offset").alias("saved"))
        reached = today.join(saved, ["topic", "partition"], "full").select(
            F.lit("transactions_rekey_scheduled").alias("group_id"), "topic", "partition",
            F.coalesce("saved", "lowest").alias("start_offset"), F.greatest("saved", "end").alias("committed_offset"),
            F.current_timestamp().alias("commit_ts"))
        low, high = reached.filter("start_offset < committed_offset").agg(F.min("start_offset"), F.max("committed_offset")).first()
        new = records.filter(F.lit(False) if low is None else F.col("offset").between(low, high))
        new = new.join(broadcast_if_small(reached.select("topic", "partition", "start_offset", "committed_offset")),
                       ["topic", "partition"]).filter("offset >= start_offset and offset < committed_offset")
        todo = decode_payments(distinct_records(new.select(*schemas.RECORD_COLUMNS)))
        last = day.isoformat()
        write_run(spark, out, last, _with_positions(rekey_outputs(todo), reached))
    read = audit_table(spark, out).groupBy("run", "partition").agg(
        F.count("*").alias("records"), F.count_if(F.col("error").isNull()).alias("accepted"))
    numbers = [F.coalesce(c, F.lit(0)) for c in ("records", "accepted")]
    return (read_runs(spark, out, "positions", POSITIONS).join(read, ["run", "partition"], "left")
            .select(F.col("run").cast("date").alias("day"), "partition", "start_offset", F.col("committed_offset").alias("end_offset"),
                    numbers[0].alias("records"), numbers[1].alias("accepted"), (numbers[0] - numbers[1]).alias("rejected")))
