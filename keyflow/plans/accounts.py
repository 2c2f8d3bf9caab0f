"""Customers' payments over time: statements, bursts, restated days, and payments to review.

A hot customer can hold a large share of all payments, so running figures are taken over
ranges of the whole order and carried from range to range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.operators import add_range_bucket, broadcast_if_small, connected_components, running_aggregate
from keyflow.plans.payments import decode_payments, distinct_decoded, named, txn_header_names, utc_day
from keyflow.plans.topics import with_prior_max
from keyflow.session import job_dir
from keyflow.sources import Data, read_records, write_and_read

SEQ = ["timestamp", "partition", "offset"]
HOUR_MICROS = 3_600_000_000


def txn_statement(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """Every accepted payment of each customer in record-time order, numbered from 1, with
    the customer's running balance after it."""
    out = out_dir or job_dir(spark, "txn_statement")
    payments = distinct_decoded(spark, data_dir, named(), "timestamp", "txn").select(
        *SEQ, "txn.name", "txn.amount", F.lit(1).cast("long").alias("one"))
    payments = write_and_read(spark, payments, f"{out}/decoded")  # counted, sampled and sorted from here
    ranged = add_range_bucket(payments, SEQ, f"{out}/payments")
    numbered = running_aggregate(ranged, ["name"], SEQ, "_bucket", "one", "payment_no")
    return running_aggregate(numbered, ["name"], SEQ, "_bucket", "amount", "balance").select(
        "partition", "offset", "name", "timestamp", "payment_no", "amount", "balance")


def txn_busiest_hour(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """Each customer's hour with the most payments; the earliest such hour on ties.

    An hour begins at one of the customer's payments.  Its payments are those before its
    end less those before its start, so one running count over starts and ends serves all
    hours, however many payments one of them holds.
    """
    out = out_dir or job_dir(spark, "txn_busiest_hour")
    instants = write_and_read(spark, distinct_decoded(spark, data_dir, named(), "timestamp", "txn").groupBy(
        F.col("txn.name").alias("name"), F.unix_micros("timestamp").alias("at")).agg(
        F.count("*").alias("n"), F.sum("txn.amount").alias("amount")), f"{out}/instants")
    # An end sorts before a payment at the same instant; neither counts itself.
    points = instants.select("name", "at", F.lit(1).alias("starts"), "n", F.col("at").alias("hour")).union(
        instants.select("name", F.col("at") + HOUR_MICROS, F.lit(0), F.lit(0).cast("long"), "at"))
    order = ["at", "starts", "name"]
    before = running_aggregate(add_range_bucket(points, order, f"{out}/points"), ["name"], order, "_bucket",
                               "n", "before", inclusive=False)
    hours = before.groupBy("name", "hour").agg(
        F.sum(F.when(F.col("starts") == 1, -F.col("before")).otherwise(F.col("before"))).alias("txns"))
    busiest = hours.groupBy("name").agg(F.max(F.struct("txns", (-F.col("hour")).alias("first"))).alias("b")).select(
        "name", (-F.col("b.first")).alias("hour"), "b.txns")
    busiest = write_and_read(spark, busiest, f"{out}/busiest")
    inside = instants.join(broadcast_if_small(busiest), "name").filter(
        (F.col("at") >= F.col("hour")) & (F.col("at") < F.col("hour") + HOUR_MICROS))
    return inside.groupBy("name", "hour", "txns").agg(F.sum("amount").alias("total")).select(
        "name", F.timestamp_micros("hour").alias("from_ts"), "txns", "total")


def txn_daily_restated(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """Payments and amount of each UTC day as first closed, and as corrected by late records.

    ``known_on`` is the day whose run reads the record: the latest date among the timestamps
    at its own and all lower offsets of its partition, rejected records included.  The totals
    cover everything known of the day by then.
    """
    out = out_dir or job_dir(spark, "txn_daily_restated")
    payments = decode_payments(read_records(spark, data_dir, schemas.TXN_RECORDS)).select(
        "topic", "partition", "offset", "timestamp", F.col("txn.error").isNull().alias("accepted"), "txn.amount")
    known = F.timestamp_micros(F.greatest("ts", "prior_max"))
    days = with_prior_max(payments, out, ["accepted", "amount"]).filter("accepted").groupBy(
        utc_day(F.col("timestamp")).alias("day"), utc_day(known).alias("known_on")).agg(
        F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    so_far = Window.partitionBy("day").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)  # a row for each day
    return days.select("*", F.sum("payments").over(so_far).alias("payments_total"), F.sum("amount").over(so_far).alias("amount_total"))


def medians(rows: DataFrame, value: str, path: str) -> DataFrame:
    """(name, median) of ``value`` for each name of ``rows``, which also hold ``total``, the name's row count.

    Equal values are counted first, and the middle is found by running counts over ranges of
    the values, so no task holds all values of one name.
    """
    counts = write_and_read(rows.sparkSession, rows.groupBy("name", "total", value).agg(F.count("*").alias("n")), f"{path}/counts")
    order = [value, "name"]
    ranged = add_range_bucket(counts, order, f"{path}/ranged")
    upto = running_aggregate(ranged, ["name"], order, "_bucket", "n", "upto")
    middle = upto.filter("upto >= (total + 1) div 2 and upto - n < total div 2 + 1")  # one value or two
    return middle.groupBy("name").agg((F.min(value) / 2 + F.max(value) / 2).alias("median"))


def txn_unusual_amounts(spark: SparkSession, data_dir: Data, k: float = 10, min_payments: int = 10,
                        out_dir: str | None = None) -> DataFrame:
    """Payments more than ``k`` times as far from the customer's median as is usual for them.

    ``usual`` is the median of the customer's amounts and ``spread`` the median distance from
    it.  Customers with fewer than ``min_payments`` payments are left out.
    """
    out = out_dir or job_dir(spark, "txn_unusual_amounts")
    payments = write_and_read(spark, distinct_decoded(spark, data_dir, named(), "txn").select(
        "partition", "offset", "txn.name", "txn.amount"), f"{out}/payments")
    regular = payments.groupBy("name").agg(F.count("*").alias("total")).filter(F.col("total") >= min_payments)
    # Figures by customer are stored before they are joined, so that Spark can split a hot customer.
    payments = payments.join(write_and_read(spark, regular, f"{out}/regular"), "name")
    usual = write_and_read(spark, medians(payments, "amount", f"{out}/amounts"), f"{out}/usual")
    payments = payments.join(usual.withColumnRenamed("median", "usual"), "name").withColumn("distance", F.abs(F.col("amount") - F.col("usual")))
    spread = write_and_read(spark, medians(payments, "distance", f"{out}/distances"), f"{out}/spread")
    return payments.join(spread.withColumnRenamed("median", "spread"), "name").filter(
        F.col("distance") > k * F.col("spread")).select("partition", "offset", "name", "amount", "usual", "spread")


def txn_name_disputes(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """Customers whose payments may be booked under each other's names, in groups to settle together.

    A payment whose ``name`` header and payload name two customers links them.  ``group_name``
    is the least name reachable over links; ``payments`` and ``amount`` cover the disputed
    payments that carry the name.
    """
    out = out_dir or job_dir(spark, "txn_name_disputes")
    disputed = write_and_read(spark, txn_header_names(spark, data_dir).filter("header_name <> payload_name"), f"{out}/disputed")
    figures = disputed.select(F.explode(F.array("header_name", "payload_name")).alias("name"), "amount").groupBy("name").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    groups = connected_components(disputed.select(F.col("header_name").alias("a"), F.col("payload_name").alias("b")))
    return figures.join(groups, F.col("name") == F.col("node")).select("name", F.col("component").alias("group_name"), "payments", "amount")
