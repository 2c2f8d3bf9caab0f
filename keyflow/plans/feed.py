"""A seeded, distributed generator of payment records, as a producer would send them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.functions import header_text, named_header, transaction_json
from keyflow.session import job_dir
from keyflow.sources import Data, read_records, write_and_read

# Amounts are whole numbers drawn from 0 up to this bound, exclusive.
AMOUNT_BOUND = 100


def header_names(payments: DataFrame, path: str) -> DataFrame:
    """Distinct non-empty texts of the first ``name`` header, numbered 0..m-1 in
    code-point order.

    Names are range-partitioned and sorted; each is numbered within its range
    partition, and a prefix sum over the per-partition counts (one row per
    partition) turns that into a global index.  The numbered partitions are
    written to ``path`` first so that both steps see the same ranges.
    """
    spark = payments.sparkSession
    names = (payments.select(header_text(named_header(F.col("headers"), "name")).alias("name"))
             .filter(F.col("name").isNotNull() & (F.col("name") != "")).distinct())
    ranged = names.repartitionByRange("name").withColumn("part", F.spark_partition_id())
    within = F.row_number().over(Window.partitionBy("part").orderBy("name")) - 1
    numbered = write_and_read(spark, ranged.withColumn("pos", within), f"{path}/numbered")
    sizes = numbered.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = F.coalesce(F.sum("size").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("part", before.alias("start")))
    return numbered.join(starts, "part").select("name", (F.col("start") + F.col("pos")).alias("idx"))


def _draw(seed: int, field: str, seq: F.Column, bound: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), seq), bound)


def generated_payments(ids: DataFrame, names: DataFrame, seed: int) -> DataFrame:
    """A payment record for each ``seq`` of ``ids``: a uniform name, a whole amount 0..99 and
    the generation time.

    Draws hash (seed, field, seq), so they depend neither on partitioning nor on whether
    ``ids`` is a table or a stream.  The name is found by an equi-join on its index.
    """
    m = names.count()
    if m == 0:
        raise ValueError("no customer names to draw from")
    now = F.date_format(F.localtimestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    rows = ids.select("seq", _draw(seed, "name", F.col("seq"), F.lit(m)).alias("idx"),
                      _draw(seed, "amount", F.col("seq"), F.lit(AMOUNT_BOUND)).cast("double").alias("amount"))
    joined = rows.join(names, "idx")
    return joined.select(
        "seq", F.lit(None).cast("binary").alias("key"),
        F.encode(transaction_json(F.col("name"), F.col("amount"), now), "UTF-8").alias("value"),
        F.array(F.struct(F.lit("name").alias("key"), F.encode("name", "UTF-8").alias("value")))
        .alias("headers"))


def generated_stream(spark: SparkSession, names: DataFrame, seed: int, rows_per_batch: int) -> DataFrame:
    """The same payments as an endless stream, ``rows_per_batch`` in each micro-batch."""
    source = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return generated_payments(source.select(F.col("value").alias("seq")), names, seed)


def transaction_feed(spark: SparkSession, data_dir: Data, n: int | None = None, seed: int = 42,
                     out_dir: str | None = None) -> DataFrame:
    """Generate a seeded payment feed from the names seen in payment headers.

    ``n`` defaults to the number of payment records read, so the feed grows with
    the input.  The rows are written as records to a folder and returned as written.
    """
    payments = read_records(spark, data_dir, schemas.TXN_RECORDS)
    out = out_dir or job_dir(spark, "transaction_feed")
    names = header_names(payments, f"{out}/names")
    if n is None:
        n = payments.select("topic", "partition", "offset").distinct().count()
    return write_and_read(spark, generated_payments(spark.range(n).toDF("seq"), names, seed), f"{out}/feed")
