"""Word counting over text-line records.

A word is made by reading the record value as UTF-8 (invalid bytes become
U+FFFD), lower-casing it with the locale-independent full mapping and splitting
it at single spaces only.  Export copies of one record count once; producer
resends at new offsets count again.

Plan shape: scan -> drop copies (exchange on the record id) -> ``explode`` ->
partial count -> exchange on word -> final count.  Common words are hot keys,
but partial aggregation turns them into one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.functions import (bytes_to_count, count_to_bytes, lower_text, space_tokens,
                               utf8_text)
from keyflow.operators import (approx_distinct, broadcast_if_small, current_commits, distinct_records,
                               split_at_commits)
from keyflow.session import job_dir
from keyflow.sources import Data, read_offset_commits, read_records, write_and_read, write_table

def record_tokens(records: DataFrame) -> DataFrame:
    """Token arrays of text records with a non-null value, one row per record."""
    text = lower_text(utf8_text(F.col("value")))
    return (records.filter(F.col("value").isNotNull())
            .select("topic", "partition", "offset", space_tokens(text).alias("tokens")))


def tokens(records: DataFrame) -> DataFrame:
    """One row per token: partition, offset, position (0-based) and word."""
    return (record_tokens(records)
            .select("partition", "offset", F.posexplode("tokens").alias("position", "word"))
            .withColumn("position", F.col("position").cast("int")))


def count_words(records: DataFrame) -> DataFrame:
    """(word, count) over records that are already free of copies."""
    return (record_tokens(records).select(F.explode("tokens").alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_counts(spark: SparkSession, data_dir: Data) -> DataFrame:
    """(word, count) over all text-line records, copies counted once."""
    lines = read_records(spark, data_dir, schemas.LINE_RECORDS).select(
        "topic", "partition", "offset", "value")
    return count_words(distinct_records(lines))


def word_count_by_feed(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Word counts per feed: the text-line record key as UTF-8 text, null when the
    record has no key.  Words are made exactly as in :func:`word_count`."""
    lines = read_records(spark, data_dir, schemas.LINE_RECORDS).select(
        "topic", "partition", "offset", "key", "value")
    text = lower_text(utf8_text(F.col("value")))
    words = (distinct_records(lines).filter(F.col("value").isNotNull())
             .select(utf8_text(F.col("key")).alias("feed"), F.explode(space_tokens(text)).alias("word")))
    return words.groupBy("feed", "word").agg(F.count(F.lit(1)).alias("count"))


def feed_distinctive_words(spark: SparkSession, data_dir: Data, k: int = 20,
                           out_dir: str | None = None) -> DataFrame:
    """The ``k`` words that set each feed's lines apart from all other text, by the
    log-likelihood ratio of their counts.  Lines without a key count as other text."""
    out = out_dir or job_dir(spark, "feed_distinctive_words")
    counts = write_and_read(spark, word_count_by_feed(spark, data_dir), f"{out}/counts")
    feeds = counts.filter(F.col("feed").isNotNull()).groupBy("feed").agg(F.sum("count").alias("c"))
    words = counts.groupBy("word").agg(F.sum("count").alias("everywhere"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    a, b, c = F.col("count"), F.col("everywhere") - F.col("count"), F.col("c")
    share = F.col("everywhere") / F.lit(float(total))
    other = F.when(b > 0, b * F.log(b / ((F.lit(total) - c) * share))).otherwise(F.lit(0.0))
    exact = lambda x: x.cast("decimal(19,0)")  # products of two counts can exceed a long
    scored = (counts.join(words, "word").join(broadcast_if_small(feeds), "feed")
              .filter(exact(a) * exact(F.lit(total)) > exact(c) * exact(F.col("everywhere")))
              .select("feed", "word", "count", (2 * (a * F.log(a / (c * share)) + other)).alias("score")))
    rank = F.row_number().over(Window.partitionBy("feed").orderBy(F.col("score").desc(), "word"))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k).select("feed", "rank", "word", "count", "score")


def word_phrases(spark: SparkSession, data_dir: Data, min_count: int = 5, out_dir: str | None = None) -> DataFrame:
    """Pairs of neighbouring words that occur together more often than chance would have it.

    ``lift`` is how many times more often, given how many pairs begin with ``word`` and how
    many end with ``next_word``.  The empty word separates its neighbours; pairs overlap.
    """
    out = out_dir or job_dir(spark, "word_phrases")
    lines = read_records(spark, data_dir, schemas.LINE_RECORDS).select("topic", "partition", "offset", "value")
    tokens = F.col("tokens")
    pair = F.explode(F.transform(tokens, lambda word, i: F.struct(word.alias("word"), F.get(tokens, i + 1).alias("next_word"))))
    pairs = record_tokens(distinct_records(lines)).select(pair.alias("p")).select("p.*").filter("word <> '' and next_word <> ''")
    counts = write_and_read(spark, pairs.groupBy("word", "next_word").agg(F.count("*").alias("count")), f"{out}/pairs")
    total = counts.agg(F.sum("count")).first()[0] or 0
    begin = write_and_read(spark, counts.groupBy("word").agg(F.sum("count").alias("begins")), f"{out}/begins")
    end = write_and_read(spark, counts.groupBy("next_word").agg(F.sum("count").alias("ends")), f"{out}/ends")
    exact = lambda x: x.cast("decimal(19,0)")  # products of two counts can exceed a long
    together, chance = exact(F.col("count")) * exact(F.lit(total)), exact(F.col("begins")) * exact(F.col("ends"))
    return (counts.filter(F.col("count") >= min_count).join(begin, "word").join(end, "next_word").filter(together > chance)
            .select("word", "next_word", "count", (together.cast("double") / chance.cast("double")).alias("lift")))


def counts_as_records(counts: DataFrame) -> DataFrame:
    """Counts as output records: UTF-8 word key, 8-byte big-endian count value."""
    return counts.select(F.encode("word", "UTF-8").alias("key"),
                         count_to_bytes(F.col("count")).alias("value"))


def records_as_counts(records: DataFrame) -> DataFrame:
    """The inverse of :func:`counts_as_records`."""
    return records.select(F.col("key").cast("string").alias("word"),
                          bytes_to_count(F.col("value")).alias("count"))


def word_count(spark: SparkSession, data_dir: Data, out_dir: str | None = None) -> DataFrame:
    """Count every word over all text-line records.

    Writes the counts as records keyed by word with an 8-byte count value and
    returns the written counts, decoded.
    """
    out = out_dir or job_dir(spark, "word_count")
    written = write_and_read(spark, counts_as_records(word_counts(spark, data_dir)), out)
    return records_as_counts(written)


def word_count_records(spark: SparkSession, data_dir: Data,
                       out_dir: str | None = None) -> DataFrame:
    """The word counts as output records (key = word bytes, value = 8-byte count)."""
    out = out_dir or job_dir(spark, "word_count_records")
    return write_and_read(spark, counts_as_records(word_counts(spark, data_dir)), out)


def line_tokens(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Every text-line record expanded into its ordered, lower-cased words."""
    lines = read_records(spark, data_dir, schemas.LINE_RECORDS).select(
        "topic", "partition", "offset", "value")
    return tokens(distinct_records(lines))


def top_words(spark: SparkSession, data_dir: Data, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: count descending, then word by code point.

    ``orderBy().limit(k)`` runs as a per-partition top-k followed by one merge of
    k rows per partition, so the full word table is never sorted.
    """
    top = word_counts(spark, data_dir).orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def approx_distinct_words(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate of the number of distinct words (bucketed HyperLogLog++ sketches).

    Copies cannot change a distinct count, so no copy removal is needed; only
    the small per-bucket sketches are shuffled.
    """
    lines = read_records(spark, data_dir, schemas.LINE_RECORDS)
    words = record_tokens(lines).select(F.explode("tokens").alias("word"))
    return approx_distinct(words, F.col("word"), "words")


def heavy_hitter_words(spark: SparkSession, data_dir: Data, phi: float = 0.001,
                       eps: float = 0.0001, out_dir: str | None = None) -> DataFrame:
    """Words making up at least ``phi`` of all tokens, with their counts.

    The counts come from the exact distributed word count, written once to the
    job folder; N is one scalar aggregate over that table.  Every reported count
    is exact (so within ``eps * N``) and the report holds exactly the words at or
    above ``phi * N``.
    """
    out = out_dir or job_dir(spark, "heavy_hitter_words")
    counts = write_and_read(spark, word_counts(spark, data_dir), f"{out}/counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.filter(F.col("count") >= F.lit(phi * total)).select(
        "word", F.col("count").cast("bigint").alias("est_count"))


def word_count_resume(spark: SparkSession, data_dir: Data, group_id: str = "word-tally",
                      out_dir: str | None = None) -> DataFrame:
    """Word count in two stages split at ``group_id``'s committed offsets.

    Stage one counts the records below each partition's current commit and
    stores the table with the positions it reached.  Stage two reads only the
    remaining records (all of a partition without a commit) and merges its counts
    into the stored table: existing words add, new words insert.
    """
    out = out_dir or job_dir(spark, "word_count_resume")
    lines = read_records(spark, data_dir, schemas.LINE_RECORDS).select(
        "topic", "partition", "offset", "value")
    positions = current_commits(read_offset_commits(spark, data_dir), group_id)
    positions = positions.filter(F.col("topic") == schemas.TEXT_TOPIC)
    before, after = split_at_commits(lines, positions, uncommitted="start")

    stored = write_and_read(spark, count_words(distinct_records(before)), f"{out}/stage1/counts")
    write_table(positions.select("topic", "partition", "committed_offset"),
                f"{out}/stage1/positions")

    fresh = count_words(distinct_records(after)).withColumnRenamed("count", "added")
    merged = (stored.join(fresh, "word", "full_outer")
              .select("word", (F.coalesce("count", F.lit(0)) + F.coalesce("added", F.lit(0)))
                      .cast("bigint").alias("count")))
    return write_and_read(spark, merged, f"{out}/stage2/counts")
