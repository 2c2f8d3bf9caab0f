"""Removing repeated runs of lines: the first copy stays, later ones go.

The lines from one line of a document on are a suffix.  Lines that occur once cannot repeat
and drop out first.  The others' suffixes are ranked by prefix doubling: equal names for
their first 1, 2, 4 ... lines, each name made from two of half the length.  Suffixes with equal
names have that many lines in common, and two overlapping names cover any length between.

A repeated run of any length goes as a whole if it has enough words.  It is covered by its
shortest runs with enough words: one from every line on, and one up to every line.  So
common prefixes need not be followed further than that, however long the copies are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, store

# The words a repeated run must have: short lines also recur by chance.
MIN_RUN_WORDS = 10

_WORD = r"[^\x20\x09-\x0D]+"
_PLACE = ["doc", "version", "at"]


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines with words that occur more than once: place, line number, words and name."""
    lines = F.filter(F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(
        i.alias("no"), F.regexp_count(line, F.lit(_WORD)).alias("words"), F.xxhash64(line).alias("name"))), lambda x: x["words"] > 0)
    lines = store(docs.select("doc", "version", F.posexplode(lines).alias("at", "line")).select(*_PLACE, "line.*"), "repeated-lines")
    names = lines.groupBy("name").agg(F.count("*").alias("n")).filter("n > 1").select("name")
    return lines.join(store(names, "repeated-lines"), "name", "left_semi")


def _shortest_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` words from and up to every line: place, line numbers and name."""
    # A document's lines meet in one task, as they did in its row.  Repeated rows are one document.
    lines = _repeated_lines(docs).repartition("doc", "version").dropDuplicates(_PLACE)
    suffix = Window.partitionBy("doc", "version").orderBy("at")
    lines = lines.withColumn("total", F.sum("words").over(suffix)).withColumn(
        "lines", F.collect_list("no").over(suffix.rowsBetween(0, min_words - 1)))

    def ahead(column: str, k: int) -> Column:
        return F.lead(column, k).over(suffix) if k else F.col(column)

    size = 1
    lines = lines.withColumnRenamed("name", "first_1")
    while 2 * size <= min_words:  # a line has a word at least, so no shortest run is longer
        lines = lines.withColumn(f"first_{2 * size}", F.xxhash64(f"first_{size}", ahead(f"first_{size}", size)))
        size *= 2

    runs = []
    for n in range(1, min_words + 1):
        half = 1 << (n.bit_length() - 1)
        words = ahead("total", n - 1) - F.col("total") + F.col("words")
        whole = ahead("at", n - 1) == F.col("at") + n - 1  # no line that occurs once in between
        shortest = (words - F.col("words") < min_words) | (words - ahead("words", n - 1) < min_words)
        name = F.xxhash64(F.lit(n), f"first_{half}", ahead(f"first_{half}", n - half))
        runs.append(F.when(whole & (words >= min_words) & shortest, F.struct(F.lit(n).alias("n"), name.alias("name"))))
    found = lines.select(*_PLACE, "lines", F.array_compact(F.array(*runs)).alias("runs"))
    return found.select(*_PLACE, "lines", F.explode("runs").alias("run")).select(
        *_PLACE, F.slice("lines", F.lit(1), F.col("run.n")).alias("lines"), "run.name")


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key of their own: the id, and a hash that tells apart texts sharing it."""
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    return docs.select(F.struct("*").alias("document")).select(
        "document", text.alias("text"), F.coalesce(F.col("document.doc_id"), F.lit(-(1 << 63))).alias("doc"),
        F.xxhash64("document.doc_id", text).alias("version"))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Documents as ``document`` (all columns), with ``text`` after removal and ``removed_lines``.

    A line goes when it lies in a run of consecutive lines, however many, that has at least
    ``min_words`` words and an earlier copy: in a document with a smaller doc_id, or further
    up in the same one.  Lines without words are skipped in runs and always stay.  The first
    copy of every line stays somewhere.  ``removed_lines`` are line numbers from 0.

    A null text becomes an empty one.  Rows without a doc_id come first in the order.  Rows
    repeated with the same id and text are one document and stay alike.
    """
    keyed = _keyed(docs)
    runs = store(_shortest_runs(keyed, max(min_words, 1)), "repeated-lines")
    first = runs.groupBy("name").agg(F.count("*").alias("n"), F.min(F.struct(*_PLACE)).alias("first")).filter("n > 1")
    first = store(first, "repeated-lines")  # apart from the join, so that Spark can split the rows of a very common line
    gone = runs.join(first, "name").filter(F.struct(*_PLACE) != F.col("first")).select("doc", "version", F.explode("lines").alias("line"))
    gone = gone.groupBy("doc", "version").agg(F.sort_array(F.collect_set("line")).alias("removed"))

    lines, removed = F.split("text", "\n", -1), F.col("removed")
    edges = F.array_append(removed, F.size(lines))

    def kept(parts: Column) -> Column:
        """The lines between one removed line and the next."""
        before = lambda i: F.coalesce(F.get(removed, i - 1), F.lit(-1))
        return F.flatten(F.transform(edges, lambda edge, i: F.slice(parts, before(i) + 2, edge - before(i) - 1)))

    rest = F.array_join(F.transform(F.array(lines), kept)[0], "\n")
    return keyed.join(gone, ["doc", "version"], "left").select(
        "document", F.when(removed.isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.coalesce(removed, F.array().cast("array<int>")).alias("removed_lines"))


def documents_without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with their own columns and without repeated runs of lines.

    ``n_chars`` follows the new text.  A document of which no line with a word is left goes.
    """
    cleaned = remove_repeated_lines(docs)
    fresh = {"text": F.when(F.col("document.text").isNotNull(), F.col("text")), "n_chars": F.length("text").cast("long")}
    left = (F.size("removed_lines") == 0) | F.col("text").rlike(_WORD)
    return cleaned.filter(left).select(*[
        fresh.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without repeated runs of lines: doc_id, text and the lines removed."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "document.doc_id", "text", F.size("removed_lines").alias("n_removed"), "removed_lines")
