"""Passages that occur more than once in a corpus, from a sparse set of places.

A minimiser is a run of words whose hash is the least of its neighbourhood.  The choice
depends on the words alone, so two copies of a passage hold the same ones.  Those that occur
once are dropped at once.  The others are compared with all words around them: where these
agree too, the whole surroundings are repeated.  Where they differ, one place of each kind
is compared window by window with all others, so no copy hides behind more common ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, store
from keyflow.llm.wordhash import hashed_words, mix, span_hashes, window_hashes

MIN_WORDS = 50

_PLACE = "doc_id long, begin int, end int"


def minimisers(words: np.ndarray, size: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the ``size``-word runs that are least among ``reach`` successive ones.

    Any ``size + reach - 1`` words hold one, and two texts that share them share it.
    """
    names = window_hashes(words, size)
    if len(names) < reach:
        return np.zeros(0, np.int64), names[:0]

    def sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
        n, width, out = len(values) - reach + 1, 1, values
        while 2 * width <= reach:
            out, width = pick(out[:-width], out[width:]), 2 * width
        return pick(out[:n], out[reach - width:reach - width + n])

    least = np.pad(sliding(names, np.minimum), reach - 1)
    places = np.flatnonzero(sliding(least, np.maximum) == names)
    return places, names[places]


def _spans(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of words (doc_id, begin, end) that occur again, a document that holds them too, and
    whether they are ``later`` than the first copy by (doc_id, begin)."""
    size = min_words // 2 + 1
    reach = min_words - size + 1

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every minimiser with all windows that hold it: their words, and their hash and its place in them."""
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                out = []
                for row, a, b in words.rows():
                    at, names = minimisers(words.hashes[a:b], size, reach)
                    if len(at):
                        begin, end = np.maximum(at - reach + 1, 0), np.minimum(at + min_words, b - a)
                        around = mix(span_hashes(words.hashes[a:b], begin, end) + (at - begin).astype(np.uint64))
                        out.append((names.view(np.int64), around.view(np.int64),
                                    np.full(len(at), batch.column(0)[row].as_py()), begin.astype(np.int32), end.astype(np.int32)))
                if out:
                    yield pa.record_batch([np.concatenate(c) for c in zip(*out)], ["name", "around", "doc_id", "begin", "end"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every window of ``min_words`` words within the given places, once."""
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                out = []
                for row, a, b in words.rows():
                    found = window_hashes(words.hashes[a:b], min_words)
                    first = batch.column(2)[row].values.to_numpy()
                    last = batch.column(3)[row].values.to_numpy() - min_words
                    inside = np.zeros(len(found) + 1, np.int64)
                    np.add.at(inside, np.minimum(first, len(found)), 1)
                    np.add.at(inside, np.minimum(last + 1, len(found)), -1)
                    begin = np.flatnonzero(np.cumsum(inside)[:-1])
                    out.append((found[begin].view(np.int64), np.full(len(begin), batch.column(0)[row].as_py()), begin.astype(np.int32)))
                if out:
                    yield pa.record_batch([np.concatenate(c) for c in zip(*out)], ["name", "doc_id", "begin"])

    def copies(places: DataFrame, key: str) -> DataFrame:
        """Places whose ``key`` occurs again, each with the first one's document, or the last one's for the first."""
        held = places.groupBy(key).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "begin")).alias("first"),
                                       F.max("doc_id").alias("last")).filter("n > 1")
        held = store(held, "repeated-passages")  # apart from the join, so that Spark can split the places of a common key
        later = F.struct("doc_id", "begin") != F.col("first")
        other = F.when(later, F.col("first.doc_id")).otherwise(F.col("last"))
        return places.join(held, key).select("doc_id", "begin", "end", other.alias("other_doc_id"), later.alias("later"))

    kept = store(docs.mapInArrow(surroundings, f"name long, around long, {_PLACE}"), "repeated-passages")
    again = kept.groupBy("name").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("differ"))
    again = store(again.filter("n > 1"), "repeated-passages")
    places = store(kept.join(again, "name").select("around", "differ", "doc_id", "begin", "end"), "repeated-passages")
    one_each = places.filter("differ").groupBy("around").agg(F.min(F.struct("doc_id", "begin", "end")).alias("first"))
    one_each = one_each.groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("first.begin", "first.end")).alias("places"))
    near = docs.join(one_each, "doc_id").select("doc_id", "text", "places.begin", "places.end")
    near = store(near.mapInArrow(windows, "name long, doc_id long, begin int"), "repeated-passages")
    return copies(places, "around").union(copies(near.withColumn("end", F.col("begin") + min_words), "name"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per maximal repeated passage: doc_id, begin, end, n_words and other_doc_id.

    A passage is a run of ``min_words`` words or more that also occurs elsewhere, in another
    document or again in the same one.  ``begin`` and ``end`` (exclusive) count the document's
    words from 0; words are runs of characters other than white space, with A-Z lower-cased.
    ``other_doc_id`` is the least id among the documents it was matched with.  Passages that
    touch or overlap are one.

    Null, empty and shorter texts have none, and rows without a doc_id are left out.  Rows
    that share a doc_id are one document; if repeated exactly, they repeat each other.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return _joined(_spans(docs, min_words)).select(
        "doc_id", F.col("begin").cast("long"), F.col("end").cast("long"), (F.col("end") - F.col("begin")).cast("long").alias("n_words"), "other_doc_id")


def _joined(spans: DataFrame) -> DataFrame:
    """``spans`` with those that touch or overlap made one."""
    earlier = Window.partitionBy("doc_id").orderBy("begin", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    islands = spans.withColumn("starts", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("int"))
    islands = islands.withColumn("island", F.sum("starts").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("doc_id", "island").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.min("other_doc_id").alias("other_doc_id"))


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with their own columns and without the later copies of repeated passages.

    The copy in the document with the least doc_id stays, and in one document the first.  A cut
    reaches up to the next word, so the text around it stays as it was; ``n_chars``, if there,
    follows the new text.  Documents without a doc_id, or that share one, stay whole.
    """
    known = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shared = store(known.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1"), "repeated-passages")
    later = _joined(_spans(known, min_words).filter("later")).join(shared, "doc_id", "left_anti")
    cuts = store(later.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("cuts")), "repeated-passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for words in hashed_words(batch.column(1)):
                for row, a, b in words.rows():
                    data, rest, at = batch.column(1)[row].as_py().encode(), [], 0
                    for span in batch.column(2)[row].as_py():
                        rest.append(data[at:int(words.starts[a + span["begin"]])])
                        at = int(words.starts[a + span["end"]]) if a + span["end"] < b else len(data)
                    texts.append(b"".join([*rest, data[at:]]).decode())
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    changed = store(known.join(cuts, "doc_id").mapInArrow(cut, "doc_id long, text string"), "repeated-passages")
    changed = changed.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    text = F.when(F.col("_id").isNotNull(), F.col("_text")).otherwise(F.col("text"))
    fresh = {"text": text, "n_chars": F.when(F.col("_id").isNotNull(), F.length("_text").cast("long")).otherwise(F.col("n_chars"))
             if "n_chars" in docs.columns else None}
    return docs.join(changed, docs["doc_id"] == F.col("_id"), "left").select(
        *[fresh.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of 50 words or more in ``documents``."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
