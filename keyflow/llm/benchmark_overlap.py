"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Every benchmark word gets a character of its own, so a window of ten words is a string of
ten characters and a document is scanned word by word in C.  Matches are mapped back to
character offsets in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import broadcast_narrow, read_table, store
from keyflow.llm.wordhash import NOT_ALPHANUMERIC, hashed_words

WINDOW_WORDS = 10

# The benchmark goes to every task, so its size is bounded; so is the set of code points.
MAX_BENCHMARK_BYTES = 32_000_000
MAX_BENCHMARK_WORDS = 0x10FFFF - 0x800 - 1

SCHEMA = ("doc_id {id}, n_words long, n_hit long, n_items long, items array<string>, "
          "spans array<struct<start:long,end:long>>")


def _characters(codes: np.ndarray) -> str:
    """One character per word code; code 0 is a word that no benchmark item has."""
    return np.where(codes >= 0xD800, codes + 0x800, codes).astype("<u4").tobytes().decode("utf-32-le")


def benchmark_windows(benchmark: DataFrame, window: int) -> tuple[np.ndarray, dict[str, set[str]]]:
    """The sorted word hashes of the benchmark, and its windows with the items that hold them."""
    size = benchmark.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {MAX_BENCHMARK_BYTES} can be sent to every task")
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).collect()
    found = list(hashed_words(pa.array([r.text for r in rows], pa.string()), NOT_ALPHANUMERIC))
    vocabulary = np.unique(np.concatenate([w.hashes for w in found] or [np.zeros(0, np.uint64)]))
    if len(vocabulary) > MAX_BENCHMARK_WORDS:
        raise ValueError(f"the benchmark has {len(vocabulary)} different words; at most {MAX_BENCHMARK_WORDS} can be told apart")
    windows = defaultdict(set)
    for words in found:
        text = _characters(np.searchsorted(vocabulary, words.hashes) + 1)
        for row, begin, end in words.rows():
            for at in range(begin, max(end - window, begin) + 1 if end > begin else begin):
                windows[text[at:min(at + window, end)]].update({rows[row].item_id} - {None})
    return vocabulary, dict(windows)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document with what it shares with the benchmark.

    Words are runs of digits, letters A-Z in either case and non-ASCII characters.  A
    benchmark item is cut into all runs of ``window`` words; an item of fewer words is one.
    ``n_hit`` counts the document's ``n_words`` words inside any occurrence of a run.
    ``items`` has the ids of the items they come from, ``n_items`` their number, and
    ``spans`` the character offsets (end exclusive) of the shared passages.

    Null and empty texts have no words.  An item without an id still marks words.
    Repeated documents are judged alike; other columns are ignored.
    """
    vocabulary, windows = benchmark_windows(benchmark, window)
    schema = SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, items = ahocorasick.Automaton(), []
        for text, ids in windows.items():
            automaton.add_word(text, (len(items), len(text)))
            items.append(ids)
        automaton.make_automaton()
        known = np.append(vocabulary, np.uint64(0xFFFFFFFFFFFFFFFF))
        for batch in batches:
            texts = batch.column(1)
            for words in hashed_words(texts, NOT_ALPHANUMERIC):
                place = np.searchsorted(vocabulary, words.hashes)
                codes = np.where(known[place] == words.hashes, place + 1, 0)
                # A 0 after each document keeps matches from running into the next one.
                scanned = _characters(np.insert(codes, words.ends, 0))
                matches = np.array([(end, *which) for end, which in automaton.iter(scanned)] if items else [], np.int64).reshape(-1, 3)
                row = np.searchsorted(words.ends + np.arange(len(words.ends)), matches[:, 0])
                last = matches[:, 0] - row
                change = np.zeros(len(codes) + 1, np.int64)
                np.add.at(change, last + 1 - matches[:, 2], 1)
                np.add.at(change, last + 1, -1)
                hit = np.cumsum(change[:-1]) > 0
                of_row = defaultdict(set)
                for r, which in np.unique(np.stack([row, matches[:, 1]], axis=1), axis=0).tolist():
                    of_row[words.first + r] |= items[which]
                out = []
                for r, begin, end in words.rows():
                    here = hit[begin:end]
                    ids = sorted(of_row.get(r, ()))
                    spans = passages(texts[r].as_py(), here, words.starts[begin:end], words.stops[begin:end]) if here.any() else []
                    out.append((end - begin, int(here.sum()), len(ids), ids, spans))
                columns = list(zip(*out))
                yield pa.record_batch([
                    batch.column(0).slice(words.first, len(out)), *[pa.array(c, pa.int64()) for c in columns[:3]],
                    pa.array(columns[3], pa.list_(pa.string())),
                    pa.array(columns[4], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["doc_id", "n_words", "n_hit", "n_items", "items", "spans"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def passages(text: str, hit: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[dict]:
    """Character offsets of each run of hit words, from the words' byte positions."""
    data, out, at, chars = text.encode(), [], 0, 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    for first, after in edges.reshape(-1, 2).tolist():
        span = []
        for byte in (int(starts[first]), int(stops[after - 1])):
            chars += len(data[at:byte].decode())
            at = byte
            span.append(chars)
        out.append({"start": span[0], "end": span[1]})
    return out


def uncontaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with their own columns.

    Rows that share a doc_id go together.  A document without an id is kept.
    """
    found = store(benchmark_overlap(docs, benchmark).filter("n_hit > 0").select("doc_id").distinct(),
                  "benchmark-overlap")  # texts are scanned once, not again for the join
    return docs.join(broadcast_narrow(found), "doc_id", "left_anti").select(*docs.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of ``documents`` shares with ``benchmark``, with a digest of the item ids."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
