"""Secrets in texts: three fixed forms, and values that are hard to guess.

A value that stands where a credential would is segmented into the parts a password
guesser tries: common words, dates, repeats, keyboard walks, and anything else character
by character.  The cheapest segmentation says how many guesses the value withstands, so
``password: changeme2024`` is no secret and ``pwd = "r7$Kq!vZ0w"`` is one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, store

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "guess"]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6

# A value in a credential's place, up to white space or a quote.
CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth|(?:api|access|private|secret)[_-]?key)"""
    r"""["']?[ \t]*[:=][ \t]*["']?([^\s"'<>]{8,})""", re.ASCII | re.IGNORECASE)

# Guesses (as a power of ten) from which a value counts as a secret.
MIN_LOG10_GUESSES = 11.0

# Words that a guesser takes from the documents, after the common ones below.
VOCABULARY_WORDS = 20_000

# Words that people put into passwords and placeholders, the most common first.
COMMON_WORDS = """password admin welcome login user test guest master secret hello love dragon monkey
sunshine princess football baseball shadow letmein changeme default example sample dummy placeholder
token access key pass root demo temp qwerty abc none null true false your my the new old www http https
com org net""".split()

# How far back a repeat or a walk may begin, other than at the start of its run.
INNER_STARTS = 12

KEY_ROWS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz"]
NEXT_KEYS = {pair for row in KEY_ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:])}

DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])(?:[-/._]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0?[1-9]|[12]\d|3[01])[-/._](?:0?[1-9]|1[0-2])[-/._](?:19|20)\d\d")


class Vocabulary(NamedTuple):
    """The guesses that each word takes, and the lengths that words have."""

    guesses: dict[str, int]
    lengths: list[int]


def vocabulary(words: list[str]) -> Vocabulary:
    """A vocabulary of ``words``, the first to be guessed first; repeated words keep their first place."""
    guesses = {w: i for i, w in reversed(list(enumerate(words, 2)))}
    return Vocabulary(guesses, sorted({len(w) for w in guesses}))


def frequent_words(docs: DataFrame, size: int = VOCABULARY_WORDS) -> list[str]:
    """The ``size`` most frequent words of three to twenty letters a-z over all texts, most frequent first.

    Only words that make up a share of 1 / (10 * size) of all are ranked.  There are at most
    10 * size of them however large the corpus is, so what reaches the driver is bounded.
    """
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).filter(F.length("word").between(3, 20))
    counts = store(words.groupBy("word").count(), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.filter(F.col("count") * 10 * size >= total)
    return [r["word"] for r in frequent.orderBy(F.desc("count"), "word").limit(size).collect()]


def log10_guesses(value: str, known: Vocabulary = vocabulary(COMMON_WORDS)) -> float:
    """The least number of guesses, as a power of ten, over all segmentations of ``value``.

    A word costs its rank, a date a day of two centuries, a repeat its character and
    length, a walk its first key and length, any other character the size of its class.
    Each part but the last costs a factor of two for being joined.  Time is linear in the
    length of the value.
    """
    text = value.encode().lower().decode()  # A-Z only, so offsets stay
    rank, sizes = known
    best = [0.0] + [float("inf")] * len(text)

    def reach(begin: int, end: int, guesses: float) -> None:
        best[end] = min(best[end], best[begin] + log10(guesses) + (log10(2) if begin else 0))

    repeat = walk = 0
    for i, c in enumerate(text):
        size = 10 if c.isdigit() else 26 if c.isalpha() and value[i] == c else 52 if c.isalpha() else 33
        best[i + 1] = min(best[i + 1], best[i] + log10(size))
        for n in sizes:
            if i + n <= len(text) and text[i:i + n] in rank:
                reach(i, i + n, rank[text[i:i + n]] * (1 if value[i:i + n] == text[i:i + n] else 2))
        if c.isdigit() and (date := DATE.match(text, i)):
            reach(i, date.end(), 365 * 200)
        if i and c != text[i - 1]:
            repeat = i
        if i and (text[i - 1], c) not in NEXT_KEYS:
            walk = i
        # A part may also begin inside a run, where a word or another run has ended.
        first = min(repeat, walk)
        for begin in {first, *range(max(first, i - INNER_STARTS), i - 1)} if i - first >= 2 else ():
            reach(begin, i + 1, 40 * (i + 1 - begin))
    return best[-1]


def secret_spans(text: str, known: Vocabulary = vocabulary(COMMON_WORDS)) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then in the order of :data:`KINDS`."""
    spans = [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    if ":" in text or "=" in text:
        spans += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
        fixed, i, covered = sorted(spans), 0, 0
        for m in CREDENTIAL.finditer(text):
            begin, end = m.span(1)
            while i < len(fixed) and fixed[i][0] <= begin:  # both lists go by their start
                covered, i = max(covered, fixed[i][1]), i + 1
            if end > covered and log10_guesses(m[1], known) >= MIN_LOG10_GUESSES:
                spans.append((begin, end, 3))
    return [(a, b, KINDS[k]) for a, b, k in sorted(spans, key=lambda s: (s[0], s[2]))]


def scan_secrets(docs: DataFrame, words: list[str] | None = None) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (start, end, kind).

    Offsets count characters of the whole text, the end exclusive.  ``assign`` is a value
    given to a password, secret, token or API key, ``access`` a cloud access key, ``hex`` a
    long hexadecimal run, and ``guess`` any other hard-to-guess value in a credential's
    place.  ``words`` are guessed after :data:`COMMON_WORDS`; the default is :func:`frequent_words`
    of ``docs``.  Null and empty texts have no spans; repeated rows and ids are judged alike;
    other columns are ignored.
    """
    known = vocabulary(COMMON_WORDS + (frequent_words(docs) if words is None else words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind"), s)) for s in secret_spans(t.as_py() or "", known)] for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
             "spans array<struct<start:long,end:long,kind:string>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in ``documents``: a count of each fixed kind, and the spans as ``kind:start:end``."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[count(k) for k in KINDS[:3]],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), count("guess"))
