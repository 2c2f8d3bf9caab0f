"""Language identification in two steps: first the family, then the language within it.

A text is described by how often each sequence of three letters occurs in it.  Linear support
vector machines, one for each pair, vote for a family of languages; those trained on the
languages of that family then vote for one of them.  Machines for close languages thus learn
only what sets these apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, store

# Families of common languages; one that is not listed is a family of its own.
FAMILIES = {
    "Germanic": ["da", "de", "en", "is", "nl", "no", "sv"],
    "Romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "Slavic": ["bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "Baltic": ["lt", "lv"],
    "Finnic": ["et", "fi"],
    "Indo-Aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "Turkic": ["az", "kk", "tr", "uz"],
    "Semitic": ["ar", "he", "mt"],
}

# Answer for a text without letters.
UNDETERMINED = "und"

# Labelled texts that are learned from, for each language on average, and languages learned.
SAMPLE_PER_LANGUAGE = 500
MAX_LANGUAGES = 50

# Machines that Spark fits at the same time.
FITS_AT_ONCE = 4

# Letter sequences are counted in this many classes.
FEATURES = 1024

# Bytes and texts that are described at once.
_SLICE_BYTES = 1 << 20
_SLICE_TEXTS = 256


class Machine(NamedTuple):
    """A line between two classes: positive scores speak for ``yes``, others for ``no``."""

    yes: str
    no: str
    weights: np.ndarray
    offset: float


class LanguageModel(NamedTuple):
    """Machines between families, and machines between the languages of each family."""

    families: dict[str, list[str]]
    between: list[Machine]
    within: dict[str, list[Machine]]


def _letters() -> np.ndarray:
    """A class for each byte: letters without their case, 0 for other ASCII characters."""
    classes = np.arange(256, dtype=np.uint32)
    classes[65:91] = classes[97:123]
    classes[[b for b in range(128) if not chr(b).isalpha()]] = 0
    return classes


def described(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of :data:`FEATURES` numbers of unit length for ``texts``, a slice at a time.

    Long texts are read in pieces, so memory does not grow with them.  Each text is taken to
    stand between two spaces; a null text has only zeros.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data, classes = np.frombuffer(data or b"", np.uint8), _letters()
    for first in range(0, len(texts), _SLICE_TEXTS):
        ends = offsets[first:first + _SLICE_TEXTS + 1]
        counts = np.zeros((len(ends) - 1) * FEATURES)
        for begin in range(int(ends[0]), int(ends[-1]), _SLICE_BYTES):
            end = min(begin + _SLICE_BYTES, int(ends[-1]))
            at = np.arange(begin, end)
            text = np.searchsorted(ends, at, "right") - 1
            here = classes[data[begin:end]]
            before, after = np.zeros_like(here), np.zeros_like(here)
            before[1:], after[:-1] = here[:-1], here[1:]
            if begin > ends[0]:
                before[0] = classes[data[begin - 1]]
            if end < ends[-1]:
                after[-1] = classes[data[end]]
            before[at == ends[text]] = 0
            after[at + 1 == ends[text + 1]] = 0
            mixed = (before * np.uint32(0x9E3779B1) ^ here * np.uint32(0x85EBCA77) ^ after * np.uint32(0xC2B2AE3D))
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            inside = (here > 0)
            counts += np.bincount(text[inside] * FEATURES + (mixed[inside] % np.uint32(FEATURES)), minlength=len(counts))
        rows = np.sqrt(counts.reshape(-1, FEATURES))
        yield rows / np.maximum(np.sqrt((rows * rows).sum(1, keepdims=True)), 1e-9)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for rows in described(batch["text"]):
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * FEATURES, rows.ravel())
            yield pa.RecordBatch.from_arrays([batch["lang"].slice(done, len(rows)), lists], ["lang", "features"])
            done += len(rows)


def _machine(rows: DataFrame, yes: str, no: str, classes: dict[str, list[str]]) -> Machine:
    """Spark's linear support vector machine between two of ``classes``, which are lists of languages."""
    labelled = rows.filter(F.col("lang").isin(classes[yes] + classes[no])).select(
        "features", F.col("lang").isin(classes[yes]).cast("double").alias("label"))
    fitted = LinearSVC(maxIter=20, regParam=1e-4, standardization=False).fit(labelled)
    return Machine(yes, no, fitted.coefficients.toArray(), fitted.intercept)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns from ``labelled`` (doc_id, text, lang), of which it draws a sample by doc_id.

    The sample has about ``per_language`` texts of each of the :data:`MAX_LANGUAGES` most
    frequent languages, all if there are fewer; the machines are fitted by Spark.  Rows without a doc_id,
    text, letter or language are not learned from; repeated doc_ids count once.
    """
    usable = labelled.filter(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = (usable.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES).collect())
    if not counts:
        return LanguageModel({}, [], {})
    share = F.create_map(*[F.lit(x) for lang, n in counts for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    drawn = usable.filter(draw < F.coalesce(share[F.col("lang")], F.lit(0.0)))
    drawn = drawn.groupBy("doc_id").agg(F.min_by(F.struct("lang", "text"), F.struct("lang", "text")).alias("r")).select("r.lang", "r.text")
    rows = store(drawn.mapInArrow(_training_rows, "lang string, features array<double>"), "language-sample")
    rows = rows.select("lang", array_to_vector("features").alias("features"))
    family = {lang: name for name, langs in FAMILIES.items() for lang in langs}
    families: dict[str, list[str]] = {}
    for lang, _ in counts:
        families.setdefault(family.get(lang, f"only {lang}"), []).append(lang)
    groups = {None: families, **{name: {lang: [lang] for lang in langs} for name, langs in families.items()}}
    pairs = [(group, yes, no) for group, classes in groups.items() for yes, no in combinations(sorted(classes), 2)]
    with ThreadPool(FITS_AT_ONCE) as pool:
        fitted = pool.map(lambda pair: _machine(rows, pair[1], pair[2], groups[pair[0]]), pairs)
    found = {group: [m for (g, *_), m in zip(pairs, fitted) if g == group] for group in groups}
    return LanguageModel(families, found.pop(None), found)


def _winners(rows: np.ndarray, classes: list[str], machines: list[Machine]) -> tuple[np.ndarray, np.ndarray]:
    """For each row the index of the class with most votes, and the least margin it won by.

    Between classes with equal votes, the larger sum of scores decides.
    """
    votes, sums = np.zeros((2, len(rows), len(classes)))
    scores = rows @ np.array([m.weights for m in machines]).reshape(len(machines), FEATURES).T + [m.offset for m in machines]
    for m, score in zip(machines, scores.T):
        yes, no = classes.index(m.yes), classes.index(m.no)
        votes[:, yes] += score > 0
        votes[:, no] += score <= 0
        sums[:, yes] += score
        sums[:, no] -= score
    best = (votes + np.tanh(sums / len(classes)) / 4).argmax(1)
    margin = np.full(len(rows), np.inf)
    for m, score in zip(machines, scores.T):
        for name, sign in ((m.yes, 1), (m.no, -1)):
            mine = best == classes.index(name)
            margin[mine] = np.minimum(margin[mine], sign * score[mine])
    return best, margin


def _predictions(model: LanguageModel) -> Callable:
    names = sorted(model.families)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for rows in described(batch["text"]):
                family, margin = _winners(rows, names, model.between)
                found = np.empty(len(rows), object)
                for i in np.unique(family):
                    mine, members = np.flatnonzero(family == i), model.families[names[i]]
                    best, inner = _winners(rows[mine], members, model.within[names[i]])
                    found[mine] = np.array(members, object)[best]
                    margin[mine] = np.minimum(margin[mine], inner)
                langs.extend(found)
                scores.extend(1 / (1 + np.exp(-np.clip(margin, -50, 50))))
            letters = batch["has_letter"]
            none = pa.scalar(UNDETERMINED), pa.scalar(0.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.compute.if_else(letters, pa.array(x, t), other)
                                    for x, t, other in ((langs, pa.string(), none[0]), (scores, pa.float64(), none[1]))]],
                ["doc_id", "lang_pred", "score"])
    return predict


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (doc_id, text), from its whole text alone.

    ``score`` (0 to 1) says how clear the closest of the decisions for the language was; below
    0.5 another language won that one.  A null text, one without a letter, or a model that
    learned nothing gives ``und`` and 0.  Other columns are ignored; repeated rows give one row each.
    """
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.families:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", "text", letter.alias("has_letter")).mapInArrow(
        _predictions(model), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them, chosen by doc_id, is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.filter(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
