"""Quality rules for documents, on their own text and on the record of their host.

Every rule is a column expression over the whole text.  A host whose documents mostly
fail a rule is rejected as a whole.  Hosts with few documents say little about
themselves, so their failure rates are shrunk towards the rate of all hosts, with a beta
prior fitted to the spread between hosts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import broadcast_narrow, read_table, store

# A host is rejected when its shrunk failure rate for one of the rules exceeds this.
MAX_HOST_FAILURE_RATE = 0.75

WORD_BREAK = r"[\x20\x09-\x0D]+"
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the array holds twice or more.

    Windows are compared by hash: sorted with their positions, equal ones are neighbours.
    """
    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 3, F.greatest(F.size(hashes) - 2, F.lit(0))), lambda third, i: F.struct(
            F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), third).alias("hash"), i.alias("at")))

    def repeated(ranked: Column) -> Column:
        return F.transform(F.filter(ranked, lambda w, i: (w["hash"] == F.get(ranked, i - 1)["hash"])
                                    | (w["hash"] == F.get(ranked, i + 1)["hash"])), lambda w: w["at"])

    def covered(starts: Column) -> Column:
        fresh = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(3)), F.lit(3)))
        return F.aggregate(fresh, F.lit(0).cast("long"), lambda total, n: total + n)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(hashes, lambda h: _let(F.sort_array(windows(h)), lambda r: _let(F.sort_array(repeated(r)), covered)))


def text_metrics(text: Column) -> Column:
    """A struct of counts over a whole text; a null text counts as an empty one.

    Words are runs of characters other than white space.  ``n_dup_lines`` counts the lines
    with a word that equal an earlier line.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(F.array_remove(F.split(text, WORD_BREAK, -1), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words")))


def rules() -> dict[str, Column]:
    """The rules by name, each true for a document that fails it, over :data:`METRICS`."""
    n_words = F.col("n_words")
    return {
        "too_short": n_words < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * n_words,
        "symbols": 10 * F.col("n_symbols") > n_words,
        "word_length": (F.col("word_chars") < 3 * n_words) | (F.col("word_chars") > 12 * n_words),
    }


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """(source, host_failure_rate, host_kept) for every host of ``judged``.

    ``judged`` has ``source`` and the counts of :data:`METRICS`.  The prior's strength comes
    from the variance between hosts beyond what chance would give; without any, every
    host gets the common rate.
    """
    names = rules()
    hosts = judged.filter("source is not null").groupBy("source").agg(
        F.count("*").alias("n"), *[F.sum(failed.cast("long")).alias(k) for k, failed in names.items()])
    prior = hosts.agg(
        F.avg(1 / F.col("n")).alias("_noise"), *[F.avg(F.col(k) / F.col("n")).alias(f"_{k}") for k in names],
        *[F.var_pop(F.col(k) / F.col("n")).alias(f"_var_{k}") for k in names])
    rates = []
    for k in names:
        mean = F.col(f"_{k}")
        spread = mean * (1 - mean)
        between = F.greatest(F.col(f"_var_{k}") - spread * F.col("_noise"), F.lit(1e-9))
        weight = F.greatest(spread / between - 1, F.lit(0.0))
        rates.append((F.col(k) + mean * weight) / (F.col("n") + weight))
    rate = F.greatest(*rates)
    return (hosts.crossJoin(F.broadcast(prior))  # one row of averages
            .select("source", rate.alias("host_failure_rate"), (rate <= max_rate).alias("host_kept")))


def quality_rules(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, the rules it fails, its host's rate and the verdict.

    ``base_failed`` is true for fewer than 50 words, or more than half of them in repeated
    three-word windows.  ``kept`` is false for those and for documents of rejected hosts.
    A null or empty text has no words and fails.  A document without a source is judged by
    its text alone.  Repeated rows are judged alike; other columns are ignored.
    """
    metrics = F.col("metrics")
    judged = store(docs.select(F.col("doc_id"), F.col("source").cast("string"), text_metrics(F.col("text")).alias("metrics"))
                   .select("doc_id", "source", *[metrics[m].alias(m) for m in METRICS]), "quality-rules")
    failed = rules()
    base = failed["too_short"] | failed["repetitive"]
    return judged.join(host_verdicts(judged), "source", "left").select(
        "doc_id", *METRICS, base.alias("base_failed"),
        (~base & F.coalesce("host_kept", F.lit(True))).alias("kept"),
        F.filter(F.array(*[F.when(f, k) for k, f in failed.items()]), lambda k: k.isNotNull()).alias("failed_rules"),
        "host_failure_rate")


def passing_documents(docs: DataFrame) -> DataFrame:
    """The documents that :func:`quality_rules` keeps, with their own columns.

    They are stored with their counts first, so every text is measured once.
    """
    measured = store(docs.select(F.struct("*").alias("document"), text_metrics(F.col("text")).alias("metrics"))
                     .select("document", "metrics.*"), "quality-rules")
    judged = measured.select(F.col("document.source").cast("string").alias("source"), *METRICS)
    rejected = broadcast_narrow(host_verdicts(judged).filter("not host_kept").select("source"))
    failed = rules()
    return (measured.filter(~(failed["too_short"] | failed["repetitive"]))
            .join(rejected, F.col("document.source") == F.col("source"), "left_anti").select("document.*"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over ``documents``, with each document's source as its host."""
    return quality_rules(read_table(spark, data_dir, "documents"))
