"""Token counts of a corpus under every context limit, from one exact length histogram."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, store
from keyflow.operators.ordered import running_aggregate

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Lengths per range of the suffix sums.
RANGE_LENGTHS = 4096


def token_lengths(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(n_tokens) of every whole text; a null text has none.

    ``ranks_file`` is a vocabulary of base64 tokens with their ranks.  It is read where the
    job starts and sent to the tasks (a few MB), so the workers need no copy of it.
    """
    with open(ranks_file, "rb") as f:
        vocabulary = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            lengths = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column(0)]
            yield pa.record_batch([pa.array(lengths, pa.int64())], ["n_tokens"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, with what a context limit of that length gives.

    * ``documents``: documents of exactly ``n_tokens`` tokens;
    * ``documents_from`` and ``tokens_from``: documents at least that long, and their tokens;
    * ``truncated_tokens``: the corpus total with every document cut to ``n_tokens``;
    * ``quantile``: the share of documents no longer than ``n_tokens``.

    Null lengths are ignored; no lengths give no rows.
    """
    counts = store(lengths.filter("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("documents")),
                   "token-counts")  # once: the texts are encoded behind it
    counts = counts.select("*", (F.col("n_tokens") * F.col("documents")).alias("tokens"), F.lit(0).alias("_all"),
                           (-F.floor(F.col("n_tokens") / RANGE_LENGTHS)).alias("_range"))
    order = [F.col("n_tokens").desc()]
    sums = running_aggregate(counts, ["_all"], order, "_range", "documents", "documents_from")
    sums = running_aggregate(sums, ["_all"], order, "_range", "tokens", "tokens_from")
    total = counts.agg(F.sum("documents").alias("_documents"), F.sum("tokens").alias("_tokens"))
    return sums.crossJoin(F.broadcast(total)).select(  # one row of totals
        "n_tokens", "documents", "documents_from", "tokens_from",
        (F.col("_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_tokens"),
        (1 - (F.col("documents_from") - F.col("documents")) / F.col("_documents")).alias("quantile"))


def truncated_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """One row with a column ``tokens_<limit>``: the corpus total at each context limit.

    Any limit is answered, also one that no document has as its length.
    """
    return histogram.agg(*[F.coalesce(F.sum(F.col("documents") * F.least("n_tokens", F.lit(n))), F.lit(0))
                           .alias(f"tokens_{n}") for n in limits])


def document_token_counts(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """The length histogram of ``documents``; the vocabulary defaults to one in TOKENIZER_DIR."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return length_histogram(token_lengths(read_table(spark, data_dir, "documents"), ranks_file))
