"""Small corpora for the tests; every text here is made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    """``n`` made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]


def documents(spark: SparkSession, texts: dict | list, source: str = "site") -> DataFrame:
    """A documents table from {doc_id: text} or [(doc_id, text)]."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame(
        [(i, t, None, source, None if t is None else len(t)) for i, t in pairs], DOCUMENTS)
