"""Length histograms against counting every document again for each limit."""

import os

import pytest

from keyflow.llm import token_counts
from tests.llm.corpus import documents, words


@pytest.mark.parametrize("lengths", [[], [0], [5], [3, 3, 0, 9000, 9000, 4096, 8192, None, 12, 70_000, 1]])
def test_suffix_sums(spark, lengths):
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    known = [n for n in lengths if n is not None]
    expected = {n: (known.count(n), sum(m >= n for m in known), sum(m for m in known if m >= n), sum(min(m, n) for m in known),
                    sum(m <= n for m in known) / len(known)) for n in known}
    assert {r[0]: tuple(r[1:]) for r in histogram.collect()} == {n: pytest.approx(e) for n, e in expected.items()}
    limits = [0, 4, 5000, 1 << 40]
    assert token_counts.truncated_totals(histogram, limits).first() == tuple(sum(min(m, n) for m in known) for n in limits)


def test_whole_texts_are_encoded(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = {1: None, 2: "", 3: "hello world", 4: "<|endoftext|>", 5: " ".join(words(1, 40_000)), 6: "hello world"}
    found = sorted(r[0] for r in token_counts.token_lengths(documents(spark, texts), file).collect())
    assert found[:4] == [0, 0, 2, 2] and found[4] > 1 and found[5] > 40_000
