"""Token ids against the model's own encoder, and exact round trips."""

import os
import random

import pytest
import sentencepiece

from keyflow.llm.sentencepiece_tokens import decode, default_model, encode, encode_segments, read_pieces
from tests.llm.corpus import documents, words


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def texts():
    rng = random.Random(6)
    out = [None, "", " ", "  a  b ", "\n", "\n\n x", "a\tb", "é ß ñandú Straße", "日本語のテキスト", "\U0001f600!", "<s> </s> <0x41>", "a\x00b",
           "a" * 5000, "ab" * 3000, " " * 300, "x y　z", "http://example.com/a?b=c&d", "0123456789" * 20]
    alphabet = "abcdefghiklmnoprstuvwxyzABCE0123 .,-_\n'éüß语"
    out += ["".join(rng.choices(alphabet, k=rng.randint(1, 400))) for _ in range(200)]
    return [*out, "".join(rng.choices("etaoinshr", k=20_000)), " ".join(words(2, 30_000))]


def test_ids_match_the_models_encoder_and_decode_to_the_text(spark, model):
    rows = dict(enumerate(texts()))
    docs = documents(spark, [*rows.items(), (3, rows[3])]).withColumnRenamed("lang", "decoded")
    found = decode(encode(docs, default_model()), default_model()).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert r.token_ids == (None if r.text is None else model.encode(r.text)), repr(r.text)[:80]
        assert r.decoded == r.text and r.n_chars == (None if r.text is None else len(r.text))
    assert encode(docs.limit(0), default_model()).collect() == []


def test_real_words_match_the_models_encoder(model, data_root):
    import pyarrow.parquet as pq
    column = pq.read_table(os.path.join(data_root, "sf0.001", "documents.parquet"))["text"].to_pylist()
    segments = sorted({"▁" + w for t in column if t for w in t.split()})
    expected = [model.encode(s[1:]) for s in segments]
    ids, sizes = encode_segments(segments, read_pieces(default_model()))
    assert ids.tolist() == [i for e in expected for i in e] and sizes.tolist() == [len(e) for e in expected]


def test_broken_bytes_are_replaced(spark, model):
    tokens = spark.createDataFrame([([model.piece_to_id("<0xC3>")],), ([],), (None,)], "token_ids array<int>")
    assert [r.decoded for r in decode(tokens, default_model()).collect()] == ["�", "", None]
