"""Language identification on texts made up from a few syllables of each language."""

import random

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm import language_id
from tests.llm.corpus import DOCUMENTS

SYLLABLES = {
    "en": "the ing tion and er ly wh sh ou th", "de": "sch ein ung der ich und zu ü ge keit",
    "fr": "eau ou é qu tion les è ment oi aux", "es": "ción que el la ar os ñ ue dad ll",
    "xx": "ka lo mi pu to ne ri wa so hu",
}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, lang, rng.randint(5, 60)), lang, "s", 0) for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    odd = [(None, "the", "en", None, None), (900, None, "en", None, None), (901, "123", "de", None, None), (902, "the", None, None, None)]
    return spark.createDataFrame(rows + rows[:20] + odd, DOCUMENTS)


def test_held_out_texts_and_odd_ones(spark, labelled):
    model = language_id.train(labelled)
    assert sorted(model.families["Romance"]) == ["es", "fr"] and model.families["only xx"] == ["xx"]
    rng = random.Random(9)
    truth = [(i, lang) for i, lang in enumerate(sorted(SYLLABLES) * 40)]
    docs = [(i, text(rng, lang, 20), "en", "s", 0) for i, lang in truth]
    odd = [(1000, None), (1001, ""), (1002, "12 – 34!"), (1003, "é"), (1004, text(rng, "de", 200_000)), (1004, "x")]
    table = spark.createDataFrame(docs + [(i, t, None, None, None) for i, t in odd], DOCUMENTS)
    found = language_id.identify(table, model).collect()
    right = {(i, lang) for i, lang in truth} & {(r[0], r[1]) for r in found}
    assert len(right) >= 0.95 * len(truth) and len(found) == len(docs) + len(odd)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in found if r["doc_id"] in (1000, 1001, 1002)} == {"und"}
    assert {r["lang_pred"] for r in found if r["doc_id"] == 1003} <= set(SYLLABLES)
    assert "de" in {r["lang_pred"] for r in found if r["doc_id"] == 1004}


def test_nothing_or_one_language_to_learn(spark, labelled):
    docs = spark.createDataFrame([(1, "the"), (2, None)], "doc_id long, text string")
    assert {tuple(r) for r in language_id.identify(docs, language_id.train(labelled.limit(0))).collect()} == {(1, "und", 0.0), (2, "und", 0.0)}
    only = language_id.train(labelled.filter("lang = 'fr'"))
    assert {tuple(r)[:2] for r in language_id.identify(docs, only).collect()} == {(1, "fr"), (2, "und")}


def test_pieces_of_a_long_text_count_alike(monkeypatch):
    texts = pa.array(["Étrange, the  end", "", None, "a", "ab" * 50])
    whole = np.concatenate(list(language_id.described(texts)))
    monkeypatch.setattr(language_id, "_SLICE_BYTES", 7)
    monkeypatch.setattr(language_id, "_SLICE_TEXTS", 2)
    assert np.allclose(np.concatenate(list(language_id.described(texts))), whole)
    assert np.allclose((whole ** 2).sum(1), [1, 0, 0, 1, 1])
