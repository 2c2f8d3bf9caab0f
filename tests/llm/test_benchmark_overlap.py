"""Benchmark passages against trying every window at every place."""

import random
import re

import pytest

from keyflow.llm import benchmark_overlap as overlap
from tests.llm.corpus import documents, words

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(text, items, size=10):
    w, hit, ids = re.findall(WORD, fold(text)), set(), set()
    for item, passage in items:
        p = re.findall(WORD, fold(passage))
        n = min(size, len(p))
        for window in [p[i:i + n] for i in range(len(p) - n + 1)] if n else []:
            for at in range(len(w) - n + 1):
                if w[at:at + n] == window:
                    hit |= {*range(at, at + n)}
                    ids |= {str(item)} - {"None"}
    return len(w), len(hit), len(ids), sorted(ids)


def test_hits_and_offsets_match_plain_python(spark):
    rng = random.Random(4)
    items = [(i, " ".join(words(i, rng.choice([3, 10, 14, 40])))) for i in range(25)]
    items += [(None, " ".join(words(90, 12))), (7, " ".join(words(91, 12))), (98, None), (99, " - "), (100, "Ünique")]
    rows = [None, "", "...", items[3][1], "ünique"]
    for i in range(60):
        parts = [rng.choice(words(500 + i, 9)) for _ in range(rng.randint(0, 60))]
        for _, p in rng.sample(items, 3):
            p = (p or "").split()
            begin = rng.randint(0, len(p))
            at = rng.randint(0, len(parts))
            parts[at:at] = p[begin:begin + rng.choice([8, 10, 12, 50])]
        rows.append(rng.choice([" ", ", é-\n", "\U0001f600 "]).join(w.title() if rng.random() < 0.2 else w for w in parts))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in overlap.benchmark_overlap(documents(spark, dict(enumerate(rows))), benchmark).collect()}
    for i, text in enumerate(rows):
        r, expected = found[i], brute(text, items)
        assert (r.n_words, r.n_hit, r.n_items, r["items"]) == expected
        marked = [len(re.findall(WORD, fold(text[s.start:s.end]))) for s in r.spans]
        assert sum(marked) == expected[1]
        assert all(re.fullmatch(WORD + "(?s:.*)" + WORD + "|" + WORD, fold(text[s.start:s.end])) for s in r.spans)


def test_clean_documents_stay_and_empty_tables_work(spark):
    passage = " ".join(words(1, 12))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents(spark, [(1, "x " + passage), (2, "clean"), (2, "clean"), (None, None)])
    kept = overlap.uncontaminated_documents(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 2]
    assert overlap.benchmark_overlap(docs.limit(0), benchmark).collect() == []
    assert {r.n_hit for r in overlap.benchmark_overlap(docs, benchmark.limit(0)).collect()} == {0}


def test_too_large_a_benchmark_is_refused(spark, monkeypatch):
    monkeypatch.setattr(overlap, "MAX_BENCHMARK_BYTES", 10)
    with pytest.raises(ValueError, match="at most 10"):
        overlap.benchmark_overlap(documents(spark, {1: "a"}), spark.createDataFrame([(1, "x" * 11)], "item_id long, text string"))
