"""Results over whole tables, with their digests, against plain Python."""

import re
from base64 import b32encode
from collections import defaultdict
from hashlib import sha1, sha256

import pytest

from keyflow.llm import benchmark_overlap, near_duplicates, quality_rules, warc
from keyflow.llm.tables import read_table
from tests.llm import test_quality_rules
from tests.llm.corpus import documents, words
from tests.llm.test_benchmark_overlap import WORD, fold


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def texts(spark, tables):
    return {r[0]: r[1] for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()}


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def test_benchmark_contamination(spark, tables):
    windows = defaultdict(lambda: defaultdict(set))
    for item, text in read_table(spark, tables, "benchmark").select("item_id", "text").collect():
        w = re.findall(WORD, fold(text))
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[n][tuple(w[i:i + n])].add(str(item))
    expected = {}
    for i, text in texts(spark, tables).items():
        w, hit, items = re.findall(WORD, fold(text)), set(), set()
        for n, known in windows.items():
            for at in range(len(w) - n + 1):
                if found := known.get(tuple(w[at:at + n])):
                    hit |= {*range(at, at + n)}
                    items |= found
        expected[i] = (len(w), len(hit), len(items), digest(sorted(items)), bool(hit))
    found = benchmark_overlap.benchmark_contamination(spark, tables).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and any(e[-1] for e in expected.values())


def test_archived_pages(spark, tables):
    pages = [(i, (html or "").encode()) for i, html in read_table(spark, tables, "pages").select("page_id", "html").collect()]
    stored = {}
    for i, payload in pages:
        stored[payload] = max(i, stored.get(payload, i))
    expected = {(i, len(p), b32encode(sha1(p).digest()).decode(), "response" if stored[p] == i else "revisit",
                 None if stored[p] == i else stored[p]) for i, p in pages}
    found = warc.archived_pages(spark, tables).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(found) == len(pages) and {tuple(r) for r in found} == expected


def test_document_quality(spark, tables):
    found = {r.doc_id: r for r in quality_rules.document_quality(spark, tables).collect()}
    for i, text in texts(spark, tables).items():
        expected = test_quality_rules.brute(text)
        assert tuple(found[i][m] for m in quality_rules.METRICS) == expected
        assert found[i].base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (found[i].base_failed and found[i].kept)


def test_one_document_of_each_group_stays(spark):
    text, other = " ".join(words(1, 200)), " ".join(words(2, 200))
    docs = documents(spark, [(5, text), (3, text + " more"), (9, text), (4, other), (4, other), (None, text), (6, None), (7, "")])
    kept = near_duplicates.distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 4, 4, 6, 7, None]
