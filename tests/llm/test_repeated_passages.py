"""Repeated passages against comparing every window of words."""

import random
from collections import defaultdict

import numpy as np

from keyflow.llm.repeated_passages import minimisers, repeated_passages, without_repeated_passages
from tests.llm.corpus import documents, words


def brute(rows, least):
    places = defaultdict(list)
    for i, t in rows:
        w = (t or "").lower().split()
        for at in range(len(w) - least + 1):
            places[tuple(w[at:at + least])].append((i, at))
    covered = defaultdict(set)
    for found in places.values():
        for i, at in found if len(found) > 1 else []:
            covered[i] |= {*range(at, at + least)}
    out = set()
    for i, c in covered.items():
        starts = sorted(x for x in c if x - 1 not in c)
        out |= {(i, s, next(e for e in range(s, s + len(c) + 1) if e not in c)) for s in starts}
    return out


def corpus(seed):
    rng = random.Random(seed)
    shared = [words(1000 + i, n) for i, n in enumerate([49, 50, 51, 60, 130, 700])]
    rows = []
    for i in range(60):
        text = words(seed * 100 + i, rng.randint(0, 200))
        for part in rng.sample(shared, rng.choice([0, 0, 1, 2])):
            at = rng.randint(0, len(text))
            text[at:at] = part
            text.insert(at, f"mark{i}"), text.insert(at + len(part) + 1, f"mark{i}")
        rows.append((i, " ".join(text).replace("a", rng.choice("aA"))))
    return rows + [(90, None), (91, ""), (92, rows[3][1]), (93, rows[3][1]), (94, " ".join(words(5, 30_000)))]


def test_passages_match_plain_python(spark):
    for seed in (1, 2):
        rows = corpus(seed)
        found = repeated_passages(documents(spark, rows).withColumnRenamed("lang", "name")).collect()
        assert {(r.doc_id, r.begin, r.end) for r in found} == brute(rows, 50)
        texts = {i: (t or "").lower() for i, t in rows}
        for r in found:
            passage = " ".join(texts[r.doc_id].split()[r.begin:r.begin + 50])
            assert passage in texts[r.other_doc_id] or r.n_words > 50


def test_copies_that_share_a_common_core_but_differ_around_it(spark):
    core, rows = words(70, 40), []
    before, after = [words(200 + i, 12) for i in range(12)], [words(300 + i, 12) for i in range(12)]
    for i in range(144):
        own = [f"own{i}"]
        rows.append((i, " ".join(own + before[i % 12] + core + after[i // 12] + own)))
    rows += [(200 + i, " ".join([f"x{i}", *words(400 + i // 2, 9), *core[:30 + i % 7], *core[30 + i % 7:], f"y{i}"])) for i in range(60)]
    rows += [(300 + i, " ".join([f"v{i}", *words(500 + i % 20, 12), *core, f"w{i}"])) for i in range(40)]
    found = repeated_passages(documents(spark, rows)).collect()
    assert {(r.doc_id, r.begin, r.end) for r in found} == brute(rows, 50)


def test_every_window_has_a_minimiser_chosen_by_its_words():
    rng = np.random.default_rng(3)
    text = rng.integers(0, 1 << 63, 3000, np.uint64)
    places, names = minimisers(text, 26, 25)
    assert np.diff(places, prepend=-1, append=len(text) - 25).max() <= 25
    inner, _ = minimisers(text[700:750], 26, 25)
    assert len(inner) and set(inner + 700) <= set(places)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(words(1, 70))
    found = repeated_passages(documents(spark, [(1, text), (1, text), (None, text)])).collect()
    assert [tuple(r) for r in found] == [(1, 0, 70, 70, 1)]
    assert repeated_passages(documents(spark, [])).collect() == []


def test_later_copies_are_removed_and_first_ones_stay(spark):
    rows = corpus(3) + [(95, " ".join(2 * words(7, 60)) + "  é\n"), (96, "twice"), (96, " ".join(words(7, 60))), (None, " ".join(words(7, 60)))]
    unique = [r for r in rows if r[0] not in (96, None)]
    seen, expected = set(), {}
    for i, text in sorted(unique + [r for r in rows if r[0] == 96], key=lambda r: r[0]):
        w = (text or "").split()
        folded = [x.lower() for x in w]
        windows = [tuple(folded[at:at + 50]) for at in range(len(w) - 49)]
        gone = set()
        for at, window in enumerate(windows):
            gone |= {*range(at, at + 50)} if window in seen else set()
            seen.add(window)
        expected[i] = [x for n, x in enumerate(w) if n not in gone]
    docs = documents(spark, rows)
    found = without_repeated_passages(docs)
    assert found.columns == docs.columns
    left = {r.doc_id: r for r in found.collect() if r.doc_id not in (96, None)}
    assert {i: (r.text or "").split() for i, r in left.items()} == {i: w for i, w in expected.items() if i != 96}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in left.values()) and left[90].text is None
    assert found.filter("doc_id = 96 or doc_id is null").count() == 3
