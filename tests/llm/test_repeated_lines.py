"""Removed lines against comparing every run of lines with all earlier ones."""

import random

from keyflow.llm.repeated_lines import documents_without_repeated_lines, remove_repeated_lines
from tests.llm.corpus import documents, words


def brute(rows, least=10):
    seen, removed = set(), {i: set() for i, _ in rows}
    order = sorted((i, [(n, x) for n, x in enumerate((t or "").split("\n")) if x.strip(" \t\r\f\v")]) for i, t in rows)
    for size in range(1, 1 + max(len(lines) for _, lines in order)):
        for i, lines in order:
            for at in range(len(lines) - size + 1):
                run = tuple(x for _, x in lines[at:at + size])
                if run in seen and sum(len(x.split()) for x in run) >= least:
                    removed[i] |= {n for n, _ in lines[at:at + size]}
                seen.add(run)
    return {i: (sorted(removed[i]), "\n".join(x for n, x in enumerate((t or "").split("\n")) if n not in removed[i])) for i, t in rows}


def corpus():
    rng = random.Random(9)
    lines = [" ".join(words(i, rng.choice([1, 1, 2, 3, 9, 12]))) for i in range(60)] + ["", " \r"]
    rows = []
    for i in range(50):
        text = rng.choices(lines + [f"own {i} {k}" for k in range(60)], k=rng.randint(0, 12))
        begin = rng.randint(0, 40)
        text[len(text) // 2:len(text) // 2] = lines[begin:begin + rng.randint(0, 20)]
        rows.append((i, "\n".join(text)))
    return rows + [(90, None), (91, ""), (92, "\n\n"), (93, rows[0][1]), (94, "one line that is very long " * 9000)]


def test_removed_lines_match_plain_python(spark):
    rows = corpus()
    found = remove_repeated_lines(documents(spark, rows).withColumnRenamed("lang", "removed_lines"))
    assert {r.document.doc_id: (r.removed_lines, r.text) for r in found.collect()} == brute(rows)


def test_repeated_blocks_of_any_length_go_whole(spark):
    blocks = [[4, 4, 4], [5, 1, 60], [60, 1, 5], [1] * 11, [2, 1, 2, 1, 2, 1, 1], [3, 3, 3]]
    for n, sizes in enumerate(blocks):
        block = [" ".join(words(100 * n + i, size)) for i, size in enumerate(sizes)]
        rows = [(1, "\n".join(["a", *block, "b"])), (2, "\n".join(["c", "", *block, "d"]))]
        found = {r.document.doc_id: r.removed_lines for r in remove_repeated_lines(documents(spark, rows)).collect()}
        assert found == {1: [], 2: [*range(2, 2 + len(block))] if sum(sizes) >= 10 else []}


def test_documents_keep_their_columns_and_emptied_ones_go(spark):
    line = " ".join(words(1, 12))
    docs = documents(spark, [(1, line), (2, line), (3, f"{line}\nown"), (4, None), (5, "own"), (5, "own"), (None, "x")])
    found = documents_without_repeated_lines(docs)
    assert found.schema == docs.schema
    assert sorted((r.doc_id or 0, r.text) for r in found.collect() if r.text) == [(0, "x"), (1, line), (3, "own"), (5, "own"), (5, "own")]
    assert [r.n_chars for r in found.filter("doc_id = 3").collect()] == [3]
    assert documents_without_repeated_lines(docs.limit(0)).collect() == []
