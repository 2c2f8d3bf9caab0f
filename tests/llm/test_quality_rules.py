"""Quality counts against plain Python, and host verdicts on made-up hosts."""

import random
import re
from collections import Counter

from keyflow.llm.quality_rules import METRICS, host_verdicts, passing_documents, quality_rules
from tests.llm.corpus import documents, words

WORD = r"[^\x20\x09-\x0D]+"


def brute(text):
    text = text or ""
    w = re.findall(WORD, text)
    count = Counter(zip(w, w[1:], w[2:]))
    inside = {i + k for i in range(len(w) - 2) if count[tuple(w[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    repeated = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def texts():
    rng = random.Random(1)
    out = [None, "", "  \n\t", "one", "a b", "a a a", "a b a b a b", "# $a\n\n#\n#\n# ", "é 𝒳 é\u00a0é\u2028x", "x\x0by\x1cz"]
    for i in range(30):
        w = words(i, rng.randint(2, 40))
        out.append("".join(rng.choice(w) + rng.choice([" ", " ", "\n", "\r\n"]) for _ in range(rng.randint(1, 400))))
    return [*out, " ".join(words(1, 30_000))]


def test_counts_match_plain_python(spark):
    rows = dict(enumerate(texts()))
    found = {r.doc_id: r for r in quality_rules(documents(spark, rows).withColumnRenamed("lang", "n_words")).collect()}
    for i, text in rows.items():
        expected = brute(text)
        assert tuple(found[i][m] for m in METRICS) == expected, repr(text)[:80]
        assert found[i].base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_hosts_that_mostly_fail_are_rejected_and_small_ones_are_not(spark):
    good, bad = " ".join(words(1, 80)), "too short"
    docs = documents(spark, [(i, bad) for i in range(40)] + [(40, good)], "bad.example")
    docs = docs.union(documents(spark, [(i, good) for i in range(100, 140)], "good.example"))
    docs = docs.union(documents(spark, [(200, bad)], "small.example")).union(documents(spark, [(300, good)], None))
    kept = {r.doc_id for r in quality_rules(docs).filter("kept").collect()}
    assert kept == {*range(100, 140), 300}
    passing = passing_documents(docs)
    assert passing.columns == docs.columns and {r.doc_id for r in passing.collect()} == kept


def test_shrinking_pulls_small_hosts_to_the_common_rate(spark):
    rows = [(f"h{h}", 10 if i < h else 100) for h in range(10) for i in range(10)] + [("one", 10)]
    judged = spark.createDataFrame(rows, "source string, n_words long").selectExpr(
        "*", "n_words * 5 word_chars", "0L n_symbols", "0L n_dup_lines", "0L n_repeat_words")
    rate = {r.source: r.host_failure_rate for r in host_verdicts(judged).collect()}
    assert 0.5 < rate["one"] < 0.95 and rate["h9"] > rate["h5"] > rate["h1"]


def test_repeated_rows_and_empty_tables(spark):
    assert quality_rules(documents(spark, [])).collect() == []
    assert passing_documents(documents(spark, [])).collect() == []
    assert quality_rules(documents(spark, [(1, "a"), (1, "a"), (None, None)])).count() == 3
