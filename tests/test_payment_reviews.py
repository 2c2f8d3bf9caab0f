"""Restated days, unusual amounts, disputed names and word phrases against plain-Python versions."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest

from keyflow import schemas
from keyflow.operators.ordered import BUCKET_ROWS_CONF
from keyflow.plans import accounts, words
from tests import brute


@pytest.fixture(autouse=True)
def small_ranges(spark):
    spark.conf.set(BUCKET_ROWS_CONF, "150")
    yield
    spark.conf.unset(BUCKET_ROWS_CONF)


def test_daily_restated(spark, data_dir, out_dir):
    latest, days = {}, defaultdict(list)
    for r, (_name, amount, _ts, error) in sorted(brute.payments(data_dir), key=lambda p: p[0]["offset"]):
        latest[r["partition"]] = max(latest.get(r["partition"], r["timestamp"]), r["timestamp"])
        if error is None:
            days[r["timestamp"].date(), latest[r["partition"]].date()].append(amount)
    got = accounts.txn_daily_restated(spark, data_dir, out_dir).collect()
    assert {(r.day, r.known_on): r.payments for r in got} == {k: len(v) for k, v in days.items()}
    for r in got:
        known = [a for (day, on), amounts in days.items() if day == r.day and on <= r.known_on for a in amounts]
        assert r.payments_total == len(known)
        assert math.isclose(r.amount, math.fsum(days[r.day, r.known_on]), rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(r.amount_total, math.fsum(known), rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("k,least", [(10, 10), (1.5, 3)])
def test_unusual_amounts(spark, data_dir, out_dir, k, least):
    customers = defaultdict(list)
    for r, (name, amount, _ts, error) in brute.payments(data_dir):
        if error is None and name is not None:
            customers[name].append((r["partition"], r["offset"], amount))
    expected, unsure = {}, set()
    for name, rows in customers.items():
        usual = statistics.median(a for *_, a in rows)
        spread = statistics.median(abs(a - usual) for *_, a in rows)
        for partition, offset, amount in rows if len(rows) >= least else []:
            if math.isclose(abs(amount - usual), k * spread, rel_tol=1e-9):
                unsure.add((partition, offset))
            elif abs(amount - usual) > k * spread:
                expected[partition, offset] = name, amount, pytest.approx(usual), pytest.approx(spread)
    got = {(r[0], r[1]): tuple(r)[2:] for r in accounts.txn_unusual_amounts(spark, data_dir, k, least, out_dir).collect()}
    assert {i: row for i, row in got.items() if i not in unsure} == expected
    assert expected


def test_name_disputes(spark, data_dir, out_dir):
    links, figures = defaultdict(set), defaultdict(list)
    for r, (name, amount, _ts, error) in brute.payments(data_dir):
        header = next((brute.text(h["value"]) for h in r["headers"] or [] if h["key"] == "name"), None)
        if error is None and name is not None and header is not None and header != name:
            for a, b in ((name, header), (header, name)):
                links[a].add(b)
                figures[a].append(amount)
    group = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            name = todo.pop()
            if name not in group:
                group[name] = start
                todo += links[name]
    got = {r.name: r for r in accounts.txn_name_disputes(spark, data_dir, out_dir).collect()}
    assert {name: (r.group_name, r.payments) for name, r in got.items()} == {n: (group[n], len(figures[n])) for n in links}
    assert all(math.isclose(r.amount, math.fsum(figures[n]), rel_tol=1e-9, abs_tol=1e-6) for n, r in got.items())


@pytest.mark.parametrize("least", [1, 5])
def test_word_phrases(spark, data_dir, out_dir, least):
    lines = defaultdict(dict)
    for partition, offset, position, word in brute.line_tokens(data_dir):
        lines[partition, offset][position] = word
    pairs = Counter((line[i], line[i + 1]) for line in lines.values() for i in range(len(line) - 1) if line[i] and line[i + 1])
    begins, ends, total = Counter(), Counter(), sum(pairs.values())
    for (a, b), n in pairs.items():
        begins[a] += n
        ends[b] += n
    expected = {(a, b): (n, pytest.approx(n * total / (begins[a] * ends[b]))) for (a, b), n in pairs.items()
                if n >= least and n * total > begins[a] * ends[b]}
    got = {(r[0], r[1]): (r[2], r[3]) for r in words.word_phrases(spark, data_dir, least, out_dir).collect()}
    assert got == expected


def test_no_payments(spark, out_dir):
    none = {schemas.TXN_RECORDS: spark.createDataFrame([], schemas.RECORD), schemas.LINE_RECORDS: spark.createDataFrame([], schemas.RECORD)}
    for job in (accounts.txn_daily_restated, accounts.txn_unusual_amounts, accounts.txn_name_disputes, words.word_phrases):
        assert job(spark, none, out_dir=f"{out_dir}/{job.__name__}").collect() == []
