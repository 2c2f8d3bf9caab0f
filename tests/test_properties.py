"""Properties over random small logs: results equal the plain-Python versions, counts
are never negative, they sum to the live users or keys, and re-partitioning the input
changes nothing."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.operators import distinct_records, regroup_deltas
from keyflow.plans import keyed, preferences
from tests import brute

# Users and colours made up for the test, with case variants, non-ASCII letters,
# padding and invalid colours.
USERS = ["ann", "Ann", "ANN", "bob", "", "Σοφία", "İlker", "ılker"]
COLOURS = ["red", "RED", "Green", "blue", " red", "teal", ""]
KEYS = [b"u1", b"U1", b"u2", b"\xff", b"u3"]
VALUES = [b"red", b"green", b"blue", b"RED", None]
START = dt.datetime(2026, 3, 2)


def _vote_value(draw) -> bytes | None:
    kind = draw(st.integers(0, 9))
    if kind == 0:
        return None
    if kind == 1:
        return draw(st.sampled_from([b"no comma", b",", b"ann,", b"\xff,red", b"bob,red,extra"]))
    return f"{draw(st.sampled_from(USERS))},{draw(st.sampled_from(COLOURS))}".encode()


@st.composite
def record_logs(draw, topic: str, value_fn, key_fn=None):
    n = draw(st.integers(1, 40))
    rows, next_offset = [], {}
    for _ in range(n):
        part = draw(st.integers(0, 2))
        offset = next_offset.get(part, 0) + draw(st.integers(0, 2))
        next_offset[part] = offset + 1
        rows.append({
            "key": key_fn(draw) if key_fn else None, "value": value_fn(draw), "topic": topic,
            "partition": part, "offset": offset,
            "timestamp": START + dt.timedelta(seconds=draw(st.integers(0, 50))), "headers": None,
        })
    copies = draw(st.lists(st.sampled_from(range(len(rows))), max_size=5))
    return rows + [dict(rows[i]) for i in copies]


def frame(spark, rows, parts: int):
    return spark.createDataFrame(rows, schemas.RECORD).repartition(parts)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=record_logs("colour-votes", _vote_value), parts=st.integers(1, 5))
def test_preference_counts_properties(spark, rows, parts):
    for cased in (False, True):
        votes = preferences.valid_votes(frame(spark, rows, parts), cased)
        got = {r["colour"]: r["count"] for r in preferences.current_counts(votes).collect()}
        assert got == brute.preference_counts(rows, cased)
        assert all(c >= 0 for c in got.values())
        users = {u for _s, u, _c, _r in brute.valid_votes(rows, cased)}
        assert sum(got.values()) == len(users)


def _key(draw):
    return draw(st.sampled_from(KEYS + [None]))


def _value(draw):
    return draw(st.sampled_from(VALUES))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=record_logs("colour-by-user", _value, _key), parts=st.integers(1, 5))
def test_table_count_properties(spark, rows, parts):
    df = frame(spark, rows, parts)
    got = {r["value"]: r["count"] for r in keyed.count_by_value(df).collect()}
    assert got == brute.table_count_by_value(rows)
    assert sum(got.values()) == len(brute.table_latest(rows))
    records = distinct_records(df.filter("key is not null")).withColumn("_bucket", F.lit(0))
    deltas = regroup_deltas(records, "key", "value", keyed.LOG_ORDER)
    summed = {}
    for r in deltas.collect():
        grp = brute.text(r["grp"])
        summed[grp] = summed.get(grp, 0) + r["delta"]
    assert summed == {k: v for k, v in got.items() if k in summed}
    assert all(got[k] == 0 for k in got if k not in summed)
