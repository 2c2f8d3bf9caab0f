"""Resumed payment jobs, keyed votes and decoding rules on small made-up records."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.functions.payload import parse_local_timestamp, with_transaction
from keyflow.plans import payments, preferences, topics

AT = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)


def record(partition, offset, value, topic=schemas.PAYMENT_TOPIC):
    return None, value.encode(), topic, partition, offset, AT, None


def land(spark, folder, rows, table="txn_records"):
    spark.createDataFrame(rows, schemas.RECORD).write.mode("append").parquet(f"{folder}/{table}.parquet")


@pytest.mark.parametrize("job", ["rekey", "audit"])
def test_resumed_runs_neither_lose_nor_repeat_records(spark, tmp_path, job):
    data, state = str(tmp_path / "data"), str(tmp_path / "state")
    commit = [("g", schemas.PAYMENT_TOPIC, 0, 2, AT, None)]
    spark.createDataFrame(commit, schemas.OFFSET_COMMIT).write.parquet(f"{data}/offset_commits.parquet")

    def run():
        found = (payments.transactions_rekey_resume(spark, data, "g", out_dir=state) if job == "rekey"
                 else payments.header_audit_resume(spark, data, "g", audit_dir=state))
        return sorted((r["partition"], r["offset"]) for r in found.collect())

    pay = '{"name": "a", "amount": 1}'
    land(spark, data, [record(p, o, pay) for p in (0, 1) for o in range(4)])
    assert run() == [(0, 2), (0, 3)]  # partition 1 has no commit: it starts at its end
    land(spark, data, [record(0, 4, pay), record(1, 4, pay), record(1, 4, pay), record(2, 0, pay)])
    assert run() == [(0, 4), (1, 4)]
    assert run() == []


@pytest.mark.parametrize("text,expected", [
    ('{"name": 7.10} {"name": 7.1}', ("7.10", 0.0, None)),
    ('{"name": 1e400}', ("1e400", 0.0, None)),
    ('{"name": "Infinity"}', ("Infinity", 0.0, None)),
    ('{"name": "a}\\"", "amount": 1e2} {"name": 2}', ('a}"', 100.0, None)),
    ('{"amount": 1e400}', (None, None, "bad_type")),
    ('{"amount": "1e400"}', (None, None, "bad_type")),
    ('{"amount": "12.5\\n"}', (None, None, "bad_type")),
])
def test_payment_decoding(spark, text, expected):
    row = with_transaction(spark.createDataFrame([(text,)], "v string"), F.col("v")).select("txn.*").first()
    assert (row["name"], row["amount"], row["error"]) == expected


def test_a_time_must_end_with_the_text(spark):
    times = spark.createDataFrame([("2026-03-03T10:00\n",), ("2026-03-03T10:00",)], "t string")
    assert [r[0] for r in times.select(parse_local_timestamp(F.col("t"))).collect()] == [None, dt.datetime(2026, 3, 3, 10)]


def test_keyed_votes_hold_each_vote_once(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    land(spark, data, [record(0, 1, "ann,red", "colour-votes")] * 3 + [record(0, 2, "bob,blue", "colour-votes")], "vote_records")
    assert {r["colour"]: r["count"] for r in preferences.preference_counts(spark, data, out).collect()} == {"red": 1, "blue": 1}
    assert spark.read.parquet(f"{out}/keyed_votes").count() == 2
    assert {r["colour"] for r in spark.table("preference_counts").collect()} == {"red", "blue"}


def test_the_midpoint_does_not_follow_the_local_time_zone(spark, data_root, monkeypatch):
    import time
    found = []
    for zone in ("UTC", "Asia/Tokyo"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        rows = preferences.preference_counts_asof(spark, os.path.join(data_root, "sf0.001")).collect()
        found.append(sorted(tuple(r) for r in rows))
    monkeypatch.undo()
    time.tzset()
    assert found[0] == found[1]


def test_ranges_stay_even_beside_a_sparse_partition(spark, tmp_path):
    rows = [record(0, o, "x") for o in range(400)] + [record(1, o * 10**9, "x") for o in range(3)]
    spark.conf.set("spark.keyflow.orderBucketRows", "50")
    try:
        topics.with_prior_max(spark.createDataFrame(rows, schemas.RECORD), str(tmp_path / "work")).collect()
    finally:
        spark.conf.unset("spark.keyflow.orderBucketRows")
    ranges = spark.read.parquet(str(tmp_path / "work/ranged")).groupBy("_bucket").count().collect()
    assert len(ranges) > 4 and max(r["count"] for r in ranges) < 150


def test_payloads_stay_out_of_the_shuffle_and_scans_are_not_dealt_anew(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (payments.txn_amount_by_name, payments.txn_reject_counts, preferences.current_preferences):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "RoundRobin" not in plan
        assert all("value#" not in line for line in plan.splitlines() if "HashAggregate" in line)
