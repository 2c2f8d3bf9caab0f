"""Audit reruns, offset bounds, late records by feed and resumed streams, on small made-up records."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from keyflow import schemas
from keyflow.__main__ import main
from keyflow.operators import resend_groups, split_at_commits
from keyflow.plans import payments, topics
from keyflow.streaming import transactions_rekey_exactly_once

AT = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)


def record(partition, offset, value, topic, key=None, minute=0, headers=None):
    return key, value, topic, partition, offset, AT + dt.timedelta(minutes=minute), headers


def land(spark, folder, rows, table):
    spark.createDataFrame(rows, schemas.RECORD).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_a_named_audit_table_holds_each_record_once(spark, tmp_path):
    data, table = str(tmp_path / "data"), str(tmp_path / "audit")
    pay = b'{"name": "a", "amount": 1}'
    land(spark, data, [record(0, o, pay, schemas.PAYMENT_TOPIC) for o in range(3)], "txn_records")
    assert payments.header_audit(spark, data, table).count() == 3
    land(spark, data, [record(0, 3, pay, schemas.PAYMENT_TOPIC)], "txn_records")
    assert payments.header_audit(spark, data, table).count() == 4
    assert payments.audit_table(spark, table).count() == 4


def test_a_failed_audit_run_can_be_tried_again(spark, tmp_path):
    data, table = str(tmp_path / "data"), str(tmp_path / "audit")
    land(spark, data, [record(0, 0, b"{}", schemas.PAYMENT_TOPIC)], "txn_records")
    payments.audit_rows(payments.decoded(spark, data)).write.parquet(f"{table}/run=night/attempt=0/kind=audit")
    os.remove(f"{table}/run=night/attempt=0/kind=audit/_SUCCESS")  # a write that died when its files were in place
    assert payments.header_audit(spark, data, table, run_id="night").count() == 1
    assert payments.audit_table(spark, table).count() == 1


@pytest.mark.parametrize("uncommitted", ["start", "end"])
def test_offset_bounds_reach_the_scan(spark, tmp_path, uncommitted):
    land(spark, str(tmp_path), [record(p, o, b"x", "t") for p in range(3) for o in range(6)], "line_records")
    records = spark.read.schema(schemas.RECORD).parquet(str(tmp_path / "line_records.parquet"))
    positions = spark.createDataFrame([("t", 0, 2), ("t", 1, 4)], "topic string, partition int, committed_offset long")
    sides = split_at_commits(records, positions, uncommitted)
    below, above = ({(r["partition"], r["offset"]) for r in side.collect()} for side in sides)
    free = {(2, o) for o in range(6)}
    done = {(0, 0), (0, 1), (1, 0), (1, 1), (1, 2), (1, 3)}
    assert below == (done if uncommitted == "start" else done | free)
    assert below | above == {(p, o) for p in range(3) for o in range(6)} and not below & above
    for side in sides:
        pushed = [line for line in side._jdf.queryExecution().executedPlan().toString().splitlines() if "PushedFilters" in line]
        assert any("(offset," in line for line in pushed)


def test_late_records_by_feed_and_hour(spark, tmp_path):
    def line(offset, minute, key):
        return record(0, offset, b"x", schemas.TEXT_TOPIC, key, minute)

    rows = [line(0, 50, b"a"), line(1, 10, b"b"), line(1, 10, b"b"), line(2, 50, b"a"), line(3, 70, None), line(4, 65, None),
            line(5, 80, b"")]
    land(spark, str(tmp_path), rows, "line_records")
    got = {(r["feed"], r["hour"].hour): (r["records"], r["late"], r["late_share"])
           for r in topics.feed_lag_by_hour(spark, str(tmp_path)).selectExpr("feed", "cast(hour as timestamp_ntz) hour", "records", "late", "late_share").collect()}
    assert got == {("a", 0): (2, 0, 0.0), ("b", 0): (1, 1, 1.0), (None, 1): (2, 1, 0.5), ("", 1): (1, 0, 0.0)}


def test_resends_differ_when_nulls_stand_elsewhere(spark):
    rows = [record(0, 0, b"x", "t", None), record(0, 1, None, "t", b"x"), record(0, 2, None, "t", b"x"),
            record(0, 3, None, "t", b"x", headers=[]), record(0, 4, None, "t", b"x", headers=[("x", None)])]
    got = {(r["offset"], r["resends"]) for r in resend_groups(spark.createDataFrame(rows, schemas.RECORD)).collect()}
    assert got == {(0, 0), (1, 1), (3, 0), (4, 0)}


def test_an_empty_source_gives_an_empty_stream(spark, tmp_path):
    os.makedirs(tmp_path / "txn_records.parquet")
    assert transactions_rekey_exactly_once(spark, str(tmp_path), str(tmp_path / "out")).collect() == []


def test_a_stream_started_again_from_the_command_line_resumes(spark, tmp_path):
    data, work = str(tmp_path / "data"), str(tmp_path / "work")
    for offset, expected in ((0, 1), (1, 2)):
        land(spark, data, [record(0, offset, b"hello", schemas.TEXT_TOPIC)], "line_records")
        out = str(tmp_path / f"out{offset}")
        main(["word_count_stream", data, "--work", work, "--files-per-batch", "1", "--out", out])
        assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("hello", expected)]
    with pytest.raises(SystemExit):
        main(["table_latest", data, "--work", work])
