"""The archive of all topics: every record once, however it arrives; and streams that keep running."""

from __future__ import annotations

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.streaming import archive_topics, archived_records, topics_archive
from keyflow.streaming.run import TRIGGER_CONF
from tests import brute
from tests.test_streaming import land, replay_last_batch


def accounts(data_dir):
    found = {}
    for r in brute.distinct(brute.all_records(data_dir)):
        row = found.setdefault((r["topic"], r["timestamp"].date()), [0, 0, 0, 0])
        row[0] += 1
        row[1] += r["key"] is None
        row[2] += r["value"] is None
        row[3] += len(r["value"] or b"")
    return found


def test_archive_holds_each_record_once(spark, data_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for table in schemas.RECORD_TABLES:
        land(data_dir, landing, table, 3, upto=2)
    topics_archive(spark, landing, out, max_files_per_trigger=1)
    for table in schemas.RECORD_TABLES:
        land(data_dir, landing, table, 3)
    replay_last_batch(out)
    found = topics_archive(spark, landing, out, max_files_per_trigger=1)
    assert {(r.topic, r.day): list(r)[2:] for r in found.collect()} == accounts(data_dir)
    kept = archived_records(spark, out).select("topic", "partition", "offset", "key", "value").collect()
    assert Counter((r[0], r[1], r[2], r[3] and bytes(r[3]), r[4] and bytes(r[4])) for r in kept) == Counter(
        (r["topic"], r["partition"], r["offset"], r["key"], r["value"]) for r in brute.distinct(brute.all_records(data_dir)))


def test_a_write_that_died_leaves_nothing_to_readers(spark, data_root, tmp_path):
    data, out = f"{data_root}/sf0.001", str(tmp_path / "out")
    found = topics_archive(spark, data, out)
    expected = {tuple(r) for r in found.collect()}
    (tmp_path / "out/archive/batch_id=0/_SUCCESS").rename(tmp_path / "set-aside")
    assert archived_records(spark, out).count() == 0
    replay_last_batch(out)
    assert {tuple(r) for r in topics_archive(spark, data, out).collect()} == expected


@pytest.fixture()
def every_second(spark):
    spark.conf.set(TRIGGER_CONF, "1 second")
    yield
    spark.conf.unset(TRIGGER_CONF)


def test_archive_keeps_running_as_records_arrive(spark, data_root, tmp_path, every_second):
    data, landing, out = f"{data_root}/sf0.001", str(tmp_path / "landing"), str(tmp_path / "out")
    land(data, landing, schemas.KEYED_VOTES, 2, upto=1)
    query = archive_topics(spark, landing, out, tables=(schemas.KEYED_VOTES,))
    try:
        query.processAllAvailable()
        first = archived_records(spark, out).count()
        land(data, landing, schemas.KEYED_VOTES, 2)
        want, until = len(brute.distinct(brute.load(data, schemas.KEYED_VOTES))), time.monotonic() + 90
        while archived_records(spark, out).count() < want and time.monotonic() < until:
            time.sleep(1)
        assert query.isActive
        assert 0 < first < archived_records(spark, out).agg(F.count("*")).first()[0] == want
    finally:
        query.stop()
