"""Streaming jobs: stream equals batch however the input is cut, across restarts and replays."""

from __future__ import annotations

import math
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow import streaming
from keyflow.plans import feed, keyed, payments, preferences, words
from keyflow.sources import read_records, read_table_stream
from keyflow.streaming.seen import BLOCK_OFFSETS
from tests import brute


def land(data_dir: str, landing: str, table: str, parts: int, upto: int | None = None) -> None:
    """Copy ``table`` into ``landing/table.parquet/`` as ``parts`` files, the first ``upto`` of them.

    Rows are cut in reverse file order, so copies of a record and a user's votes
    fall into different files and arrive out of order.
    """
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    folder = f"{landing}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    n = rows.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(parts if upto is None else upto):
        piece = rows.slice(bounds[parts - 1 - i], bounds[parts - i] - bounds[parts - 1 - i])
        pq.write_table(piece, f"{folder}/part-{i:03d}.parquet")


def replay_last_batch(out: str) -> None:
    """Drop the last commit of the checkpoint so the next start runs that micro-batch again."""
    commits = f"{out}/checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    aside = f"{out}/set-aside"
    os.makedirs(aside, exist_ok=True)
    shutil.move(f"{commits}/{last}", f"{aside}/{last}")
    crc = f"{commits}/.{last}.crc"
    if os.path.exists(crc):
        shutil.move(crc, f"{aside}/.{last}.crc")


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path / "landing")


def run_in_steps(spark, job, data_dir, landing, table, out):
    """Run over two of three files, stop, land the third, force a replay and restart."""
    land(data_dir, landing, table, 3, upto=2)
    job(spark, landing, out_dir=out, max_files_per_trigger=1)
    land(data_dir, landing, table, 3)
    replay_last_batch(out)
    return job(spark, landing, out_dir=out, max_files_per_trigger=1)


def test_word_count_stream(spark, data_dir, landing, out_dir):
    got = run_in_steps(spark, streaming.word_count_stream, data_dir, landing, "line_records", out_dir)
    assert {r["word"]: r["count"] for r in got.collect()} == \
        {r["word"]: r["count"] for r in words.word_counts(spark, data_dir).collect()}


def test_preference_counts_stream(spark, data_dir, landing, out_dir):
    got = run_in_steps(spark, streaming.preference_counts_stream, data_dir, landing, "vote_records", out_dir)
    votes = preferences.valid_votes(preferences._vote_records(spark, data_dir))
    expected = {r["colour"]: r["count"] for r in preferences.current_counts(votes).collect()}
    assert {r["colour"]: r["count"] for r in got.collect()} == expected
    assert {tuple(r) for r in streaming.counts_in_state(spark, out_dir).collect()} == set(expected.items())
    emitted = spark.read.parquet(f"{out_dir}/updates").collect()
    assert all(r["count"] >= 0 for r in emitted)
    assert_only_changes_emitted(emitted, "colour")


def assert_only_changes_emitted(emitted, key):
    """Consecutive emitted rows of one value always carry a different count."""
    last = {}
    for r in sorted(emitted, key=lambda r: r["batch_id"]):
        assert last.get(r[key]) != r["count"], (r[key], r["batch_id"])
        last[r[key]] = r["count"]


def test_table_count_stream(spark, data_dir, landing, out_dir):
    got = run_in_steps(spark, streaming.table_count_stream, data_dir, landing, "keyed_votes", out_dir)
    expected = {r["value"]: r["count"] for r in keyed.count_by_value(keyed._keyed(spark, data_dir)).collect()}
    assert {r["value"]: r["count"] for r in got.collect()} == expected
    assert_only_changes_emitted(spark.read.parquet(f"{out_dir}/updates").collect(), "value")


def test_word_count_state_holds_a_row_for_each_block_of_offsets(spark, data_root, out_dir):
    data = f"{data_root}/sf0.001"
    streaming.word_count_stream(spark, data, out_dir=out_dir)
    checkpoint = f"{out_dir}/checkpoint"
    kept = spark.read.format("state-metadata").load(checkpoint).filter("operatorName = 'applyInPandasWithState'").first()
    state = spark.read.format("statestore").option("operatorId", kept["operatorId"]).load(checkpoint)
    blocks = read_records(spark, data, "line_records").select(
        "topic", "partition", F.floor(F.col("offset") / BLOCK_OFFSETS)).distinct()
    assert state.count() == blocks.count()


def test_txn_amount_by_name_stream(spark, data_dir, landing, out_dir):
    got = run_in_steps(spark, streaming.txn_amount_by_name_stream, data_dir, landing, "txn_records", out_dir)
    expected = {r["name"]: r for r in payments.txn_amount_by_name(spark, data_dir).collect()}
    got = {r["name"]: r for r in got.collect()}
    assert got.keys() == expected.keys()
    for name, row in got.items():
        exp = expected[name]
        assert (row["txns"], row["min_amount"], row["max_amount"]) == \
            (exp["txns"], exp["min_amount"], exp["max_amount"])
        assert math.isclose(row["total"], exp["total"], rel_tol=1e-9, abs_tol=1e-6)


def test_rekey_exactly_once(spark, data_dir, landing, out_dir):
    got = run_in_steps(spark, streaming.transactions_rekey_exactly_once, data_dir, landing, "txn_records", out_dir)
    rows = [(r["partition"], r["offset"], r["key"], r["value"]) for r in got.collect()]
    assert len(rows) == len(set(rows))
    expected = {(r["partition"], r["offset"], r["key"], r["value"])
                for r in payments.rekeyed(payments.decoded(spark, data_dir)).collect()}
    assert set(rows) == expected
    written = spark.read.parquet(f"{out_dir}/outputs")
    quarantined = written.filter("kind = 'quarantine'").select("quarantine.partition", "quarantine.offset").collect()
    assert len(quarantined) == len(set(quarantined)) > 0
    assert written.filter("kind = 'audit'").count() == len(quarantined) + len(rows)
    # What is remembered grows with the blocks of offsets, not with the records.
    remembered = written.filter("kind = 'seen'").groupBy("batch_id").count().collect()
    blocks = {(r["partition"], (r["offset"]) // 32_768) for r in brute.load(data_dir, "txn_records")}
    assert max(r["count"] for r in remembered) == len(blocks)


def test_jobs_take_records_from_any_source(spark, data_dir, landing, out_dir):
    """The same job over a folder, over a table and over a stream that the caller opened."""
    table = read_records(spark, data_dir, "vote_records").withColumn("extra", F.lit(1))
    counts = {tuple(r) for r in preferences.preference_counts(spark, data_dir).collect()}
    assert {tuple(r) for r in preferences.preference_counts(spark, {"vote_records": table}).collect()} == counts
    stream = read_table_stream(spark, data_dir, "vote_records")
    found = streaming.preference_counts_stream(spark, {"vote_records": stream}, out_dir=out_dir)
    assert {tuple(r) for r in found.collect()} == counts


def test_stream_from_latest_counts_only_new_records(spark, data_dir, landing, out_dir):
    rows = pq.read_table(f"{data_dir}/line_records.parquet")
    rows = rows.take(pc.sort_indices(rows, sort_keys=[("offset", "ascending")]))
    cut = rows.num_rows * 2 // 3
    folder = f"{landing}/line_records.parquet"
    os.makedirs(folder)
    pq.write_table(rows.slice(0, cut), f"{folder}/part-000.parquet")
    assert streaming.word_count_stream(spark, landing, out_dir=out_dir, starting="latest").count() == 0

    pq.write_table(rows.slice(cut), f"{folder}/part-001.parquet")
    got = {r["word"]: r["count"] for r in
           streaming.word_count_stream(spark, landing, out_dir=out_dir, starting="latest").collect()}
    ends = {}
    for r in rows.slice(0, cut).to_pylist():
        ends[r["partition"]] = max(ends.get(r["partition"], 0), r["offset"] + 1)
    fresh = [r for r in brute.distinct(rows.slice(cut).to_pylist()) if r["offset"] >= ends.get(r["partition"], 0)]
    expected = {}
    for r in fresh:
        if r["value"] is not None:
            for w in brute.java_split(brute.text(r["value"]).lower(), " "):
                expected[w] = expected.get(w, 0) + 1
    assert got == expected


def simulate_changelog(batches):
    """Every-step rows of micro-batches applied in order: within a batch, votes newer
    than their user's current vote, in seq order."""
    current, counts, out = {}, {}, set()
    for rows in batches:
        fresh = {}
        for r in rows:
            _raw, user, colour, reason = brute.parse_vote(r["value"])
            if reason is None:
                fresh[brute.seq(r)] = (user, colour, r)
        for s in sorted(fresh):
            user, colour, r = fresh[s]
            if user in current and s <= current[user][0]:
                continue
            if user in current:
                old = current[user][1]
                counts[old] -= 1
                out.add((r["timestamp"], r["partition"], r["offset"], 0, old, counts[old]))
            counts[colour] = counts.get(colour, 0) + 1
            current[user] = (s, colour)
            out.add((r["timestamp"], r["partition"], r["offset"], 1, colour, counts[colour]))
    return out


def test_preference_changelog_stream(spark, data_dir, landing, out_dir):
    got = run_in_steps(spark, streaming.preference_changelog_stream, data_dir, landing, "vote_records", out_dir)
    got_rows = [(r["timestamp"], r["partition"], r["offset"], r["step"], r["colour"], r["count"])
                for r in got.collect()]
    assert len(got_rows) == len(set(got_rows))
    files = sorted(os.listdir(f"{landing}/vote_records.parquet"))
    batches = [brute.load(f"{landing}/vote_records.parquet", f[:-len(".parquet")]) for f in files]
    assert set(got_rows) == simulate_changelog(batches)
    assert all(row[5] >= 0 for row in got_rows)
    last_batch = max(int(d.split("=")[1]) for d in os.listdir(f"{out_dir}/totals") if d.startswith("batch_id="))
    totals = {r["colour"]: r["count"] for r in spark.read.parquet(f"{out_dir}/totals/batch_id={last_batch}").collect()}
    votes = preferences.valid_votes(preferences._vote_records(spark, data_dir))
    final = {r["colour"]: r["count"] for r in preferences.current_counts(votes).collect()}
    assert {c: n for c, n in totals.items() if n} == {c: n for c, n in final.items() if n}


def test_records_are_delivered_with_setup_and_teardown(spark, tmp_path):
    """Made-up records in two files, one for each micro-batch; the resource is a file per partition."""
    landing, log = tmp_path / "landing", str(tmp_path / "log")
    os.makedirs(log)
    for low in (0, 10):
        spark.range(low, low + 10, numPartitions=1).coalesce(1).write.mode("append").parquet(str(landing))

    def setup():
        import uuid
        return open(f"{log}/{uuid.uuid4().hex}", "w")

    def teardown(file):
        file.write("closed")
        file.close()

    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(str(landing))
    writer = streaming.deliver_records(stream, setup, lambda file, row: file.write(f"{row.id} "), teardown)
    writer.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    written = sorted(open(f"{log}/{name}").read().split() for name in os.listdir(log))
    assert written == sorted([*map(str, range(low, low + 10)), "closed"] for low in (0, 10))


def test_the_generated_stream_equals_the_batch_feed(spark, tmp_path):
    names = spark.createDataFrame([("ann", 0), ("bob", 1), ("eve", 2)], "name string, idx long")
    out = str(tmp_path / "feed")
    for _ in range(2):  # the second run goes on where the first stopped
        (feed.generated_stream(spark, names, 7, 20).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination())
    paid = F.from_json(F.col("value").cast("string"), "name string, amount double")
    found = spark.read.parquet(out).select("seq", paid.alias("p")).select("seq", "p.*").collect()
    batch = feed.generated_payments(spark.range(len(found)).toDF("seq"), names, 7).select("seq", paid.alias("p")).select("seq", "p.*")
    assert len(found) >= 40 and sorted(found) == sorted(batch.collect())
