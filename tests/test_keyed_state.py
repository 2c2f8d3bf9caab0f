"""Newest values per key in streaming state against a plain-Python version; the updates are made up."""

import random
from collections import Counter

from pyspark.sql import functions as F

from keyflow.streaming import newest_per_key_in_partition, previous_values, value_deltas
from keyflow.streaming import state as keyed_state

UPDATE = "key string, value string, o1 long, o2 long, o3 long"
KEYS = 3_000


def updates(rng, n, late=0):
    """``n`` updates of random keys, with deletes, and copies of some of them."""
    rows = [(f"k{rng.randrange(KEYS)}", rng.choice(["red", "blue", None]), 2**60 + rng.randrange(9) - late, 0, i) for i in range(n)]
    return rows + rows[:50]


def run(spark, batches, step, tmp_path):
    """What ``step`` gives for each micro-batch, and how many rows its state has at the end."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, UPDATE).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(UPDATE).parquet(str(tmp_path / "in"))
        found = []
        (step(stream, "key").writeStream.foreachBatch(lambda df, _: found.extend(map(tuple, df.collect())))
         .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination())
        yield found
    yield spark.read.format("statestore").load(str(tmp_path / "checkpoint")).count()


def test_changes_of_many_keys(spark, tmp_path):
    rng = random.Random(4)
    batches = [updates(rng, 6_000), updates(rng, 900, late=5)]
    *previous, groups = run(spark, batches, previous_values, tmp_path / "previous")
    *deltas, _ = run(spark, batches, value_deltas, tmp_path / "deltas")
    newest = {}
    for rows, before, changed in zip(batches, previous, deltas):
        old = dict(newest)
        for key, value, *order in rows:
            if key not in newest or order > newest[key][1:]:
                newest[key] = [value, *order]
        touched = {r[0] for r in rows}
        assert sorted(before, key=str) == sorted(((k, *old.get(k, [None] * 4)) for k in touched), key=str)
        sums = Counter()
        for value, delta in changed:
            sums[value] += delta
        now, then = (Counter(v[0] for v in table.values()) for table in (newest, old))
        assert sums == {c: now[c] - then[c] for c in ("red", "blue")}
    assert len(newest) > 2_000 and groups < len(newest) / 2  # many keys share a group: each group costs a call


def test_a_frequent_key_is_reduced_before_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(keyed_state, "HELD_ROWS", 1_000)
    rows = spark.range(0, 50_000, numPartitions=1).select(
        F.when(F.col("id") % 10 > 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 70)).alias("key"),
        F.col("id").cast("string").alias("value"), F.lit(0).cast("long").alias("o1"), F.lit(0).cast("long").alias("o2"),
        F.col("id").alias("o3"))
    kept = newest_per_key_in_partition(rows, "key").collect()
    assert {r["key"]: r["value"] for r in kept} == {"hot": "49999", **{f"k{n}": str(max(range(n, 50_000, 70))) for n in range(0, 70, 10)}}
    assert len(kept) == 8
