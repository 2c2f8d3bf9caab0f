"""Bitmaps of handled offsets against a set of record ids; the records are made up."""

import random

from keyflow.sources import write_and_read
from keyflow.streaming.seen import BLOCK_OFFSETS, SEEN, mark, unseen

IDS = "topic string, partition int, offset long, value string"


def test_records_are_new_once(spark, tmp_path):
    rng, known, seen = random.Random(6), set(), spark.createDataFrame([], SEEN)
    edges = [0, 1, 7, 8, BLOCK_OFFSETS - 1, BLOCK_OFFSETS, BLOCK_OFFSETS + 1, 10**12]
    for step in range(3):
        ids = [(rng.choice("ab"), rng.randint(0, 1), rng.choice(edges) + rng.randint(0, 3)) for _ in range(60)]
        if step == 1:
            ids += [("a", 0, o) for o in range(BLOCK_OFFSETS)]
        batch = spark.createDataFrame([(*i, "x") for i in ids], IDS)
        assert sorted(tuple(r)[:3] for r in unseen(batch, seen).collect()) == sorted(set(ids) - known)
        known |= set(ids)
        seen = write_and_read(spark, mark(batch, seen), str(tmp_path / str(step)))
        assert seen.count() == len({(t, p, o // BLOCK_OFFSETS) for t, p, o in known})
    assert [r[0] for r in seen.filter("bits is null").select("block").collect()] == [seen.agg({"block": "min"}).first()[0]]
