"""File streams started at the oldest records or at new records only."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from keyflow.sources import read_record_stream_from


def _land(table, folder, name):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}/{name}.parquet")


def _drain(spark, stream, out):
    query = (stream.writeStream.format("parquet").option("path", f"{out}/rows")
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/rows")


def test_latest_skips_records_present_at_first_start(spark, data_dir, tmp_path):
    rows = pq.read_table(f"{data_dir}/keyed_votes.parquet")
    rows = rows.take(pc.sort_indices(rows, sort_keys=[("offset", "ascending")]))
    cut = rows.num_rows * 2 // 3
    old, new = rows.slice(0, cut), rows.slice(cut)
    landing, out, positions = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "pos")
    _land(old, landing, "part-0")

    first = _drain(spark, read_record_stream_from(spark, landing, "latest", positions), out)
    assert first.count() == 0

    _land(new, landing, "part-1")
    got = _drain(spark, read_record_stream_from(spark, landing, "latest", positions), out)
    ends = {}
    for r in old.to_pylist():
        ends[(r["topic"], r["partition"])] = max(ends.get((r["topic"], r["partition"]), -1), r["offset"] + 1)
    expected = sorted((r["partition"], r["offset"]) for r in new.to_pylist()
                      if r["offset"] >= ends.get((r["topic"], r["partition"]), 0))
    assert sorted((r["partition"], r["offset"]) for r in got.collect()) == expected

    everything = _drain(spark, read_record_stream_from(spark, landing, "earliest"), str(tmp_path / "all"))
    assert everything.count() == rows.num_rows
