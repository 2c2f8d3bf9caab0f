"""Record operators with caller logic, on small hand-built records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyflow.operators import (fail_on, filter_values, flat_map_values, map_values,
                               map_values_with_key, process_partitions, select_key)


@pytest.fixture()
def records(spark):
    return spark.createDataFrame([("k1", "Red fish"), ("k2", "blue"), (None, "x y z")], "key string, value string")


def test_map_and_flat_map(records):
    lowered = map_values(records, F.lower)
    assert [r["value"] for r in lowered.collect()] == ["red fish", "blue", "x y z"]
    words = flat_map_values(lowered, lambda v: F.split(v, " "), position="pos")
    assert [(r["key"], r["pos"], r["value"]) for r in words.collect()] == [
        ("k1", 0, "red"), ("k1", 1, "fish"), ("k2", 0, "blue"), (None, 0, "x"), (None, 1, "y"), (None, 2, "z")]


def test_select_key_and_filter(records):
    keyed = select_key(records, lambda k, v: F.split(v, " ")[0])
    assert [r["key"] for r in keyed.collect()] == ["Red", "blue", "x"]
    kept = filter_values(records, lambda k, v: k.isNotNull() & v.contains(" "))
    assert [r["key"] for r in kept.collect()] == ["k1"]
    tagged = map_values_with_key(records, lambda k, v: F.concat_ws("=", k, v))
    assert [r["value"] for r in tagged.collect()] == ["k1=Red fish", "k2=blue", "x y z"]


def test_process_partitions_runs_setup_and_teardown(records):
    out = process_partitions(
        records.coalesce(1), setup=lambda: {"suffix": "!"},
        process=lambda res, pdf: pdf.assign(value=pdf["value"] + res["suffix"]),
        teardown=lambda res: None, schema="key string, value string")
    assert sorted(r["value"] for r in out.collect()) == ["Red fish!", "blue!", "x y z!"]


def test_fail_on_raises(records):
    checked = fail_on(records, F.col("key").isNull(), F.lit("record without key"))
    with pytest.raises(Exception, match="record without key"):
        checked.collect()
