"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from keyflow.plans import keyed, topics

TABLES = ("line_records", "vote_records", "keyed_votes", "txn_records", "offset_commits")


def duck_rows(data_dir: str, sql: str) -> set:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return {tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(tuple(_norm(x) for x in (e.values() if isinstance(e, dict) else e)) for e in v)
    return v


def spark_rows(df) -> set:
    out = set()
    for r in df.collect():
        out.add(tuple(_norm([tuple(h) for h in v]) if isinstance(v, list) else _norm(v) for v in r))
    return out


CASES = [
    ("consumer_lag", topics.consumer_lag, topics.CONSUMER_LAG_SQL),
    ("records_after_commits", topics.records_after_commits, topics.RECORDS_AFTER_COMMITS_SQL),
    ("topic_partition_stats", topics.topic_partition_stats, topics.TOPIC_PARTITION_STATS_SQL),
    ("records_resend_dedupe", topics.records_resend_dedupe, topics.RECORDS_RESEND_DEDUPE_SQL),
    ("stream_count_by_key", keyed.stream_count_by_key, keyed.STREAM_COUNT_BY_KEY_SQL),
    ("table_latest", keyed.table_latest, keyed.TABLE_LATEST_SQL),
    ("table_regroup_deltas", keyed.table_regroup_deltas, keyed.TABLE_REGROUP_DELTAS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, name, job, sql):
    assert spark_rows(job(spark, data_dir)) == duck_rows(data_dir, sql)


def test_records_dedupe_matches_sql(spark, data_dir, out_dir):
    got = spark_rows(topics.records_dedupe(spark, data_dir, out_dir))
    assert got == duck_rows(data_dir, topics.RECORDS_DEDUPE_SQL)


def test_topic_compact_matches_sql(spark, data_dir, out_dir):
    got = spark_rows(keyed.topic_compact(spark, data_dir, out_dir))
    assert got == duck_rows(data_dir, keyed.TOPIC_COMPACT_SQL)


def test_table_count_by_value_matches_sql(spark, data_dir, out_dir):
    got = spark_rows(keyed.table_count_by_value(spark, data_dir, out_dir))
    assert got == duck_rows(data_dir, keyed.TABLE_COUNT_BY_VALUE_SQL)
