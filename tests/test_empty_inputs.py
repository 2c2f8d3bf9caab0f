"""Jobs over tables that leave nothing to count: no valid vote, only deletes, null
lines, one broken payment and no commits."""

from __future__ import annotations

import datetime as dt

import pytest

from keyflow import schemas
from keyflow.plans import keyed, payments, preferences, topics, words

JOBS = [preferences.preference_counts, preferences.preference_counts_cased,
        preferences.preference_changelog, preferences.preference_daily,
        preferences.current_preferences, keyed.table_latest, keyed.table_count_every_step,
        keyed.table_regroup_deltas, keyed.table_latest_merge, keyed.table_count_by_value,
        words.word_count, words.heavy_hitter_words, words.word_count_resume, words.top_words,
        payments.transactions_rekey, payments.txn_amount_by_name, payments.transactions_rekey_resume,
        payments.header_audit_resume, topics.late_records, topics.consumer_lag,
        topics.commit_regressions, topics.records_after_commits]


@pytest.fixture(scope="module")
def sparse_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sparse")
    when = dt.datetime(2026, 3, 3)

    def rec(value, topic, key=None, offset=0):
        return {"key": key, "value": value, "topic": topic, "partition": 0, "offset": offset,
                "timestamp": when, "headers": None}

    # Records made up for the test: an invalid vote, a null vote, a delete, a null
    # line and a broken payment.
    tables = {
        "vote_records": [rec(b"no comma", "colour-votes"), rec(None, "colour-votes", offset=1)],
        "keyed_votes": [rec(None, "colour-by-user", b"u1")],
        "line_records": [rec(None, "text-lines")],
        "txn_records": [rec(b"{bad", "payments-in")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.RECORD).write.parquet(str(folder / f"{name}.parquet"))
    spark.createDataFrame([], schemas.OFFSET_COMMIT).write.parquet(str(folder / "offset_commits.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_returns_no_rows(spark, sparse_dir, job):
    assert job(spark, sparse_dir).collect() == []
