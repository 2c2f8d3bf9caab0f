"""Plan checks: batch jobs stay on the JVM, prune columns and push filters to the scan."""

from __future__ import annotations

import pytest

from keyflow.plans import keyed, payments, preferences, topics, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [words.word_counts, words.line_tokens, words.top_words, preferences.vote_parse,
              preferences.current_preferences, preferences.preference_changelog,
              keyed.table_latest, keyed.table_regroup_deltas, payments.txn_decode,
              payments.txn_amount_by_name, topics.consumer_lag, topics.topic_partition_stats]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_batch_plans(spark, data_root, job):
    text = plan(job(spark, f"{data_root}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_word_count_reads_only_needed_columns(spark, data_root):
    text = plan(words.word_counts(spark, f"{data_root}/sf0.001"))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("headers" not in line and "timestamp" not in line for line in scan)


def test_latest_per_key_uses_partial_aggregation(spark, data_root):
    text = plan(keyed.table_latest(spark, f"{data_root}/sf0.001"))
    assert "partial_max_by" in text
    assert "Window" not in text


@pytest.mark.parametrize("job", [
    payments.txn_decode, payments.txn_amount_by_name, payments.txn_latest_by_name, payments.txn_timestamp_parse,
    payments.txn_reject_counts, payments.txn_header_mismatch, payments.txn_amount_quantiles_approx,
    payments.approx_distinct_customers], ids=lambda j: j.__name__)
def test_each_payment_is_parsed_once(spark, data_root, job):
    assert plan(job(spark, f"{data_root}/sf0.001")).count("from_json(") == 1


def test_steps_by_user_read_keyed_votes_without_a_shuffle(spark, data_root, out_dir):
    votes = preferences.valid_votes(preferences._vote_records(spark, f"{data_root}/sf0.001"))
    keyed_votes = preferences.write_keyed_votes(spark, votes, out_dir)
    text = plan(preferences.current_counts(keyed_votes))
    assert "hashpartitioning(colour" in text and "hashpartitioning(user" not in text
    assert len(keyed_votes.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
