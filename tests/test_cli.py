"""The command-line runner lists every job and runs one into a new folder."""

from __future__ import annotations

import os

import pytest

from keyflow.__main__ import jobs, main


def test_lists_the_jobs():
    names = set(jobs())
    assert {"word_count", "preference_counts", "transactions_rekey", "preference_counts_stream",
            "consumer_lag", "transaction_feed"} <= names


def test_runs_a_job_into_a_new_folder(spark, data_root, tmp_path, capsys):
    out = str(tmp_path / "latest")
    main(["table_latest", os.path.join(data_root, "sf0.001"), "--out", out, "--show", "2"])
    assert spark.read.parquet(out).count() > 0
    assert "key" in capsys.readouterr().out
    with pytest.raises(Exception, match="already exists"):
        main(["table_latest", os.path.join(data_root, "sf0.001"), "--out", out])
