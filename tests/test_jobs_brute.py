"""Each batch job against its plain-Python version over the dirty and the clean tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from keyflow.plans import keyed, payments, preferences, topics, words
from tests import brute


def rows(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_word_count(spark, data_dir, out_dir):
    got = {r["word"]: r["count"] for r in words.word_count(spark, data_dir, out_dir).collect()}
    assert got == brute.word_count(data_dir)


def test_line_tokens(spark, data_dir):
    got = rows(words.line_tokens(spark, data_dir), "partition", "offset", "position", "word")
    assert got == brute.line_tokens(data_dir)


def test_top_words(spark, data_dir):
    expected = sorted(brute.word_count(data_dir).items(),
                      key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [(r["rank"], r["word"], r["count"]) for r in words.top_words(spark, data_dir).orderBy("rank").collect()]
    assert got == [(i + 1, w, c) for i, (w, c) in enumerate(expected)]


def test_heavy_hitters(spark, data_dir):
    counts = brute.word_count(data_dir)
    n = sum(counts.values())
    got = {r["word"]: r["est_count"] for r in words.heavy_hitter_words(spark, data_dir).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < (0.001 - 0.0001) * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.0001 * n


def test_approx_distinct_words(spark, data_dir):
    exact = len(brute.word_count(data_dir))
    got = words.approx_distinct_words(spark, data_dir).first()["words"]
    assert abs(got - exact) <= 0.02 * exact


def test_word_count_resume(spark, data_dir, out_dir):
    got = {r["word"]: r["count"] for r in words.word_count_resume(spark, data_dir, out_dir=out_dir).collect()}
    assert got == brute.word_count(data_dir)


@pytest.mark.parametrize("cased", [False, True])
def test_preference_counts(spark, data_dir, out_dir, cased):
    job = preferences.preference_counts_cased if cased else preferences.preference_counts
    got = {r["colour"]: r["count"] for r in job(spark, data_dir, out_dir).collect()}
    assert got == brute.preference_counts(data_dir, cased)


def test_preference_counts_asof(spark, data_dir):
    as_of = dt.datetime(2026, 3, 8, 12, 0, tzinfo=dt.timezone.utc)
    got = {r["colour"]: r["count"] for r in
           preferences.preference_counts_asof(spark, data_dir, as_of).collect()}
    assert got == brute.preference_counts(data_dir, as_of=as_of)


def test_preference_daily_last_day(spark, data_dir):
    got = preferences.preference_daily(spark, data_dir).collect()
    last = max(r["day"] for r in got)
    assert {r["colour"]: r["count"] for r in got if r["day"] == last} == brute.preference_counts(data_dir)
    first = min(r["day"] for r in got)
    assert len({r["day"] for r in got}) == (last - first).days + 1
    for r in got:
        end = dt.datetime.combine(r["day"] + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        cut = end - dt.timedelta(microseconds=1)
        assert brute.preference_counts(data_dir, as_of=cut)[r["colour"]] == r["count"]


def test_preference_changelog(spark, data_dir):
    got = rows(preferences.preference_changelog(spark, data_dir),
               "timestamp", "partition", "offset", "step", "colour", "count")
    assert got == brute.preference_changelog(data_dir)


def test_current_preferences(spark, data_dir):
    got = rows(preferences.current_preferences(spark, data_dir),
               "user", "colour", "partition", "offset", "timestamp", "votes")
    assert got == brute.current_preferences(data_dir)


def test_vote_parse(spark, data_dir):
    got = rows(preferences.vote_parse(spark, data_dir), "partition", "offset", "user_raw", "user", "colour", "reason")
    expected = {(r["partition"], r["offset"], *brute.parse_vote(r["value"]))
                for r in brute.distinct(brute.load(data_dir, "vote_records"))}
    assert got == expected


def test_table_latest(spark, data_dir):
    got = rows(keyed.table_latest(spark, data_dir), "key", "value", "partition", "offset")
    expected = {(brute.text(k), brute.text(r["value"]), r["partition"], r["offset"])
                for k, r in brute.table_latest(data_dir).items()}
    assert got == expected


def test_topic_compact(spark, data_dir, out_dir):
    got = rows(keyed.topic_compact(spark, data_dir, out_dir), "key", "value", "partition", "offset")
    expected = {(k, r["value"], r["partition"], r["offset"]) for k, r in brute.table_latest(data_dir).items()}
    assert got == expected


def test_regroup_deltas(spark, data_dir):
    got = rows(keyed.table_regroup_deltas(spark, data_dir), "partition", "offset", "step", "key", "grp", "delta")
    assert got == brute.regroup_deltas(data_dir)


def test_table_count_by_value(spark, data_dir, out_dir):
    got = {r["value"]: r["count"] for r in keyed.table_count_by_value(spark, data_dir, out_dir).collect()}
    assert got == brute.table_count_by_value(data_dir)


def test_table_count_every_step_ends_at_counts(spark, data_dir):
    steps = keyed.table_count_every_step(spark, data_dir).collect()
    last = {}
    for r in sorted(steps, key=lambda r: (r["offset"], r["partition"], r["step"])):
        last[r["value"]] = r["count"]
        assert r["count"] >= 0
    assert last == brute.table_count_by_value(data_dir)


def test_table_latest_merge(spark, data_dir, out_dir):
    got = rows(keyed.table_latest_merge(spark, data_dir, out_dir=out_dir), "key", "value", "partition", "offset")
    expected = {(brute.text(k), brute.text(r["value"]), r["partition"], r["offset"])
                for k, r in brute.table_latest(data_dir).items()}
    assert got == expected


def test_stream_count_by_key(spark, data_dir):
    got = {r["key"]: r["count"] for r in keyed.stream_count_by_key(spark, data_dir).collect()}
    assert got == brute.stream_count_by_key(data_dir)


def test_txn_decode(spark, data_dir):
    got = {(r["partition"], r["offset"]): (r["name"], r["amount"], r["timestamp"], r["error"])
           for r in payments.txn_decode(spark, data_dir).collect()}
    expected = {(r["partition"], r["offset"]): d for r, d in brute.payments(data_dir)}
    assert got.keys() == expected.keys()
    bad = {k: (got[k], expected[k]) for k in got if got[k] != expected[k]}
    assert not bad, list(bad.items())[:5]


def test_transactions_rekey(spark, data_dir, out_dir):
    got = rows(payments.transactions_rekey(spark, data_dir, out_dir), "partition", "offset", "key", "value")
    expected = {(r["partition"], r["offset"], d[0], brute.txn_json(d[0], d[1], d[2]))
                for r, d in brute.payments(data_dir) if d[3] is None}
    assert got == expected


def test_header_audit(spark, data_dir, out_dir):
    got = {(r["partition"], r["offset"]): r for r in payments.header_audit(spark, data_dir, out_dir).collect()}
    for r, (name, amount, ts, err) in brute.payments(data_dir):
        row = got[(r["partition"], r["offset"])]
        head = r["headers"][0] if r["headers"] else None
        assert row["header_key"] == (head["key"] if head else None)
        assert row["header_value"] == (brute.text(head["value"]) if head else None)
        assert row["error"] == err
        if err is None:
            assert row["txn_text"] == (f"Transaction(name={name if name is not None else 'null'}, "
                                       f"amount={brute.java_double(amount)}, "
                                       f"timestamp={ts if ts is not None else 'null'})")
        else:
            assert row["txn_text"] is None


def test_txn_timestamp_parse(spark, data_dir):
    got = rows(payments.txn_timestamp_parse(spark, data_dir), "partition", "offset", "ts_text", "local_ts")
    expected = {(r["partition"], r["offset"], d[2], brute.parse_local_ts(d[2]))
                for r, d in brute.payments(data_dir) if d[3] is None and d[2] is not None}
    assert got == expected


def test_txn_header_mismatch(spark, data_dir):
    got = rows(payments.txn_header_mismatch(spark, data_dir), "partition", "offset", "header_name", "payload_name", "kind")
    expected = set()
    for r, (name, _a, _t, err) in brute.payments(data_dir):
        if err is not None:
            continue
        named = [h for h in (r["headers"] or []) if h["key"] == "name"]
        header = brute.text(named[0]["value"]) if named else None
        if header is None:
            expected.add((r["partition"], r["offset"], header, name, "missing_header"))
        elif name is None or header != name:
            expected.add((r["partition"], r["offset"], header, name, "mismatch"))
    assert got == expected


def test_txn_amount_by_name(spark, data_dir):
    got = {r["name"]: r for r in payments.txn_amount_by_name(spark, data_dir).collect()}
    groups = {}
    for _r, (name, amount, _t, err) in brute.payments(data_dir):
        if err is None and name is not None:
            groups.setdefault(name, []).append(amount)
    assert got.keys() == groups.keys()
    for name, amounts in groups.items():
        row = got[name]
        assert row["txns"] == len(amounts)
        assert math.isclose(row["total"], math.fsum(amounts), rel_tol=1e-9, abs_tol=1e-6)
        assert row["min_amount"] == min(amounts) and row["max_amount"] == max(amounts)


def test_txn_quantiles(spark, data_dir):
    amounts = sorted(d[1] for _r, d in brute.payments(data_dir) if d[3] is None)
    n = len(amounts)
    for r in payments.txn_amount_quantiles_approx(spark, data_dir).collect():
        ranks = [i + 1 for i, a in enumerate(amounts) if a == r["amount"]]
        assert ranks and any(abs(k - r["q"] * n) <= 0.01 * n for k in ranks)


def test_consumer_lag(spark, data_dir):
    got = rows(topics.consumer_lag(spark, data_dir), "group_id", "topic", "partition", "committed_offset",
               "commit_ts", "end_offset", "lag")
    assert got == brute.consumer_lag(data_dir)


def test_records_after_commits(spark, data_dir):
    got = rows(topics.records_after_commits(spark, data_dir), "group_id", "topic", "partition", "offset", "timestamp")
    assert got == brute.records_after_commits(data_dir)


def test_topic_partition_stats(spark, data_dir):
    got = rows(topics.topic_partition_stats(spark, data_dir), "topic", "partition", "records", "copies",
               "min_offset", "max_offset", "first_ts", "last_ts", "late")
    assert got == brute.topic_partition_stats(data_dir)


def test_resend_groups(spark, data_dir):
    got = rows(topics.records_resend_dedupe(spark, data_dir), "topic", "partition", "offset", "resends")
    assert got == brute.resend_groups(data_dir)


def test_transaction_feed(spark, data_dir, tmp_path):
    from keyflow.plans import feed
    first = feed.transaction_feed(spark, data_dir, n=300, seed=11, out_dir=str(tmp_path / "a")).collect()
    again = feed.transaction_feed(spark, data_dir, n=300, seed=11, out_dir=str(tmp_path / "b")).collect()
    names = set()
    for r in brute.distinct(brute.load(data_dir, "txn_records")):
        named = [h for h in (r["headers"] or []) if h["key"] == "name"]
        if named and named[0]["value"] is not None and brute.text(named[0]["value"]):
            names.add(brute.text(named[0]["value"]))
    assert sorted(r["seq"] for r in first) == list(range(300))
    for r in first:
        name, amount, ts, err = brute.decode_txn(r["value"].decode("utf-8"))
        assert err is None and r["key"] is None
        assert [tuple(h) for h in r["headers"]] == [("name", name.encode("utf-8"))]
        assert name in names and amount == int(amount) and 0 <= amount <= 99 and ts
    strip = lambda rows: {(r["seq"], r["value"].split(b'"timestamp"')[0]) for r in rows}
    assert strip(first) == strip(again)


def test_late_records(spark, data_dir):
    got = rows(topics.late_records(spark, data_dir), "topic", "partition", "offset", "timestamp",
               "latest_before", "behind_seconds")
    assert got == brute.late_records(data_dir)


def test_commit_regressions(spark, data_dir):
    got = rows(topics.commit_regressions(spark, data_dir), "group_id", "topic", "partition", "commit_ts",
               "committed_offset", "previous_offset", "reread")
    assert got == brute.commit_regressions(data_dir)


def test_word_count_by_feed(spark, data_dir):
    got = {(r["feed"], r["word"]): r["count"] for r in words.word_count_by_feed(spark, data_dir).collect()}
    assert got == brute.word_count_by_feed(data_dir)


def test_voter_activity(spark, data_dir):
    got = {r["user"]: (r["votes"], r["share"]) for r in preferences.voter_activity(spark, data_dir).collect()}
    expected = brute.voter_activity(data_dir)
    assert got.keys() == expected.keys()
    for user, (votes, share) in got.items():
        assert votes == expected[user][0] and math.isclose(share, expected[user][1])


def test_approx_distinct_voters_and_customers(spark, data_dir):
    voters = {u for _s, u, _c, _r in brute.valid_votes(data_dir)}
    got = preferences.approx_distinct_voters(spark, data_dir).first()["voters"]
    assert abs(got - len(voters)) <= 0.02 * len(voters)
    names = {d[0] for _r, d in brute.payments(data_dir) if d[3] is None and d[0] is not None}
    got = payments.approx_distinct_customers(spark, data_dir).first()["customers"]
    assert abs(got - len(names)) <= 0.02 * len(names)


def test_audit_table_appends_each_run_once(spark, data_dir, tmp_path):
    table = str(tmp_path / "audit")
    first = payments.header_audit(spark, data_dir, table, run_id="first").count()
    assert payments.header_audit(spark, data_dir, table, run_id="first").count() == first
    resumed = payments.header_audit_resume(spark, data_dir, audit_dir=table, run_id="resume").count()
    assert payments.header_audit_resume(spark, data_dir, audit_dir=table, run_id="resume").count() == resumed
    whole = {r["run"]: r["count"] for r in payments.audit_table(spark, table).groupBy("run").count().collect()}
    assert whole == {"first": first, "resume": resumed}


def test_records_decode(spark, data_dir):
    got = rows(topics.records_decode(spark, data_dir), "topic", "partition", "offset", "key_text",
               "value_text", "value_valid", "header_count")
    expected = set()
    for r in brute.distinct(brute.all_records(data_dir)):
        valid = None
        if r["value"] is not None:
            try:
                r["value"].decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
        expected.add((r["topic"], r["partition"], r["offset"], brute.text(r["key"]), brute.text(r["value"]),
                      valid, len(r["headers"] or [])))
    assert got == expected


def test_reject_counts(spark, data_dir):
    votes = {r["outcome"]: r["records"] for r in preferences.vote_reject_counts(spark, data_dir).collect()}
    expected = {}
    for r in brute.distinct(brute.load(data_dir, "vote_records")):
        outcome = brute.parse_vote(r["value"])[3] or "valid"
        expected[outcome] = expected.get(outcome, 0) + 1
    assert votes == expected
    txns = rows(payments.txn_reject_counts(spark, data_dir), "day", "error", "rejected")
    counted = {}
    for r, d in brute.payments(data_dir):
        if d[3] is not None:
            key = (r["timestamp"].date(), d[3])
            counted[key] = counted.get(key, 0) + 1
    assert txns == {(day, err, n) for (day, err), n in counted.items()}


def test_header_backfill(spark, data_dir):
    got = {(r["partition"], r["offset"]): r["headers"] for r in payments.txn_header_backfill(spark, data_dir).collect()}
    for r, (name, _a, _t, err) in brute.payments(data_dir):
        headers = r["headers"]
        before = None if headers is None else [(h["key"], h["value"]) for h in headers]
        after = got[(r["partition"], r["offset"])]
        after = None if after is None else [(h["key"], h["value"]) for h in after]
        if any(k == "name" for k, _v in (before or [])) or err is not None or name is None:
            assert after == before
        else:
            assert after == (before or []) + [("name", name.encode("utf-8"))]


def test_rekey_records_and_latest_by_name(spark, data_dir, out_dir):
    got = {(r["source_partition"], r["source_offset"]): r
           for r in payments.transactions_rekey_records(spark, data_dir, out_dir).collect()}
    latest = {}
    for r, (name, amount, ts, err) in brute.payments(data_dir):
        if err is not None:
            assert (r["partition"], r["offset"]) not in got
            continue
        row = got[(r["partition"], r["offset"])]
        assert row["key"] == (None if name is None else name.encode("utf-8"))
        assert row["value"].decode("utf-8") == brute.txn_json(name, amount, ts)
        assert row["timestamp"] == r["timestamp"]
        assert [tuple(h) for h in (row["headers"] or [])] == [(h["key"], h["value"]) for h in (r["headers"] or [])]
        if name is not None and (name not in latest or brute.seq(r) > latest[name][0]):
            latest[name] = (brute.seq(r), r["partition"], r["offset"], r["timestamp"], amount, ts)
    by_name = rows(payments.txn_latest_by_name(spark, data_dir), "name", "partition", "offset", "record_ts",
                   "amount", "payload_ts")
    assert by_name == {(n, *v[1:]) for n, v in latest.items()}


def test_vote_rekey_and_word_count_records(spark, data_dir, tmp_path):
    keyed_votes = rows(preferences.vote_rekey(spark, data_dir, str(tmp_path / "v")),
                       "partition", "offset", "timestamp", "user", "colour")
    assert keyed_votes == {(r["partition"], r["offset"], r["timestamp"], u, c)
                           for _s, u, c, r in brute.valid_votes(data_dir)}
    records = words.word_count_records(spark, data_dir, str(tmp_path / "w")).collect()
    decoded = {bytes(r["key"]).decode("utf-8"): int.from_bytes(bytes(r["value"]), "big", signed=True)
               for r in records}
    assert all(len(r["value"]) == 8 and r["key"] is not None for r in records)
    assert decoded == brute.word_count(data_dir)


def test_rekey_resume_completes_the_committed_part(spark, data_dir, tmp_path):
    resumed = rows(payments.transactions_rekey_resume(spark, data_dir, out_dir=str(tmp_path / "r")),
                   "partition", "offset", "key", "value")
    commits = {(t, p): off for (g, t, p), (_ts, off) in brute.current_commits(data_dir).items()
               if g == "payments-rekey"}
    expected = set()
    for r, (name, amount, ts, err) in brute.payments(data_dir):
        start = commits.get((r["topic"], r["partition"]))
        if err is None and start is not None and r["offset"] >= start:
            expected.add((r["partition"], r["offset"], name, brute.txn_json(name, amount, ts)))
    assert resumed == expected


def test_compact_and_dedupe_are_idempotent(spark, data_dir, tmp_path):
    compacted = keyed.topic_compact(spark, data_dir, str(tmp_path / "c1"))
    again_dir = tmp_path / "again"
    compacted.write.parquet(str(again_dir / "keyed_votes.parquet"))
    again = keyed.topic_compact(spark, str(again_dir), str(tmp_path / "c2"))
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    assert rows(again, *cols) == rows(compacted, *cols)

    deduped = topics.records_dedupe(spark, data_dir, str(tmp_path / "d1"))
    twice_dir = tmp_path / "twice"
    for topic_name, table in [("text-lines", "line_records"), ("colour-votes", "vote_records"),
                              ("colour-by-user", "keyed_votes"), ("payments-in", "txn_records")]:
        deduped.filter(deduped.topic == topic_name).write.parquet(str(twice_dir / f"{table}.parquet"))
    twice = topics.records_dedupe(spark, str(twice_dir), str(tmp_path / "d2"))
    assert rows(twice, *cols) == rows(deduped, *cols)
