"""The prefix tree of small made-up conversations against a plain-Python one."""

import hashlib
import random
import re

import pytest

from keyflow.llm import conversation_trie
from keyflow.llm.conversation_trie import number_turns, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute(rows):
    """{(conv_id, depth): the other columns} of the tree over [(conv_id, turn, role, text)]."""
    conversations = {}
    for c, turn, role, text in rows:
        if c is not None:
            conversations.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(turns)] for c, turns in conversations.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    children = {}
    for node in members:
        children.setdefault(node[:-1], []).append(node) if node else None
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(members[node]) - 1) * words
    return {(min(cs), len(node)): (
        min(members[node[:-1]]) if node else None, len(cs), len(children.get(node, [])), leaves[node], saved[node],
        hashlib.sha256(",".join(str(c) for c in sorted(cs) if len(paths[c]) == len(node)).encode()).hexdigest())
        for node, cs in members.items()}


def check(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    found = prefix_trie(number_turns(table), table.select("conv_id")).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == brute(rows)
    assert len(found) == len(brute(rows))


def test_odd_turns(spark):
    long = "word " * 30_000
    check(spark, [(1, 0, "user", "hello  there"), (1, 1, "assistant", "yes"), (2, 0, "user", "hello  there"),
                  (2, 1, "assistant", "yes"), (2, 2, "user", long), (3, 0, "user", "hello  there"), (3, 1, None, None),
                  (4, None, "user", "hello  there"), (4, 1, "", ""), (4, 1, "", ""), (5, 0, "user hello  there", ""),
                  (-6, 7, "b", "x"), (-6, 7, "a", "y"), (-6, None, "c", ""), (None, 0, "user", "hello  there")])


def test_no_conversations(spark):
    check(spark, [])


def test_conversations_without_turns_count_at_the_root(spark):
    turns = spark.createDataFrame([(3, 0, "user", "a", "x")], TURNS)
    found = prefix_trie(number_turns(turns), spark.createDataFrame([(3,), (1,), (1,), (None,)], "conv_id long")).collect()
    root = next(r for r in found if r["depth"] == 0)
    assert (root["conv_id"], root["n_convs"], root["n_leaves"], root["ends_sha256"]) == (1, 2, 1, hashlib.sha256(b"1").hexdigest())


@pytest.mark.parametrize("band,block", [(2, 4), (3, 9), (16, 4096)])
def test_deep_trees_over_several_bands(spark, monkeypatch, band, block):
    monkeypatch.setattr(conversation_trie, "BAND", band)
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    monkeypatch.setattr(conversation_trie, "IDS_PER_TEXT", 3)
    rng = random.Random(band)
    rows = [(c, t, "user", rng.choice(["a", "a", "a", "a b"])) for c in range(25) for t in range(rng.choice([1, 3, 6, 29]))]
    rows += [(c, t, "user", "a") for c in range(30, 42) for t in range(20)]
    spark.conf.set("spark.keyflow.orderBucketRows", "100")
    try:
        check(spark, rows)
    finally:
        spark.conf.unset("spark.keyflow.orderBucketRows")
