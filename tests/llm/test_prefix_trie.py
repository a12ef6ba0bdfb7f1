"""The conversation trie against a plain count of all openings. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidemark.llm.prefix_trie import prefix_trie

TURN = "conv_id long, turn int, role string, text string, depth string, path string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below), sum(not any(m[:-1] == n for m in members if m) for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(spark, conversations, partitions=4):
    rows = [(c, i, role, text, "x", "y") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURN), ids).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_trie_equals_a_plain_count(spark, partitions):
    rng = random.Random(partitions)
    talks = {i * 1500 - 3000: [(rng.choice(["user", "assistant"]), rng.choice(["a", "b", "é😀"])) for _ in range(rng.choice([0, 1, 2, 3, 3, 9]))]
             for i in range(70)}
    talks |= {i: [("user", "same"), ("assistant", "copy")] for i in range(1, 40)} | {100: [("user", "long")] * 60, 101: [("user", "long")] * 61}
    assert sorted(map(repr, found(spark, talks, partitions))) == sorted(map(repr, plain_trie(talks)))


def test_odd_rows(spark):
    rows = [(1, None, "user", None), (1, 0, None, "b"), (2, 5, "user", ""), (2, 6, "", "b"), (None, 0, "user", "x"), (3, None, "user", None), (3, None, "user", None)]
    got = prefix_trie(spark.createDataFrame([(*r, None, None) for r in rows], TURN)).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in got) == [(0, 1, 3), (1, 1, 3), (2, 1, 2), (2, 3, 1)]
    assert prefix_trie(spark.createDataFrame([], TURN)).collect() == []
