"""Prefix trie of conversations, compared with a plain trie over all openings."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from crible.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def _plain_trie(rows, ids=()):
    turns = {i: [] for i in ids}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for conv, found in turns.items():
        found = [t[2:] for t in sorted(found)]
        for depth in range(len(found) + 1):
            members.setdefault(tuple(found[:depth]), []).append((conv, len(found)))
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n[:len(node) + 1] for n in below if len(n) > len(node)}
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        ends = ",".join(str(c) for c, size in sorted(own) if size == len(node))
        out.add((min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own), len(children), len(leaves),
                 sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _nodes(spark, rows, ids=None, **options):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    every = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return [tuple(r) for r in prefix_trie.prefix_trie(turns, every, **options).collect()]


@pytest.mark.parametrize("shard_turns", [prefix_trie.SHARD_TURNS, 40])
def test_nodes_equal_a_plain_trie(spark, shard_turns):
    # Made-up chat turns: few distinct ones, so that openings are shared, and one opening in a third of all.
    rng = random.Random(5)
    rows = []
    for conv in range(300):
        turns = [("user", "hello")] * 3 if conv % 3 == 0 else []
        turns += [(rng.choice(["user", "assistant"]), "ab é"[:rng.randrange(5)]) for _ in range(rng.randrange(1, 5))]
        rows += [(conv * 7, at, *turn) for at, turn in enumerate(turns)]
    found = _nodes(spark, rows, shard_turns=shard_turns)
    assert len(found) == len(set(found)) and set(found) == _plain_trie(rows)


def test_long_and_equal_conversations_over_shards(spark):
    # Made-up turns; conversations longer than one matrix, most of them copies of one.
    rows = [(conv, at, "user", f"t{at if at < 70 or conv < 9 else conv}") for conv in range(12) for at in range(75)]
    found = _nodes(spark, rows, shard_turns=100)
    assert len(found) == len(set(found)) and set(found) == _plain_trie(rows)


def test_odd_turns(spark):
    long_text = "very long " * 50_000
    rows = [(1, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x"), (2, None, "", ""), (2, 5, "user", "x"),
            (None, 0, "user", "x"), (3, 0, "user", long_text), (4, 0, "user", long_text), (5, 0, "", "user"), (6, 0, "user", "")]
    assert set(_nodes(spark, rows, [1, 8, 9, 9, None])) == _plain_trie([r for r in rows if r[0] == 1], [1, 8, 9])
    assert set(_nodes(spark, rows)) == _plain_trie(rows)
    assert _nodes(spark, rows, [8, 9]) == [(8, 0, None, 2, 0, 1, 0, hashlib.sha256(b"8,9").hexdigest())]
    assert _nodes(spark, []) == [] == _nodes(spark, [], [])
    clash = spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("clash")).withColumn("keys", F.lit("clash"))
    assert {tuple(r) for r in prefix_trie.prefix_trie(clash).collect()} == _plain_trie(rows)
