"""The prefix trie against a plain dictionary of all beginnings."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from lendscope.llm.prefix_trie import RangeMinima, prefix_trie, with_ending_digests

# Chat turns made up for this test.
TURNS = [("user", "hello"), ("user", "hell"), ("user", ""), ("", "userhello"), ("assistant", "hello"), ("user", "é 中"),
         (None, None), ("assistant", None), (None, "bye " * 5000)]
SCHEMA = "conv_id long, turn long, role string, text string, depth int, path string"


def brute_force(talks):
    members = defaultdict(list)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children[node]), leaves[node],
         saved[node], hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node)).encode())
         .hexdigest()) for node, convs in members.items())


def found(spark, talks, partitions=3, extra=()):
    rows = [(conv, turn if turn else None, *one, 0, "x") for conv, turns in talks.items()
            for turn, one in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*talks, *talks]], "conv_id long")
    trie = prefix_trie(spark.createDataFrame([*rows, *extra], SCHEMA).repartition(partitions), ids)
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_bytes, r.ends_sha256) for r in with_ending_digests(trie).collect())


def plain(talks):
    return {c: [(role or "", text or "") for role, text in turns] for c, turns in talks.items()}


def test_equals_a_dictionary_of_beginnings(spark):
    rng = random.Random(5)
    talks = {c: [rng.choice(TURNS[:rng.choice((2, 9))]) for _ in range(rng.randint(0, 5))]
             for c in rng.sample(range(10_000), 300)}
    # A third of all conversations are equal: their group and its beginnings cross several partitions.
    talks |= {20_000 - i: TURNS[:4] for i in range(150)}
    talks |= {30_000: TURNS[:4] * 60, 30_001: TURNS[:4] * 60 + TURNS[:1]}
    assert found(spark, talks, extra=[(None, 1, "user", "no conversation", 0, "x")]) == brute_force(plain(talks))


def test_few_conversations(spark):
    for talks in ({1: []}, {1: [], 2: []}, {7: TURNS[:2]}, {7: TURNS[:2], 3: TURNS[:2]}, {1: [], 5: TURNS[:1]}):
        assert found(spark, talks) == brute_force(plain(talks))
    assert with_ending_digests(prefix_trie(spark.createDataFrame([], SCHEMA))).count() == 0


def test_range_minima():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 31, 32, 33):
        values = rng.integers(0, 6, n)
        table = RangeMinima(values)
        at, least = (a.ravel() for a in np.meshgrid(np.arange(n), np.arange(7)))
        assert table.reach_right(at, least).tolist() == [
            next((j for j in range(i, n) if values[j] < m), n) for i, m in zip(at, least, strict=True)]
        assert table.reach_left(at, least).tolist() == [
            next((j for j in range(i, -1, -1) if values[j] < m), -1) for i, m in zip(at, least, strict=True)]
        begin, end = zip(*((i, j) for i in range(n) for j in range(i + 1, n + 1)), strict=True)
        assert table.minimum(np.array(begin), np.array(end)).tolist() == [
            values[i:j].min() for i, j in zip(begin, end, strict=True)]
