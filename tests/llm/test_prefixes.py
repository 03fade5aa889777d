"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from lendscope.llm import prefixes
from lendscope.llm.prefixes import conversation_prefixes, subtree_totals

SCHEMA = "conv_id long, turn int, role string, text string, depth int, node string"


def check(rows, ids, found):
    """``rows``: (conv_id, turn, role, text, ...)."""
    paths = {c: [] for c in ids if c is not None}
    for c, _, role, text, *_ in sorted(
            (r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        paths[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[tuple(paths[c][:d])].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    want = sorted((m[0], len(node), members[node[:-1]][0] if node else -1, len(m), children[node], leaves[node], saved[node],
                   sha256(",".join(str(c) for c in m if len(paths[c]) == len(node)).encode()).hexdigest())
                  for node, m in members.items())
    got = found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got.collect()) == want


@pytest.mark.parametrize("most_nodes, block", [(20_000, 4096), (4, 3), (1, 2)])
def test_random_conversations(spark, monkeypatch, most_nodes, block):
    monkeypatch.setattr(prefixes, "MOST_NODES", most_nodes)
    monkeypatch.setattr(prefixes, "BLOCK", block)
    rng = random.Random(7)
    # Made-up turns with few different texts, so that beginnings are shared; one long conversation; copies.
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "é", None]), 1, "n") for c in range(60) for t in range(rng.randrange(8))]
    rows += [(100 + c, t, "user", "same", 2, None) for c in range(9) for t in range(5)]
    rows += [(200, t, "user", "long", 3, None) for t in range(30)]
    rows += [(201, t, "user", "long", 3, None) for t in range(20)] + [(202, None, None, None, 3, None), (202, 1, "a", "b", 3, None)] * 2
    rows += [(None, 0, "user", "hi", 1, None)]
    ids = [*range(60), *range(100, 109), 200, 201, 202, 300, 301, None]
    frame = spark.createDataFrame(rows, SCHEMA)
    check(rows, ids, conversation_prefixes(frame, spark.createDataFrame([(i,) for i in ids], "conv_id long")))


def test_empty_tables(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversation_prefixes(turns).count() == 0
    only_ids = spark.createDataFrame([(3,), (2,)], "conv_id long")
    check([], [2, 3], conversation_prefixes(turns, only_ids))


def test_decomposition_of_deep_and_wide_trees():
    rng = random.Random(1)
    n = 100_000
    for parents in ([-1, *range(n - 1)], [-1] + [0] * (n - 1), [-1] + [rng.randrange(max(0, i - 50), i) for i in range(1, n)]):
        values = [(1, i) for i in range(n)]
        want = [list(v) for v in values]
        for i in range(n - 1, 0, -1):
            want[parents[i]][0] += want[i][0]
            want[parents[i]][1] += want[i][1]
        assert subtree_totals(parents, values) == want
