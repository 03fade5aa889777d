"""Fingerprints, their links and the kept documents, against all pairs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import xxhash
from llm_rows import documents, odd_documents, smallest_reachable

from lendscope.llm.simhash import (
    bucket_keys, codeword_keys, drop_near_duplicates, fingerprint, fingerprint_links, simhash_components)


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(documents):
    rows = documents.select("doc_id", "text").collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    group = smallest_reachable(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    ids = {g: min(r.doc_id for r, h in zip(rows, group) if h == g) for g in set(group)}
    want = {r.doc_id: (f"{p:016x}", ids[g]) for r, p, g in zip(rows, prints, group)}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_components(documents).collect()} == want


def test_keys_meet_for_every_pair_within_four_bits():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
    near = base.copy()
    for _ in range(4):
        near ^= np.uint64(1) << rng.integers(0, 64, len(base), dtype=np.uint64)
    both = np.concatenate([base, near])
    rows, keys = bucket_keys(both)
    own = [set() for _ in both]
    for r, k in zip(rows.tolist(), keys.tolist()):
        own[r].add(k)
    assert all(own[i] & own[i + len(base)] for i in range(len(base)))
    assert {len(k[k >= 0]) for k in codeword_keys(base & np.uint64((1 << 23) - 1))} == {1, 6}


def test_large_group_of_near_copies_is_linked_without_all_pairs(spark):
    rng = np.random.default_rng(2)
    prints = np.unique(np.uint64(12345678901234) ^ (np.uint64(1) << rng.integers(0, 64, 9000, dtype=np.uint64))
                       ^ (np.uint64(1) << rng.integers(0, 64, 9000, dtype=np.uint64))).view(np.int64)
    nodes = spark.createDataFrame([(int(p),) for p in prints], "fp long")
    links = fingerprint_links(nodes)
    assert links.count() < 60 * len(prints)
    found = {x for r in links.collect() for x in r}
    assert found == set(prints.tolist())


def test_odd_rows_keep_one_of_each_group(spark):
    docs = odd_documents(spark)
    groups = simhash_components(docs).collect()
    assert len(groups) == docs.count()
    assert all(r.fingerprint == "0" * 16 for r in groups if r.doc_id == 4)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r.root for r in groups})
    assert max(Counter((r.doc_id, r.text) for r in kept.collect()).values()) == 1
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_of_bytes():
    assert fingerprint(b"One  two\tTHREE four five") == plain_fingerprint("one two three four five")
    assert fingerprint(None) == fingerprint(b"") == fingerprint(b" \n") == 0


def test_keys_keep_unrelated_fingerprints_apart():
    prints = np.random.default_rng(2).integers(0, 1 << 63, 50_000, dtype=np.uint64) << np.uint64(1)
    sizes = np.unique(bucket_keys(prints)[1], return_counts=True)[1].astype(float)
    pairs = len(prints) ** 2 / 2
    # Two unrelated fingerprints meet under one key in a few hundred thousand at most.
    assert (sizes * (sizes - 1) / 2).sum() / pairs < 1 / 250_000
