"""Shards hold near-equal bytes and number their rows without gaps."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from llm_rows import odd_documents

from lendscope.llm.shards import assign_shards, shard_documents


def slots_are_gapless(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    return all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_hot_text_is_spread_over_even_shards(spark):
    copies = [(i, "the same text again and again " * 3) for i in range(4000)]
    others = [(i, f"text {i} " * (i % 40)) for i in range(4000, 16000)]
    rows = assign_shards(spark.createDataFrame(copies + others, "doc_id long, text string"), 8).collect()
    assert len(rows) == 16000 and slots_are_gapless(rows)
    held = Counter()
    for r in rows:
        held[r.shard] += r["size"]
    assert set(held) == set(range(8))
    assert max(held.values()) < 1.1 * sum(held.values()) / 8 and min(held.values()) > 0.9 * sum(held.values()) / 8


def test_shards_end_near_the_exact_quantiles_of_all_bytes(spark):
    docs = spark.createDataFrame([(i, f"text {i} " * (i % 50)) for i in range(20000)], "doc_id long, text string")
    rows = sorted(assign_shards(docs, 6).where("size > 8").collect(), key=lambda r: r.text_hash)
    due, before = sum(r["size"] for r in rows) / 6, 0
    for r, after in zip(rows, rows[1:]):
        before += r["size"]
        if r.shard != after.shard:
            assert after.shard == r.shard + 1 and abs(before - after.shard * due) < 0.05 * due
    assert rows[-1].shard == 5


def test_odd_rows(spark):
    docs = odd_documents(spark)
    placed = shard_documents(docs, 3)
    assert set(placed.columns) == {*docs.columns, "slot"}
    rows = placed.collect()
    assert len(rows) == docs.count() and slots_are_gapless(rows) and {r.shard for r in rows} <= {0, 1, 2}
    want = Counter((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in assign_shards(docs, 3).collect()) == want
    assert assign_shards(docs.limit(0)).count() == shard_documents(docs.limit(0)).count() == 0
