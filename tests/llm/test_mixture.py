"""Targets against stepwise resharing, and what the schedule takes."""

from __future__ import annotations

from collections import Counter, defaultdict

from llm_rows import odd_documents, tables

from lendscope.llm.mixture import mix_sources, take_mixture


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    capped, left = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in order if s not in capped]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            return capped | share
        for s in over:
            capped[s] = 2.0 * sizes[s]
            left -= capped[s]


def check(rows):
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    targets = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - targets[r.source]) < 1e-6 * max(1, r.target)
    return {s: (taken[s], targets[s]) for s in sizes}


def test_stored_documents_come_near_their_targets(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert all(abs(took - target) <= 0.01 * target for took, target in check(rows).values())
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())


def test_taken_words_follow_the_schedule_slot_by_slot(spark, tables):
    rows = mix_sources(spark.read.parquet(f"{tables}/documents.parquet")).collect()
    sources = sorted({r.source for r in rows}, key=lambda s: (s is None, s or ""))
    about = {r.source: (r.source_size, r.target, max(1, min(1024, r.source_size // 512))) for r in rows}
    slots = {s: about[s][1] / about[s][2] for s in sources}
    total, times, given = sum(slots.values()), Counter(), Counter()
    for slot in range(round(total)):
        point, high = (slot + 0.5) * 0.6180339887498949 % 1, 0.0
        for s in sources:
            high += slots[s]
            if point < high / total:
                blocks = -(-about[s][0] // about[s][2])
                times[s, given[s] % blocks] += given[s] < 2 * blocks
                given[s] += 1
                break
    at = Counter()
    for r in sorted(rows, key=lambda r: ((r.text_hash >> 20) % 1024, r.text_hash, r.doc_id)):
        words = range(at[r.source], at[r.source] + r["size"])
        at[r.source] += r["size"]
        assert r.taken == sum(times[r.source, w // about[r.source][2]] for w in words)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    check(rows)
    mixed = take_mixture(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mix_sources(docs.limit(0)).count() == take_mixture(docs.limit(0)).count() == 0
    assert mix_sources(docs.withColumn("text", docs.text.substr(0, 0))).where("taken = 0").count() == docs.count()


def test_texts_listed_under_two_sources_keep_both(spark):
    rows = [(i, f"text number {i} " * 20, s, f"{s}{i}") for i in range(60) for s in "ab"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, note string")
    taken = defaultdict(int)
    for r in take_mixture(docs).collect():
        assert r.note == f"{r.source}{r.doc_id}"
        taken[r.source] += 1
    # Weights 3 and 1 share 150% of 120 rows, and no source gives more than twice its rows.
    assert abs(taken["a"] - 120) <= 6 and abs(taken["b"] - 60) <= 6
