"""Benchmark passages found by fingerprints, against every window."""

from __future__ import annotations

import pytest
from llm_rows import odd_documents, tables, words_of

from lendscope.llm.decontaminate import find_contamination


def plain(text, items):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        n = min(13, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1 if windows else 0):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item_id)
    return len(words), len(hit), sorted(found - {None}), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("slice_words", [60, 2_000_000])
def test_matches_every_window(spark, slice_words):
    phrase = "the quick brown fox jumps over the lazy dog near the old river bank today"
    items = [("a", phrase), ("b", "fox jumps over"), ("c", None), (None, "k l m"), ("d", "x y " + phrase + " z"),
             ("e", "a b c d e f g h i j k l m n q"), ("a", phrase), ("f", "één")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = odd_documents(spark)
    got = find_contamination(docs, benchmark, keep_text=True, slice_words=slice_words).collect()
    assert len(got) == docs.count()
    for r in got:
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == plain(r.text, items), r.text


def test_stored_documents_match(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    items = [(str(r.item_id), r.text) for r in benchmark.collect()]
    got = find_contamination(docs, benchmark, keep_text=True).where("n_hit > 0 OR doc_id % 10 = 0").collect()
    assert sum(r.contaminated for r in got) > 0
    for r in got:
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == plain(r.text, items)


def test_empty_benchmark_leaves_all_clean(spark):
    docs = odd_documents(spark)
    got = find_contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert got.where("NOT contaminated AND n_hit = 0").count() == docs.count()
