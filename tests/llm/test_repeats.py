"""Removed repeats against a table of all strings."""

from __future__ import annotations

import random

import pytest
from llm_rows import odd_documents, tables

from lendscope.llm import repeats
from lendscope.llm.repeats import MATCH, remove_repeats


def plain(rows):
    """Removed bytes and stretches of each different (id, text), in order of ids."""
    seen, told = set(), {}
    for doc_id, text in sorted(set(rows)):
        removed = [False] * len(text)
        for i in range(len(text) - MATCH + 1):
            piece = text[i:i + MATCH]
            if piece in seen:
                removed[i:i + MATCH] = [True] * MATCH
            seen.add(piece)
        stretches = sum(r and not before for r, before in zip(removed, [False, *removed]))
        told[doc_id] = (len(text), sum(removed), stretches, bytes(b for b, r in zip(text, removed) if not r))
    return told


def check(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got == plain(rows)


def test_stored_documents(spark, tables):
    check(spark.read.parquet(f"{tables}/documents.parquet"))


@pytest.mark.parametrize("crowded", [0, 20, 1000])
def test_shared_passages_periods_and_blocks(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "OFTEN", 3)
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    draw = random.Random(3)
    some = lambda n, letters="abcdé ": "".join(draw.choices(letters, k=n))
    passages = [some(n) for n in (99, 100, 101, 130, 177, 400, 1000)]
    texts = ["xy" * 300, "a" * 250, "a" * 99, "a" * 100, "b" + "a" * 400 + "c", "", None, some(3000)]
    for _ in range(150):
        chosen = draw.choice(passages)
        cut = draw.randrange(0, 60)
        texts.append(some(draw.randrange(150)) + chosen[cut:] + some(draw.randrange(3)) + draw.choice(passages) + some(40))
    texts += [texts[20]] * 6 + [texts[7][:1500] + "!" + texts[7][1500:]]
    draw.shuffle(texts)
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_one_phrase_with_many_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 50)
    draw = random.Random(5)
    some = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    phrase, before = some(80), [some(30) for _ in range(40)]
    texts = [some(90) + draw.choice(before) + phrase + some(90) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(7, texts[7])] * 3, "doc_id long, text string").repartition(12)
    check(docs)
    # No key gathers the phrase's surroundings: each holds one string of them, once per batch.
    members = {(1, i, 90 << repeats.PLACE_SHIFT | 76 << repeats.FIRST_SHIFT, t[14:190].encode()) for i, t in enumerate(texts)}
    keys = [row[0] for row in repeats.take_apart(members) if row[3]]
    assert len(keys) == len(set(keys)) > 1500


def test_texts_longer_than_a_block(spark):
    draw = random.Random(4)
    text = "".join(draw.choices("abcdefgh", k=repeats.BLOCK + 5000))
    docs = spark.createDataFrame([(1, text), (2, text[repeats.BLOCK - 700:repeats.BLOCK + 900])], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()}
    assert got == {1: 0, 2: 1600}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = remove_repeats(docs).collect()
    assert len(got) == docs.count()
    assert {r.n_removed for r in got if r.doc_id == 0} == {0}
    assert remove_repeats(docs.limit(0)).count() == 0
