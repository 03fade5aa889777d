"""Licence phrases against a plain search, and grants with small edits."""

from __future__ import annotations

import random
import time

from llm_rows import odd_documents, tables, words_of

from lendscope.llm.licenses import AGREEING, GRANTS, PHRASES, RARE_WORDS, SHIFT, scan_licenses


def plain(text):
    words, places, labels = words_of(text), [], set()
    for phrase, label in PHRASES.items():
        own = phrase.split()
        found = [i for i in range(len(words)) if words[i:i + len(own)] == own]
        places += found
        labels |= {label} if found else set()
    return len(words), sorted(places), sorted(labels)


def test_phrases_match_a_plain_search(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = scan_licenses(docs).collect()
    assert len(got) == len(texts) and sum(bool(r.places) for r in got) > 5
    for r in got:
        assert (r.n_words, r.places, r.base_labels) == plain(texts[r.doc_id])
        assert set(r.base_labels) <= set(r.labels) and 0 <= r.score <= 1


def test_odd_texts(spark):
    mit = next(g for g, (label, _) in GRANTS.items() if label == "mit")
    texts = ["Under the MIT License, under the mit-license", "the mit license", "CC BY-NC: cc by\nNC", mit.upper(),
             mit.replace("software", "work"), "x " * 50 + mit.replace("to any", "to really any"), "permission is hereby",
             "under the K mit license", "under the mit lİcense", "Apache License, Version 2.0", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        assert (got[i].n_words, got[i].places, got[i].base_labels) == plain(text)
    assert [got[i].labels for i in (3, 4, 5, 6)] == [["mit"], ["mit"], ["mit"], []]
    assert scan_licenses(docs.limit(0)).count() == 0
    assert scan_licenses(odd_documents(spark)).count() == odd_documents(spark).count()


def plain_support(text, grant, keys):
    """The rare words are those of the tests' only document, so the first ones by place."""
    words, own = words_of(text), grant.split()
    rare = list(dict.fromkeys(own))
    rare = sorted(rare, key=lambda w: (w in words, own.index(w)))[:RARE_WORDS]

    def at(phrase):
        return [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]

    best = 0
    for first in at(keys[0].split()):
        start = first - len(grant[:grant.index(keys[0])].split())
        near = lambda phrase, offset: any(abs(p - start - offset) <= SHIFT for p in at(phrase))
        if all(near(key.split(), len(grant[:grant.index(key)].split())) for key in keys):
            best = max(best, sum(near([w], own.index(w)) for w in rare))
    return best / len(rare) if best >= AGREEING else 0.0


def test_grants_match_a_plain_search(spark):
    rng = random.Random(4)
    for grant, (label, keys) in GRANTS.items():
        words = grant.split()
        edited = list(words)
        for _ in range(6):
            i = rng.randrange(len(edited))
            edited[i:i + 1] = rng.choice([[], ["other"], [edited[i], "more"]])
        for text in (" ".join(edited), " ".join(["x"] * 5 + words + edited + words[:9]), " ".join(words[:12])):
            got = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
            want = plain_support(text, grant, keys)
            assert got.score == want and (label in got.labels) == (want > 0)


def test_a_long_text_of_licence_words(spark):
    words = " ".join([*PHRASES, "the license of this software and to use"]).split()
    rng = random.Random(5)
    text = " ".join(rng.choices(words, k=400_000)) + " " + " ".join(GRANTS)
    began = time.monotonic()
    got = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (got.n_words, got.places, got.base_labels) == plain(text) and time.monotonic() - began < 120
