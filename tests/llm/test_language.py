"""Held-out accuracy of the language prediction, and its odd rows."""

from __future__ import annotations

import re

import numpy as np
from llm_rows import odd_documents, tables
from pyspark.sql import functions as F

from lendscope.llm import language
from lendscope.llm.language import BLOCK, identify_language, subword_counts


def test_held_out_languages_are_predicted(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_language(docs.where(held), docs.where(~held)).where("lang IS NOT NULL AND lang_pred <> 'und'")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right >= 0.98


def test_odd_rows(spark):
    docs = odd_documents(spark).union(odd_documents(spark).limit(1).withColumn("text", F.lit("1234 !!")))
    more = spark.createDataFrame([("deze tekst is nederlands en kort", "nl"), (None, "nl"), ("x", None)], "text string, lang string")
    texts = dict(zip([r.text for r in docs.select("text").collect()], [True] * 99))
    for labelled in (docs.select("text", "lang").union(more), more.limit(0)):
        found = identify_language(docs.withColumn("copy", F.col("text")), labelled).collect()
        assert len(found) == docs.count() and {r.copy for r in found} == set(texts)
        for r in found:
            unknown = not re.search(r"[^\W\d_]", r.copy or "") or labelled.isEmpty()
            assert (r.lang_pred == "und") == unknown and 0 <= r.lang_score <= 1


def test_long_texts_count_like_short_ones():
    text = b"abc defg " * (BLOCK // 6)
    short = subword_counts(b"abc defg abc defg") - subword_counts(b"abc defg")
    assert np.array_equal(subword_counts(text), subword_counts(b"abc defg") + short * (BLOCK // 6 - 1))


def test_first_step_of_training_follows_the_slope_of_the_loss(monkeypatch):
    monkeypatch.setattr(language, "EPOCHS", 1)
    rng = np.random.default_rng(4)
    counts, labels = np.zeros((9, language.BUCKETS), np.int32), rng.integers(0, 3, 9)
    counts[:, :5] = rng.integers(1, 9, (9, 5))
    model = language.fit(counts, labels, ["a", "b", "c"])
    draw = np.random.default_rng(language.SEED)
    start = [draw.normal(0, 0.1, (language.BUCKETS, language.DIMENSIONS))[:5], draw.normal(0, 0.1, (language.DIMENSIONS, 3)), np.zeros(3)]

    def loss(embeddings, weights, bias):
        """Mean cross-entropy of all rows but each fifth, text by text."""
        total = 0.0
        for i in (0, 1, 2, 3, 5, 6, 7, 8):
            mean = sum(n * e for n, e in zip(counts[i, :5].tolist(), embeddings)) / counts[i].sum()
            logits = mean @ weights + bias
            total += np.log(np.exp(logits).sum()) - logits[labels[i]]
        return total / 8

    moved = []
    for k, p in enumerate(start):
        slope = np.empty_like(p)
        for at in np.ndindex(p.shape):
            ends = []
            for step in (1e-5, -1e-5):
                changed = [q.copy() for q in start]
                changed[k][at] += step
                ends.append(loss(*changed))
            slope[at] = (ends[0] - ends[1]) / 2e-5
        moved.append(p - language.RATE * slope / np.sqrt(slope ** 2 + 1e-8))
    assert np.allclose(model.table[:5], moved[0] @ moved[1], atol=1e-4)
    assert np.allclose(model.bias, moved[2], atol=1e-4)


def test_subwords_are_counted_like_single_ones():
    text, want = "Ein Wort, één!", np.zeros(language.BUCKETS, int)
    data = b" ein wort " + "één".encode() + b" "
    for n in language.SUBWORD_BYTES:
        for i in range(len(data) - n + 1):
            code = int.from_bytes(data[i:i + n])
            want[((code * 2654435761 + n) * 2654435761 & 0xFFFFFFFF) >> 20] += 1
    assert np.array_equal(subword_counts(text.encode()), want)
