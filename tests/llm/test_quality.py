"""Held-out accuracy of the quality score, and its odd rows."""

from __future__ import annotations

import numpy as np
from llm_rows import odd_documents, tables
from pyspark.sql import functions as F

from lendscope.llm import quality
from lendscope.llm.quality import score_quality


def test_held_out_labels_are_predicted(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    scored = score_quality(docs, labels.where(~held)).where(held).join(labels, "doc_id")
    right, n = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 80 and right >= 0.97


def test_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(0, 1), (0, 1), (1, 1), (2, 1), (8, 0), (7, 0), (9, 0), (9, 1), (None, 1), (6, None)],
                                   "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        got = score_quality(docs, some)
        assert set(got.columns) == {*docs.columns, "predicted"} - {"text"}
        assert got.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert score_quality(docs.limit(0), labels, keep_text=True).count() == 0


def test_differences_equal_those_of_plain_normal_densities():
    rng = np.random.default_rng(3)
    rows = [rng.normal(size=(n, 4)) @ rng.normal(size=(4, 4)) + shift for n, shift in ((300, 0), (500, 1))]
    model = quality.fit_discriminant(*(np.array([f(r) for r in rows]) for f in (len, lambda r: r.sum(axis=0), lambda r: r.T @ r)))
    pooled = sum(len(r) * np.cov(r.T, bias=True) for r in rows) / 800

    def log_density(x, r):
        mixed = (1 - quality.TO_POOLED) * np.cov(r.T, bias=True) + quality.TO_POOLED * pooled
        shrunk = np.where(np.eye(4) == 1, mixed + 1e-6 * np.eye(4), (1 - quality.TO_DIAGONAL) * mixed)
        away = x - r.mean(axis=0)
        return np.log(len(r)) - (np.linalg.slogdet(shrunk)[1] + away @ np.linalg.inv(shrunk) @ away) / 2

    some = np.concatenate([r[:20] for r in rows])
    want = [np.clip(log_density(x, rows[1]) - log_density(x, rows[0]), -quality.FAR, quality.FAR) for x in some]
    assert np.allclose(model.difference(some), want, atol=1e-6)
