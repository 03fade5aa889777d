"""Links between embeddings against all pairs."""

from __future__ import annotations

import math

import numpy as np
from llm_rows import smallest_reachable, tables

from lendscope.llm import covertree
from lendscope.llm.covertree import link_embeddings


def check(rows, found):
    linked = np.zeros((len(rows), len(rows)), bool)
    usable = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    for width in {len(rows[i][1]) for i in usable}:
        alike = [i for i in usable if len(rows[i][1]) == width]
        units = np.array([np.array(rows[i][1]) / np.linalg.norm(rows[i][1]) for i in alike])
        linked[np.ix_(alike, alike)] = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    group = smallest_reachable(len(rows), lambda i, j: linked[i, j])
    smallest = {g: min((rows[i][0] for i, h in enumerate(group) if h == g)) for g in set(group)}
    want = sorted((rows[i][0], int(linked[i].sum()), smallest[group[i]], rows[i][0] == smallest[group[i]])
                  for i in range(len(rows)))
    assert sorted(map(tuple, found.collect())) == want


def test_clusters_chains_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(covertree, "BLOCK", 100)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 64))
    near = [c + rng.normal(size=64) * s for c in centres for s in rng.choice([0.02, 0.15, 0.25], 90)]
    others = [*rng.normal(size=(200, 64)), *[near[0]] * 40, near[1] * 3, np.zeros(64)]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate([*near, *others])]
    n = len(rows)
    rows += [(n, None), (n + 1, [None] + [1.0] * 63), (n + 2, [float("nan")] * 64), (n + 3, [float("inf")] * 64),
             (n + 4, [1.0, 2.0]), (n + 5, [])]
    rows += [(n + 10 + i, rng.normal(size=w).tolist()) for i, w in enumerate([1, 2, 3] * 80)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    check(rows, link_embeddings(frame.selectExpr("*", "1 AS node", "2 AS n", "'x' AS label")))
    assert link_embeddings(frame.limit(0)).count() == 0
    assert link_embeddings(frame.where("embedding IS NULL")).count() == 1


def test_stored_embeddings(spark, tables):
    frame = spark.read.parquet(f"{tables}/embeddings.parquet")
    check([(r.vec_id, r.embedding) for r in frame.collect()], link_embeddings(frame))
