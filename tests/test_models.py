"""Metrics against brute force, keyed sampling laws, naive Bayes against
its closed form, feature layout, unseen categories and a planted signal."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.ml.functions import vector_to_array

from conftest import data_root
from lendscope.operators import evaluation, features, models, sampling
from lendscope.plans import models as model_jobs


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return credit / (len(pos) * len(neg))


def test_auc_matches_brute_force_with_ties(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.randint(0, 20), rnd.randint(0, 1)) for g in (1, 2) for _ in range(300)]
    rows += [(3, 5, 1), (3, 5, 1)]
    df = spark.createDataFrame(rows, "g int, score int, label int")
    got = {r["g"]: r["auc"] for r in evaluation.auc(df, "score", "label", by="g").collect()}
    for g in (1, 2):
        assert got[g] == pytest.approx(brute_auc([(s, y) for gg, s, y in rows if gg == g]))
    assert got[3] is None
    assert got[None] == pytest.approx(brute_auc([(s, y) for _, s, y in rows]))


def test_accuracy_and_rmse(spark):
    df = spark.createDataFrame([(1, 1, 0.9), (0, 1, 0.2), (0, 0, 0.0), (1, 0, 1.0)], "pred int, label int, p double")
    assert evaluation.accuracy(df, "pred", "label").first()["accuracy"] == 0.5
    expected = math.sqrt((0.01 + 0.64 + 0.0 + 1.0) / 4)
    assert evaluation.rmse(df, "p", "label").first()["rmse"] == pytest.approx(expected)


def test_keyed_sample_ignores_partitioning_and_keeps_its_size(spark):
    df = spark.range(200000).withColumnRenamed("id", "record_id")
    a = {r[0] for r in sampling.sample_rows(df.repartition(3), 0.002, 42).collect()}
    b = {r[0] for r in sampling.sample_rows(df.repartition(11), 0.002, 42).collect()}
    assert a == b
    n, f = 200000, 0.002
    assert abs(len(a) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert a != {r[0] for r in sampling.sample_rows(df, 0.002, 7).collect()}


def test_split_is_disjoint_covering_and_weighted(spark):
    df = spark.range(50000).withColumnRenamed("id", "record_id")
    parts = sampling.assign_parts(df, (0.8, 0.2), 42)
    counts = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    assert counts["train"] + counts["test"] == 50000
    assert abs(counts["test"] - 0.2 * 50000) <= 4 * math.sqrt(0.16 * 50000)
    folds = sampling.assign_folds(df, 4, 42).groupBy("fold").count().collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3]


def test_naive_bayes_matches_its_closed_form(spark):
    rows = [(1.0, 2.0, "a", 1), (3.0, 0.0, "b", 1), (0.0, 1.0, "a", 0), (2.0, 2.0, "a", 1), (1.0, 0.0, "b", 0)]
    df = spark.createDataFrame(rows, "x double, y double, c string, label int")
    assembled, names = features.assemble(df, ["x", "y"], ["c"])
    nb = models.naive_bayes().fit(assembled)
    vecs = [(r["features"].toArray().tolist(), r["label"]) for r in assembled.collect()]
    d = len(names)
    n = len(vecs)
    for c in (0, 1):
        rows_c = [v for v, y in vecs if y == c]
        assert nb.pi.toArray()[c] == pytest.approx(math.log((len(rows_c) + 1) / (n + 2)))
        s = [sum(v[j] for v in rows_c) for j in range(d)]
        for j in range(d):
            assert nb.theta.toArray()[c][j] == pytest.approx(math.log((s[j] + 1) / (sum(s) + d)))
    assert names == ["x", "y", "c=a", "c=b"]


def test_unseen_category_scores_without_error(spark):
    train = spark.createDataFrame([(10.0, 5.0, "CA", 1), (20.0, 1.0, "NY", 0), (15.0, 3.0, "CA", 1)],
                                  "loan_amount double, applicant_income double, state_abbr string, label int")
    model = models.fit_pipeline(train, models.naive_bayes(), ["loan_amount", "applicant_income"], ["state_abbr"])
    new = spark.createDataFrame([(12.0, 4.0, "TX"), (12.0, 4.0, None)],
                                "loan_amount double, applicant_income double, state_abbr string")
    probs = models.positive_probability(model.transform(new)).collect()
    assert all(r["p_approved"] + r["p_denied"] == pytest.approx(1.0) for r in probs)


def test_feature_blocks_follow_frequency_then_text(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    assembled, names = model_jobs._assembled(spark, data_dir)
    rows = assembled.select("state_code", "as_of_year", "applicant_sex", "applicant_race_1", "applicant_ethnicity",
                            "loan_amount", "applicant_income", vector_to_array("features").alias("f")).collect()
    cols = list(model_jobs.ASSEMBLE_CATEGORIES)
    expected_names = ["loan_amount", "applicant_income"]
    for c in cols:
        counts = {}
        for r in rows:
            counts[str(r[c])] = counts.get(str(r[c]), 0) + 1
        order = sorted(counts, key=lambda v: (-counts[v], v))
        expected_names += [f"{c}={v}" for v in order]
    assert names == expected_names
    slot = {n: i for i, n in enumerate(names)}
    for r in rows[:200]:
        want = [0.0] * len(names)
        want[0], want[1] = r["loan_amount"], r["applicant_income"]
        for c in cols:
            want[slot[f"{c}={r[c]}"]] = 1.0
        assert r["f"] == want


def test_logistic_regression_recovers_a_planted_signal(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(4000):
        income = rnd.uniform(26, 99)
        label = 1 if rnd.random() < 1 / (1 + math.exp(-(income - 60) / 8)) else 0
        rows.append((i, label, rnd.uniform(51, 499), income, "1", "CA", "5-2"))
    df = spark.createDataFrame(rows, "record_id long, label int, loan_amount double, applicant_income double, "
                                     "applicant_sex string, state_abbr string, race_ethnicity string")
    train, test = sampling.train_test_split(df, (0.8, 0.2), 42)
    model = models.fit_pipeline(train, models.logistic(max_iter=20))
    assert models.evaluate_auc(model.transform(test)) > 0.75
    table = models.coefficient_table(spark, model, models.feature_names(model)).collect()
    weights = {r["feature_name"]: r["coefficient"] for r in table}
    assert weights["applicant_income"] > 0 and "(intercept)" in weights
