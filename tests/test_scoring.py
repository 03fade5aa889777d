"""Scores from the saved approval model equal the naive Bayes closed form
computed in SQL from the training table, for every request and grid row;
rankings follow the scores."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root, duckdb_rows
from lendscope.operators.recommend import peak_by_lender
from lendscope.plans import recommend


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_scores_match_the_closed_form(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    got = {(r[0], r[1], r[2], r[3]): (r[4], r[5])
           for r in recommend.score_applicants(spark, data_dir).collect()}
    rows, _ = duckdb_rows(recommend.SCORE_APPLICANTS_SQL, data_dir)
    want = {(r[0], r[1], r[2], r[3]): (r[4], r[5]) for r in rows}
    assert got.keys() == want.keys() and len(got) > 0
    for k, (p, q) in want.items():
        assert got[k][0] == pytest.approx(p, abs=1e-8)
        assert got[k][1] == pytest.approx(q, abs=1e-8)


def test_recommendations_are_the_top_peaks(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    scores = recommend.score_applicants(spark, data_dir).collect()
    peaks = {}
    for r in scores:
        key = (r["applicant_id"], r["respondent_id"], r["agency_code"])
        peaks[key] = max(peaks.get(key, 0.0), r["p_approved"])
    best = {}
    for (a, rid, ag), p in peaks.items():
        best.setdefault(a, []).append((-p, rid, ag))
    recs = recommend.recommend_lenders(spark, data_dir).collect()
    for r in recs:
        ranked = sorted(best[r["applicant_id"]])
        assert (ranked[r["rank"] - 1][1], ranked[r["rank"] - 1][2]) == (r["respondent_id"], r["agency_code"])
    assert {r["applicant_id"] for r in recs} == set(best)


def test_a_large_grid_scores_in_several_tasks(spark):
    from pyspark.sql import functions as F

    from lendscope.operators import recommend as pairing

    requests = spark.range(50).select(F.col("id").alias("applicant_id"))
    grid = spark.range(2000).selectExpr("cast(id AS string) AS respondent_id", "1 AS agency_code",
                                        "'x' AS respondent_name", "2010 AS as_of_year")
    pairs = pairing.expand_applicants(requests, grid)
    assert pairs.count() == 100_000
    assert pairs.select(F.spark_partition_id()).distinct().count() > 1


def test_changed_demographics_score_like_requests_that_state_them(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    rows = recommend.compare_demographics(spark, data_dir).collect()
    recommended = {(r["applicant_id"], r["respondent_id"], r["agency_code"]): r["peak_probability"]
                   for r in recommend.recommend_lenders(spark, data_dir).collect()}
    own = {(r["applicant_id"], r["respondent_id"], r["agency_code"]): r for r in rows if r["own"]}
    assert {k: r["peak_probability"] for k, r in own.items()} == recommended and len(rows) == 20 * len(recommended)
    assert {r["difference"] for r in own.values()} == {0.0}

    model, grid = recommend.load_approval_model(spark, data_dir)
    stated = recommend._valid_requests(spark, data_dir).withColumns(
        {"applicant_sex": F.lit(2), "applicant_race_1": F.lit(3), "applicant_ethnicity": F.lit(1)})
    peaks = {(r["applicant_id"], r["respondent_id"], r["agency_code"]): r["peak_probability"] for r in
             peak_by_lender(recommend.scored_requests(spark, stated, model, grid)).collect()}
    for r in rows:
        key = (r["applicant_id"], r["respondent_id"], r["agency_code"])
        assert r["difference"] == r["peak_probability"] - own[key]["peak_probability"]
        if (r["applicant_sex"], r["applicant_race_1"], r["applicant_ethnicity"]) == (2, 3, 1):
            assert r["peak_probability"] == peaks[key]


def test_the_model_scores_requests_and_grid_rows_once_each(spark, monkeypatch):
    data_dir = os.path.join(data_root(), "sf0.001")
    model, grid = recommend.load_approval_model(spark, data_dir)
    requests = recommend._valid_requests(spark, data_dir)
    scored, transform = [], type(model).transform
    monkeypatch.setattr(type(model), "transform", lambda self, rows: scored.append(rows.count()) or transform(self, rows))
    pairs = recommend.scored_requests(spark, requests, model, grid).count()
    assert sorted(scored) == sorted([requests.count(), grid.count()]) and pairs == requests.count() * grid.count()
    scored.clear()
    recommend.compare_demographics(spark, data_dir)
    assert sum(scored) == 21 * requests.count() + 2 * grid.count()
