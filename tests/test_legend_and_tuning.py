"""Map legend classes of county counts, and generic cross-validation."""

from __future__ import annotations

import random

from pyspark.ml.tuning import ParamGridBuilder

from lendscope.operators import geography, models, sampling


def test_map_classes_start_at_the_given_count(spark):
    counts = spark.createDataFrame([(str(n), n) for n in (0, 49, 50, 61, 62, 242, 250)], "county_key string, n long")
    # Limits lie floor((250 - 0) / 20) = 12 apart: 50, 62, ..., 242.
    got = {r["n"]: (r["map_class"], r["lower"], r["upper"]) for r in geography.county_map_classes(counts).collect()}
    assert got == {0: (0, None, 50), 49: (0, None, 50), 50: (1, 50, 62), 61: (1, 50, 62), 62: (2, 62, 74),
                   242: (17, 242, None), 250: (17, 242, None)}
    few = geography.county_map_classes(counts.where("n <= 50")).collect()
    assert {(r["map_class"], r["upper"]) for r in few} == {(0, None)}


def test_tune_model_scores_every_setting(spark):
    rnd = random.Random(5)
    rows = [(i, int(rnd.random() < inc / 100), 100.0, inc, "1", "CA", "5-2")
            for i, inc in enumerate(rnd.uniform(26, 99) for _ in range(600))]
    df = spark.createDataFrame(rows, "record_id long, label int, loan_amount double, applicant_income double, "
                                     "applicant_sex string, state_abbr string, race_ethnicity string")
    lr = models.logistic(max_iter=5)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.1, 0.01]).build()
    same = [grid[1], *grid, grid[1]]
    aucs, best, model = models.tune_model(sampling.assign_folds(df, 3, 7), lr, same, folds=3)
    assert len(aucs) == 4 and all(0.5 < m <= 1 for m in aucs)
    assert best == aucs.index(max(aucs)) < 3
    assert model.stages[-1].getRegParam() == same[best][lr.regParam]
