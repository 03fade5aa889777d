"""Least squares against numpy on the stored applications and on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import duckdb_rows, sf_dir
from lendscope.plans import disparities

TERMS = ["intercept", "loan_amount", "income", "race_1", "race_2", "race_3", "race_4", "hispanic", "conventional"]
DESIGN_SQL = """
SELECT DISTINCT record_id, trim(rate_spread)::DOUBLE, 1, trim(loan_amount_000s)::DOUBLE,
       trim(applicant_income_000s)::DOUBLE, (applicant_race_1 = 1)::INT, (applicant_race_1 = 2)::INT,
       (applicant_race_1 = 3)::INT, (applicant_race_1 = 4)::INT, (applicant_ethnicity = 1)::INT, (loan_type = 1)::INT
FROM loan_applications
WHERE action_taken = 1 AND regexp_full_match(trim(rate_spread), '[0-9]+[.][0-9]+')
  AND regexp_full_match(trim(loan_amount_000s), '[0-9]+') AND regexp_full_match(trim(applicant_income_000s), '[0-9]+')
  AND applicant_race_1 BETWEEN 1 AND 5 AND applicant_ethnicity IN (1, 2) AND loan_type IS NOT NULL
"""


def brute_force(x, y):
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    variance = ((y - x @ beta) ** 2).sum() / (len(y) - x.shape[1])
    return beta, np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rate_spread_model_equals_brute_force(spark, scale):
    data = np.array(duckdb_rows(DESIGN_SQL, sf_dir(scale))[0], float)
    x = data[:, 2:]
    varies = np.append(True, x[:, 1:].min(axis=0) < x[:, 1:].max(axis=0))
    beta, errors = brute_force(x[:, varies], data[:, 1])
    got = {r["term"]: r for r in disparities.rate_spread_model(spark, sf_dir(scale)).collect()}
    names = [t for t, v in zip(TERMS, varies) if v]
    assert sorted(got) == sorted(names) and {r["n"] for r in got.values()} == {len(data)}
    assert np.allclose([got[t]["coefficient"] for t in names], beta, rtol=1e-7, atol=1e-10)
    assert np.allclose([got[t]["std_error"] for t in names], errors, rtol=1e-7)
