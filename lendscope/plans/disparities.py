"""Jobs that compare how groups of applicants and neighbourhoods are treated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.functions.codes import FIXED_INCOME_CUTS
from lendscope.operators import disparities
from lendscope.plans.cleaning import SQL_STATE
from lendscope.sources import tables

ADJUSTED_DENIAL_RATIO_SQL = f"""
WITH d AS (SELECT DISTINCT record_id, as_of_year, {SQL_STATE.format(c='state_code')} AS state, loan_type, action_taken,
                  applicant_race_1 || '-' || applicant_ethnicity AS race_ethnicity,
                  CASE WHEN regexp_full_match(trim(applicant_income_000s), '[0-9]+')
                       THEN trim(applicant_income_000s)::DOUBLE END AS income
           FROM loan_applications
           WHERE action_taken IN (1, 2, 3) AND applicant_race_1 BETWEEN 1 AND 5 AND applicant_ethnicity IN (1, 2)),
c AS (SELECT as_of_year, state, loan_type, {' + '.join(f'(income >= {c})::INT' for c in FIXED_INCOME_CUTS)} AS band,
             race_ethnicity, count(*) AS n, count(*) FILTER (WHERE action_taken = 3) AS denied
      FROM d WHERE state IS NOT NULL AND loan_type IS NOT NULL AND income IS NOT NULL GROUP BY ALL),
r AS (SELECT as_of_year, state, loan_type, band, denied / n AS rate FROM c WHERE race_ethnicity = '5-2')
SELECT race_ethnicity, sum(n)::BIGINT AS n, sum(denied)::BIGINT AS denied, sum(n * rate) AS expected_denied,
       sum(denied) / nullif(sum(n * rate), 0) AS ratio
FROM c JOIN r USING (as_of_year, state, loan_type, band) WHERE race_ethnicity <> '5-2' GROUP BY race_ethnicity
"""


def adjusted_denial_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denials of each race and ethnicity group against those expected from
    similar applications of White, not Hispanic applicants."""
    return disparities.adjusted_denial_ratio(tables.applications(
        spark, data_dir, "as_of_year", "state_code", "loan_type", "action_taken", "applicant_race_1",
        "applicant_ethnicity", "applicant_income_000s"))


NEIGHBOURHOOD_DENIAL_SQL = """
WITH d AS (SELECT DISTINCT record_id, respondent_id, agency_code, msamd, action_taken,
                  CASE WHEN minority_population > 50 THEN 'minority' ELSE 'other' END AS tract_type
           FROM loan_applications
           WHERE action_taken IN (1, 2, 3) AND regexp_full_match(msamd, '[0-9]{5}') AND minority_population IS NOT NULL),
own AS (SELECT respondent_id, agency_code, tract_type, count(*) AS total,
               count(*) FILTER (WHERE action_taken = 3) AS denied FROM d GROUP BY ALL),
active AS (SELECT DISTINCT respondent_id, agency_code, msamd FROM d),
peers AS (SELECT a.respondent_id, a.agency_code, d.tract_type, count(*) AS total,
                 count(*) FILTER (WHERE d.action_taken = 3) AS denied
          FROM active a JOIN d ON d.msamd = a.msamd
           AND (d.respondent_id, d.agency_code) <> (a.respondent_id, a.agency_code) GROUP BY ALL)
SELECT respondent_id, agency_code, tract_type, own.total, own.denied, own.denied / own.total AS denial_rate,
       coalesce(peers.total, 0) AS peer_total, peers.denied / peers.total AS peer_denial_rate
FROM own LEFT JOIN peers USING (respondent_id, agency_code, tract_type)
"""


def neighbourhood_denial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lender's denial rate in majority-minority and other tracts, beside
    that of its competitors in the same metropolitan areas."""
    return disparities.neighbourhood_denial(tables.applications(
        spark, data_dir, "respondent_id", "agency_code", "action_taken", "msamd", "minority_population"))


SQL_INCOME = """CASE WHEN regexp_full_match(trim(applicant_income_000s), '[0-9]+')
                       THEN trim(applicant_income_000s)::DOUBLE END"""
SQL_LOAN_AMOUNT = SQL_INCOME.replace("applicant_income_000s", "loan_amount_000s")

LENDER_BIAS_SQL = f"""
WITH d AS (SELECT DISTINCT record_id, respondent_id, agency_code, as_of_year, action_taken,
                  applicant_race_1 || '-' || applicant_ethnicity AS race_ethnicity, {SQL_INCOME} AS income
           FROM loan_applications
           WHERE action_taken IN (1, 2, 3) AND applicant_race_1 BETWEEN 1 AND 5 AND applicant_ethnicity IN (1, 2)),
c AS (SELECT respondent_id, agency_code, as_of_year, {' + '.join(f'(income >= {c})::INT' for c in FIXED_INCOME_CUTS)} AS band,
             race_ethnicity, count(*)::DOUBLE AS n, (count(*) FILTER (WHERE action_taken = 3))::DOUBLE AS denied
      FROM d WHERE income IS NOT NULL GROUP BY ALL),
p AS (SELECT c.respondent_id, c.agency_code, c.race_ethnicity, c.n AS g, r.n AS r, c.n + r.n AS n, c.denied AS own,
             c.denied + r.denied AS d
      FROM c JOIN c r USING (respondent_id, agency_code, as_of_year, band)
      WHERE r.race_ethnicity = '5-2' AND c.race_ethnicity <> '5-2'),
s AS (SELECT respondent_id, agency_code, race_ethnicity, sum(g)::BIGINT AS total, sum(own)::BIGINT AS denied,
             sum(g * d / n) AS expected_denied, sum(g * r * d * (n - d) / (n * n * (n - 1))) AS variance
      FROM p GROUP BY ALL)
SELECT respondent_id, agency_code, race_ethnicity, total, denied, expected_denied,
       CASE WHEN variance > 0 THEN round((denied - expected_denied) / sqrt(variance), 4) END AS z FROM s
"""


def lender_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom each lender denies more often than its White, not Hispanic applicants
    of similar income, and how surely."""
    return disparities.lender_bias(tables.applications(
        spark, data_dir, "respondent_id", "agency_code", "as_of_year", "action_taken", "applicant_race_1",
        "applicant_ethnicity", "applicant_income_000s"))


LOAN_CLASS_PATTERNS_SQL = f"""
WITH d AS (SELECT DISTINCT record_id, as_of_year, action_taken, loan_type = 1 AS conventional,
                  applicant_race_1 || '-' || applicant_ethnicity AS race_ethnicity,
                  {SQL_LOAN_AMOUNT} AS amount, {SQL_INCOME} AS income
           FROM loan_applications
           WHERE action_taken IN (1, 2, 3) AND applicant_race_1 BETWEEN 1 AND 5 AND applicant_ethnicity IN (1, 2)
             AND loan_type BETWEEN 1 AND 4),
c AS (SELECT as_of_year, race_ethnicity, conventional, count(*)::BIGINT AS total,
             (count(*) FILTER (WHERE action_taken = 3))::BIGINT AS denied,
             (count(*) FILTER (WHERE action_taken = 1))::BIGINT AS originated,
             median(amount) FILTER (WHERE action_taken = 1) AS median_amount,
             median(income) FILTER (WHERE action_taken = 1) AS median_income
      FROM d GROUP BY ALL)
SELECT as_of_year, race_ethnicity, conventional, total, denied, denied / total AS denial_rate, originated,
       originated / nullif(sum(originated) OVER (PARTITION BY as_of_year, race_ethnicity), 0) AS originated_share,
       median_amount, median_income FROM c
"""


def loan_class_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who gets conventional and who government-backed loans, how often they are
    denied, and on what amounts and incomes."""
    return disparities.loan_class_patterns(tables.applications(
        spark, data_dir, "as_of_year", "action_taken", "applicant_race_1", "applicant_ethnicity", "loan_type",
        "loan_amount_000s", "applicant_income_000s"))


COMPARABLE_DENIALS_SQL = f"""
WITH d AS (SELECT DISTINCT record_id, respondent_id, agency_code, as_of_year, loan_type, loan_purpose, action_taken,
                  applicant_race_1 = 5 AND applicant_ethnicity = 2 AS reference,
                  ({SQL_LOAN_AMOUNT})::BIGINT AS amount, ({SQL_INCOME})::BIGINT AS income
           FROM loan_applications
           WHERE action_taken IN (1, 2, 3) AND applicant_race_1 BETWEEN 1 AND 5 AND applicant_ethnicity IN (1, 2)
             AND loan_type IS NOT NULL)
SELECT m.record_id, m.respondent_id, m.agency_code, m.amount, m.income, count(r.record_id)::BIGINT AS n_comparable,
       arg_min(r.record_id, (r.amount - r.income, r.record_id)) AS closest_id,
       arg_min(r.amount, (r.amount - r.income, r.record_id)) AS closest_amount,
       arg_min(r.income, (r.amount - r.income, r.record_id)) AS closest_income
FROM d m LEFT JOIN d r ON r.respondent_id = m.respondent_id AND r.agency_code = m.agency_code
  AND r.as_of_year = m.as_of_year AND r.loan_type = m.loan_type AND r.loan_purpose = m.loan_purpose
  AND r.reference AND r.action_taken <> 3 AND r.amount >= m.amount AND r.income <= m.income
WHERE NOT m.reference AND m.action_taken = 3 AND m.amount IS NOT NULL AND m.income IS NOT NULL
GROUP BY m.record_id, m.respondent_id, m.agency_code, m.amount, m.income
"""


def comparable_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """For reviews of single files: each denied minority applicant with the White, not
    Hispanic ones whom the same lender approved although they earned no more and
    borrowed no less."""
    return disparities.comparable_approvals(tables.applications(
        spark, data_dir, "respondent_id", "agency_code", "as_of_year", "loan_type", "loan_purpose", "action_taken",
        "applicant_race_1", "applicant_ethnicity", "loan_amount_000s", "applicant_income_000s"))


def rate_spread_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of the rate spread of originated loans on race, ethnicity,
    amount, income and loan type, with standard errors."""
    return disparities.rate_spread_model(tables.applications(
        spark, data_dir, "action_taken", "rate_spread", "loan_amount_000s", "applicant_income_000s", "loan_type",
        "applicant_race_1", "applicant_ethnicity"))
