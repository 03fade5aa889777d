"""Denial-rate report jobs over the coded applications.

Each job reads the stored tables under ``data_dir``, projects to the few
columns it needs, collapses repeated lines by record id, aggregates once,
and (where the job publishes files) writes its reports under ``out_dir``
and returns the stored report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.codes import FIXED_INCOME_CUTS
from lendscope.operators import rates
from lendscope.session import run_dir
from lendscope.sources import tables
from lendscope.sources.writers import write_csv, write_report

RATE_COLUMNS = ("as_of_year", "state_code", "applicant_race_1", "applicant_ethnicity", "action_taken")

DENIAL_RATE_REPORT_SCHEMA = (
    "as_of_year int, state_code string, applicant_race_1 int, applicant_ethnicity int, "
    "approved bigint, denied bigint, total bigint, denial_rate double, grain string")

# Reference SQL (DuckDB) for the flagship report: three grains over distinct
# decided records of the rates cohort.
DENIAL_RATE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT record_id, as_of_year, state_code, applicant_race_1,
                  applicant_ethnicity, action_taken FROM loan_applications),
r AS (
  SELECT as_of_year, applicant_race_1, applicant_ethnicity, action_taken,
         CASE WHEN regexp_full_match(trim(state_code), '[0-9]{1,2}')
              THEN lpad(trim(state_code), 2, '0') END AS state_code
  FROM d
  WHERE action_taken IN (1, 2, 3) AND applicant_race_1 IN (1, 2, 3, 4, 5)
    AND applicant_ethnicity IN (1, 2)
), g AS (
  SELECT 'year_state' AS grain, as_of_year, state_code, NULL::INT AS applicant_race_1,
         NULL::INT AS applicant_ethnicity,
         count(*) FILTER (WHERE action_taken IN (1, 2)) AS approved,
         count(*) FILTER (WHERE action_taken = 3) AS denied
  FROM r GROUP BY as_of_year, state_code
  UNION ALL
  SELECT 'race_ethnicity', NULL::INT, NULL::VARCHAR, applicant_race_1, applicant_ethnicity,
         count(*) FILTER (WHERE action_taken IN (1, 2)),
         count(*) FILTER (WHERE action_taken = 3)
  FROM r GROUP BY applicant_race_1, applicant_ethnicity
  UNION ALL
  SELECT 'year_state_race_ethnicity', as_of_year, state_code, applicant_race_1, applicant_ethnicity,
         count(*) FILTER (WHERE action_taken IN (1, 2)),
         count(*) FILTER (WHERE action_taken = 3)
  FROM r GROUP BY as_of_year, state_code, applicant_race_1, applicant_ethnicity
)
SELECT grain, as_of_year, state_code, applicant_race_1, applicant_ethnicity,
       approved::BIGINT AS approved, denied::BIGINT AS denied,
       (approved + denied)::BIGINT AS total,
       denied::DOUBLE / (approved + denied) AS denial_rate
FROM g
"""


def denial_rate_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship report: approved, denied, total and rate at three grains —
    (year, state), (race, ethnicity) and (year, state, race, ethnicity) —
    under the strict ``decided`` policy and the ``rates`` cohort, in one
    scan. Each grain is written as its own CSV folder with a header."""
    out_dir = out_dir or run_dir(spark, "denial_rate_report")
    report = rates.denial_rate_grains(tables.applications(spark, data_dir, *RATE_COLUMNS))
    stored = write_report(report, out_dir, DENIAL_RATE_REPORT_SCHEMA, partition_by=["grain"])
    return stored.select("grain", "as_of_year", "state_code", "applicant_race_1", "applicant_ethnicity",
                         "approved", "denied", "total", "denial_rate")


def denial_by_year_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (year, state) grain alone, without writing files."""
    return rates.denial_by_year_state(tables.applications(spark, data_dir, *RATE_COLUMNS))


DEMOGRAPHIC_SCHEMA = ("as_of_year int, category int, approved bigint, denied bigint, total bigint, "
                      "denial_rate double, field string")

DEMOGRAPHIC_DENIAL_SQL = f"""
WITH d AS (
  SELECT DISTINCT record_id, as_of_year, action_taken, applicant_sex, applicant_race_1, applicant_ethnicity,
         CASE WHEN regexp_full_match(trim(applicant_income_000s), '[0-9]+')
              THEN TRY_CAST(trim(applicant_income_000s) AS INTEGER) END AS inc
  FROM loan_applications WHERE action_taken IN (1, 2, 3, 7, 8)),
f AS (
  SELECT 'sex' AS field, as_of_year, applicant_sex AS category, action_taken FROM d WHERE applicant_sex IN (1, 2, 4)
  UNION ALL SELECT 'race', as_of_year, applicant_race_1, action_taken FROM d
    WHERE applicant_race_1 IN (1, 2, 3, 4, 5, 7)
  UNION ALL SELECT 'ethnicity', as_of_year, applicant_ethnicity, action_taken FROM d
    WHERE applicant_ethnicity IN (1, 2, 4)
  UNION ALL SELECT 'income_band', as_of_year,
    10 * (1 + (SELECT count(*) FROM (VALUES (33), (43), (54), (64), (76), (90), (108), (134), (186)) c(cut)
               WHERE c.cut <= inc)), action_taken FROM d WHERE inc IS NOT NULL)
SELECT field, as_of_year, category::INTEGER AS category,
       count(*) FILTER (WHERE action_taken IN (1, 2, 8))::BIGINT AS approved,
       count(*) FILTER (WHERE action_taken IN (3, 7))::BIGINT AS denied,
       count(*)::BIGINT AS total,
       (count(*) FILTER (WHERE action_taken IN (3, 7)))::DOUBLE / count(*) AS denial_rate
FROM f GROUP BY field, as_of_year, category
"""


def demographic_denial_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               cuts=FIXED_INCOME_CUTS) -> DataFrame:
    """Per-year rates by sex, race, ethnicity and income band, counting
    preapproval decisions; one scan, one aggregate, one CSV report per
    field ordered by year."""
    out_dir = out_dir or run_dir(spark, "demographic_denial")
    apps = tables.applications(spark, data_dir, "as_of_year", "action_taken", "applicant_sex",
                               "applicant_race_1", "applicant_ethnicity", "applicant_income_000s")
    report = rates.demographic_denial(apps, cuts)
    stored = write_report(report.select("as_of_year", "category", "approved", "denied", "total",
                                        "denial_rate", "field"),
                          out_dir, DEMOGRAPHIC_SCHEMA, partition_by=["field"], order_by=["as_of_year", "category"])
    return stored.select("field", "as_of_year", "category", "approved", "denied", "total", "denial_rate")


STATE_DENIAL_MAP_SQL = """
WITH d AS (SELECT DISTINCT record_id, as_of_year, action_taken, state_code FROM loan_applications
           WHERE action_taken IN (1, 2, 3, 7, 8)),
s AS (
  SELECT as_of_year, st.stusps AS state_abbr,
         (count(*) FILTER (WHERE action_taken IN (3, 7)))::DOUBLE / count(*) AS denial_rate
  FROM d JOIN state_shapes st
    ON st.statefp = CASE WHEN regexp_full_match(trim(state_code), '[0-9]{1,2}')
                         THEN lpad(trim(state_code), 2, '0') END
  GROUP BY as_of_year, st.stusps)
SELECT * FROM s WHERE denial_rate > 0 AND denial_rate < 1
"""


def state_denial_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rate per year and known state for the state map (rates of exactly 0
    or 1 omitted), with a coverage report of rows per state and per year,
    fewest first. Both are written as CSV with a header."""
    out_dir = out_dir or run_dir(spark, "state_denial_map")
    apps = tables.applications(spark, data_dir, "as_of_year", "action_taken", "state_code")
    stored = write_report(rates.state_denial_map(apps), f"{out_dir}/map",
                          "as_of_year int, state_abbr string, denial_rate double")
    coverage = rates.report_coverage(stored, ["state_abbr", "as_of_year"])
    write_csv(coverage, f"{out_dir}/coverage", single_file=True)
    return stored


PIVOT_RATES_SQL = """
WITH d AS (SELECT DISTINCT record_id, as_of_year, action_taken, applicant_sex FROM loan_applications
           WHERE applicant_sex IN (1, 2, 4) AND action_taken IN (1, 2, 3, 7, 8)),
r AS (SELECT as_of_year, applicant_sex,
             (count(*) FILTER (WHERE action_taken IN (3, 7)))::DOUBLE / count(*) AS rate
      FROM d GROUP BY as_of_year, applicant_sex)
SELECT as_of_year,
       max(rate) FILTER (WHERE applicant_sex = 1) AS male,
       max(rate) FILTER (WHERE applicant_sex = 2) AS female,
       max(rate) FILTER (WHERE applicant_sex = 4) AS not_applicable
FROM r GROUP BY as_of_year
"""


def pivot_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per year with one denial-rate column per sex category."""
    apps = tables.applications(spark, data_dir, "as_of_year", "action_taken", "applicant_sex")
    return rates.sex_rate_pivot(apps)


SHARE_OF_TOTAL_SQL = """
WITH d AS (SELECT DISTINCT record_id, as_of_year, applicant_race_1, applicant_ethnicity,
                  CASE WHEN regexp_full_match(trim(state_code), '[0-9]{1,2}')
                       THEN lpad(trim(state_code), 2, '0') END AS state_code
           FROM loan_applications
           WHERE action_taken IN (1, 2, 3) AND applicant_race_1 IN (1, 2, 3, 4, 5)
             AND applicant_ethnicity IN (1, 2)),
g AS (SELECT as_of_year, state_code, applicant_race_1, applicant_ethnicity, count(*)::BIGINT AS n
      FROM d GROUP BY ALL)
SELECT *, n::DOUBLE / sum(n) OVER () AS fraction FROM g
"""


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (year, state, race, ethnicity) group's fraction of all decided
    rates-cohort applications."""
    apps = tables.applications(spark, data_dir, *RATE_COLUMNS)
    return rates.group_share(apps)


LENDER_DENIAL_RATES_SQL = """
WITH d AS (SELECT DISTINCT record_id, respondent_id, agency_code, as_of_year, action_taken
           FROM loan_applications WHERE action_taken IN (1, 2, 3))
SELECT respondent_id, agency_code, as_of_year,
       count(*) FILTER (WHERE action_taken IN (1, 2))::BIGINT AS approved,
       count(*) FILTER (WHERE action_taken = 3)::BIGINT AS denied,
       count(*)::BIGINT AS total,
       (count(*) FILTER (WHERE action_taken = 3))::DOUBLE / count(*) AS denial_rate
FROM d GROUP BY ALL
"""


def lender_denial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denial rate per lender and year, hot lender included."""
    apps = tables.applications(spark, data_dir, "respondent_id", "agency_code", "as_of_year", "action_taken")
    return rates.lender_denial_rates(apps).select(
        "respondent_id", "agency_code", "as_of_year", "approved", "denied", "total", "denial_rate")


LENDER_RATE_ERRORS_SQL = """
WITH d AS (SELECT DISTINCT record_id, respondent_id, agency_code, action_taken, state_code, county_code, census_tract_number
           FROM loan_applications WHERE action_taken IN (1, 2, 3)),
g AS (SELECT respondent_id, agency_code, count(*) AS n, count(*) FILTER (WHERE action_taken = 3) AS x,
             ('0x' || substr(md5(CASE WHEN regexp_full_match(census_tract_number, '[0-9.]+')
                                      THEN concat_ws('-', state_code, county_code, census_tract_number)
                                      ELSE record_id::VARCHAR END), 1, 8))::BIGINT % 20 AS part
      FROM d GROUP BY ALL),
w AS (SELECT *, sum(n) OVER l AS total, sum(x) OVER l AS denied, count(*) OVER l AS parts
      FROM g WINDOW l AS (PARTITION BY respondent_id, agency_code)),
e AS (SELECT respondent_id, agency_code, total::BIGINT AS total, denied::BIGINT AS denied, denied / total AS denial_rate,
             CASE WHEN parts > 1 THEN sqrt(0.95 * sum(pow((denied - x) / nullif(total - n, 0) - denied / total, 2))) END AS std_error
      FROM w GROUP BY respondent_id, agency_code, total, denied, parts)
SELECT *, CASE WHEN std_error IS NULL THEN 0 ELSE greatest(0, denial_rate - 1.96 * std_error) END AS lower,
       CASE WHEN std_error IS NULL THEN 1 ELSE least(1, denial_rate + 1.96 * std_error) END AS upper FROM e
"""


def lender_rate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lender's denial rate with its standard error and 95% interval, allowing for
    applications of one census tract being alike. Without an error the interval is 0 to 1."""
    apps = tables.applications(spark, data_dir, "respondent_id", "agency_code", "action_taken", "state_code", "county_code",
                               "census_tract_number")
    tract = F.when(F.col("census_tract_number").rlike(r"^[0-9.]+\z"), F.concat_ws("-", "state_code", "county_code", "census_tract_number"))
    return rates.clustered_rates(apps, ["respondent_id", "agency_code"], F.coalesce(tract, F.col("record_id").cast("string")))


LENDER_MARKET_SHARE_SQL = """
WITH d AS (SELECT DISTINCT record_id, as_of_year, respondent_id, agency_code, action_taken, state_code
           FROM loan_applications WHERE action_taken IN (1, 2, 3)),
s AS (SELECT d.*, st.stusps AS state_abbr FROM d JOIN state_shapes st
        ON st.statefp = CASE WHEN regexp_full_match(trim(state_code), '[0-9]{1,2}')
                             THEN lpad(trim(state_code), 2, '0') END),
g AS (SELECT as_of_year, state_abbr, respondent_id, agency_code, count(*)::BIGINT AS n,
             (count(*) FILTER (WHERE action_taken = 3))::DOUBLE / count(*) AS denial_rate
      FROM s GROUP BY ALL)
SELECT as_of_year, state_abbr, respondent_id, agency_code, n,
       n::DOUBLE / sum(n) OVER (PARTITION BY as_of_year, state_abbr) AS share, denial_rate
FROM g
"""


def lender_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lender's share of decided applications per year and state, with
    its denial rate there: how much one lender drives a state's rate."""
    apps = tables.applications(spark, data_dir, "as_of_year", "respondent_id", "agency_code", "action_taken",
                               "state_code")
    return rates.lender_market_share(apps)


INCOME_DECILE_DENIAL_SQL = f"""
WITH d AS (SELECT DISTINCT record_id, as_of_year, action_taken, TRY_CAST(trim(applicant_income_000s) AS INTEGER) AS income
           FROM loan_applications
           WHERE action_taken IN (1, 2, 3, 7, 8) AND regexp_full_match(trim(applicant_income_000s), '[0-9]+')),
q AS (SELECT list_transform(quantile_cont(income, [{', '.join(f'0.{i}' for i in range(1, 10))}]),
                            lambda c: ceil(c)::INTEGER) AS cuts FROM d),
b AS (SELECT as_of_year, action_taken, cuts, len(list_filter(cuts, lambda c: c <= income)) AS below FROM d, q)
SELECT as_of_year, (10 * (1 + below))::INTEGER AS band, CASE WHEN below > 0 THEN cuts[below] END AS lower_cut,
       count(*) FILTER (WHERE action_taken IN (1, 2, 8))::BIGINT AS approved,
       count(*) FILTER (WHERE action_taken IN (3, 7))::BIGINT AS denied, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE action_taken IN (3, 7)) / count(*) AS denial_rate
FROM b GROUP BY ALL
"""


def income_decile_denial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate per (year, income decile).

    Records are counted once per year, income and outcome, and the counts stored;
    the nine cuts and the rates both come from them."""
    apps = tables.applications(spark, data_dir, "as_of_year", "action_taken", "applicant_income_000s")
    path = run_dir(spark, "income_counts")
    rates.income_counts(apps).write.parquet(path)
    counts = spark.read.parquet(path)
    return rates.income_band_denial(counts, rates.income_cuts(counts, [i / 10 for i in range(1, 10)]))
