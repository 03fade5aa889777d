"""Profiling jobs: frequency profiles of both application layouts and of
the lender panel, ranges, moments, distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.codes import (
    ACTION_LABELS, ETHNICITY_LABELS, LOAN_TYPE_LABELS, PROPERTY_LABELS, PURCHASER_LABELS,
    RACE_LABELS, SEX_LABELS, STATE_FIPS_TO_POSTAL,
)
from lendscope.functions.columns import county_fips, digits_int, literal_map, state_fips, trimmed, whole_number
from lendscope.operators import profile
from lendscope.plans.cleaning import SQL_AMOUNT, SQL_COUNTY, SQL_STATE
from lendscope.session import run_dir
from lendscope.sources import tables
from lendscope.sources.writers import stored, write_report

# Readable labels of the coded fields of the coded profile, by field.
CODED_LABELS = {
    "action_taken": ACTION_LABELS,
    "purchaser_type": PURCHASER_LABELS,
    "property_type": PROPERTY_LABELS,
    "loan_type": LOAN_TYPE_LABELS,
    "applicant_race_1": RACE_LABELS,
    "applicant_ethnicity": ETHNICITY_LABELS,
    "applicant_sex": SEX_LABELS,
    "state_code": STATE_FIPS_TO_POSTAL,
}
_LABEL_ROWS = [(f, str(k), v) for f, book in CODED_LABELS.items() for k, v in book.items()]

CODED_FIELDS = ("loan_amount_000s", "applicant_income_000s", "action_taken", "purchaser_type",
                "property_type", "loan_type", "applicant_race_1", "applicant_ethnicity", "applicant_sex",
                "respondent_id", "county", "state_code", "as_of_year")

PROFILE_CODED_SCHEMA = "value string, label string, n bigint, field string"


def _sql_str(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


PROFILE_CODED_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM loan_applications),
v AS (
  SELECT 'loan_amount_000s' AS field, ({SQL_AMOUNT.format(c='loan_amount_000s')})::VARCHAR AS value FROM d
  UNION ALL SELECT 'applicant_income_000s', ({SQL_AMOUNT.format(c='applicant_income_000s')})::VARCHAR FROM d
  UNION ALL SELECT 'action_taken', action_taken::VARCHAR FROM d
  UNION ALL SELECT 'purchaser_type', purchaser_type::VARCHAR FROM d
  UNION ALL SELECT 'property_type', property_type::VARCHAR FROM d
  UNION ALL SELECT 'loan_type', loan_type::VARCHAR FROM d
  UNION ALL SELECT 'applicant_race_1', applicant_race_1::VARCHAR FROM d
  UNION ALL SELECT 'applicant_ethnicity', applicant_ethnicity::VARCHAR FROM d
  UNION ALL SELECT 'applicant_sex', applicant_sex::VARCHAR FROM d
  UNION ALL SELECT 'respondent_id', respondent_id FROM d
  UNION ALL SELECT 'county', ({SQL_STATE.format(c='state_code')}) || ({SQL_COUNTY.format(c='county_code')}) FROM d
  UNION ALL SELECT 'state_code', {SQL_STATE.format(c='state_code')} FROM d
  UNION ALL SELECT 'as_of_year', as_of_year::VARCHAR FROM d
), labels(field, value, label) AS (VALUES {", ".join(f"({_sql_str(f)}, {_sql_str(k)}, {_sql_str(v)})" for f, k, v in _LABEL_ROWS)})
SELECT c.field, c.value, l.label, c.n
FROM (SELECT field, value, count(*)::BIGINT AS n FROM v GROUP BY field, value) c
LEFT JOIN labels l ON l.field = c.field AND l.value = c.value
"""


def profile_coded_applications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frequencies of thirteen fields of the coded applications from one
    scan and one shuffle; labels are attached to the aggregated rows; one
    CSV report per field."""
    out_dir = out_dir or run_dir(spark, "profile_coded")
    raw = ["loan_amount_000s", "applicant_income_000s", "action_taken", "purchaser_type", "property_type",
           "loan_type", "applicant_race_1", "applicant_ethnicity", "applicant_sex", "respondent_id",
           "county_code", "state_code", "as_of_year"]
    apps = tables.applications(spark, data_dir, *raw)
    fields = {f: F.col(f) for f in CODED_FIELDS}
    fields["loan_amount_000s"] = digits_int("loan_amount_000s")
    fields["applicant_income_000s"] = digits_int("applicant_income_000s")
    fields["state_code"] = state_fips("state_code")
    fields["county"] = F.concat(state_fips("state_code"), county_fips("county_code"))
    counts = profile.unpivot_counts(apps, fields)
    label_map = literal_map({f"{f}|{k}": v for f, k, v in _LABEL_ROWS})
    labelled = counts.withColumn("label", F.try_element_at(label_map, F.concat_ws("|", "field", "value")))
    stored = write_report(labelled.select("value", "label", "n", "field"), out_dir, PROFILE_CODED_SCHEMA,
                          partition_by=["field"])
    return stored.select("field", "value", "label", "n")


PLAIN_DRIFT_FIELDS = ("action_taken", "purchaser_type", "property_type", "loan_type", "applicant_race_1",
                      "applicant_ethnicity", "applicant_sex", "respondent_id")
_SQL_WHOLE = "CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN trim({c})::BIGINT::VARCHAR END"

YEARLY_FIELD_DRIFT_SQL = "WITH d AS (SELECT DISTINCT * FROM loan_applications), v AS (" + " UNION ALL ".join(
    f"SELECT '{field}' AS field, as_of_year, {value} AS value FROM d" for field, value in [
        *((f, f"{f}::VARCHAR") for f in PLAIN_DRIFT_FIELDS),
        *((f, _SQL_WHOLE.format(c=f)) for f in ("loan_amount_000s", "applicant_income_000s")),
        ("state_code", SQL_STATE.format(c="state_code")),
        ("county", f"({SQL_STATE.format(c='state_code')}) || ({SQL_COUNTY.format(c='county_code')})")]) + """),
y AS (SELECT as_of_year, count(*)::BIGINT AS n, lag(as_of_year) OVER (ORDER BY as_of_year) AS previous_year FROM d GROUP BY as_of_year),
s AS (SELECT field, as_of_year, value, count(*) / any_value(n) AS share FROM v JOIN y USING (as_of_year) GROUP BY ALL),
f AS (SELECT DISTINCT field, as_of_year FROM s),
p AS (SELECT f.field, f.as_of_year, s.value, s.share, 0 AS held FROM f JOIN s USING (field, as_of_year)
      UNION ALL SELECT f.field, f.as_of_year, s.value, 0, s.share
      FROM f JOIN y USING (as_of_year) JOIN s ON s.field = f.field AND s.as_of_year = y.previous_year),
b AS (SELECT field, as_of_year, value, sum(share) AS share, sum(held) AS held FROM p GROUP BY ALL)
SELECT field, as_of_year, n, previous_year, coalesce(sum(share) FILTER (WHERE value IS NULL), 0) AS missing_share,
       CASE WHEN previous_year IS NOT NULL THEN coalesce(sum(share) FILTER (WHERE held = 0 AND value IS NOT NULL), 0) END AS new_share,
       CASE WHEN previous_year IS NOT NULL THEN sum(abs(share - held)) / 2 END AS distance
FROM b JOIN y USING (as_of_year) GROUP BY field, as_of_year, n, previous_year
"""


def yearly_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every field's values moved from year to year, to catch files that lost
    rows, changed codes or gained gaps."""
    apps = tables.applications(spark, data_dir, "as_of_year", *PLAIN_DRIFT_FIELDS, "loan_amount_000s",
                               "applicant_income_000s", "state_code", "county_code")
    fields = {f: F.col(f) for f in PLAIN_DRIFT_FIELDS} | {
        f: whole_number(f, "bigint") for f in ("loan_amount_000s", "applicant_income_000s")} | {
        "state_code": state_fips("state_code"), "county": F.concat(state_fips("state_code"), county_fips("county_code"))}
    counts = stored(profile.unpivot_counts(apps, fields, ["as_of_year"]), "field_counts")
    # Every field has each record once, so any one of them gives the records per year.
    years = counts.filter("field = 'action_taken'").groupBy("as_of_year").agg(F.sum("n").alias("n"))
    return profile.yearly_drift(counts, years)


LABELLED_SINGLE_FIELDS = ("loan_amount_000s", "applicant_income_000s", "action_taken_name", "purchaser_type_name",
                          "property_type_name", "loan_type_name", "loan_purpose_name", "applicant_race_name_1",
                          "applicant_ethnicity_name", "applicant_sex_name")

PROFILE_LABELLED_SCHEMA = "as_of_year int, value string, value2 string, n bigint, field string"

PROFILE_LABELLED_SQL = "WITH d AS (SELECT DISTINCT * FROM labelled_applications), v AS (\n" + "\n  UNION ALL ".join(
    [f"SELECT '{f}' AS field, NULL::INTEGER AS as_of_year, {f}::VARCHAR AS value, NULL::VARCHAR AS value2 FROM d"
     for f in LABELLED_SINGLE_FIELDS]
    + ["SELECT 'year_lender', as_of_year, respondent_id, NULL FROM d",
       "SELECT 'year_county', as_of_year, state_name, county_name FROM d"]) + """
)
SELECT field, as_of_year, value, value2, count(*)::BIGINT AS n FROM v
GROUP BY field, as_of_year, value, value2
"""


def profile_labelled_applications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frequencies of the labelled layout, plus lender per year and county
    per year, from one scan; one CSV report per field."""
    out_dir = out_dir or run_dir(spark, "profile_labelled")
    apps = tables.labelled(spark, data_dir, *LABELLED_SINGLE_FIELDS, "as_of_year", "respondent_id",
                           "state_name", "county_name")
    none_i, none_s = F.lit(None).cast("int"), F.lit(None).cast("string")
    entries = [F.struct(F.lit(f).alias("field"), none_i.alias("as_of_year"),
                        F.col(f).cast("string").alias("value"), none_s.alias("value2"))
               for f in LABELLED_SINGLE_FIELDS]
    entries.append(F.struct(F.lit("year_lender").alias("field"), F.col("as_of_year"),
                            F.col("respondent_id").alias("value"), none_s.alias("value2")))
    entries.append(F.struct(F.lit("year_county").alias("field"), F.col("as_of_year"),
                            F.col("state_name").alias("value"), F.col("county_name").alias("value2")))
    counts = (apps.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
                  .groupBy("field", "as_of_year", "value", "value2").agg(F.count(F.lit(1)).alias("n")))
    stored = write_report(counts.select("as_of_year", "value", "value2", "n", "field"), out_dir,
                          PROFILE_LABELLED_SCHEMA, partition_by=["field"])
    return stored.select("field", "as_of_year", "value", "value2", "n")


ACTION_INCOME_SQL = f"""
WITH d AS (SELECT DISTINCT record_id, action_taken,
                  {SQL_AMOUNT.format(c='applicant_income_000s')} AS applicant_income_000s FROM loan_applications)
SELECT action_taken, applicant_income_000s, count(*)::BIGINT AS n FROM d
GROUP BY action_taken, applicant_income_000s
"""


def action_income_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records per (action taken, exact income), written as a CSV report."""
    out_dir = out_dir or run_dir(spark, "action_income")
    apps = tables.applications(spark, data_dir, "action_taken", "applicant_income_000s")
    counts = profile.value_counts(apps.select("action_taken", digits_int("applicant_income_000s")
                                              .alias("applicant_income_000s")),
                                  "action_taken", "applicant_income_000s")
    return write_report(counts, out_dir, "action_taken int, applicant_income_000s int, n bigint")


NUMERIC_RANGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM labelled_applications)
SELECT 'loan_amount_000s' AS column_name, min(loan_amount_000s)::BIGINT AS min_value,
       max(loan_amount_000s)::BIGINT AS max_value, count(*)::BIGINT AS n_rows,
       count(loan_amount_000s)::BIGINT AS n_values FROM d
UNION ALL SELECT 'applicant_income_000s', min(applicant_income_000s), max(applicant_income_000s), count(*),
       count(applicant_income_000s) FROM d
UNION ALL SELECT 'as_of_year', min(as_of_year), max(as_of_year), count(*), count(as_of_year) FROM d
"""


def numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and counts of the labelled layout's numeric columns."""
    cols = ["loan_amount_000s", "applicant_income_000s", "as_of_year"]
    return profile.numeric_range(tables.labelled(spark, data_dir, *cols), cols)


DESCRIBE_INCOME_SQL = f"""
WITH d AS (SELECT DISTINCT record_id, as_of_year, {SQL_AMOUNT.format(c='applicant_income_000s')} AS inc
           FROM loan_applications WHERE action_taken IN (1, 2, 3, 7, 8))
SELECT as_of_year, count(inc)::BIGINT AS n, avg(inc) AS mean_income, stddev_samp(inc) AS stddev_income,
       min(inc) AS min_income, max(inc) AS max_income
FROM d WHERE inc IS NOT NULL GROUP BY GROUPING SETS ((as_of_year), ())
"""


def describe_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income moments of decided applications per year and overall."""
    apps = tables.applications(spark, data_dir, "as_of_year", "action_taken", "applicant_income_000s")
    rows = (apps.filter(F.col("action_taken").isin(1, 2, 3, 7, 8))
                .select("as_of_year", digits_int("applicant_income_000s").alias("income"))
                .filter(F.col("income").isNotNull()))
    d = profile.describe_numeric(rows, "income", by="as_of_year")
    return d.select("as_of_year", "n", F.col("mean").alias("mean_income"),
                    F.col("stddev").alias("stddev_income"), F.col("min").alias("min_income"),
                    F.col("max").alias("max_income"))


PANEL_COLUMNS = ("panel_year", "respondent_id", "agency_code", "respondent_name", "respondent_state",
                 "respondent_city", "parent_id", "region_code")

DISTINCT_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows, "
    f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_distinct "
    f"FROM lender_panel" for c in PANEL_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and exact distinct count of every panel column."""
    return profile.distinct_counts(tables.panel(spark, data_dir).select(*PANEL_COLUMNS))


def income_quantiles(spark: SparkSession, data_dir: str, relative_error: float = 0.0001) -> DataFrame:
    """Approximate income deciles of decided applications."""
    apps = tables.applications(spark, data_dir, "action_taken", "applicant_income_000s")
    rows = (apps.filter(F.col("action_taken").isin(1, 2, 3, 7, 8))
                .select(digits_int("applicant_income_000s").alias("income"))
                .filter(F.col("income").isNotNull()))
    return profile.quantiles(rows, "income", [i / 10 for i in range(1, 10)], relative_error)


PROFILE_PANEL_SQL = """
SELECT 'agency_code' AS dimension, agency_code::VARCHAR AS value, count(*)::BIGINT AS n FROM lender_panel GROUP BY 2
UNION ALL SELECT 'region_code', region_code, count(*) FROM lender_panel GROUP BY 2
UNION ALL SELECT 'respondent_state', trim(respondent_state), count(*) FROM lender_panel GROUP BY 2
UNION ALL SELECT 'panel_year', panel_year::VARCHAR, count(*) FROM lender_panel GROUP BY 2
"""


def profile_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows per agency, region, state and year, in one pass."""
    dims = {"agency_code": F.col("agency_code"), "region_code": F.col("region_code"),
            "respondent_state": trimmed("respondent_state"), "panel_year": F.col("panel_year")}
    return profile.profile_dimensions(tables.panel(spark, data_dir), dims)


KEY_UNIQUENESS_SQL = """
SELECT panel_year, count(*)::BIGINT AS n_rows,
       count(DISTINCT (panel_year, respondent_id, agency_code, respondent_name, respondent_state,
                       respondent_city, parent_id, region_code))::BIGINT AS n_distinct_rows,
       count(DISTINCT (respondent_id,))::BIGINT AS key_id,
       count(DISTINCT (respondent_id, agency_code))::BIGINT AS key_id_agency,
       count(DISTINCT (respondent_id, agency_code, trim(respondent_state)))::BIGINT AS key_id_agency_state
FROM lender_panel GROUP BY panel_year
"""


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel year, distinct rows against distinct candidate-key tuples."""
    p = tables.panel(spark, data_dir).select(*PANEL_COLUMNS)
    keys = {"key_id": [F.col("respondent_id")],
            "key_id_agency": [F.col("respondent_id"), F.col("agency_code")],
            "key_id_agency_state": [F.col("respondent_id"), F.col("agency_code"), trimmed("respondent_state")]}
    return profile.key_uniqueness(p, "panel_year", keys)


FREQUENCY_MEANS_SQL = f"""
WITH d AS (SELECT DISTINCT record_id, {SQL_AMOUNT.format(c='applicant_income_000s')} AS inc FROM loan_applications)
SELECT count(DISTINCT inc)::BIGINT AS n_values,
       (SELECT avg(x) FROM (SELECT DISTINCT inc AS x FROM d WHERE inc IS NOT NULL)) AS distinct_mean,
       avg(inc) AS weighted_mean
FROM d WHERE inc IS NOT NULL
"""


def frequency_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the distinct incomes against the record-weighted mean income."""
    apps = tables.applications(spark, data_dir, "applicant_income_000s")
    return profile.frequency_means(apps.select(digits_int("applicant_income_000s").alias("income")), "income")
