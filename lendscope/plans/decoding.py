"""Jobs that turn the coded applications into labels and labelled extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.functions.codes import (
    ACTION_LABELS, ETHNICITY_LABELS, LOAN_TYPE_LABELS, POLICIES, PROPERTY_LABELS, PURCHASER_LABELS, RACE_LABELS, SEX_LABELS,
)
from lendscope.functions.columns import outcome_label, state_fips
from lendscope.operators import clean
from lendscope.plans.cleaning import SQL_AMOUNT, SQL_STATE
from lendscope.session import run_dir
from lendscope.sources import tables
from lendscope.sources.writers import write_report

#: Coded columns, the labelled columns made from them, and their code books.
DECODED = {
    "action_taken": ("action_taken_name", ACTION_LABELS),
    "property_type": ("property_type_name", PROPERTY_LABELS),
    "loan_type": ("loan_type_name", LOAN_TYPE_LABELS),
    "purchaser_type": ("purchaser_type_name", PURCHASER_LABELS),
    "applicant_race_1": ("applicant_race_name_1", RACE_LABELS),
    "applicant_ethnicity": ("applicant_ethnicity_name", ETHNICITY_LABELS),
    "applicant_sex": ("applicant_sex_name", SEX_LABELS),
}


def _sql_label(column: str, name: str, book: dict[int, str]) -> str:
    code = f"coalesce({column}, {clean.MISSING_CODES[column]})" if column in clean.MISSING_CODES else column
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in book.items())
    return f"CASE {code} {cases} ELSE {code}::VARCHAR END AS {name}"


DECODE_CODES_SQL = f"""
SELECT record_id, {", ".join(_sql_label(c, *to) for c, to in DECODED.items())}
FROM (SELECT DISTINCT record_id, {", ".join(DECODED)} FROM loan_applications)
"""


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct application with its codes replaced by labels."""
    apps = tables.applications(spark, data_dir, *DECODED)
    decoded = clean.decode_codes(apps, {c: book for c, (_, book) in DECODED.items()})
    return decoded.withColumnsRenamed({c: name for c, (name, _) in DECODED.items()})


DECIDED = sorted(c for codes in POLICIES["with_purchased"].values() for c in codes)

ATTACH_CODES_SQL = f"""
SELECT record_id, as_of_year, s.statefp AS state_code, s.stusps AS state_abbr, action_taken,
       CASE action_taken {" ".join(f"WHEN {k} THEN '{ACTION_LABELS[k]}'" for k in DECIDED)} END AS action_taken_name,
       CASE WHEN action_taken IN (3, 7) THEN 0 ELSE 1 END AS label
FROM (SELECT DISTINCT record_id, as_of_year, action_taken, {SQL_STATE.format(c='state_code')} AS code FROM loan_applications)
JOIN state_shapes s ON s.statefp = code
WHERE action_taken IN (1, 2, 3, 6, 7, 8)
"""


def attach_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct applications whose state and outcome are in the code tables,
    with the state's postal code, the outcome's name and its 1/0 label."""
    apps = tables.applications(spark, data_dir, "as_of_year", "state_code", "action_taken")
    apps = apps.withColumn("state_code", state_fips())
    states = tables.states(spark, data_dir).selectExpr("statefp AS code", "stusps AS state_abbr")
    actions = tables.code_table(spark, "action").withColumnRenamed("label", "action_taken_name").withColumn(
        "label", outcome_label("with_purchased", "code")).where("label IS NOT NULL")
    joined = clean.attach_codes(clean.attach_codes(apps, states, "state_code"), actions, "action_taken")
    return joined.select("record_id", "as_of_year", "state_code", "state_abbr", "action_taken", "action_taken_name", "label")


OUTCOME_EXTRACT_SQL = f"""
WITH d AS (SELECT DISTINCT record_id, as_of_year, applicant_sex, applicant_race_1, applicant_ethnicity,
                  {SQL_AMOUNT.format(c='applicant_income_000s')} AS income,
                  CASE WHEN action_taken IN (1, 2, 8) THEN 'accept' ELSE 'deny' END AS action
           FROM loan_applications WHERE action_taken IN (1, 2, 3, 7, 8))
SELECT 'sex' AS field, record_id, as_of_year, applicant_sex AS value, action FROM d WHERE applicant_sex IN (1, 2, 4)
UNION ALL SELECT 'race', record_id, as_of_year, applicant_race_1, action FROM d WHERE applicant_race_1 IN (1, 2, 3, 4, 5, 7)
UNION ALL SELECT 'ethnicity', record_id, as_of_year, applicant_ethnicity, action FROM d WHERE applicant_ethnicity IN (1, 2, 4)
UNION ALL SELECT 'income', record_id, as_of_year, income, action FROM d WHERE income IS NOT NULL
"""


def outcome_extract(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Year, value and outcome of every decided application by sex, race,
    ethnicity and income, stored as one CSV extract with a header per field."""
    apps = tables.applications(spark, data_dir, "as_of_year", "action_taken", "applicant_sex", "applicant_race_1",
                               "applicant_ethnicity", "applicant_income_000s")
    back = write_report(clean.outcome_extract(apps), target or run_dir(spark, "outcome_extract"),
                        "record_id bigint, as_of_year int, value int, action string, field string", partition_by=["field"])
    return back.select("field", "record_id", "as_of_year", "value", "action")
