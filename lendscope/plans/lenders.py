"""Lender jobs: directory consolidation, attribution of applications,
rankings, panel audits and the approval training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import digits_int, outcome_label, state_postal
from lendscope.operators import lenders
from lendscope.plans.cleaning import SQL_AMOUNT, SQL_STATE
from lendscope.session import run_dir
from lendscope.sources import tables

# DuckDB: the consolidated lender directory, one row per key with the name
# of its latest year (greatest name on a tie).
SQL_DIRECTORY = """
  SELECT respondent_id, agency_code, trim(respondent_state) AS respondent_state,
         arg_max(trim(respondent_name), (panel_year, trim(respondent_name))) AS respondent_name,
         max(panel_year) AS latest_year
  FROM lender_panel GROUP BY respondent_id, agency_code, trim(respondent_state)"""

CONSOLIDATE_PANELS_SQL = SQL_DIRECTORY


def consolidate_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly panels reduced to one row per lender key, latest name."""
    return lenders.consolidate_panels(tables.panel(spark, data_dir))


LENDER_ATTRIBUTION_SQL = f"""
WITH lenders AS ({SQL_DIRECTORY}),
d AS (SELECT DISTINCT record_id, as_of_year, respondent_id, agency_code, action_taken, state_code
      FROM loan_applications),
a AS (SELECT d.*, s.stusps AS state_abbr FROM d
      LEFT JOIN state_shapes s ON s.statefp = {SQL_STATE.format(c='d.state_code')})
SELECT a.record_id, a.as_of_year, a.respondent_id, a.agency_code, a.state_abbr, l.respondent_name,
       a.action_taken
FROM a JOIN lenders l ON l.respondent_id = a.respondent_id AND l.agency_code = a.agency_code
                     AND l.respondent_state = a.state_abbr
"""


def attributed_applications(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct applications joined to the consolidated lender directory by
    id, agency and property state."""
    cols = {"as_of_year", "respondent_id", "agency_code", "state_code", *columns}
    apps = lenders.applications_with_postal_state(tables.applications(spark, data_dir, *sorted(cols)))
    panel = tables.panel(spark, data_dir)
    return lenders.attach_lender(apps.filter(F.col("state_abbr").isNotNull()), lenders.consolidate_panels(panel),
                                 bound=panel)


def lender_attribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consolidate the panel, attach every application to its lender by id,
    agency and state, and store both tables as Parquet."""
    out_dir = out_dir or run_dir(spark, "lender_attribution")
    directory = lenders.consolidate_panels(tables.panel(spark, data_dir))
    directory.write.mode("overwrite").parquet(f"{out_dir}/lenders")
    stored_dir = spark.read.parquet(f"{out_dir}/lenders")
    apps = lenders.applications_with_postal_state(
        tables.applications(spark, data_dir, "as_of_year", "respondent_id", "agency_code", "state_code",
                            "action_taken"))
    attributed = lenders.attach_lender(apps.filter(F.col("state_abbr").isNotNull()), stored_dir).select(
        "record_id", "as_of_year", "respondent_id", "agency_code", "state_abbr", "respondent_name", "action_taken")
    attributed.write.mode("overwrite").parquet(f"{out_dir}/applications")
    return spark.read.parquet(f"{out_dir}/applications")


ATTACH_ANY_STATE_SQL = """
WITH l AS (
  SELECT respondent_id, agency_code,
         arg_max(trim(respondent_name), (panel_year, trim(respondent_name), trim(respondent_state))) AS respondent_name,
         arg_max(trim(respondent_state), (panel_year, trim(respondent_name), trim(respondent_state))) AS respondent_state
  FROM lender_panel GROUP BY respondent_id, agency_code),
d AS (SELECT DISTINCT record_id, respondent_id, agency_code FROM loan_applications)
SELECT d.record_id, d.respondent_id, d.agency_code, l.respondent_name, l.respondent_state
FROM d JOIN l USING (respondent_id, agency_code)
"""


def attach_lender_any_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications attached by (id, agency) alone to the lender's latest
    panel row, keeping loans made outside the lender's state."""
    apps = tables.applications(spark, data_dir, "respondent_id", "agency_code")
    panel = tables.panel(spark, data_dir)
    return lenders.attach_lender(apps, lenders.latest_lender_rows(panel), match_state=False, bound=panel).select(
        "record_id", "respondent_id", "agency_code", "respondent_name",
        F.col("_lender_state").alias("respondent_state"))


ATTACH_BY_ID_SQL = """
WITH d AS (SELECT DISTINCT record_id, respondent_id, agency_code FROM loan_applications)
SELECT d.record_id, d.respondent_id, d.agency_code, p.panel_year, p.agency_code AS panel_agency_code,
       p.respondent_name
FROM d JOIN lender_panel p ON p.respondent_id = d.respondent_id
"""


def attach_lender_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications joined to every panel row of the same respondent id."""
    apps = tables.applications(spark, data_dir, "respondent_id", "agency_code")
    return lenders.attach_lender_by_id(apps, tables.panel(spark, data_dir)).select(
        "record_id", "respondent_id", "agency_code", "panel_year", "panel_agency_code", "respondent_name")


TRAINING_FIELDS = ("as_of_year", "respondent_id", "agency_code", "loan_amount_000s", "applicant_income_000s",
                   "action_taken", "state_code", "applicant_sex", "applicant_race_1", "applicant_ethnicity")

BUILD_TRAINING_TABLE_SQL = f"""
WITH lenders AS ({SQL_DIRECTORY}),
d AS (
  SELECT DISTINCT record_id, respondent_id, agency_code, as_of_year, state_code, applicant_sex, applicant_race_1,
         applicant_ethnicity, action_taken,
         {SQL_AMOUNT.format(c='loan_amount_000s')} AS amt, {SQL_AMOUNT.format(c='applicant_income_000s')} AS inc
  FROM loan_applications
  WHERE action_taken IN (1, 2, 3, 6, 7, 8) AND applicant_sex IS NOT NULL AND applicant_race_1 IS NOT NULL
    AND applicant_ethnicity IS NOT NULL),
a AS (SELECT d.*, s.stusps AS state_abbr FROM d
      JOIN state_shapes s ON s.statefp = {SQL_STATE.format(c='d.state_code')}
      WHERE amt IS NOT NULL AND inc IS NOT NULL)
SELECT a.record_id, a.respondent_id, a.agency_code, l.respondent_name, a.amt::DOUBLE AS loan_amount,
       a.inc::DOUBLE AS applicant_income, a.state_abbr, a.as_of_year, a.applicant_sex, a.applicant_race_1,
       a.applicant_ethnicity, CASE WHEN a.action_taken IN (3, 7) THEN 0 ELSE 1 END AS label
FROM a JOIN lenders l ON l.respondent_id = a.respondent_id AND l.agency_code = a.agency_code
                     AND l.respondent_state = a.state_abbr
"""


def training_table(apps: DataFrame, panel: DataFrame) -> DataFrame:
    """Complete applications labelled under ``with_purchased`` (1 approved,
    0 denied), attached to their lender by id, agency and state. No cohort
    or range filter: the model sees every complete decided application."""
    rows = (apps.select("record_id", *TRAINING_FIELDS)
                .withColumn("label", outcome_label("with_purchased"))
                .withColumn("loan_amount", digits_int("loan_amount_000s").cast("double"))
                .withColumn("applicant_income", digits_int("applicant_income_000s").cast("double"))
                .withColumn("state_abbr", state_postal("state_code"))
                .dropna(subset=["label", "loan_amount", "applicant_income", "state_abbr", "applicant_sex",
                                "applicant_race_1", "applicant_ethnicity"]))
    attached = lenders.attach_lender(rows, lenders.consolidate_panels(panel), bound=panel)
    return attached.select("record_id", "respondent_id", "agency_code", "respondent_name", "loan_amount",
                           "applicant_income", "state_abbr", "as_of_year", "applicant_sex", "applicant_race_1",
                           "applicant_ethnicity", "label")


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The approval training table from the stored tables."""
    apps = tables.applications(spark, data_dir, *TRAINING_FIELDS)
    return training_table(apps, tables.panel(spark, data_dir))


TOP_LENDERS_SQL = f"""
WITH lenders AS ({SQL_DIRECTORY}),
names AS (
  SELECT respondent_id, agency_code, arg_max(trim(respondent_name), (panel_year, trim(respondent_name))) AS respondent_name
  FROM lender_panel GROUP BY respondent_id, agency_code),
d AS (SELECT DISTINCT record_id, respondent_id, agency_code, state_code FROM loan_applications),
a AS (SELECT d.*, s.stusps AS state_abbr FROM d JOIN state_shapes s ON s.statefp = {SQL_STATE.format(c='d.state_code')}),
c AS (SELECT a.respondent_id, a.agency_code, count(*)::BIGINT AS n FROM a
      JOIN lenders l ON l.respondent_id = a.respondent_id AND l.agency_code = a.agency_code
                    AND l.respondent_state = a.state_abbr GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY n DESC, respondent_id, agency_code))::INTEGER AS rank,
       c.respondent_id, c.agency_code, names.respondent_name, c.n
FROM c JOIN names USING (respondent_id, agency_code)
ORDER BY n DESC, respondent_id, agency_code LIMIT 20
"""


def top_lenders(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` lenders (id, agency) with most attributed applications.

    Counts are partial aggregates; only the ``k`` winners are named, by a
    join of ``k`` rows to the per-lender latest name."""
    attributed = attributed_applications(spark, data_dir)
    counts = attributed.groupBy("respondent_id", "agency_code").agg(F.count(F.lit(1)).alias("n"))
    top = lenders.top_by_count(counts, k, [F.col("respondent_id"), F.col("agency_code")])
    names = lenders.lender_names(tables.panel(spark, data_dir))
    return (top.join(names, ["respondent_id", "agency_code"], "left")
               .select("rank", "respondent_id", "agency_code", "respondent_name", "n"))


REPEATED_IDS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, respondent_id))::INTEGER AS rank, respondent_id,
       count(*)::BIGINT AS n
FROM lender_panel GROUP BY respondent_id ORDER BY n DESC, respondent_id LIMIT 20
"""


def repeated_ids(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Lender ids by number of panel rows, highest first."""
    counts = tables.panel(spark, data_dir).groupBy("respondent_id").agg(F.count(F.lit(1)).alias("n"))
    return lenders.top_by_count(counts, k, [F.col("respondent_id")]).select("rank", "respondent_id", "n")


DISTINCT_LENDERS_SQL = "SELECT DISTINCT respondent_id, parent_id, respondent_name FROM lender_panel"


def distinct_lenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (id, parent id, name) combinations of the panel."""
    return tables.panel(spark, data_dir).select("respondent_id", "parent_id", "respondent_name").distinct()


PANEL_OVERLAP_SQL = """
WITH ids AS (SELECT DISTINCT panel_year, respondent_id FROM lender_panel),
base AS (SELECT respondent_id FROM ids WHERE panel_year = 2017)
SELECT panel_year, count(*)::BIGINT AS n_ids,
       count(*) FILTER (WHERE respondent_id IN (SELECT respondent_id FROM base))::BIGINT AS shared,
       1 - (count(*) FILTER (WHERE respondent_id IN (SELECT respondent_id FROM base)))::DOUBLE / count(*) AS change
FROM ids GROUP BY panel_year
"""


def panel_overlap(spark: SparkSession, data_dir: str, base_year: int = 2017) -> DataFrame:
    """Per panel year, distinct ids, those also in the base year, and the
    share that are not."""
    return lenders.panel_overlap(tables.panel(spark, data_dir), base_year)


FILTER_VALID_PARENTS_SQL = """
SELECT panel_year, respondent_id, agency_code, parent_id FROM lender_panel
WHERE regexp_matches(parent_id, '[0-9]+-?[0-9]+')
"""


def filter_valid_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows whose parent id holds a digit run with an optional hyphen."""
    return lenders.filter_valid_parents(tables.panel(spark, data_dir)).select(
        "panel_year", "respondent_id", "agency_code", "parent_id")


UNATTRIBUTED_SQL = f"""
WITH d AS (SELECT DISTINCT record_id, as_of_year, respondent_id, agency_code, state_code FROM loan_applications),
a AS (SELECT d.*, s.stusps AS state_abbr FROM d
      LEFT JOIN state_shapes s ON s.statefp = {SQL_STATE.format(c='d.state_code')}),
r AS (
  SELECT as_of_year,
    CASE WHEN state_abbr IS NULL THEN 'no_state'
         WHEN NOT EXISTS (SELECT 1 FROM lender_panel p WHERE p.respondent_id = a.respondent_id
                          AND p.agency_code = a.agency_code) THEN 'unknown_lender'
         WHEN NOT EXISTS (SELECT 1 FROM lender_panel p WHERE p.respondent_id = a.respondent_id
                          AND p.agency_code = a.agency_code AND trim(p.respondent_state) = a.state_abbr)
           THEN 'other_state'
         ELSE 'matched' END AS reason
  FROM a)
SELECT as_of_year, reason, count(*)::BIGINT AS n FROM r GROUP BY ALL
"""


def unattributed_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how many applications find no lender, and why."""
    apps = lenders.applications_with_postal_state(
        tables.applications(spark, data_dir, "as_of_year", "respondent_id", "agency_code", "state_code"))
    reasons = lenders.unattributed_reasons(apps, tables.panel(spark, data_dir))
    return reasons.groupBy("as_of_year", "reason").agg(F.count(F.lit(1)).alias("n"))


LENDING_GROUPS_SQL = """
WITH RECURSIVE l AS (
  SELECT panel_year, respondent_id, min(trim(parent_id)) FILTER (
           WHERE regexp_full_match(trim(parent_id), '[0-9]{10}|[0-9]{2}-[0-9]{7}') AND trim(parent_id) <> respondent_id) AS parent
  FROM lender_panel GROUP BY ALL),
w AS (SELECT panel_year, respondent_id, [respondent_id] AS path, parent AS next FROM l
      UNION ALL
      SELECT w.panel_year, w.respondent_id, list_append(path, next), l.parent
      FROM w LEFT JOIN l ON l.panel_year = w.panel_year AND l.respondent_id = w.next
      WHERE next IS NOT NULL AND NOT list_contains(path, next)),
h AS (SELECT panel_year, respondent_id, CASE WHEN next IS NULL THEN path[-1] ELSE list_min(path[list_position(path, next):]) END AS holder_id
      FROM w WHERE next IS NULL OR list_contains(path, next)),
a AS (SELECT as_of_year, respondent_id, count(DISTINCT record_id) AS n FROM loan_applications GROUP BY ALL)
SELECT panel_year, h.respondent_id, holder_id, (count(*) OVER g)::BIGINT AS group_lenders,
       (coalesce(sum(n) OVER g, 0))::BIGINT AS group_applications
FROM h LEFT JOIN a ON a.as_of_year = h.panel_year AND a.respondent_id = h.respondent_id
WINDOW g AS (PARTITION BY panel_year, holder_id)
"""


def lending_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The institution that finally holds each lender, year by year, and the
    applications its whole group handles."""
    return lenders.lending_groups(tables.panel(spark, data_dir), tables.applications(spark, data_dir, "as_of_year", "respondent_id"))
