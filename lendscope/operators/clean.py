"""Projections, filters and cleaning of application tables.

All steps are column expressions over distinct records, so Catalyst fuses
them into the scan's code-generated stage and pushes simple predicates into
the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.codes import (
    COHORTS, ETHNICITY_LABELS, FIXED_INCOME_CUTS, POLICIES, RACE_LABELS, SEX_LABELS,
)
from lendscope.functions.columns import (
    band_of, cohort_condition, digits_int, is_state_or_dc, literal_map, outcome_label,
    state_fips, state_postal, trimmed,
)

MODEL_FIELDS = ("record_id", "as_of_year", "respondent_id", "agency_code", "loan_amount_000s",
                "applicant_income_000s", "action_taken", "state_code", "applicant_sex",
                "applicant_race_1", "applicant_ethnicity")


def clean_amounts(df: DataFrame, cols: Sequence[str] = ("loan_amount_000s", "applicant_income_000s"),
                  on_invalid: str = "drop") -> DataFrame:
    """Type amount columns as integers from their trimmed digit text.

    ``on_invalid="drop"`` removes rows where any of ``cols`` is not a valid
    number; ``"null"`` keeps them with NULL; ``"fill"`` substitutes -1 (a
    marker that must never reach a model needing non-negative features)."""
    out = df
    for c in cols:
        value = digits_int(c)
        out = out.withColumn(c, F.coalesce(value, F.lit(-1)) if on_invalid == "fill" else value)
    if on_invalid == "drop":
        out = out.dropna(subset=list(cols))
    return out


def label_outcome(df: DataFrame, policy: str, action: str = "action_taken") -> DataFrame:
    """Keep rows the policy decides; add ``outcome`` ('approved'/'denied')
    and ``label`` (1 approved, 0 denied)."""
    lab = outcome_label(policy, action)
    return (df.withColumn("label", lab).filter(F.col("label").isNotNull())
              .withColumn("outcome", F.when(F.col("label") == 1, "approved").otherwise("denied")))


def label_all_policies(df: DataFrame, action: str = "action_taken") -> DataFrame:
    """One row per (policy, record) that the policy decides, from one scan:
    each record is expanded to its policies and filtered."""
    pol = F.explode(F.array(*[F.lit(p) for p in POLICIES])).alias("policy")
    rows = df.select(pol, "*")
    label = F.lit(None).cast("int")
    for p in POLICIES:
        label = F.when(F.col("policy") == p, outcome_label(p, action)).otherwise(label)
    return (rows.withColumn("label", label).filter(F.col("label").isNotNull())
                .withColumn("outcome", F.when(F.col("label") == 1, "approved").otherwise("denied")))


def filter_cohort(df: DataFrame, cohort: str) -> DataFrame:
    """Keep the allowed race, ethnicity and sex codes of a cohort."""
    return df.filter(cohort_condition(cohort))


def tag_cohorts(df: DataFrame) -> DataFrame:
    """One row per (cohort, record) that qualifies, all cohorts in one pass."""
    tags = F.filter(F.array(*[F.when(cohort_condition(c), F.lit(c)) for c in COHORTS]),
                    lambda x: x.isNotNull())
    return df.select(F.explode(tags).alias("cohort"), "*")


def _norm_label(c: str) -> Column:
    return F.regexp_replace(F.col(c), "_", " ")


LABELLED_DECIDED = {
    "Loan originated": "approved",
    "Application approved but not accepted": "approved",
    "Application denied by financial institution": "denied",
}


def filter_labelled_cohort(df: DataFrame) -> DataFrame:
    """Decided labelled applications of the rates cohort, by text label.

    Labels compare exactly except that an underscore counts as a space."""
    races = [RACE_LABELS[i] for i in (1, 2, 3, 4, 5)]
    eths = [ETHNICITY_LABELS[i] for i in (1, 2)]
    action = _norm_label("action_taken_name")
    return (df.filter(action.isin(*LABELLED_DECIDED) & _norm_label("applicant_race_name_1").isin(*races)
                      & _norm_label("applicant_ethnicity_name").isin(*eths))
              .withColumn("outcome", F.try_element_at(literal_map(LABELLED_DECIDED), action)))


def exclude_undisclosed(df: DataFrame) -> DataFrame:
    """Drop undisclosed or missing demographics, 'Not applicable' sex and
    ethnicity (race 'Not applicable' is kept), missing, blank or 'VI'
    state, and missing loan amount."""
    undisclosed = "Information not provided"

    def usable(c: str, allow_not_applicable: bool) -> Column:
        ok = F.col(c).isNotNull() & ~F.col(c).startswith(undisclosed)
        if not allow_not_applicable:
            ok = ok & (F.col(c) != "Not applicable")
        return ok

    state = F.col("state_abbr")
    return df.filter(usable("applicant_sex_name", False) & usable("applicant_ethnicity_name", False)
                     & usable("applicant_race_name_1", True)
                     & state.isNotNull() & (trimmed(state) != "") & (state != "VI")
                     & F.col("loan_amount_000s").isNotNull())


def filter_model_range(df: DataFrame, amount: tuple[int, int] = (50, 500),
                       income: tuple[int, int] = (25, 100), after_year: int = 2010) -> DataFrame:
    """Trim tails and crisis years; every bound is exclusive. Expects typed
    ``loan_amount_000s`` and ``applicant_income_000s``."""
    a, i = F.col("loan_amount_000s"), F.col("applicant_income_000s")
    return df.filter((a > amount[0]) & (a < amount[1]) & (i > income[0]) & (i < income[1])
                     & (F.col("as_of_year") > after_year))


def decode_state(df: DataFrame, col: str = "state_code", drop_unknown: bool = False) -> DataFrame:
    """Add ``state_abbr`` from raw state FIPS text (padded, then looked up)."""
    out = df.withColumn("state_abbr", state_postal(col))
    return out.filter(F.col("state_abbr").isNotNull()) if drop_unknown else out


def encode_state(df: DataFrame, states: DataFrame, col: str = "respondent_state") -> DataFrame:
    """Add ``state_code``: the FIPS code that the ``states`` table gives for a
    trimmed postal code (exact case), else NULL."""
    codes = states.select(F.col("stusps").alias("_postal"), F.col("statefp").alias("state_code"))
    return df.join(codes, trimmed(col) == F.col("_postal"), "left").drop("_postal")


def assign_income_band(df: DataFrame, cuts: Sequence[int] = FIXED_INCOME_CUTS,
                       col: str = "applicant_income_000s") -> DataFrame:
    """Add ``band`` (10..100) from a typed income column."""
    return df.withColumn("band", band_of(F.col(col), cuts))


# Codes that stand in for a missing value when decoding: a missing race
# reads as 'Not applicable' (7), a missing ethnicity likewise (4).
MISSING_CODES = {"applicant_race_1": 7, "applicant_ethnicity": 4}


def decode_codes(df: DataFrame, fields: dict[str, dict], missing: dict[str, int] | None = None) -> DataFrame:
    """Replace each code column by its label. Unknown codes pass through as
    text; a missing code takes the label of ``missing[column]`` when given
    (default :data:`MISSING_CODES`), else stays NULL."""
    missing = MISSING_CODES if missing is None else missing
    out = df
    for c, book in fields.items():
        code = F.col(c)
        if c in missing:
            code = F.coalesce(code, F.lit(missing[c]))
        out = out.withColumn(c, F.coalesce(F.try_element_at(literal_map(book), code), code.cast("string")))
    return out


def prepare_model_table(apps: DataFrame) -> DataFrame:
    """Decoded model table: decided actions, model cohort, valid amounts.

    Gives record and lender id, amount and income in thousands as doubles,
    postal state, year, decoded sex, race and ethnicity, and the outcome."""
    rows = apps.filter(F.col("action_taken").isin(1, 2, 3) & cohort_condition("model"))
    rows = clean_amounts(rows)
    return rows.select(
        "record_id", "respondent_id",
        F.col("loan_amount_000s").cast("double").alias("loan_amount"),
        F.col("applicant_income_000s").cast("double").alias("applicant_income"),
        state_postal("state_code").alias("state_abbr"),
        "as_of_year",
        F.try_element_at(literal_map(SEX_LABELS), F.col("applicant_sex")).alias("applicant_sex"),
        F.try_element_at(literal_map(RACE_LABELS), F.col("applicant_race_1")).alias("applicant_race"),
        F.try_element_at(literal_map(ETHNICITY_LABELS), F.col("applicant_ethnicity")).alias("applicant_ethnicity"),
        F.when(F.col("action_taken") == 3, "Denied").otherwise("Approved").alias("outcome"),
    )


def cross_race_ethnicity(apps: DataFrame) -> DataFrame:
    """One 'race-ethnicity' category and a 1/0 label, lender dropped, over
    decided records of the model cohort."""
    rows = apps.filter(F.col("action_taken").isin(1, 2, 3) & cohort_condition("model"))
    return rows.select(
        "record_id", "as_of_year", "applicant_sex",
        F.concat_ws("-", F.col("applicant_race_1").cast("string"),
                    F.col("applicant_ethnicity").cast("string")).alias("race_ethnicity"),
        F.when(F.col("action_taken").isin(1, 2), 1).otherwise(0).alias("label"),
    )


REQUEST_CHECKS = ("state_code", "income", "loan_amount", "applicant_sex", "applicant_race_1",
                  "applicant_ethnicity")


def validate_applicants(df: DataFrame) -> DataFrame:
    """Flag each invalid field of an applicant request.

    Adds ``errors`` (failed checks in a fixed order, empty when valid),
    ``valid`` and ``state_fips`` (padded code of a state or DC, else NULL).
    Territories and postal codes fail the state check; income and amount
    must be present and positive; sex 1-2, race 1-5, ethnicity 1-2."""
    fips = state_fips("state_code")
    ok_state = is_state_or_dc(fips)
    checks = {
        "state_code": ok_state,
        "income": F.coalesce(F.col("income") > 0, F.lit(False)),
        "loan_amount": F.coalesce(F.col("loan_amount") > 0, F.lit(False)),
        "applicant_sex": F.coalesce(F.col("applicant_sex").isin(1, 2), F.lit(False)),
        "applicant_race_1": F.coalesce(F.col("applicant_race_1").isin(1, 2, 3, 4, 5), F.lit(False)),
        "applicant_ethnicity": F.coalesce(F.col("applicant_ethnicity").isin(1, 2), F.lit(False)),
    }
    errors = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks.items()]))
    return (df.withColumn("errors", errors)
              .withColumn("valid", F.size("errors") == 0)
              .withColumn("state_fips", F.when(ok_state, fips)))


def valid_requests_in_thousands(df: DataFrame) -> DataFrame:
    """Valid requests with dollars turned into thousands, ready to score."""
    v = validate_applicants(df).filter("valid")
    return v.select("applicant_id", F.col("state_fips").alias("state_code"),
                    (F.col("income") / 1000.0).alias("income_000s"),
                    (F.col("loan_amount") / 1000.0).alias("loan_amount_000s"),
                    "applicant_sex", "applicant_race_1", "applicant_ethnicity")


def attach_codes(df: DataFrame, table: DataFrame, on: str, code_col: str = "code") -> DataFrame:
    """Inner join to a code table (see ``sources.tables.code_table``):
    rows whose code is not listed drop out. Code tables are tiny and
    broadcast."""
    t = table.withColumnRenamed(code_col, on)
    return df.join(F.broadcast(t), on, "inner")


def outcome_extract(apps: DataFrame) -> DataFrame:
    """(field, record_id, as_of_year, value, action) for sex, race, ethnicity
    and income: 'accept' or 'deny', preapproval decisions included. Each field
    keeps its own cohort's codes, whatever the others hold."""
    values = {f: F.when(cohort_condition(f), F.col(*COHORTS[f])) for f in ("sex", "race", "ethnicity")}
    values["income"] = digits_int("applicant_income_000s")
    action = F.when(outcome_label("with_preapproval") == 1, "accept").when(
        outcome_label("with_preapproval") == 0, "deny")
    fields = F.array(*[F.struct(F.lit(f).alias("field"), v.alias("value")) for f, v in values.items()])
    return (apps.select("record_id", "as_of_year", action.alias("action"), F.explode(fields).alias("f"))
            .filter("f.value IS NOT NULL AND action IS NOT NULL")
            .select("f.field", "record_id", "as_of_year", "f.value", "action"))
