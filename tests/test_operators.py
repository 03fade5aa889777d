"""Operators on small hand-made rows, including odd ones: every action
code, dirty amounts and state codes, band edges, renamed lenders, shared
ids, out-of-state loans, accented county names and tied scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendscope.functions.codes import STATE_FIPS_TO_POSTAL
from lendscope.functions.columns import digits_int, state_fips, state_postal
from lendscope.operators import clean, geography, lenders, profile, rates, recommend
from lendscope.sources.tables import distinct_records

APP_SCHEMA = ("record_id bigint, as_of_year int, respondent_id string, agency_code int, action_taken int, "
              "state_code string, applicant_race_1 int, applicant_ethnicity int, applicant_sex int, "
              "loan_amount_000s string, applicant_income_000s string")


def apps(spark, rows):
    return spark.createDataFrame(rows, APP_SCHEMA)


def one_per_action(spark):
    return apps(spark, [(a, 2012, "0000000001", 1, a, "06", 5, 2, 1, "100", "50") for a in range(1, 9)])


def test_policies_give_the_documented_rates(spark):
    df = one_per_action(spark)
    for policy, expected in {"decided": 1 / 3, "with_preapproval": 2 / 5, "with_purchased": 2 / 6}.items():
        r = rates.denial_rate(df, [], policy=policy).first()
        assert r["approved"] + r["denied"] == r["total"]
        assert r["denial_rate"] == pytest.approx(expected)


def test_every_decided_record_keeps_its_outcome_under_wider_policies(spark):
    labelled = clean.label_all_policies(one_per_action(spark)).collect()
    by = {}
    for r in labelled:
        by.setdefault(r["record_id"], {})[r["policy"]] = r["outcome"]
    for outcomes in by.values():
        if "decided" in outcomes:
            assert len(set(outcomes.values())) == 1 and len(outcomes) == 3


def test_all_approved_and_all_denied_states(spark):
    df = apps(spark, [(1, 2012, "a", 1, 1, "06", 5, 2, 1, "1", "1"), (2, 2012, "a", 1, 2, "06", 5, 2, 1, "1", "1"),
                      (3, 2012, "a", 1, 3, "36", 5, 2, 1, "1", "1"), (4, 2012, "a", 1, 7, "36", 5, 2, 1, "1", "1"),
                      (5, 2012, "a", 1, 1, "48", 5, 2, 1, "1", "1"), (6, 2012, "a", 1, 3, "48", 5, 2, 1, "1", "1")])
    by_state = {r["state_code"]: r["denial_rate"] for r in rates.denial_by_year_state(df).collect()}
    assert by_state["06"] == 0.0 and by_state["36"] == 1.0
    mapped = {r["state_abbr"] for r in rates.state_denial_map(df).collect()}
    assert mapped == {"TX"}


def test_grains_sum_to_each_other(spark):
    rows = [(i, 2010 + i % 3, "a", 1, 1 + i % 3, ["06", "6", " 36 ", None, "NA"][i % 5], 1 + i % 5, 1 + i % 2,
             1, "1", "1") for i in range(60)]
    out = rates.denial_rate_grains(apps(spark, rows)).collect()
    totals = {}
    for r in out:
        totals[r["grain"]] = totals.get(r["grain"], 0) + r["total"]
    assert len(set(totals.values())) == 1
    states = {r["state_code"] for r in out if r["grain"] == "year_state"}
    assert states == {"06", "36", None}


def test_amount_text_rules(spark):
    df = spark.createDataFrame([("NA",), ("",), ("0042",), (" 127 ",), ("12a",), (None,), ("-5",)], "v string")
    assert [r[0] for r in df.select(digits_int("v")).collect()] == [None, None, 42, 127, None, None, None]


def test_state_text_rules(spark):
    df = spark.createDataFrame([("6",), ("25",), ("11",), ("54",), ("03",), ("123",), (" 6 ",), ("NA",), (None,)],
                               "s string")
    got = [r[0] for r in df.select(state_postal("s")).collect()]
    assert got == ["CA", "MA", "DC", "WV", None, None, "CA", None, None]
    assert [r[0] for r in df.select(state_fips("s")).collect()][:6] == ["06", "25", "11", "54", "03", None]


def test_state_map_matches_the_state_table(spark):
    import os
    from conftest import data_root
    states = spark.read.parquet(os.path.join(data_root(), "sf0.001", "state_shapes.parquet"))
    assert {r["statefp"]: r["stusps"] for r in states.collect()} == STATE_FIPS_TO_POSTAL


def test_model_range_bounds_are_exclusive(spark):
    df = spark.createDataFrame([(1, 50, 60, 2012), (2, 500, 60, 2012), (3, 100, 25, 2012), (4, 100, 100, 2012),
                                (5, 100, 60, 2010), (6, 51, 26, 2011)],
                               "record_id int, loan_amount_000s int, applicant_income_000s int, as_of_year int")
    assert [r[0] for r in clean.filter_model_range(df).collect()] == [6]


def test_income_band_edges(spark):
    df = spark.createDataFrame([(32,), (33,), (185,), (186,), (None,)], "applicant_income_000s int")
    assert [r["band"] for r in clean.assign_income_band(df).collect()] == [10, 20, 90, 100, None]


PANEL_SCHEMA = "panel_year int, respondent_id string, agency_code int, respondent_name string, respondent_state string"


def test_latest_name_wins_and_the_join_adds_no_rows(spark):
    panel = spark.createDataFrame([(2008, "0000000001", 1, "OLD", "CA  "), (2015, "0000000001", 1, "NEW, N.A.", "CA"),
                                   (2015, "0000000001", 1, "NEW, N.A.", "CA"), (2011, "0000000001", 2, "Other", "NY")],
                                  PANEL_SCHEMA)
    d = lenders.consolidate_panels(panel).collect()
    names = {(r["agency_code"], r["respondent_state"]): r["respondent_name"] for r in d}
    assert names == {(1, "CA"): "NEW, N.A.", (2, "NY"): "Other"}
    a = lenders.applications_with_postal_state(apps(spark, [
        (1, 2012, "0000000001", 1, 1, "06", 5, 2, 1, "1", "1"),
        (2, 2012, "0000000001", 1, 1, "36", 5, 2, 1, "1", "1"),
        (3, 2012, "0000000001", 2, 1, "36", 5, 2, 1, "1", "1")]))
    joined = lenders.attach_lender(a, lenders.consolidate_panels(panel)).collect()
    assert sorted(r["record_id"] for r in joined) == [1, 3]
    anywhere = lenders.attach_lender(a, lenders.latest_lender_rows(panel), match_state=False).collect()
    assert sorted(r["record_id"] for r in anywhere) == [1, 2, 3]


def test_tie_in_the_latest_year_takes_the_greatest_name(spark):
    panel = spark.createDataFrame([(2012, "1", 1, "Alpha", "CA"), (2012, "1", 1, "Beta", "CA"),
                                   (2010, "1", 1, "Zeta", "CA")], PANEL_SCHEMA)
    assert lenders.consolidate_panels(panel).first()["respondent_name"] == "Beta"


def test_unattributed_reasons(spark):
    panel = spark.createDataFrame([(2012, "1", 1, "A", "CA")], PANEL_SCHEMA)
    a = lenders.applications_with_postal_state(apps(spark, [
        (1, 2012, "1", 1, 1, "06", 5, 2, 1, "1", "1"), (2, 2012, "1", 1, 1, "36", 5, 2, 1, "1", "1"),
        (3, 2012, "2", 1, 1, "06", 5, 2, 1, "1", "1"), (4, 2012, "1", 1, 1, "NA", 5, 2, 1, "1", "1")]))
    got = {r["record_id"]: r["reason"] for r in lenders.unattributed_reasons(a, panel).collect()}
    assert got == {1: "matched", 2: "other_state", 3: "unknown_lender", 4: "no_state"}


def test_parent_id_pattern(spark):
    panel = spark.createDataFrame([("x12y",), ("26-0000004",), ("7",), ("NA",), (" ",), (None,), ("1-",)],
                                  "parent_id string")
    assert [r[0] for r in lenders.filter_valid_parents(panel).collect()] == ["x12y", "26-0000004"]


def test_county_names_match_exactly(spark):
    counties = spark.createDataFrame([("35", "013", "35013", "Doña Ana County")],
                                     "statefp string, countyfp string, geoid string, namelsad string")
    states = spark.createDataFrame([("35", "NM")], "statefp string, stusps string")
    keys = geography.county_keys(counties, states)
    a = spark.createDataFrame([(1, "NM", "Doña Ana County"), (2, "NM", "Dona Ana County"), (3, "NM", None),
                               (4, None, "Doña Ana County")], "record_id int, state_abbr string, county_name string")
    matched = [r["record_id"] for r in geography.attach_geography(a, keys).collect()]
    unmatched = sorted(r["record_id"] for r in geography.unmatched_geography(a, keys).collect())
    assert matched == [1] and unmatched == [2, 3, 4]


def test_equal_counts_fall_in_one_bin(spark):
    counts = spark.createDataFrame([(5,), (5,), (5,)], "n long")
    out = geography.county_histogram(counts).collect()
    assert [(r["bin"], r["n"]) for r in out] == [(1, 3)]


def test_maximum_count_lands_in_the_last_bin(spark):
    counts = spark.createDataFrame([(0,), (50,), (100,)], "n long")
    bins = {r["bin"]: r["n"] for r in geography.county_histogram(counts).collect()}
    assert bins == {1: 1, 26: 1, 50: 1}


def test_peak_probability_ranks_lenders(spark):
    scores = spark.createDataFrame([(1, "A", 1, "Lender A", 2010, 0.9), (1, "A", 1, "Lender A", 2011, 0.1),
                                    (1, "B", 1, "Lender B", 2010, 0.8), (1, "B", 1, "Lender B", 2011, 0.8)],
                                   "applicant_id long, respondent_id string, agency_code int, respondent_name string, "
                                   "as_of_year int, p_approved double")
    ranked = recommend.rank_lenders(recommend.peak_by_lender(scores), 5).orderBy("rank").collect()
    assert [r["respondent_id"] for r in ranked] == ["A", "B"]
    trends = recommend.lender_trends(scores, 3).collect()
    assert {(r["respondent_id"], r["rank"], r["peak_probability"]) for r in trends} == {("A", 1, 0.9), ("B", 2, 0.8)}


def test_request_validation_lists_each_failed_check(spark):
    # Made-up requests for the test.
    reqs = spark.createDataFrame([
        (1, "06", 50000, 200000, 1, 5, 2), (2, "VI", 50000, 200000, 1, 5, 2), (3, "6", 0, -1, 3, 7, 4),
        (4, None, None, None, 2, 1, 1), (5, "72", 1, 1, 2, 1, 1), (6, "NY", 1, 1, 2, 1, 1)],
        "applicant_id long, state_code string, income long, loan_amount long, applicant_sex int, "
        "applicant_race_1 int, applicant_ethnicity int")
    got = {r["applicant_id"]: (r["valid"], r["errors"]) for r in clean.validate_applicants(reqs).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["state_code"])
    assert got[3] == (False, ["income", "loan_amount", "applicant_sex", "applicant_race_1", "applicant_ethnicity"])
    assert got[4] == (False, ["state_code", "income", "loan_amount"])
    assert got[5][1] == ["state_code"] and got[6][1] == ["state_code"]


def test_repeated_lines_count_once(spark):
    row = (1, 2012, "a", 1, 3, "06", 5, 2, 1, "1", "1")
    df = apps(spark, [row, row, (2, 2012, "a", 1, 1, "06", 5, 2, 1, "1", "1")])
    r = rates.denial_rate(distinct_records(df, "as_of_year", "action_taken"), ["as_of_year"]).first()
    assert (r["approved"], r["denied"]) == (1, 1)


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(i, 2010 + i % 4, "a", 1, 1 + i % 3, str(i % 60), 1 + i % 5, 1 + i % 2, 1, "1", "1") for i in range(200)]
    one = sorted(map(tuple, rates.denial_rate_grains(apps(spark, rows).coalesce(1)).collect()), key=str)
    many = sorted(map(tuple, rates.denial_rate_grains(apps(spark, rows).repartition(7)).collect()), key=str)
    assert one == many


def test_distinct_counts_count_null_as_a_value(spark):
    df = spark.createDataFrame([("a",), ("a ",), (None,), (None,)], "c string")
    r = profile.distinct_counts(df).first()
    assert (r["n_rows"], r["n_distinct"]) == (4, 3)


def test_quantiles_stay_within_the_rank_error(spark):
    import random
    rnd = random.Random(7)
    values = [rnd.randint(1, 500) for _ in range(20000)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "income int").filter("income IS NOT NULL")
    ordered = sorted(v for v in values if v is not None)
    n = len(ordered)
    probs = [i / 10 for i in range(1, 10)]
    got = {r["p"]: r["value"] for r in profile.quantiles(df, "income", probs, 0.001).collect()}
    for p in probs:
        lo = sum(1 for v in ordered if v < got[p])
        hi = sum(1 for v in ordered if v <= got[p])
        assert lo - 0.001 * n <= p * n <= hi + 0.001 * n
    assert [got[p] for p in probs] == sorted(got[p] for p in probs)


def test_code_tables_and_code_join(spark):
    from lendscope.sources.tables import code_table
    actions = code_table(spark, "action")
    assert actions.count() == 8
    df = spark.createDataFrame([(1, 1), (2, 9)], "record_id int, action_taken int")
    joined = clean.attach_codes(df, actions, "action_taken").collect()
    assert [(r["record_id"], r["label"]) for r in joined] == [(1, "Loan originated")]


def test_outcome_extract_filters_each_field_on_itself(spark):
    df = one_per_action(spark).withColumn("applicant_sex", F.lit(3)).withColumn("applicant_race_1", F.lit(7))
    rows = clean.outcome_extract(df).collect()
    assert not [r for r in rows if r["field"] == "sex"]
    race = [(r["value"], r["action"]) for r in rows if r["field"] == "race"]
    # Actions 1, 2 and 8 are accepted, 3 and 7 denied; the others drop out.
    assert sorted(race) == [(7, "accept")] * 3 + [(7, "deny")] * 2


def test_exact_quantiles_take_the_smallest_value_reaching_p(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 2, 3, 10]], "income int")
    got = {r["p"]: r["value"] for r in profile.quantiles(df, "income", [0.2, 0.5, 0.9], 0).collect()}
    assert got == {0.2: 1, 0.5: 2, 0.9: 10}
